"""Alerting and anomaly detection jobs that flag days and items for a merchant to review."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import alerts, anomalies, sales
from tillbook.operators.alerts import DEFAULT_THRESHOLDS, AlertThresholds
from tillbook.session import map_concurrently
from tillbook.sources.folders import materialize
from tillbook.sources.schemas import MERCHANTS, ORDER_LINES, ORDERS
from tillbook.sources.warehouse import read_table, read_tables


def management_alerts(
    spark: SparkSession, data_dir: str, limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all six alert types in one DataFrame, each with a severity and a human-readable message."""
    orders, lines, merchants = read_tables(
        spark, data_dir, ORDERS, ORDER_LINES, MERCHANTS
    )
    aggregates = sales.aggregate_hourly_totals(
        orders, merchants
    ), sales.aggregate_item_totals(orders, lines)
    hourly_totals, item_totals = map_concurrently(spark, materialize, aggregates)
    return alerts.management_alerts(
        hourly_totals, item_totals, sales.trading_days(hourly_totals), limits
    )


def item_quantity_drops(
    spark: SparkSession, data_dir: str, limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find items whose quantity sold fell at least 30 percent week over week, largest sales loss first."""
    orders, lines = read_tables(spark, data_dir, ORDERS, ORDER_LINES)
    return alerts.find_quantity_drops(
        sales.aggregate_item_totals(orders, lines),
        sales.trading_days(orders),
        limits.quantity_left,
    )


def low_performing_items(
    spark: SparkSession, data_dir: str, limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """For each trading day, find items with no sales in the trailing week and report when they last sold."""
    orders, lines = read_tables(spark, data_dir, ORDERS, ORDER_LINES)
    return alerts.find_low_performers(
        sales.aggregate_item_totals(orders, lines),
        sales.trading_days(orders),
        limits.weekly_quantity,
    )


def peak_hour_concentration(
    spark: SparkSession, data_dir: str, limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each day's top two hours, flagged if they account for more than half of daily sales."""
    return sales.find_peak_hours(
        sales.aggregate_hourly_totals(*read_tables(spark, data_dir, ORDERS, MERCHANTS)),
        limits.peak_share,
    )


def weekday_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose sales tripled or halved relative to the same weekday in the previous four weeks."""
    return anomalies.detect_weekday_sales_anomalies(read_table(spark, data_dir, ORDERS))


def order_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose average order value is over three standard deviations from the merchant's baseline."""
    return anomalies.detect_order_value_anomalies(read_table(spark, data_dir, ORDERS))


def cancel_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose cancellation rate is at least double the previous week's."""
    return anomalies.detect_cancel_rate_anomalies(read_table(spark, data_dir, ORDERS))

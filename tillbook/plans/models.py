"""Approximate aggregation, pattern mining and prediction jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import defaults
from tillbook.operators import (
    baselines,
    baskets,
    cancellation,
    categories,
    forecasts,
    linkage,
    sketches,
)
from tillbook.operators.copies import explode_payments, extract_valid_copies
from tillbook.sources.folders import materialize
from tillbook.sources.schemas import (
    MERCHANTS,
    ORDER_LINES,
    ORDER_PAGES,
    ORDERS,
    PAYMENTS,
)
from tillbook.sources.warehouse import read_table, read_tables


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper quantiles of order value, per merchant and overall."""
    return sketches.estimate_order_value_quantiles(read_table(spark, data_dir, ORDERS))


def approx_distinct_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct order count in the landed pages to measure duplicate fetching."""
    return sketches.estimate_distinct_landed_orders(
        read_table(spark, data_dir, ORDER_PAGES)
    )


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently ordered item titles per month across all merchants."""
    return sketches.estimate_top_items(
        *read_tables(spark, data_dir, ORDERS, ORDER_LINES)
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each merchant's frequent itemsets of two to four items, as candidates for set menus."""
    return baskets.find_frequent_itemsets(
        *read_tables(spark, data_dir, ORDERS, ORDER_LINES)
    )


def clipped_order_value_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's baseline order value, clipping outliers such as bulk orders."""
    return baselines.compute_clipped_order_stats(read_table(spark, data_dir, ORDERS))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders linked by reassigned payments, so a merged bill can be reconciled as a whole."""
    pages, merchants, payments = read_tables(
        spark, data_dir, ORDER_PAGES, MERCHANTS, PAYMENTS
    )
    return linkage.find_linked_order_groups(
        explode_payments(extract_valid_copies(pages, merchants)), payments
    )


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each merchant's daily sales for the seven days after ``cutoff``."""
    return forecasts.forecast_sales(
        materialize(
            forecasts.aggregate_daily_sales(read_table(spark, data_dir, ORDERS), cutoff)
        ),
        cutoff,
    )


def item_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each item's demand for the week after ``cutoff``, for inventory planning."""
    orders, lines = read_tables(spark, data_dir, ORDERS, ORDER_LINES)
    return forecasts.forecast_items(
        forecasts.aggregate_daily_quantities(orders, lines, cutoff), cutoff
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, score_from: date = defaults.SCORING_START
) -> DataFrame:
    """Predict the cancellation probability of orders on or after ``score_from``, training on all earlier orders."""
    orders = read_table(spark, data_dir, ORDERS)
    is_training = F.col("business_date") < score_from
    return cancellation.score_cancellations(
        orders.where(is_training), orders.where(~is_training)
    )


def unknown_category_fill(
    spark: SparkSession, data_dir: str, learn_before: date = defaults.SCORING_START
) -> DataFrame:
    """Suggest a category for each uncategorized item. Items newer than ``learn_before`` form the test set."""
    return categories.suggest_categories(
        categories.build_item_catalogue(read_table(spark, data_dir, ORDER_LINES)),
        learn_before,
    )

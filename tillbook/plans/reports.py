"""Period reports and daily sales metrics over the stored orders, order lines and payments."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import MERCHANT_PERIOD_KEYS, with_periods
from tillbook.operators import period_reports, sales
from tillbook.sources.schemas import MERCHANTS, ORDER_LINES, ORDERS, PAYMENTS
from tillbook.sources.warehouse import read_table, read_tables


def period_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item sales per merchant by day, ISO week, month and year."""
    return period_reports.item_summary(
        *read_tables(spark, data_dir, ORDERS, ORDER_LINES)
    )


def period_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and refunds by merchant, period and payment method."""
    return period_reports.payment_summary(read_table(spark, data_dir, PAYMENTS))


def period_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order with its lines and local timestamps, once per period it falls in."""
    listing = period_reports.order_listing(
        *read_tables(spark, data_dir, ORDERS, ORDER_LINES, MERCHANTS)
    )
    return with_periods(listing).select(
        *MERCHANT_PERIOD_KEYS, *listing.drop("merchant_id").columns
    )


def period_all_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payment with its local timestamps, once per period it falls in."""
    listing = period_reports.payment_listing(
        *read_tables(spark, data_dir, PAYMENTS, MERCHANTS)
    )
    return with_periods(listing).select("period_type", "period", *listing.columns)


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, orders, cancellations, discounts and tax per merchant and day."""
    return sales.build_daily_summary(read_table(spark, data_dir, ORDERS))


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by local hour, to identify peak hours and plan staffing."""
    return sales.hourly_sales(*read_tables(spark, data_dir, ORDERS, MERCHANTS))


def item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by item, with day-over-day and week-over-week (same weekday) comparisons."""
    return sales.item_sales(
        sales.aggregate_item_totals(*read_tables(spark, data_dir, ORDERS, ORDER_LINES))
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by category, with each category's share of the daily total."""
    return sales.category_sales(*read_tables(spark, data_dir, ORDERS, ORDER_LINES))


def payment_method_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily amounts by payment method, with a tax breakdown for accounting."""
    return sales.payment_method_sales(read_table(spark, data_dir, PAYMENTS))

"""Daily sales metrics per merchant: in total, by hour, by item, by category and by payment method.

Facts are aggregated before any window function is applied. A window partition therefore holds at most one
row per day of a series, or one row per hour, item or method of a merchant day.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import to_local
from tillbook.functions.measures import (
    day_range_window,
    threshold_difference,
    zero_if_null,
    safe_divide,
    share_of_total,
    sum_if,
)
from tillbook.functions.periods import MERCHANT_DAY_KEYS
from tillbook.functions.states import is_approved, is_cancelled, is_completed
from tillbook.operators.merchants import with_business_hours
from tillbook.operators.period_reports import payment_amounts, payment_method
from tillbook.operators.totals import union_and_sum

ITEM_KEY = ["item_title", "category_title"]
MERCHANT_ITEM_KEY = ["merchant_id", *ITEM_KEY]
REPORT_TOTAL_COLUMNS = [
    "orders_count",
    "quantity_sold",
    "sales_amount",
    "approved_amount",
    "cancelled_amount",
]

PEAK_SHARE_LIMIT = Fraction(1, 2)


def trading_days(orders: DataFrame) -> DataFrame:
    """Return the distinct merchant and business date pairs that have an order in any state."""
    return orders.select(*MERCHANT_DAY_KEYS).distinct()


def get_sold_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of completed orders, taking the merchant and business date from the order."""
    completed_orders = orders.where(is_completed()).select(
        "order_id", *MERCHANT_DAY_KEYS
    )
    return lines.drop(*MERCHANT_DAY_KEYS).join(completed_orders, "order_id")


def day_totals(orders: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate order counts and amounts by merchant day and any ``extra_keys``.

    All but the first three metrics cover completed orders only.
    """
    completed = is_completed()
    cancelled = is_cancelled()
    return orders.groupBy(*MERCHANT_DAY_KEYS, *extra_keys).agg(
        F.count("*").alias("all_orders_count"),
        F.count_if(cancelled).alias("cancelled_orders_count"),
        sum_if(cancelled, "total_amount").alias("cancelled_sales"),
        F.count_if(completed).alias("orders_count"),
        sum_if(completed, "total_amount").alias("gross_sales"),
        sum_if(completed, F.abs("discount_amount")).alias("discount_amount"),
        *(
            sum_if(completed, name).alias(name)
            for name in ("list_price", "tax_amount", "supply_amount")
        ),
    )


def build_daily_summary(orders: DataFrame) -> DataFrame:
    """Summarize gross and net sales, orders, cancel rate, average order value, discounts and tax per trading day."""
    return day_totals(orders).select(
        *MERCHANT_DAY_KEYS,
        "gross_sales",
        (F.col("gross_sales") - F.col("cancelled_sales")).alias("net_sales"),
        "orders_count",
        "cancelled_orders_count",
        safe_divide("cancelled_orders_count", "all_orders_count").alias("cancel_rate"),
        safe_divide("gross_sales", "orders_count").alias("avg_order_value"),
        "discount_amount",
        safe_divide("discount_amount", "list_price").alias("discount_rate"),
        "tax_amount",
        "supply_amount",
    )


def _local_hour() -> Column:
    return F.hour(to_local(F.col("created_at"))).alias("local_hour")


def aggregate_hourly_totals(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute ``day_totals`` per local creation hour; orders without ``created_at`` get a null hour."""
    return day_totals(with_business_hours(orders, merchants), _local_hour())


def hourly_sales(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute sales, order counts, average order value and share of daily sales per local hour with an order."""
    timestamped_orders = with_business_hours(
        orders.where(F.col("created_at").isNotNull()), merchants
    )
    hourly_totals = timestamped_orders.groupBy(*MERCHANT_DAY_KEYS, _local_hour()).agg(
        sum_if(is_completed(), "total_amount").alias("sales_amount"),
        F.count_if(is_completed()).alias("orders_count"),
        F.count_if(is_cancelled()).alias("cancelled_orders_count"),
    )
    return hourly_totals.withColumns(
        {
            "avg_order_value": safe_divide("sales_amount", "orders_count"),
            "sales_share": share_of_total("sales_amount", MERCHANT_DAY_KEYS),
        }
    )


def find_peak_hours(
    hourly_totals: DataFrame, threshold: Fraction = PEAK_SHARE_LIMIT
) -> DataFrame:
    """Find the top two hours by sales for each day with positive sales, from ``aggregate_hourly_totals`` output.

    ``is_concentrated`` is true if their combined share exceeds ``threshold``.
    """
    sort_key = F.struct((-F.col("gross_sales")).alias("negated_sales"), "local_hour")
    top_hours = F.slice(
        F.sort_array(F.collect_list(F.when(F.col("local_hour").isNotNull(), sort_key))),
        1,
        2,
    )
    first = F.get("best", 0)
    second = F.get("best", 1)
    day_sales = F.col("day_sales")
    peak_sales = -(
        zero_if_null(first["negated_sales"]) + zero_if_null(second["negated_sales"])
    )
    return (
        hourly_totals.where(F.col("orders_count") > 0)
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(F.sum("gross_sales").alias("day_sales"), top_hours.alias("best"))
        .where(day_sales > 0)
        .select(
            *MERCHANT_DAY_KEYS,
            day_sales,
            first["local_hour"].alias("first_hour"),
            second["local_hour"].alias("second_hour"),
            peak_sales.alias("peak_sales"),
            (peak_sales / day_sales).alias("peak_share"),
            (threshold_difference(peak_sales, day_sales, threshold) > 0).alias(
                "is_concentrated"
            ),
        )
    )


def aggregate_item_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum quantity and sales per merchant, item and day; ``was_sold`` is true if any line has a positive quantity."""
    return (
        get_sold_lines(orders, lines)
        .groupBy(*MERCHANT_DAY_KEYS, *ITEM_KEY)
        .agg(
            F.sum("quantity").alias("quantity_sold"),
            F.sum("line_total_amount").alias("sales_amount"),
            F.bool_or(F.col("quantity") > 0).alias("was_sold"),
        )
    )


def item_sales(item_totals: DataFrame) -> DataFrame:
    """Add sales share, average unit price, day-over-day quantity change and week-over-week sales growth.

    Expects the output of ``aggregate_item_totals``.
    """
    quantity_yesterday = F.sum("quantity_sold").over(
        day_range_window(MERCHANT_ITEM_KEY, -1, -1)
    )
    sales_last_week = F.sum("sales_amount").over(
        day_range_window(MERCHANT_ITEM_KEY, -7, -7)
    )
    return item_totals.drop("was_sold").withColumns(
        {
            "sales_share": share_of_total("sales_amount", MERCHANT_DAY_KEYS),
            "avg_unit_price": safe_divide("sales_amount", "quantity_sold"),
            "dod_quantity_change": F.col("quantity_sold")
            - zero_if_null(quantity_yesterday),
            "wow_sales_growth_rate": F.try_divide("sales_amount", sales_last_week) - 1,
        }
    )


def category_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute sales, quantity, distinct order count and share of daily sales per category."""
    return (
        get_sold_lines(orders, lines)
        .groupBy(*MERCHANT_DAY_KEYS, "category_title")
        .agg(
            F.sum("line_total_amount").alias("sales_amount"),
            F.sum("quantity").alias("quantity_sold"),
            F.count_distinct("order_id").alias("orders_count"),
        )
        .withColumn("sales_share", share_of_total("sales_amount", MERCHANT_DAY_KEYS))
    )


def payment_method_sales(payments: DataFrame) -> DataFrame:
    """Compute amounts, tax breakdown and share of the daily approved amount per payment method."""
    return (
        payments.groupBy(*MERCHANT_DAY_KEYS, payment_method())
        .agg(
            *payment_amounts(),
            *(
                sum_if(is_approved(), name).alias(name)
                for name in ("supply_amount", "tax_amount", "tax_exempt_amount")
            ),
            sum_if(~is_approved(), "tax_amount").alias("cancelled_tax_amount"),
        )
        .withColumn("share", share_of_total("approved_amount", MERCHANT_DAY_KEYS))
    )


def aggregate_report_totals(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute ``REPORT_TOTAL_COLUMNS`` per merchant day. They are additive, so they roll up to any longer period."""
    sold_lines = get_sold_lines(orders, lines).withColumnsRenamed(
        {"quantity": "quantity_sold", "line_total_amount": "sales_amount"}
    )
    return union_and_sum(
        MERCHANT_DAY_KEYS,
        day_totals(orders).select(*MERCHANT_DAY_KEYS, "orders_count"),
        sold_lines.select(*MERCHANT_DAY_KEYS, "quantity_sold", "sales_amount"),
        payments.groupBy(*MERCHANT_DAY_KEYS).agg(*payment_amounts()),
    ).select(*MERCHANT_DAY_KEYS, *REPORT_TOTAL_COLUMNS)

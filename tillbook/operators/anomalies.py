"""Detect anomalous trading days relative to each merchant's own history."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import day_range_window, threshold_difference
from tillbook.functions.periods import MERCHANT_DAY_KEYS
from tillbook.functions.states import is_completed
from tillbook.operators.sales import day_totals

# Allow for floating-point error in the mean: a ratio this close to a threshold counts as reaching it.
_RATIO_TOLERANCE = 1e-9


def detect_weekday_sales_anomalies(
    orders: DataFrame,
    lookback_weeks: int = 4,
    spike_ratio: Fraction = Fraction(3),
    drop_ratio: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Find days with sales at least ``spike_ratio`` or at most ``drop_ratio`` times their weekday's trailing mean."""
    baseline_window = day_range_window(
        ["merchant_id", F.weekday("business_date")], -7 * lookback_weeks, -7
    )
    sales = F.col("gross_sales")
    num_days = F.col("baseline_days")
    total = F.col("baseline_total")
    scaled_sales = sales.cast("decimal(20,0)") * num_days
    anomaly = F.when(
        threshold_difference(scaled_sales, total, spike_ratio) >= 0, "SPIKE"
    ).when(threshold_difference(scaled_sales, total, drop_ratio) <= 0, "DROP")
    return (
        day_totals(orders)
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window).cast("int"),
                "baseline_total": F.sum(sales).over(baseline_window),
            }
        )
        .where((total > 0) & anomaly.isNotNull())
        .select(
            *MERCHANT_DAY_KEYS,
            anomaly.alias("anomaly"),
            sales,
            num_days,
            (total / num_days).alias("baseline_sales"),
            (sales / (total / num_days) - 1).alias("change_rate"),
        )
    )


def detect_order_value_anomalies(
    orders: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Find days whose average order value has an absolute z-score above ``z_threshold`` among the merchant's days."""
    value = F.col("avg_order_value")
    merchant_window = Window.partitionBy("merchant_id")
    return (
        orders.where(is_completed())
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(F.avg("total_amount").alias("avg_order_value"))
        .withColumns(
            {
                "mean_value": F.avg(value).over(merchant_window),
                "stddev_value": F.stddev_samp(value).over(merchant_window),
            }
        )
        .withColumn(
            "z_score", F.try_divide(value - F.col("mean_value"), "stddev_value")
        )
        .where(F.abs("z_score") > z_threshold)
    )


def detect_cancel_rate_anomalies(
    orders: DataFrame, lookback_days: int = 7, spike_ratio: float = 2.0
) -> DataFrame:
    """Find days whose cancel rate is at least ``spike_ratio`` times the mean of the previous ``lookback_days``."""
    baseline_window = day_range_window(["merchant_id"], -lookback_days, -1)
    return (
        day_totals(orders)
        .select(
            *MERCHANT_DAY_KEYS,
            F.col("all_orders_count").alias("orders_count"),
            F.col("cancelled_orders_count").alias("cancelled_count"),
            (F.col("cancelled_orders_count") / F.col("all_orders_count")).alias(
                "cancel_rate"
            ),
        )
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window).cast("int"),
                "baseline_rate": F.avg("cancel_rate").over(baseline_window),
            }
        )
        .withColumn("rate_ratio", F.try_divide("cancel_rate", "baseline_rate"))
        .where(F.col("rate_ratio") > spike_ratio - _RATIO_TOLERANCE)
    )

"""Approximate monthly aggregates from bounded-size sketches. A null merchant marks the all-merchant rollup.

Sketches are built map-side and then merged, so the aggregation doesn't shuffle a group's input rows.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.functions.periods import month_label
from tillbook.functions.states import is_completed, is_unknown
from tillbook.operators.copies import extract_copy_summaries
from tillbook.operators.sales import get_sold_lines

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _group_by_month_and_merchant(df: DataFrame) -> GroupedData:
    with_month = df.withColumn("period", month_label(F.col("business_date")))
    return with_month.groupingSets(
        [["merchant_id", "period"], ["period"]], "merchant_id", "period"
    )


def estimate_order_value_quantiles(
    orders: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of completed order totals, each within ``rank_error``."""
    estimates = F.percentile_approx(
        "total_amount", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return _group_by_month_and_merchant(orders.where(is_completed())).agg(
        F.count("*").alias("orders_count"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def estimate_distinct_landed_orders(pages: DataFrame, precision: int = 14) -> DataFrame:
    """Count copies with an order id and estimate their distinct orders with HyperLogLog.

    The relative standard error is 1.04 / sqrt(2 ** precision).
    """
    copies_count = F.count("*")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("order_id", precision))
    return (
        _group_by_month_and_merchant(
            extract_copy_summaries(pages).dropna(subset="order_id")
        )
        .agg(
            copies_count.alias("copies_count"),
            F.least(estimate, copies_count).alias("distinct_orders"),
        )
        .withColumn("repeat_rate", 1 - F.col("distinct_orders") / F.col("copies_count"))
    )


def estimate_top_items(
    orders: DataFrame, lines: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every item title on at least ``min_share`` of a month's sold lines, and none below half that share.

    The frequent-items sketch has an error of at most 3.5 / ``max_tracked`` of the lines, under a fifth of
    ``min_share``, so a threshold midway between the two bounds is guaranteed to separate them.
    """
    threshold = 0.75 * min_share
    max_tracked = math.ceil(20 / min_share)
    candidates = F.call_function(
        "approx_top_k",
        "item_title",
        F.lit(math.ceil(2 / min_share)),
        F.lit(max_tracked),
    )
    return (
        get_sold_lines(orders, lines.where(~is_unknown("item_title")))
        .groupBy(month_label(F.col("business_date")).alias("period"))
        .agg(F.count("*").alias("period_lines"), candidates.alias("candidates"))
        .select(
            "period",
            "period_lines",
            F.inline("candidates").alias("item_title", "estimated_lines"),
        )
        .where(F.col("estimated_lines") >= threshold * F.col("period_lines"))
        .select("period", "item_title", "period_lines", "estimated_lines")
    )

"""Baseline order value per merchant, using sigma clipping to exclude bulk orders and other outliers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.states import is_completed
from tillbook.sources.folders import materialize

# Prevents floating-point error from clipping a value that lies exactly on a bound.
_LIMIT_TOLERANCE = 1 + 1e-12


def compute_clipped_order_stats(
    orders: DataFrame, z_threshold: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute per-merchant statistics of completed order totals after iterative sigma clipping at ``z_threshold``.

    Orders are pre-aggregated to a count per distinct value. A merchant's retained values always form an interval,
    so each iteration is one join and one aggregation, and only merchants that still have outliers are reprocessed.
    """
    value_counts = materialize(
        orders.where(is_completed())
        .groupBy("merchant_id", F.col("total_amount").alias("value"))
        .agg(F.count("*").alias("orders"))
    )
    max_deviation = z_threshold * _LIMIT_TOLERANCE * F.col("stddev_value")
    lower_bound = F.col("mean_value") - max_deviation
    upper_bound = F.col("mean_value") + max_deviation
    has_outliers = (F.col("min_kept") < lower_bound) | (F.col("max_kept") > upper_bound)

    stats = materialize(
        _compute_summary_stats(value_counts).withColumn(
            "orders_count", F.col("kept_count")
        )
    )
    converged = []
    while len(converged) < max_iterations and not stats.where(has_outliers).isEmpty():
        converged.append(stats.where(~has_outliers))
        value = F.col("value")
        inliers = value_counts.join(stats.where(has_outliers), "merchant_id").where(
            value.between(lower_bound, upper_bound)
            & value.between(F.col("min_kept"), F.col("max_kept"))
        )
        stats = materialize(_compute_summary_stats(inliers, "orders_count"))

    results = [
        df.withColumn("rounds_used", F.lit(iteration))
        for iteration, df in enumerate([*converged, stats])
    ]
    return reduce(DataFrame.unionByName, results).select(
        "merchant_id",
        "orders_count",
        "rounds_used",
        "kept_count",
        "min_kept",
        "max_kept",
        "mean_value",
        "stddev_value",
    )


def _compute_summary_stats(
    value_counts: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute count, min, max, mean and sample standard deviation. Decimal sums keep the subtraction exact."""
    value = F.col("value").cast("decimal(38,0)")
    count = F.sum("orders")
    total = F.sum(value * F.col("orders"))
    sum_squares = F.sum(value * value * F.col("orders"))
    # Centre the sum of squares on an integer near the mean to keep every product within 38 digits.
    shift = (total.cast("double") / count).cast("decimal(19,0)")
    residual = total - shift * count
    sum_squared_deviations = (sum_squares - shift * (total + residual)).cast(
        "double"
    ) - residual.cast("double") ** 2 / count
    return value_counts.groupBy("merchant_id", *passthrough_cols).agg(
        count.alias("kept_count"),
        F.min("value").alias("min_kept"),
        F.max("value").alias("max_kept"),
        (total.cast("double") / count).alias("mean_value"),
        F.sqrt(sum_squared_deviations / F.greatest(count - 1, F.lit(1))).alias(
            "stddev_value"
        ),
    )

"""Running totals over groups of any size, without sorting a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import get_shuffle_partitions

_BUCKETS_PER_TASK = 4


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *columns), 11
    ) / float(2**53)


def with_cumulative_offset(
    df: DataFrame, *, group: Column, fraction: Column, tie: Column, amount: Column
) -> DataFrame:
    """Add ``offset``: the exclusive running sum of ``amount`` per group, ordered by ``fraction`` and ``tie``.

    The sum over the whole group is added as ``group_total``. Fractions must be uniformly distributed over [0, 1].
    Each group is bucketed by fraction, so one window runs over the bucket totals and another within each bucket.
    The result doesn't depend on the number of buckets. ``df`` is scanned twice, the first time only for the
    columns needed to compute the totals.
    """
    bucket_count = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn(
        "cell",
        F.struct(
            group.alias("group"), F.floor(fraction * bucket_count).alias("bucket")
        ),
    )
    totals_df = bucketed_df.groupBy("cell").agg(F.sum(amount).alias("total"))
    bucket_offsets_df = totals_df.select("cell", "cell.*", "total").select(
        "cell",
        _exclusive_running_sum(F.col("total"), "group", F.col("bucket")).alias(
            "cell_start"
        ),
        F.sum("total").over(Window.partitionBy("group")).alias("group_total"),
    )
    offset = F.col("cell_start") + _exclusive_running_sum(amount, "cell", fraction, tie)
    return (
        bucketed_df.join(bucket_offsets_df, "cell")
        .withColumn("offset", offset)
        .drop("cell", "cell_start")
    )


def _exclusive_running_sum(
    amount: Column, partition_col: str, *order_cols: Column
) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - amount

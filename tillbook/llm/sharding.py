"""Stratified sharding that preserves the corpus's source distribution in each shard by proportional interleaving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import ensure_rescannable
from tillbook.llm.positions import seeded_fraction, with_cumulative_offset


def assign_shards(
    df: DataFrame,
    shard_count: int,
    *,
    stratum: str = "source",
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive row index within the shard. Shard sizes differ by at most one row.

    Rows are shuffled within their stratum by a seeded hash of their ``keys``. The row of rank r among n gets
    the fractional rank (r + phase) / n, so each stratum is spread evenly over [0, 1). All rows are then sorted
    by fractional rank and split into equal ranges, so every shard and every slot range within it represents each
    stratum proportionally. The phase is seeded per stratum to keep small strata from clustering in the middle shard.

    Null is treated as a separate stratum and as an ordinary key value. Rows with the same stratum and keys get
    adjacent ranks in arbitrary order. Empty input returns an empty DataFrame.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    packed = ensure_rescannable(df).select(
        F.struct("*").alias("row"),
        F.struct(stratum).alias("stratum"),
        seeded_fraction(seed, *keys).alias("draw"),
    )
    ranked = with_cumulative_offset(
        packed,
        group=F.col("stratum"),
        fraction=F.col("draw"),
        tie=F.lit(0),
        amount=F.lit(1),
    )
    fractional_rank = (F.col("offset") + seeded_fraction(seed, "stratum")) / F.col(
        "group_total"
    )
    normalized = ranked.select("row", "stratum", fractional_rank.alias("fraction"))
    ordered = with_cumulative_offset(
        normalized,
        group=F.lit(0),
        fraction=F.col("fraction"),
        tie=F.col("stratum"),
        amount=F.lit(1),
    )

    shard_sql = f"(offset * {shard_count} div group_total)"
    slot = F.expr(
        f"offset - ({shard_sql} * group_total + {shard_count - 1}) div {shard_count}"
    )
    output_row = (
        F.col("row")
        .withField("shard", F.expr(shard_sql).cast("int"))
        .withField("slot", slot)
    )
    return ordered.select(output_row.alias("row")).select("row.*")


def write_shards(df: DataFrame, folder: str) -> None:
    """Write rows with ``shard`` and ``slot`` columns to a new folder as Parquet, partitioned by ``shard``.

    A large shard is written by multiple tasks; reading its files in name order yields its rows in slot order.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)

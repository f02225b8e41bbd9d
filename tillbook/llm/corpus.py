"""Word patterns, row join keys and session settings shared by the corpus operators."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.evaluation import with_computed_columns
from tillbook.session import apply_job_settings
from tillbook.sources.folders import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_session(spark: SparkSession) -> None:
    """Enable skew join splitting and small Arrow batches, unless the session already configures them.

    Processing a batch of text uses about twenty times its size in memory, all outside the JVM heap.
    """
    apply_job_settings(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2MB")


def ensure_rescannable(docs: DataFrame) -> DataFrame:
    """Return a DataFrame that is cheap to rescan and normally has the same partitioning on every scan.

    Deterministic plans with no shuffle, limit or sample are returned unchanged. Any other plan is materialised
    to a scratch table.
    """
    configure_session(docs.sparkSession)
    query = docs._jdf.queryExecution()
    is_plain_scan = not re.search(
        "Exchange|Limit|TakeOrdered|Sample", query.executedPlan().toString()
    )
    return (
        docs
        if is_plain_scan and query.optimizedPlan().deterministic()
        else materialize(docs)
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def pack_rows_with_value(docs: DataFrame, value: Column) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions, and add an expensive ``value`` evaluated once."""
    packed_df = docs.select(F.struct("*").alias("row"), value.alias("formula"))
    return with_computed_columns(
        packed_df, F.struct(F.col("formula").alias("value"))
    ).drop("formula")


def row_join_key(*extra_columns: str) -> Column:
    """Build a compact join key from the id, text hash and extra string columns. Only duplicate rows share a key.

    The key is a struct, so null ids also match. Its fields are nullable to match the stored schema; otherwise a
    join against a stored key would add a cast and reshuffle rows that are already partitioned by it.
    """
    fields = [
        "doc_id: long",
        "text_hash: long",
        *(f"{name}: string" for name in extra_columns),
    ]
    return F.struct("doc_id", F.xxhash64(text_or_empty()), *extra_columns).cast(
        f"struct<{', '.join(fields)}>"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark drops duplicates within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        df.withColumn("repeat", row_number).where(F.col("repeat") == 1).drop("repeat")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use, which is at least the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )

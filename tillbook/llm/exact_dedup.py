"""Exact deduplication. A fingerprint exchange rules out most texts, so only candidates are shuffled and compared."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import ensure_rescannable, text_or_empty
from tillbook.llm.fingerprints import exchange_fingerprints
from tillbook.llm.mailboxes import sender, apply_partition_test
from tillbook.sources.folders import materialize


def mark_duplicates(
    docs: DataFrame, *, compared: Column | None = None, false_rate: float = 0.001
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows are duplicates when their ``compared`` values (the raw text by default) are byte-identical; null is treated
    as empty. Each group keeps the row with the largest ``doc_id``, with null ids sorting first. If that row is
    repeated, all copies are counted and exactly one is kept. ``false_rate`` is the false positive rate: the fraction
    of unique texts shuffled unnecessarily. It does not affect the result. Empty input produces empty output.
    """
    flagged_df = materialize(
        _flag_duplicate_candidates(docs, F.col("doc_id"), compared, false_rate).select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_id"),
            F.sha2("compared", 256).alias("text_sha256"),
            F.when(F.col("suspect"), F.col("compared")).alias("suspect_text"),
        )
    )
    unique_df = flagged_df.where(F.col("suspect_text").isNull()).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    candidates_df = flagged_df.where(F.col("suspect_text").isNotNull())
    canonical_row = F.max(F.struct("doc_id", "row_id")).alias("keeper")
    groups_df = candidates_df.groupBy("text_sha256", "suspect_text").agg(
        canonical_row, F.count("*").alias("group_size")
    )
    # Each task shuffles each distinct text once for comparison. The results are joined back on the digest alone.
    verified_df = candidates_df.join(
        materialize(groups_df.drop("suspect_text")), "text_sha256"
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keeper.row_id")).alias("kept"),
        "text_sha256",
    )
    return unique_df.unionByName(verified_df)


def drop_duplicates(
    docs: DataFrame, *, compared: Column | None = None, false_rate: float = 0.001
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all columns. Only duplicate candidates are shuffled."""
    flagged_df = _flag_duplicate_candidates(
        docs, F.struct("*").alias("row"), compared, false_rate
    )
    canonical_row = F.max_by("row", F.struct("row.doc_id")).alias("row")
    verified_df = flagged_df.where("suspect").groupBy("compared").agg(canonical_row)
    return (
        flagged_df.where(~F.col("suspect"))
        .select("row")
        .union(verified_df.select("row"))
        .select("row.*")
    )


def _flag_duplicate_candidates(
    docs: DataFrame, passthrough: Column, compared: Column | None, false_rate: float
) -> DataFrame:
    """Exchange fingerprints and return each row's ``compared`` text and ``suspect`` flag. Only hashes reach Python."""
    docs = ensure_rescannable(docs)
    text = text_or_empty() if compared is None else F.coalesce(compared, F.lit(""))
    exchange = exchange_fingerprints(
        docs,
        F.xxhash64(text),
        lambda hashes: hashes.to_numpy(),
        docs.count(),
        false_rate,
    )
    with_sender_df = docs.select(passthrough, text.alias("compared"), sender())
    return with_sender_df.withColumn(
        "suspect", apply_partition_test(exchange.suspect_test, F.xxhash64("compared"))
    )

"""Deduplication of boilerplate lines shared by many documents, such as banners, licences and navigation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.evaluation import with_computed_columns
from tillbook.llm.arrays import hash_strings, build_list_array, expand_run_lengths
from tillbook.llm.corpus import ensure_rescannable, text_or_empty, pack_rows_with_value
from tillbook.llm.mailboxes import sender
from tillbook.llm.repeat_filter import build_duplicate_filter
from tillbook.sources.folders import materialize


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_length: int = 40,
    min_documents: int = 5,
    bits_per_line: int = 16
) -> DataFrame:
    """Remove frequently repeated lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Text is split on line feeds; null or empty text counts as one empty line. A line's key is the line trimmed of
    ASCII whitespace and ASCII-lowercased. If a key has at least ``min_length`` code points and occurs under at
    least ``min_documents`` distinct ``doc_id`` values, it is removed from all but the document with the largest id,
    which keeps every occurrence. Rows with the same id count as one document but are all returned; null counts as
    a single id that sorts lowest. Text whose lines are all dropped becomes empty. Empty input produces empty output.

    Two Bloom filters with ``bits_per_line`` bits per line identify candidate duplicate keys. Only candidates are
    shuffled, and they are counted exactly, so the filter size does not affect the result. Documents without
    candidate lines are not shuffled.
    """
    docs = ensure_rescannable(docs)
    flagged = _with_candidate_lines(docs, min_length, bits_per_line)
    passthrough = flagged.where(F.size("suspects") == 0).select(
        "row", F.lit(None).cast("array<int>").alias("dropped")
    )
    candidates = materialize(
        flagged.where(F.size("suspects") > 0).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )

    lines = candidates.select("row_id", "row.doc_id", F.inline("suspects"))
    docs_by_key = lines.select("key", "doc_id").distinct().groupBy("key")
    doc_counts = docs_by_key.agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("keep_id")
    )
    # Count by the full key, but join back on its SHA-256 digest, which is a much narrower join key.
    digest = F.unhex(F.sha2("key", 256)).alias("digest")
    frequent_keys = materialize(
        doc_counts.where(F.col("documents") >= min_documents).select(digest, "keep_id")
    )
    lines_to_drop = (
        with_computed_columns(lines, F.struct(digest))
        .join(frequent_keys, "digest")
        .where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list("line")).alias("dropped"))
    )
    annotated = candidates.join(lines_to_drop, "row_id", "left").select(
        "row", "dropped"
    )
    return _rebuild_text(passthrough.unionByName(annotated))


def _line_count(text: Column) -> Column:
    return (
        F.octet_length(text).cast("long")
        - F.octet_length(F.replace(text, F.lit("\n")))
        + 1
    )


def _extract_line_keys(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, 1-based line number and key of each line whose key meets ``min_length``."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    row_idx, line_idx = expand_run_lengths(lines.value_lengths().to_numpy())
    return (
        row_idx[eligible_idx],
        line_idx[eligible_idx] + 1,
        pc.ascii_lower(keys.take(eligible_idx)),
    )


def _with_candidate_lines(
    docs: DataFrame, min_length: int, bits_per_line: int
) -> DataFrame:
    """Build the Bloom filters and pair each ``row`` with ``suspects``, its candidate lines' numbers and keys."""
    total_lines = docs.select(F.sum(_line_count(text_or_empty()))).first()[0] or 0
    duplicate_filter = build_duplicate_filter(
        docs,
        text_or_empty(),
        lambda texts: hash_strings(_extract_line_keys(texts, min_length)[2]),
        total_lines * bits_per_line,
    )

    @F.arrow_udf("array<struct<line: int, key: string>>")
    def find_candidate_lines(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        predicate = None
        for texts, senders in batches:
            predicate = predicate or duplicate_filter.suspect_test(senders[0].as_py())
            row_idx, line_numbers, keys = _extract_line_keys(texts, min_length)
            hits = np.flatnonzero(predicate(hash_strings(keys)))
            candidates = pa.StructArray.from_arrays(
                [pa.array(line_numbers[hits], pa.int32()), keys.take(hits)],
                ["line", "key"],
            )
            yield build_list_array(
                np.bincount(row_idx[hits], minlength=len(texts)), candidates
            )

    docs_with_sender = docs.select(F.struct("*").alias("document"), sender())
    flagged = pack_rows_with_value(
        docs_with_sender,
        find_candidate_lines(F.coalesce("document.text", F.lit("")), "sender"),
    )
    return flagged.select("row.document", "value").toDF("row", "suspects")


def _rebuild_text(df: DataFrame) -> DataFrame:
    """Unpack ``row`` and rebuild its text without the line numbers listed in ``dropped``."""
    text = F.coalesce("row.text", F.lit(""))
    dropped = F.col("dropped")
    lines = F.when(dropped.isNotNull(), F.split(text, "\n"))
    df = with_computed_columns(
        df, F.struct(lines.alias("lines"), _line_count(text).alias("n_lines"))
    )
    retained_slices = F.zip_with(
        F.array_prepend(dropped, 0),
        F.array_append(dropped, F.size("lines") + 1),
        lambda prev_dropped, next_dropped: F.slice(
            "lines", prev_dropped + 1, next_dropped - prev_dropped - 1
        ),
    )
    result = (
        F.col("row")
        .withField(
            "text",
            F.when(dropped.isNull(), text).otherwise(
                F.array_join(F.flatten(retained_slices), "\n")
            ),
        )
        .withField("n_lines", F.col("n_lines"))
        .withField(
            "n_dropped", F.coalesce(F.array_size(dropped), F.lit(0)).cast("long")
        )
    )
    return df.select(result.alias("row")).select("row.*")

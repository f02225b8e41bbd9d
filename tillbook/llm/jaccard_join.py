"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute each document's signatures (``islands``) and run a fingerprint exchange to find the unique ones. This
   proves that most documents have no match, without shuffling them.
2. Collapse the remaining documents into one node per distinct shingle set.
3. Group nodes into candidate components and join within each using pivots and Voronoi regions (``pivot_join``).
4. Return the connected components of the matching pairs (links) as the groups.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import build_list_array, expand_run_lengths
from tillbook.llm.corpus import (
    deduplicate_by_key,
    ensure_rescannable,
    row_join_key,
    text_or_empty,
)
from tillbook.llm.fingerprints import Exchange, exchange_fingerprints
from tillbook.llm.islands import find_candidate_components, compute_signatures
from tillbook.llm.mailboxes import (
    ResponseReader,
    Answers,
    HashTest,
    PartitionedMessageTable,
    write_messages,
    sender,
    apply_partition_test,
)
from tillbook.llm.pivot_join import find_links
from tillbook.llm.shingles import build_shingle_sets
from tillbook.operators.linkage import find_connected_components
from tillbook.sources.folders import materialize

# Both constants only size the exchange. A document remains a candidate only if a third of its signatures do.
_BYTES_PER_WORD = 6
_FALSE_POSITIVE_RATE = 0.02

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, shingles array<long>,"
    " signings array<struct<band: long, spare: long, signatures: array<long>>>"
)


def find_similar_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_shingles: int = 1_000_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``kept`` and
    ``text_hash``.

    A document's shingles are its distinct sequences of ``shingle_words`` consecutive words, ASCII-lowercased; a
    shorter text is a single shingle. Two rows are linked if their Jaccard similarity is greater than or equal to
    ``threshold``. ``component_id`` is the smallest ``doc_id`` in the component, and exactly one row with that id is
    marked ``kept``. ``task_shingles`` limits the shingles held by one task and does not affect the result.

    Null, empty or blank text has no shingles and no links. Duplicate rows are treated as separate documents and
    linked like any other copies. ``component_id`` is null only if all ids in the component are null. Empty input
    produces empty output.
    """
    min_similarity = _as_fraction(threshold)
    sketches = _build_sketches(
        ensure_rescannable(docs.select("doc_id", "text")), shingle_words, min_similarity
    )
    return _build_groups(sketches, min_similarity, task_shingles)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_shingles: int = 1_000_000,
) -> DataFrame:
    """Return the row that ``find_similar_groups`` marks ``kept`` in each component, with all its columns.

    Rows whose signatures rule out any link are not shuffled.
    """
    docs = ensure_rescannable(docs)
    min_similarity = _as_fraction(threshold)
    sketches = _build_sketches(docs, shingle_words, min_similarity)
    canonical = _build_groups(sketches, min_similarity, task_shingles).where("kept")
    candidate_flag = F.struct(
        "text_hash",
        (F.col("digest").isNotNull() | (F.col("n_shingles") == 0)).alias("suspect"),
    )
    flags_by_sender = sketches.groupBy("sender").agg(
        F.sort_array(F.collect_list(candidate_flag)).alias("verdicts")
    )
    flag_table = write_messages(
        flags_by_sender.select("sender", "verdicts.text_hash", "verdicts.suspect")
    )

    rows = docs.select(
        row_join_key().alias("identity"), F.struct("*").alias("row"), sender()
    )
    rows = rows.withColumn(
        "suspect",
        apply_partition_test(
            partial(_load_candidate_test, flag_table), F.col("identity.text_hash")
        ),
    )
    canonical_keys = canonical.select(F.struct("doc_id", "text_hash").alias("identity"))
    deduplicated = deduplicate_by_key(rows.where("suspect"), "identity").join(
        canonical_keys, "identity"
    )
    return (
        rows.where(~F.col("suspect"))
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _load_candidate_test(verdicts: PartitionedMessageTable, partition: int) -> HashTest:
    def read_flags(partition_id: int) -> Answers:
        (message,) = verdicts.of(partition_id) or [{"text_hash": [], "suspect": []}]
        return np.array(message["text_hash"], np.int64), np.array(
            message["suspect"], bool
        )

    return partial(
        ResponseReader(verdicts, read_flags, partition).look_up, otherwise=np.True_
    )


def _as_fraction(threshold: float) -> Fraction:
    fraction = Fraction(threshold).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    return fraction


def _build_groups(
    sketches: DataFrame, min_similarity: Fraction, task_shingles: int
) -> DataFrame:
    candidates = sketches.where(F.col("digest").isNotNull())
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row_id"
    )
    aggregates = (
        F.min("row_id").alias("node"),
        F.count("*").alias("copies"),
        F.min(sort_key).alias("first"),
    )
    nodes = materialize(candidates.groupBy("digest").agg(*aggregates))
    node_sketches = candidates.withColumnsRenamed(
        {"row_id": "node", "n_shingles": "size"}
    )
    components = find_candidate_components(
        node_sketches.join(nodes, "node", "left_semi")
    ).join(nodes.select("node", "copies"), "node")
    members = node_sketches.join(components, "node").withColumn(
        "region", F.col("island").cast("string")
    )
    links = find_links(members, 1 - min_similarity, task_shingles)

    clustered = candidates.join(_summarize_nodes(nodes, links), "digest").withColumns(
        {
            "component_id": F.col("first.doc_id"),
            "kept": F.col("row_id") == F.col("first.row_id"),
        }
    )
    singletons = sketches.where(F.col("digest").isNull()).withColumns(
        {
            "component_id": F.col("doc_id"),
            "n_links": F.lit(0).cast("long"),
            "kept": F.lit(True),
        }
    )
    columns = ["doc_id", "n_shingles", "component_id", "n_links", "kept", "text_hash"]
    return singletons.select(*columns).union(clustered.select(*columns))


def _summarize_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each ``digest``, return its component's canonical row (``first``) and the link count per document."""
    roots = find_connected_components(
        links.where(F.col("parent") < F.col("node")).select("node", "parent")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    node_stats = nodes.join(roots, "node", "left").join(link_counts, "node", "left")
    node_stats = materialize(
        node_stats.withColumns(
            {"root": F.coalesce("parent", "node"), "n_links": n_links}
        )
    )
    canonical = materialize(
        node_stats.groupBy("root").agg(F.min("first").alias("first"))
    )
    return node_stats.select("digest", "root", "n_links").join(canonical, "root")


def _build_sketches(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build one sketch per row, populating ``digest``, shingles and signatures only for match candidates."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    estimated_words = (
        docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    exchange = exchange_fingerprints(
        docs,
        text_or_empty(),
        lambda texts: compute_signatures(
            build_shingle_sets(texts, width), threshold
        ).signatures,
        expected=int(3 * estimated_words * max(1 / threshold - 1, 0.01)),
        false_rate=_FALSE_POSITIVE_RATE,
    )
    texts = docs.select(
        row_join_key().alias("identity"), text_or_empty().alias("text"), sender()
    )
    sketch_partition = partial(
        _sketch_batches, exchange=exchange, width=width, threshold=threshold
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    return materialize(
        texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA).select("*", row_id, sender())
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch],
    exchange: Exchange,
    width: int,
    threshold: Fraction,
) -> Iterator[pa.RecordBatch]:
    predicate = None
    for batch in batches:
        predicate = predicate or exchange.suspect_test(batch["sender"][0].as_py())
        sets = build_shingle_sets(batch["text"], width)
        entries = compute_signatures(sets, threshold)
        entry_idx = expand_run_lengths(entries.classes)[0]
        is_shared = predicate(entries.signatures)
        shared_counts = np.bincount(entry_idx[is_shared], minlength=len(entries.row))
        may_match = shared_counts > entries.spare
        entries_per_row = np.bincount(entries.row[may_match], minlength=len(batch))
        candidate_mask = entries_per_row > 0

        signatures = build_list_array(
            shared_counts[may_match],
            entries.signatures[is_shared & may_match[entry_idx]].view(np.int64),
        )
        candidate_entries = pa.StructArray.from_arrays(
            [entries.band[may_match], entries.spare[may_match], signatures],
            ["band", "spare", "signatures"],
        )
        digests = [
            xxhash.xxh3_128_digest(values) if is_candidate else None
            for values, is_candidate in zip(sets.each(), candidate_mask)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["identity"].field("doc_id"),
                "text_hash": batch["identity"].field("text_hash"),
                "n_shingles": sets.sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": build_list_array(
                    sets.sizes * candidate_mask,
                    sets.take(np.flatnonzero(candidate_mask)).values.view(np.int64),
                ),
                "signings": build_list_array(entries_per_row, candidate_entries),
            }
        )

"""Queries that run each corpus operator on a data directory with production settings and return a compact report.

The directory contains the ``documents``, ``labels`` and ``embeddings`` tables as ``<table>.parquet``.
"""

import hashlib
import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bpe import Tokenizer, decode_tokens, encode_texts, decode_to_bytes
from tillbook.llm.corpus import text_or_empty
from tillbook.llm.exact_dedup import mark_duplicates
from tillbook.llm.jaccard_join import find_similar_groups
from tillbook.llm.line_dedup import drop_repeated_lines
from tillbook.llm.mixing import MixPlan, plan_mix
from tillbook.llm.neighbours import build_index
from tillbook.llm.personal_data import BASE_DETECTORS, find_personal_data
from tillbook.llm.sharding import assign_shards
from tillbook.llm.token_shards import write_token_shards
from tillbook.llm.toxicity import train_toxicity
from tillbook.sources.folders import materialize, resolve_output_folder

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS keep_id FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id <> keep_id, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a classifier chain (junk, then toxicity) on the labelled documents and score all documents.

    Only the toxicity score determines whether a document is rejected.
    """
    category_labels = labels.select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic"
    )
    return train_toxicity(docs, category_labels, ["junk", "toxic"]).score(
        docs, reject=["toxic"]
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus word count, capped at two epochs, with source weights cycling 3, 1, 2."""

    def assign_weights(sources: list[str | None]) -> list[int]:
        return list(itertools.islice(itertools.cycle([3, 1, 2]), len(sources)))

    return plan_mix(docs, assign_weights, volume=1.5, max_epochs=2)


def token_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as shuffled token shards, to a new shared folder by default, and return their index."""
    return write_token_shards(
        read_table(spark, data_dir, "documents"),
        resolve_output_folder(spark, folder),
        Tokenizer(),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors, k=20).search(vectors.where(F.col("vec_id") % 20 == 0))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids (decimal, comma-joined) and decoded text."""
    tokenizer = Tokenizer()
    id_strings = pa.array([b",%d" % token_id for token_id in range(tokenizer.id_count)])

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        serialized_ids = decode_to_bytes(token_ids, id_strings).to_pylist()
        return pa.array(
            [hashlib.sha256(ids[1:]).hexdigest() for ids in serialized_ids], pa.string()
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode_tokens(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is rejected as toxic."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", "rejected", "p_toxic", "p_junk")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document, with its source's size and target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).usage()


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 8 shards, balanced by row count and stratified by source."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        "source",
    )
    sharded = assign_shards(
        materialize(doc_stats), 8, keys=["doc_id", "size", "text_crc32"]
    )
    balance_mode = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_mode,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return mark_duplicates(read_table(spark, data_dir, "documents"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at Jaccard similarity >= 0.9 on 3-word shingles."""
    groups = find_similar_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the four base kinds."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ code points found in 5+ documents; return line counts and cleaned-text digests."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )

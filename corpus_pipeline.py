"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Null text is treated as empty throughout, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bpe import Tokenizer, encode_texts
from tillbook.llm.exact_dedup import drop_duplicates
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.queries import read_table, score_toxicity, plan_standard_mix
from tillbook.sources.folders import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on the ``labels`` table in ``sf_dir``."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    scored_df = score_toxicity(packed_df, read_table(spark, sf_dir, "labels"))
    return scored_df.where(~F.col("rejected")).select("document.*")


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest ID per group."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per connected component (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size: a document is included twice, once, partially or not at all.

    Texts with no words are never sampled, and ``n_chars`` is recomputed to account for partial texts.
    """
    mixed_df = plan_standard_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``."""
    encoded_df = encode_texts(docs, Tokenizer())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

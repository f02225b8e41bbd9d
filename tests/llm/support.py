"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_REGEX = re.compile(r"[^\x20\x09-\x0D]+")

# The abusive words in the English sample documents.
INSULT_PATTERN = (
    r"(?i)\b(clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless)\b"
)

# Names that the operators use for temporary columns.
CONFLICTING_COLUMNS = (
    "row value formula identity offset cell size draw fraction stratum sender suspect suspects compared key line"
    " lines dropped row_id repeat node digest block epoch taken pieces words part first labels"
).split()


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def conflicting_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)

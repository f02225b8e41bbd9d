"""Operators that apply per-partition results without a shuffle must not lose rows if a rescan changes partitioning."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text
from tillbook.llm.exact_dedup import drop_duplicates
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.line_dedup import drop_repeated_lines


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write six Parquet files of 100 documents each. The last ten documents duplicate the first ten."""
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("documents")
    texts = [generate_text(rng, 30) for _ in range(590)]
    table = pa.table({"doc_id": range(600), "text": texts + texts[:10]})
    for offset in range(0, 600, 100):
        pq.write_table(table.slice(offset, 100), path / f"{offset}.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (drop_duplicates, range(10, 600)),
        (drop_repeated_lines, range(600)),
        (drop_near_duplicates, range(590)),
    ],
    ids=["copies", "lines", "near copies"],
)
def test_no_rows_lost_when_partitioning_changes(
    spark, session_settings, folder, operator, expected
):
    deduped_df = operator(spark.read.parquet(folder))

    def collect_ids(df) -> list[int]:
        return sorted(
            row.doc_id
            for row in df.select("doc_id").collect()
            if row.doc_id is not None
        )

    dummy_df = spark.range(1, numPartitions=2).select("id")
    ids_by_case = {
        "coalesced": collect_ids(deduped_df.coalesce(1)),
        "second in a union": collect_ids(dummy_df.unionByName(deduped_df, True)),
    }
    # Spark sizes file splits by core count, so this simulates losing executors before the next scan.
    session_settings({"spark.sql.files.minPartitionNum": "2"})
    ids_by_case["on fewer cores"] = collect_ids(deduped_df)
    assert {
        case: len(ids) for case, ids in ids_by_case.items() if ids != list(expected)
    } == {}


@pytest.mark.parametrize(
    "thinned",
    [lambda docs: docs.sample(0.5, 1), lambda docs: docs.where(F.rand(1) < 0.5)],
    ids=["sample", "filter"],
)
def test_nondeterministic_input_is_evaluated_once(
    spark, session_settings, folder, thinned
):
    docs = thinned(spark.read.parquet(folder))
    sampled_texts = {row.text for row in docs.collect()}
    deduped_df = drop_duplicates(docs)
    session_settings({"spark.sql.files.minPartitionNum": "2"})
    assert sorted(row.text for row in deduped_df.collect()) == sorted(sampled_texts)

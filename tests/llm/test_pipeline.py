import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    INSULT_PATTERN,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_groups
from tests.support.compare import collect_rows
from tillbook.sources.folders import materialize


def test_each_stage_transforms_previous_output(spark, sample_dir, library_tokenizer):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_cases = [
        {},
        {"doc_id": 5_000, "text": ""},
        {"text": "the text has no id"},
        *table[:3].to_pylist(),
    ]
    docs = spark.createDataFrame(
        pa.concat_tables([table, pa.Table.from_pylist(edge_cases, table.schema)])
    )
    docs = materialize(
        with_conflicting_columns(
            docs, "rejected", "p_toxic", "document", "kept"
        ).coalesce(2)
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        stage_outputs.append(collect_rows(docs))
    non_toxic, exact_deduped, near_deduped, mixed, encoded = stage_outputs

    retained_ids = {row["doc_id"] for row in non_toxic}
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert all(
        label["doc_id"] in retained_ids for label in labels if not label["toxic"]
    )
    assert not any(re.search(INSULT_PATTERN, row["text"] or "") for row in non_toxic)

    assert Counter(row["text"] or "" for row in exact_deduped) == Counter(
        {row["text"] or "" for row in non_toxic}
    )
    groups = brute_force_groups(
        [(row["doc_id"], row["text"]) for row in exact_deduped], 5, 0.8
    )
    assert Counter(row["doc_id"] for row in near_deduped) == Counter(
        {component_id for _, _, component_id, _ in groups}
    )

    def count_words(rows: list[dict]) -> int:
        return sum(len((row["text"] or "").encode().split()) for row in rows)

    assert abs(count_words(mixed) / count_words(near_deduped) - 1.5) < 0.01 and all(
        row["n_chars"] == len(row["text"]) for row in mixed
    )
    decoded = library_tokenizer.decode_batch([row["token_ids"] for row in encoded])
    assert Counter(decoded) == Counter(
        row["text"] for row in mixed
    ) and conflicting_columns_preserved(encoded)


def test_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

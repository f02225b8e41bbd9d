import zlib
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tillbook.llm.queries import stratified_shards
from tillbook.llm.sharding import assign_shards, write_shards

SOURCES = ["hot"] * 500 + ["mid"] * 203 + [None] * 90 + ["few"] * 11 + ["one"]
ROWS = [(i, f"text {i}", source) for i, source in enumerate(SOURCES)]
ROWS += [
    (None, None, "hot"),
    (None, "", None),
    (5, "x" * 1_000_000, "mid"),
    *ROWS[:3],
    *ROWS[:3],
]


def assert_balanced_and_stratified(assignments: list[dict], shard_count: int) -> None:
    sizes = Counter(row["shard"] for row in assignments)
    source_totals = Counter(row["source"] for row in assignments)
    assert (
        sorted(sizes) == list(range(shard_count))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    for shard, size in sizes.items():
        shard_rows = [row for row in assignments if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(size))
        source_counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(source_counts[source] - total / shard_count) <= 2
            for source, total in source_totals.items()
        )


def test_shards_are_balanced_and_stratified(spark):
    assignments = collect_rows(
        assign_shards(
            with_conflicting_columns(documents(spark, ROWS), "shard", "slot"), 7
        )
    )
    assert sort_rows(
        (row["doc_id"], row["text"], row["source"]) for row in assignments
    ) == sort_rows(ROWS)
    assert_balanced_and_stratified(assignments, 7)
    assert conflicting_columns_preserved(assignments)


def test_assignments_depend_on_seed_not_row_order(spark):
    def get_assignments(rows, num_partitions, seed):
        return sort_rows(
            collect_rows(
                assign_shards(documents(spark, rows, num_partitions), 4, seed=seed)
            )
        )

    assert (
        get_assignments(ROWS[::-1], 1, seed=1)
        == get_assignments(ROWS, 5, seed=1)
        != get_assignments(ROWS, 5, seed=2)
    )


def test_fewer_rows_than_shards(spark):
    assignments = collect_rows(assign_shards(documents(spark, ROWS[:3]), 8))
    assert len({row["shard"] for row in assignments}) == 3 and {
        row["slot"] for row in assignments
    } == {0}
    assert collect_rows(assign_shards(documents(spark, []), 8)) == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS[:600]), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for path in files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ] == list(range(200))


def test_sample_report(spark, sample_dir):
    assignments = collect_rows(stratified_shards(spark, sample_dir))
    assert_balanced_and_stratified(assignments, 8)
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == sorted(
        (doc["doc_id"], len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    )

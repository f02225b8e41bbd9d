from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tillbook.llm.neighbours import build_index
from tillbook.llm.projection_forest import build_forest
from tillbook.llm.queries import nearest_neighbours


def embeddings(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def answers(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def validate_and_compute_recall(
    neighbours_by_query: dict, vectors: np.ndarray, k: int
) -> float:
    """Validate scores and ordering against a brute-force search, and return the mean recall@k."""
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id].astype(float)).sum(axis=1)
        ids = [vec_id for vec_id, _ in neighbours]
        assert len(set(ids)) == k and query_id not in ids
        assert [score for _, score in neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / k / len(neighbours_by_query)


def test_recall_on_sample(spark, samples):
    table = pq.read_table(samples / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    results = answers(nearest_neighbours(spark, str(samples / "sf0.1")))
    assert sorted(results) == list(range(0, len(table), 20))
    assert (
        validate_and_compute_recall(
            results, np.array(table["embedding"].to_pylist()), 20
        )
        >= 0.9
    )


def test_recall_across_shards_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(3_000, 24)) * rng.lognormal(0, 0.7, size=(3_000, 1))
    ).astype(np.float32)
    vectors[::3] = 4 * vectors[0]
    df = embeddings(spark, range(len(vectors)), vectors.tolist())
    index = build_index(df, k=10, shard_rows=1_000, leaf_size=16)
    results = answers(index.search(df.where("vec_id % 20 = 0"), block_rows=60))
    assert (
        len(results) == 150 and validate_and_compute_recall(results, vectors, 10) >= 0.9
    )
    assert (
        validate_and_compute_recall(
            {query_id: top_k for query_id, top_k in results.items() if query_id % 3},
            vectors,
            10,
        )
        >= 0.9
    )


def test_calibration_reduces_leaves_visited_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 32))[
        rng.integers(60, size=4_000)
    ] + 0.1 * rng.normal(size=(4_000, 32))
    forest = build_forest(np.arange(4_000), vectors, 8, 32, rng)
    assert (np.bincount(forest.leaf_members) == 8).all()
    assert (
        forest.calibrated(20, 0.96, rng).leaves_to_visit < 0.03 * forest.leaves_to_visit
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 1]),
        (2, [2, 1]),
        (2, [9, 9]),
        (1, [-1, 0]),
        (None, [7, 7]),
    ]
    rows += [(4, [1, 2, 3]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(
        embeddings(spark, *zip(*rows)),
        "shard",
        "dimension",
        "score",
        "rank",
        "query_id",
    )
    results = answers(build_index(df, k=20).search(df))
    assert results.keys() == {0, 1, 2, 3} and results[0] == [
        (2, 2.0),
        (3, 2.0),
        (1, -1.0),
    ]


def test_empty_tables(spark):
    single_row_df = embeddings(spark, [1], [[1.0]])
    empty_df = embeddings(spark, [], [])
    for vectors, queries in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert build_index(vectors, k=3).search(queries).collect() == []

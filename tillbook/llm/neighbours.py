"""Approximate nearest neighbour search by inner product, using forests of random-projection trees.

Vectors are hash-partitioned by id into shards of bounded size, so clustered vectors don't cause task skew. One
forest is built per shard. Each block of queries is searched against every forest, and the results are merged.

Input tables have ``vec_id`` and ``embedding`` columns. A row is dropped if either is null, or if its vector is
empty, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the vector that sorts
first. Vectors are compared only with others of the same dimension. Other columns are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import unpack_list_array
from tillbook.llm.corpus import configure_session
from tillbook.llm.projection_forest import Forest, build_forest
from tillbook.sources.folders import materialize

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """An index with one row in ``forests`` per ``dimension`` and ``shard``, calibrated for ``k`` neighbours."""

    forests: DataFrame
    shard_count: int
    k: int

    def search(self, queries_df: DataFrame, *, block_rows: int = 32_768) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        A query's own id is excluded, and all candidates are returned if there are fewer than ``k``. Scores are
        exact inner products in double precision, with ties broken by the smaller id. The result is empty if
        there are no queries or the index is empty.
        """
        queries_df = _filter_valid_vectors(queries_df)
        k = self.k
        # Every forest is replicated per block, so use the largest blocks that still keep all cores busy.
        cores = queries_df.sparkSession.sparkContext.defaultParallelism
        block_count = max(
            _compute_partition_count(queries_df, block_rows),
            -(-cores // self.shard_count),
        )

        def group_by_shard_and_block(df: DataFrame) -> GroupedData:
            partition_id = F.col("shard") * block_count + F.col("block")
            partitioned_df = df.withColumn("meeting", partition_id).repartitionById(
                self.shard_count * block_count, "meeting"
            )
            return partitioned_df.groupBy("meeting")

        blocks_df = queries_df.withColumn(
            "block", _hash_partition_id(block_count)
        ).withColumn("shard", _explode_partition_ids(self.shard_count))
        forests_df = self.forests.withColumn(
            "block", _explode_partition_ids(block_count)
        )
        cogrouped = group_by_shard_and_block(blocks_df).cogroup(
            group_by_shard_and_block(forests_df)
        )
        candidates_df = cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k), _RESULT_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


def build_index(
    vectors_df: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    trees: int = 16,
    leaf_size: int = 64,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> NeighbourIndex:
    """Build an index over all valid vectors.

    Each forest is calibrated against brute-force search on 64 of its own vectors to find how many leaves must be
    visited to reach ``recall``. Searches therefore visit few leaves on clustered data and more on uniform data.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors_df = _filter_valid_vectors(vectors_df)
    shard_count = _compute_partition_count(vectors_df, shard_rows)

    def build_shard_forest(shard: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed % 2**64, shard["shard"][0].as_py()])
        forest = build_forest(
            *_unpack_vectors(shard), trees, leaf_size, rng
        ).calibrated(k, recall, rng)
        return shard.select(["dimension", "shard"])[:1].append_column(
            "forest", pa.array([forest.to_bytes()])
        )

    sharded_df = vectors_df.withColumn(
        "shard", _hash_partition_id(shard_count)
    ).repartitionById(shard_count, "shard")
    forests_df = sharded_df.groupBy("dimension", "shard").applyInArrow(
        build_shard_forest, "dimension int, shard int, forest binary"
    )
    return NeighbourIndex(forests_df, shard_count, k)


def _search_shard(block: pa.Table, forests: pa.Table, k: int) -> pa.Table:
    result_query_ids = [np.zeros(0, np.int64)]
    neighbour_ids = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    for row in forests.select(["dimension", "forest"]).to_pylist():
        if len(
            matching_queries := block.filter(
                block["dimension"].to_numpy() == row["dimension"]
            )
        ):
            query_ids, vectors = _unpack_vectors(matching_queries)
            for query_id, top_k in zip(
                query_ids,
                Forest.from_bytes(row["forest"]).search(query_ids, vectors, k),
            ):
                result_query_ids.append(np.full(len(top_k[0]), query_id))
                neighbour_ids.append(top_k[0])
                scores.append(top_k[1])
    return pa.table(
        list(map(np.concatenate, (result_query_ids, neighbour_ids, scores))),
        ["query_id", "vec_id", "score"],
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    configure_session(df.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    deduped_df = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return materialize(deduped_df.withColumn("dimension", F.size("embedding")))


def _compute_partition_count(df: DataFrame, rows_per_partition: int) -> int:
    return max(-(-df.count() // rows_per_partition), 1)


def _hash_partition_id(partition_count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(partition_count)).cast("int")


def _explode_partition_ids(partition_count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(partition_count - 1)))


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), unpack_list_array(table["embedding"])[1].reshape(
        len(table), -1
    )

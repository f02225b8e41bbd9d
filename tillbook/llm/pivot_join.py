"""Distributed similarity join using recursive Voronoi partitioning. See ``voronoi`` for the geometry.

A region that fits in one task is joined locally. Larger regions are split recursively around sampled pivots. A
region that pivots can't shrink, such as a dense cluster of near-duplicates, falls back to an exact block join.
Its core (the sets within half the radius of its centre) is fully connected by the triangle inequality, so core
pairs are never compared. The remaining pairs are compared block by block, with one task per pair of blocks.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import voronoi
from tillbook.llm.arrays import build_list_array, unpack_list_array
from tillbook.llm.shingles import ShingleSets
from tillbook.sources.folders import materialize

# Fixed overhead, in shingles, added to each set's weight so that the number of sets per task is also bounded.
SET_OVERHEAD = 512

_MEMBER_COLUMNS = ["region", "node", "copies", "guest", "size", "shingles"]
_FIRST_BLOCK, _SECOND_BLOCK = 1 << 61, 1 << 62


def find_links(
    members_df: DataFrame, radius: Fraction, task_shingles: int
) -> DataFrame:
    """Self-join the sets in each ``region``. A ``node`` represents ``copies`` documents with ``size`` ``shingles``.

    Matching pairs are never emitted. Each node gets one or more rows, each with a connected ``parent`` whose id
    is at most its own. Their ``links`` sum to the number of documents represented by other nodes within the radius.
    """
    members_df = members_df.withColumn("guest", F.lit(0).cast("long"))
    link_dfs = []
    for level in range(voronoi.MAX_LEVELS):
        members_df = materialize(members_df.select(*_MEMBER_COLUMNS))
        weights_df = members_df.groupBy("region").agg(
            F.sum(_set_weight()).alias("weight"), F.count("*").alias("sets")
        )
        oversized_df = materialize(weights_df.where(F.col("weight") > task_shingles))
        if oversized_df.isEmpty():
            link_dfs.append(_join_within_regions(members_df, radius))
            break
        link_dfs.append(
            _join_within_regions(
                members_df.join(oversized_df, "region", "left_anti"), radius
            )
        )
        assigned_df = _assign_subregions(
            members_df.join(oversized_df, "region"), level, radius, task_shingles
        )
        splittable_df = materialize(
            _find_splittable_regions(assigned_df).where(
                F.lit(level + 1 < voronoi.MAX_LEVELS)
            )
        )
        link_dfs.append(
            _block_join_regions(
                assigned_df.join(splittable_df, "region", "left_anti"),
                radius,
                task_shingles,
            )
        )
        if splittable_df.isEmpty():
            break
        members_df = _subregions(assigned_df.join(splittable_df, "region"), level)
    return materialize(reduce(DataFrame.unionByName, link_dfs))


def _set_weight() -> Column:
    return F.col("size") + SET_OVERHEAD


def _to_shingle_sets(table: pa.Table) -> ShingleSets:
    lengths, values = unpack_list_array(table["shingles"])
    return ShingleSets(table["size"].to_numpy(), lengths, values.view(np.uint64))


def _join_within_regions(members_df: DataFrame, radius: Fraction) -> DataFrame:
    def compute_region_links(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        results = []
        for leaf, adjacency in voronoi.join_region(
            _to_shingle_sets(table), table["guest"].to_numpy(), radius
        ):
            parents = nodes[leaf[voronoi.label_components(adjacency)]]
            link_counts = adjacency @ copies[leaf]
            results.append(
                np.stack([nodes[leaf], parents, link_counts])[:, link_counts > 0]
            )
        return pa.table(dict(zip(["node", "parent", "links"], np.hstack(results))))

    return (
        members_df.select(*_MEMBER_COLUMNS)
        .groupBy("region")
        .applyInArrow(compute_region_links, "node long, parent long, links long")
    )


def _assign_subregions(
    members_df: DataFrame, level: int, radius: Fraction, task_shingles: int
) -> DataFrame:
    """Assign members of oversized regions to subregions, using a sample replicated to each task-sized slice."""
    node_hash = F.xxhash64("node", F.lit(level))
    slice_count = F.ceil(F.col("weight") / task_shingles)
    sample_size = F.least(
        F.lit(voronoi.PIVOT_SAMPLE_SIZE), F.ceil(F.col("sets") / slice_count)
    )
    sample_df = (
        members_df.groupBy(
            "region", "weight", F.pmod(node_hash, sample_size).alias("turn")
        )
        .agg(F.min_by(F.struct("size", "shingles"), node_hash).alias("set"))
        .select(
            "region",
            "turn",
            "set.*",
            F.explode(F.sequence(F.lit(0), slice_count - 1)).alias("slice"),
        )
        .toDF("sampled_region", "turn", "size", "shingles", "sampled_slice")
    )
    by_slice = members_df.select(
        *_MEMBER_COLUMNS, "weight", F.pmod(node_hash, slice_count).alias("slice")
    ).groupBy("region", "slice")
    schema = (
        "region string, node long, copies long, guest long, size long, shingles array<long>, weight long,"
        " home long, subregions array<long>, in_core boolean, offset array<long>"
    )
    cogrouped = by_slice.cogroup(sample_df.groupBy("sampled_region", "sampled_slice"))
    return materialize(
        cogrouped.applyInArrow(
            lambda table, sample_table: _compare_to_sample(table, sample_table, radius),
            schema,
        )
    )


def _compare_to_sample(
    table: pa.Table, sample_table: pa.Table, radius: Fraction
) -> pa.Table:
    sets = _to_shingle_sets(table)
    sample = _to_shingle_sets(sample_table.sort_by("turn"))
    primary_region, membership = voronoi.assign_regions(
        sets, voronoi.choose_pivots(sample, radius), radius
    )
    centre = sample.consensus()
    deltas = sets.relative_to(centre)
    assignment_cols = {
        "home": primary_region,
        "subregions": build_list_array(
            membership.sum(axis=1), np.nonzero(membership)[1]
        ),
        "in_core": sets.within(centre, radius / 2)[:, 0]
        & (table["guest"].to_numpy() == 0),
        "offset": build_list_array(deltas.lengths, deltas.values.view(np.int64)),
    }
    return pa.table(
        {name: table[name] for name in [*_MEMBER_COLUMNS, "weight"]} | assignment_cols
    )


def _find_splittable_regions(placed: DataFrame) -> DataFrame:
    """Return the regions where splitting sufficiently reduces the estimated number of pairwise comparisons."""
    replicated_df = placed.withColumn("subregion", F.explode("subregions"))
    shares_df = replicated_df.groupBy("region", "subregion").agg(
        (F.sum(_set_weight()) / F.max("weight")).alias("share")
    )
    cost_df = shares_df.groupBy("region").agg(
        F.sum(F.col("share") ** 2).alias("pairs_left")
    )
    return cost_df.where(F.col("pairs_left") <= voronoi.MAX_SPLIT_RATIO).select(
        "region"
    )


def _subregions(placed: DataFrame, level: int) -> DataFrame:
    replica_bit = F.when(F.col("subregion") == F.col("home"), 0).otherwise(1 << level)
    return placed.withColumn("subregion", F.explode("subregions")).withColumns(
        {
            "region": F.concat_ws("/", "region", "subregion"),
            "guest": F.col("guest") + replica_bit,
        }
    )


def _block_join_regions(
    placed: DataFrame, radius: Fraction, task_shingles: int
) -> DataFrame:
    """Block-join regions without splitting them. Blocks store only each set's delta from the region's centre."""
    in_core = F.col("in_core")
    members_df = materialize(
        placed.select(
            *_MEMBER_COLUMNS[:-1], "in_core", F.col("offset").alias("shingles")
        )
    )

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(
            F.when(condition, F.size("shingles") + SET_OVERHEAD).otherwise(0)
        )
        return F.least(F.ceil(2 * weight / task_shingles), F.count_if(condition))

    summary_df = members_df.groupBy("region").agg(
        F.min(F.when(in_core, F.col("node"))).alias("parent"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        count_blocks(~in_core).alias("rim_blocks"),
        count_blocks(in_core).alias("core_blocks"),
    )
    members_df = members_df.join(materialize(summary_df), "region")
    core_links_df = members_df.where(in_core).select(
        "node", "parent", (F.col("core_copies") - F.col("copies")).alias("links")
    )

    # Rim (non-core) blocks are numbered first and paired with every block; core blocks pair only with rim blocks.
    rim_blocks = F.col("rim_blocks")
    node_hash = F.xxhash64("node")
    this_block = F.col("block")
    other_block = F.col("other")
    block_id = F.when(in_core, rim_blocks + F.pmod(node_hash, "core_blocks")).otherwise(
        F.pmod(node_hash, rim_blocks)
    )
    pair_count = F.when(in_core, rim_blocks).otherwise(
        rim_blocks + F.col("core_blocks")
    )
    side_bit = (
        F.when(this_block < other_block, _FIRST_BLOCK)
        .when(this_block > other_block, _SECOND_BLOCK)
        .otherwise(0)
    )
    pair_key = F.concat_ws(
        ":",
        "region",
        F.least(this_block, other_block),
        F.greatest(this_block, other_block),
    )
    blocks_df = members_df.where(rim_blocks > 0).withColumn("block", block_id)
    block_pairs_df = blocks_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), pair_count - 1))
    )
    block_pairs_df = block_pairs_df.withColumns(
        {"region": pair_key, "guest": F.col("guest") + side_bit}
    )
    return core_links_df.unionByName(_join_within_regions(block_pairs_df, radius))

"""Voronoi partitioning for the pivot-based similarity join, and the local join for regions that fit in one task.

Jaccard distance is a metric. Each set's primary region is the Voronoi region of its nearest pivot. If x is assigned
to pivot p and y lies within r of x, then by the triangle inequality p is at most 2r farther from y than y's own
pivot. So y only needs to be replicated to regions whose *window*, that margin of 2r, contains it (Jacox and Samet,
"Metric Space Similarity Joins", 2008). Sets are replicated only to regions with a lower index than their primary
region, and two replicas are never compared, so every pair is evaluated in exactly one region. ``replica_mask`` has
one bit per recursion level.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tillbook.llm.shingles import ShingleSets

PIVOT_SAMPLE_SIZE = 64

# Split a region only if at most this fraction of the pairwise comparisons remains.
MAX_SPLIT_RATIO = 0.75

# Distributed levels use the lowest MAX_LEVELS bits of the replica mask; levels within a task use the next MAX_LEVELS.
MAX_LEVELS = 30

_LEAF_SIZE = 32
_EPSILON = 1e-9


def choose_pivots(sample: ShingleSets, radius: Fraction) -> ShingleSets:
    """Greedily select pivots from the sample, each more than ``2 * radius`` from all previously selected pivots."""
    distances = sample.distances(sample)
    pivot_indices = []
    for candidate in range(len(sample)):
        if (distances[candidate, pivot_indices] > 2 * float(radius)).all():
            pivot_indices.append(candidate)
    return sample.take(np.array(pivot_indices))


def assign_regions(
    sets: ShingleSets, pivots: ShingleSets, radius: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's primary region and a set-by-region membership matrix that includes replicas."""
    distances = sets.distances(pivots)
    primary_region = distances.argmin(axis=1)
    in_window = (
        distances <= distances.min(axis=1, keepdims=True) + 2 * float(radius) + _EPSILON
    )
    return primary_region, in_window & (
        np.arange(len(pivots)) <= primary_region[:, None]
    )


def join_region(
    sets: ShingleSets,
    replica_mask: np.ndarray,
    radius: Fraction,
    level: int = MAX_LEVELS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively self-join a region, yielding each leaf's sorted member indices and adjacency matrix."""
    if len(sets) > _LEAF_SIZE and level < 2 * MAX_LEVELS:
        sample = np.random.default_rng(level).choice(
            len(sets), min(PIVOT_SAMPLE_SIZE, len(sets) // 4), replace=False
        )
        primary_region, membership = assign_regions(
            sets, choose_pivots(sets.take(sample), radius), radius
        )
        if (membership.sum(axis=0) ** 2).sum() <= MAX_SPLIT_RATIO * len(sets) ** 2:
            for region, members in enumerate(map(np.flatnonzero, membership.T)):
                child_mask = (
                    replica_mask[members]
                    | (primary_region[members] != region).astype(np.int64) << level
                )
                for leaf_indices, adjacency in join_region(
                    sets.take(members), child_mask, radius, level + 1
                ):
                    yield members[leaf_indices], adjacency
            return
    adjacency = sets.within(sets, radius) & (
        np.bitwise_and.outer(replica_mask, replica_mask) == 0
    )
    np.fill_diagonal(adjacency, False)
    yield np.arange(len(sets)), adjacency


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        while (min_labels != (labels := min_labels[min_labels])).any():
            min_labels = labels

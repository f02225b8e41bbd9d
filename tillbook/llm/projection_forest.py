"""A forest of random-projection trees for maximum inner product search over one shard of vectors.

Vectors are augmented with an extra coordinate that places them on a sphere, so maximizing the inner product is
equivalent to minimizing the distance (Bachrach et al., RecSys 2014).
"""

import io
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets

_CALIBRATION_QUERIES = 64
_QUERIES_PER_BATCH = 32
_SPLIT_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class Forest:
    """Array-backed trees. Internal node n splits on ``normals[n]`` and ``thresholds[n]``; negative id ~n is leaf n."""

    ids: np.ndarray
    vectors: np.ndarray
    shrunk: np.ndarray
    roots: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaf_offsets: np.ndarray
    leaf_members: np.ndarray
    leaves_to_visit: int

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        np.savez(
            stream,
            **{name: value for name, value in vars(self).items() if name != "shrunk"}
        )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Forest":
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(**arrays, shrunk=_scale_by_max_norm(arrays["vectors"]))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and exact scores of the top ``k`` candidates from each query's nearest leaves."""
        members = np.split(self.leaf_members.astype(np.intp), self.leaf_offsets[1:-1])

        def build_candidate_mask(query_id: int, leaves: Iterator[int]) -> np.ndarray:
            seen = np.zeros(len(self.ids), bool)
            seen[
                np.concatenate(
                    [
                        members[leaf]
                        for leaf in itertools.islice(leaves, int(self.leaves_to_visit))
                    ]
                )
            ] = True
            while np.count_nonzero(seen) < min(k + 1, len(seen)):
                seen[members[next(leaves)]] = True
            return seen & (self.ids != query_id)

        candidate_masks = map(build_candidate_mask, query_ids, self._walks(queries))
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = np.array(
                list(itertools.islice(candidate_masks, _QUERIES_PER_BATCH))
            )
            for top_k, scores in self._rerank(
                queries[start : start + len(batch)], batch, k
            ):
                yield self.ids[top_k], scores

    def calibrated(self, k: int, recall: float, rng: np.random.Generator) -> "Forest":
        """Return a copy with ``leaves_to_visit`` tuned to reach ``recall`` on a sample of the shard's own vectors."""
        rows = np.arange(len(self.ids))
        leaf_sizes = np.diff(self.leaf_offsets)
        required_visits = [[1]]
        sample = rng.permutation(rows)[:_CALIBRATION_QUERIES]
        ground_truth = self._rerank(self.vectors[sample], rows != sample[:, None], k)
        for (nearest, _), leaves in zip(
            ground_truth, self._walks(self.vectors[sample])
        ):
            leaf_ranks = np.argsort(list(leaves)) + 1
            first_visit = np.full(len(rows), len(leaf_sizes))
            np.minimum.at(
                first_visit, self.leaf_members, np.repeat(leaf_ranks, leaf_sizes)
            )
            required_visits.append(first_visit[nearest])
        return replace(
            self,
            leaves_to_visit=math.ceil(
                np.quantile(np.concatenate(required_visits), recall)
            ),
        )

    def _rerank(
        self, queries: np.ndarray, candidate_masks: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top ``k`` row indexes and exact scores for each query, restricted to its candidate mask.

        A single-precision matrix product first prunes candidates that miss the top ``k`` by more than its
        rounding error bound.
        """
        candidate_rows = np.flatnonzero(candidate_masks.any(axis=0))
        estimates = (
            _to_unit_vectors(queries) @ self.shrunk.take(candidate_rows, axis=0).T
        )
        tolerance = 2 * (queries.shape[1] + 2) * np.finfo(np.float32).eps
        for query, mask, estimate in zip(
            queries.astype(np.float64), candidate_masks, estimates
        ):
            selected = np.flatnonzero(mask.take(candidate_rows))
            if len(selected) > k:
                selected = selected[
                    estimate[selected]
                    >= np.partition(estimate[selected], -k)[-k] - tolerance
                ]
            rows = candidate_rows[selected]
            # Unlike a BLAS product, einsum sums every row in the same order, so identical vectors tie exactly.
            scores = np.einsum("ij,j->i", self.vectors[rows].astype(np.float64), query)
            top_k = np.lexsort((self.ids[rows], -scores))[:k]
            yield rows[top_k], scores[top_k]

    def _walks(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        roots = sorted(self.roots.tolist())
        children = self.children.tolist()
        for direction in _to_unit_vectors(queries):
            yield _iter_leaves_by_priority(
                roots, children, memoryview(self.normals @ direction - self.thresholds)
            )


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by the same factor so that the maximum norm is 1, and cast to float32."""
    scaled = vectors / np.abs(vectors).max().astype(np.float64)
    return (scaled / np.linalg.norm(scaled, axis=1).max()).astype(np.float32)


def _to_unit_vectors(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True).astype(np.float64)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _iter_leaves_by_priority(
    roots: list[int], children: list[list[int]], margins: Sequence[float]
) -> Iterator[int]:
    """Yield leaves best-first from one priority queue over all trees, keyed by each path's worst margin violation."""
    queue = [(-math.inf, root) for root in roots]
    while queue:
        max_violation, node = heappop(queue)
        while node >= 0:
            margin = margins[node]
            if margin > 0:
                far, near = children[node]
            else:
                (near, far), margin = children[node], -margin
            heappush(queue, (margin if margin > max_violation else max_violation, far))
            node = near
        yield ~node


def build_forest(
    ids: np.ndarray,
    vectors: np.ndarray,
    trees: int,
    leaf_size: int,
    rng: np.random.Generator,
) -> Forest:
    """Build a forest with each vector in one leaf per tree. Duplicates can't be split and may exceed ``leaf_size``."""
    scaled = _scale_by_max_norm(vectors)
    augmented = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
    )
    normals = []
    thresholds = []
    children = []
    leaves = []

    def build_subtree(members: np.ndarray) -> int:
        split = (
            _split_by_hyperplane(augmented.take(members, axis=0), rng)
            if len(members) > leaf_size
            else None
        )
        if split is None:
            leaves.append(members)
            return -len(leaves)
        normal, threshold, is_above = split
        children.append(
            (build_subtree(members[~is_above]), build_subtree(members[is_above]))
        )
        normals.append(normal[:-1])
        thresholds.append(threshold)
        return len(children) - 1

    roots = [build_subtree(np.arange(len(ids), dtype=np.int32)) for _ in range(trees)]
    return Forest(
        ids=ids,
        vectors=vectors,
        shrunk=scaled,
        roots=np.array(roots),
        normals=np.array(normals, np.float32).reshape(-1, vectors.shape[1]),
        thresholds=np.array(thresholds, np.float32),
        children=np.array(children, np.int64).reshape(-1, 2),
        leaf_offsets=lengths_to_offsets([len(leaf) for leaf in leaves]),
        leaf_members=np.concatenate(leaves),
        leaves_to_visit=len(leaves),
    )


def _split_by_hyperplane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Split near the median along the line through two random points, refined towards a sample's principal axis."""
    sample = points.take(rng.permutation(len(points))[:_SPLIT_SAMPLE_SIZE], axis=0)
    differing_rows = np.flatnonzero((points != sample[0]).any(axis=1))
    if not len(differing_rows):
        return None
    normal = points[differing_rows[rng.integers(len(differing_rows))]] - sample[0]
    sample -= sample.mean(axis=0)
    for _ in range(2):
        normal += np.sign(sample @ normal) @ sample
    normal /= np.abs(normal).max()
    normal /= np.linalg.norm(normal)
    projections = np.einsum("ij,j->i", points, normal)
    sorted_projections = np.sort(projections)
    split_candidates = np.flatnonzero(sorted_projections[1:] > sorted_projections[:-1])
    if not len(split_candidates):
        return None
    split = split_candidates[np.abs(split_candidates + 1 - len(points) / 2).argmin()]
    return (
        normal,
        (sorted_projections[split] + sorted_projections[split + 1]) / 2,
        projections > sorted_projections[split],
    )

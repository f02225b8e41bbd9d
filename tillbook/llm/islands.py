"""Lossless blocking of shingle sets into candidate components (islands) for the similarity join.

Unrelated documents are all at a distance of about 1 from each other and from any pivot, so pivots alone would
put nearly all of them into every window. The pivot join therefore runs within candidate components, which never
separate a matching pair.

Shingles are hashed into more buckets (``classes``) than two matching sets can have differences, so matching sets
are identical in some buckets (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006). A
*signature* is the hash of one bucket of one set. A set has ``spare`` more buckets than it needs, so it can skip
that many of its most frequent signatures, which come from boilerplate. Candidate components are the connected
components over the remaining signatures. The bucket count depends on the size band, so a set gets signatures for
every band that could contain a smaller match.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, mix64, expand_run_lengths
from tillbook.llm.shingles import ShingleSets
from tillbook.operators.linkage import find_connected_components
from tillbook.sources.folders import materialize

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = np.array([math.ceil(8 * 1.5**band) for band in range(50)])


@dataclass(frozen=True)
class BandSignatures:
    """Signatures per set (``row``) and ``band``. Each entry has ``classes`` consecutive values in ``signatures``."""

    row: np.ndarray
    band: np.ndarray
    classes: np.ndarray
    spare: np.ndarray
    signatures: np.ndarray


def compute_signatures(sets: ShingleSets, threshold: Fraction) -> BandSignatures:
    """Compute signatures such that matching sets share more than either's ``spare`` in the smaller set's band."""

    def get_max_differences(sizes: np.ndarray) -> np.ndarray:
        return (
            sizes * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    min_match_size = -(-sets.sizes * threshold.numerator // threshold.denominator)
    min_band = np.searchsorted(_BAND_UPPER_BOUNDS, min_match_size)
    max_band = np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes)
    row_idx, band_offset = expand_run_lengths(
        (max_band - min_band + 1) * (sets.sizes > 0)
    )
    band = min_band[row_idx] + band_offset
    n_buckets = get_max_differences(_BAND_UPPER_BOUNDS[band]) * 3 // 2 + 4

    entry_sets = sets.take(row_idx)
    shingle_buckets = (entry_sets.values >> 32).view(np.int64) * np.repeat(
        n_buckets, entry_sets.lengths
    ) >> 32
    entry_idx, bucket_idx = expand_run_lengths(n_buckets)
    hash_sums = mix64((band[entry_idx] << 40 | bucket_idx + 1).view(np.uint64))
    np.add.at(
        hash_sums,
        np.repeat(lengths_to_offsets(n_buckets)[:-1], entry_sets.lengths)
        + shingle_buckets,
        entry_sets.values,
    )
    return BandSignatures(
        row_idx,
        band,
        n_buckets,
        np.maximum(n_buckets - get_max_differences(entry_sets.sizes) - 1, 0),
        mix64(hash_sums),
    )


def find_candidate_components(sketches: DataFrame) -> DataFrame:
    """Assign each candidate ``node`` to a component (``island``) using the shared signatures in ``signings``."""
    exploded = sketches.select("node", F.inline("signings")).withColumn(
        "signature", F.explode("signatures")
    )
    signature_counts = exploded.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("node").alias("parent")
    )
    shared = exploded.join(
        materialize(signature_counts.where(F.col("holders") > 1)), "signature"
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        F.desc("holders"), "signature"
    )
    blocking_keys = shared.withColumn(
        "turn", F.row_number().over(frequency_window)
    ).where(F.col("turn") > F.col("spare"))
    edges = blocking_keys.where(F.col("parent") < F.col("node")).select(
        "node", "parent"
    )
    return find_connected_components(edges).toDF("node", "island")

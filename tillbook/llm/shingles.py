"""Word shingle sets with vectorized, exact Jaccard distance computation.

Each shingle is stored as a 64-bit hash of its words. For two documents of 10,000 words, a hash collision occurs
about once in 10**11 comparisons.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    find_sorted,
    run_start_mask,
    hash_strings,
    lengths_to_offsets,
    mix64,
    expand_run_lengths,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Shingles found in more sets than this threshold are counted by matrix multiplication, _MATRIX_COLUMNS at a time.
_RARE_SHINGLE_THRESHOLD = 24
_MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets, stored contiguously in the flat ``values`` array.

    ``sizes`` holds each set's cardinality and ``lengths`` its stored length. They differ only after ``relative_to``.
    """

    sizes: np.ndarray
    lengths: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def each(self) -> list[np.ndarray]:
        return np.split(self.values, np.cumsum(self.lengths))[:-1]

    def take(self, indices: np.ndarray) -> "ShingleSets":
        rows, positions = expand_run_lengths(self.lengths[indices])
        values = self.values[
            lengths_to_offsets(self.lengths)[indices][rows] + positions
        ]
        return ShingleSets(self.sizes[indices], self.lengths[indices], values)

    def consensus(self) -> "ShingleSets":
        """Return a single set of the shingles that occur in more than half of the sets."""
        shingles, counts = np.unique(self.values, return_counts=True)
        common = shingles[2 * counts > len(self)]
        return ShingleSets(np.array([len(common)]), np.array([len(common)]), common)

    def relative_to(self, reference: "ShingleSets") -> "ShingleSets":
        """Encode each set as its symmetric difference from one reference set, preserving pairwise distances."""
        deltas = [
            np.setxor1d(values, reference.values, assume_unique=True)
            for values in self.each()
        ]
        lengths = np.array([len(delta) for delta in deltas], np.int64)
        return ShingleSets(
            self.sizes, lengths, np.concatenate([self.values[:0], *deltas])
        )

    def distances(self, other: "ShingleSets") -> np.ndarray:
        """Return the pairwise Jaccard distances (1 - similarity) between these sets and those in ``other``."""
        diff_sizes, union_sizes = self._differing_and_union(other)
        return diff_sizes / union_sizes

    def within(self, other: "ShingleSets", radius: Fraction) -> np.ndarray:
        """Return whether each pairwise Jaccard distance is at most ``radius``, using exact integer arithmetic."""
        diff_sizes, union_sizes = self._differing_and_union(other)
        return diff_sizes * radius.denominator <= union_sizes * radius.numerator

    def _differing_and_union(
        self, other: "ShingleSets"
    ) -> tuple[np.ndarray, np.ndarray]:
        diff_sizes = np.add.outer(
            self.lengths, other.lengths, dtype=np.int64
        ) - 2 * self._shared(other)
        return (
            diff_sizes,
            (np.add.outer(self.sizes, other.sizes, dtype=np.int64) + diff_sizes) // 2,
        )

    def _shared(self, other: "ShingleSets") -> np.ndarray:
        order = np.argsort(other.values)
        other_values = other.values[order]
        other_rows = expand_run_lengths(other.lengths)[0][order]
        rows = expand_run_lengths(self.lengths)[0]
        match_starts = np.searchsorted(other_values, self.values, "left")
        match_counts = (
            np.searchsorted(other_values, self.values, "right") - match_starts
        )
        overlap = np.zeros((len(self), len(other)), np.int32)

        rare = np.flatnonzero(match_counts <= _RARE_SHINGLE_THRESHOLD)
        offset = 0
        while len(rare := rare[match_counts[rare] > offset]):
            np.add.at(
                overlap.ravel(),
                rows[rare] * len(other) + other_rows[match_starts[rare] + offset],
                np.int32(1),
            )
            offset += 1

        frequent = np.flatnonzero(match_counts > _RARE_SHINGLE_THRESHOLD)
        frequent = frequent[np.argsort(self.values[frequent])]
        values = self.values[frequent]
        rows = rows[frequent]
        shingles = values[run_start_mask(values)]
        for start in range(0, len(shingles), _MATRIX_COLUMNS):
            columns = shingles[start : start + _MATRIX_COLUMNS]
            incidence = _build_incidence_matrix(values, rows, len(self), columns)
            overlap += (
                incidence
                @ _build_incidence_matrix(
                    other_values, other_rows, len(other), columns
                ).T
            ).astype(np.int32)
        return overlap


def _build_incidence_matrix(
    sorted_values: np.ndarray, rows: np.ndarray, row_count: int, columns: np.ndarray
) -> np.ndarray:
    value_range = slice(
        np.searchsorted(sorted_values, columns[0]),
        np.searchsorted(sorted_values, columns[-1], "right"),
    )
    col_indices = find_sorted(columns, sorted_values[value_range])
    matrix = np.zeros((row_count, len(columns)), np.float32)
    matrix[rows[value_range][col_indices >= 0], col_indices[col_indices >= 0]] = 1
    return matrix


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``width`` words yields
    one shingle, and a text with no words yields an empty set.
    """
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    words = pc.ascii_split_whitespace(trimmed)
    word_counts = words.value_lengths().to_numpy().astype(np.int64)
    encoded = words.flatten().dictionary_encode()

    # Zero-pad after each text so that no shingle crosses into the next one.
    word_rows = np.repeat(np.arange(len(texts)), word_counts)
    padded = np.zeros(len(encoded) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[np.arange(len(encoded)) + word_rows * (width - 1)] = hash_strings(
        encoded.dictionary
    )[encoded.indices.to_numpy()]
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * _ODD_MULTIPLIER
            + padded[offset : offset + len(rolling_hashes)]
        )

    shingle_counts = np.maximum(word_counts - width + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    rows, offset = expand_run_lengths(shingle_counts)
    values = mix64(
        rolling_hashes[lengths_to_offsets(word_counts + width - 1)[rows] + offset]
    )
    for text_shingles in np.split(values, np.cumsum(shingle_counts)):
        text_shingles.sort()
    distinct_mask = run_start_mask(values) | (offset == 0)
    sizes = np.bincount(rows[distinct_mask], minlength=len(texts))
    return ShingleSets(sizes, sizes, values[distinct_mask])

"""Keyed pseudorandom permutations, computed element-wise without materializing a lookup table."""

import numpy as np

from tillbook.llm.arrays import mix64

_FEISTEL_ROUNDS = 6


def derive_key(seed: int, *labels: int | np.ndarray) -> np.ndarray:
    """Derive a separate key from the seed for each combination of labels."""
    key = mix64(np.array([seed % 2**64], np.uint64))
    for label in labels:
        key = mix64(key + np.asarray(label).astype(np.uint64) + np.uint64(1))
    return key


def permute(indexes: np.ndarray, size: int | np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through the keyed permutation of ``range(size)``. Size and key may vary per index.

    A balanced Feistel network permutes the smallest range of 4**n values that covers the size. Out-of-range
    values go through the network again (cycle-walking); the expected number of passes is at most four.
    """
    values = np.asarray(indexes).astype(np.uint64)
    sizes, keys = (
        np.broadcast_to(np.asarray(arg).astype(np.uint64), values.shape)
        for arg in (size, key)
    )
    if (values >= sizes).any():
        raise ValueError("an index lies outside the permuted range")
    half_bits = ((np.frexp(sizes - np.uint64(1))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        values[pending] = _feistel(values[pending], half_bits[pending], keys[pending])
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _feistel(values: np.ndarray, half_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    left, right = values >> half_bits, values & mask
    for _ in range(_FEISTEL_ROUNDS):
        keys = mix64(keys + np.uint64(1))
        left, right = right, left ^ (mix64(right ^ keys) & mask)
    return (left << half_bits) | right

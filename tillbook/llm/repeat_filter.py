"""A distributed pair of Bloom filters that track hashes seen at least once and at least twice.

All bits of a hash fall in one 32-bit word, so a partition only stores the words it updated. Two filter pairs
merge word by word: ``twice = twice_a | twice_b | once_a & once_b``. Each segment of words is merged by one task,
which sends every partition the merged ``twice`` values for the words it updated. The filters grow with the corpus,
but nothing is broadcast and no task holds more than one segment or one partition's subset of the words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillbook.llm.arrays import run_start_mask, batch_by_size, mix64
from tillbook.llm.mailboxes import (
    ResponseReader,
    Answers,
    HashTest,
    PartitionedMessageTable,
    write_messages,
    sender,
)

_BITS_PER_HASH = 4
_SEGMENT_WORDS = 2_000_000
_HASHES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class _Layout:
    segments: int
    segment_words: int

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's word index and its bit mask within that word."""
        mixed_hashes = mix64(hashes)
        masks = np.zeros(len(hashes), np.uint64)
        for bit in range(_BITS_PER_HASH):
            masks |= np.uint64(1) << ((mixed_hashes >> 5 * bit) & np.uint64(31))
        return (hashes % np.uint64(self.segments * self.segment_words)).astype(
            np.int64
        ), masks.astype(np.uint32)


@dataclass(frozen=True)
class DuplicateBloomFilter:
    layout: _Layout
    shares: PartitionedMessageTable

    def suspect_test(self, partition_id: int) -> HashTest:
        """Return a task-side duplicate predicate that is false only for hashes known to be unique in the table."""
        reader = ResponseReader(self.shares, self._twice_seen_of, partition_id)

        def may_be_duplicate(hashes: np.ndarray) -> np.ndarray:
            word_indices, masks = self.layout.locate(hashes)
            return (
                reader.look_up(word_indices, otherwise=~np.uint32(0)) & masks == masks
            )

        return may_be_duplicate

    def _twice_seen_of(self, partition_id: int) -> Answers:
        word_indices = [np.zeros(0, np.int64)]
        twice = [np.zeros(0, np.uint32)]
        for message in self.shares.of(partition_id):
            segment_offset = message["segment"] * self.layout.segment_words
            word_indices.append(
                np.frombuffer(message["words"], np.uint32).astype(np.int64)
                + segment_offset
            )
            twice.append(np.frombuffer(message["twice"], np.uint32))
        unique_indices, first_positions = np.unique(
            np.concatenate(word_indices), return_index=True
        )
        return unique_indices, np.concatenate(twice)[first_positions]


def build_duplicate_filter(
    df: DataFrame,
    value_col: Column,
    hashes_of: Callable[[pa.Array], np.ndarray],
    bit_count: int,
) -> DuplicateBloomFilter:
    """Build two ``bit_count``-bit filters from the 64-bit hashes ``hashes_of`` returns per batch of ``value_col``."""
    word_count = bit_count // 32
    segment_count = max(
        -(-word_count // _SEGMENT_WORDS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    layout = _Layout(segment_count, word_count // segment_count + 1)
    local_filters = df.select(value_col.alias("value"), sender()).mapInArrow(
        partial(_build_local_filters, layout=layout, hashes_of=hashes_of),
        "segment int, sender int, words binary, once binary, twice binary",
    )
    merged = local_filters.groupBy("segment").applyInArrow(
        lambda filters: _merge_filters(filters, layout),
        "segment int, sender int, words binary, twice binary",
    )
    return DuplicateBloomFilter(layout, write_messages(merged.repartition("sender")))


def _build_local_filters(
    batches: Iterator[pa.RecordBatch],
    layout: _Layout,
    hashes_of: Callable[[pa.Array], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    hashed = (
        (batch["sender"][0].as_py(), hashes_of(batch["value"]))
        for batch in batches
        if len(batch)
    )
    for group in batch_by_size(
        (item for item in hashed if len(item[1])),
        lambda item: len(item[1]),
        _HASHES_PER_BATCH,
    ):
        word_indices, once, twice = _aggregate_bit_masks(
            *layout.locate(np.concatenate([hashes for _, hashes in group]))
        )
        segment_ids, local_indices = np.divmod(word_indices, layout.segment_words)
        starts = np.flatnonzero(run_start_mask(segment_ids))
        columns = {
            "segment": pa.array(segment_ids[starts], pa.int32()),
            "sender": pa.array([group[0][0]] * len(starts), pa.int32()),
        }
        for name, values in {
            "words": local_indices.astype(np.uint32),
            "once": once,
            "twice": twice,
        }.items():
            columns[name] = pa.array(
                [chunk.tobytes() for chunk in np.split(values, starts[1:])], pa.binary()
            )
        yield pa.record_batch(columns)


def _aggregate_bit_masks(
    word_indices: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word indices, with masks of the bits set at least once and at least twice."""
    unique_indices, inverse = np.unique(word_indices, return_inverse=True)
    once, twice = np.zeros((2, len(unique_indices)), np.uint32)
    for bit in range(32):
        counts = np.bincount(
            inverse[(masks >> bit) & 1 == 1], minlength=len(unique_indices)
        )
        once |= (counts >= 1).astype(np.uint32) << bit
        twice |= (counts >= 2).astype(np.uint32) << bit
    return unique_indices, once, twice


def _merge_filters(filters: pa.Table, layout: _Layout) -> pa.Table:
    word_indices, local_once, local_twice = (
        [np.frombuffer(buffer, np.uint32) for buffer in filters[name].to_pylist()]
        for name in ("words", "once", "twice")
    )
    once, twice = np.zeros((2, layout.segment_words), np.uint32)
    for indices, seen_once, seen_twice in zip(word_indices, local_once, local_twice):
        twice[indices] |= seen_twice | (once[indices] & seen_once)
        once[indices] |= seen_once
    responses = pa.array(
        [twice[indices].tobytes() for indices in word_indices], pa.binary()
    )
    return filters.select(["segment", "sender", "words"]).append_column(
        "twice", responses
    )

"""Distributed detection of hashes that occur only once in a table, using about two bytes of traffic per hash.

Implements the distributed single-shot filter of Sanders, Schlag and Müller, "Communication Efficient Algorithms
for Fundamental Big Data Problems" (2013). Hashes are reduced to fingerprints, which are range-partitioned across
owners. Each input partition sends every owner its fingerprints, sorted and Golomb-coded. The owner responds with
a bitmap marking those it received more than once.

The number of owners is capped, because too many would shrink messages to single fingerprints. If an owner's range
is too large for one task, its messages are distributed across relays. Each relay merges a subset of the messages
and runs the same exchange with the owners of the subranges.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    find_sorted,
    run_start_mask,
    batch_by_size,
    lengths_to_offsets,
)
from tillbook.llm.corpus import get_shuffle_partitions
from tillbook.llm.golomb import decode_sorted, encode_sorted
from tillbook.llm.mailboxes import (
    ResponseReader,
    Answers,
    HashTest,
    PartitionedMessageTable,
    write_messages,
    sender,
)
from tillbook.sources.folders import materialize

# Target number of fingerprints that one owner receives, and that a partition sorts at a time.
_FINGERPRINTS_AT_ONCE = 1_000_000
_MOST_OWNERS = 512

_ROUTING_COLUMNS = ["owner", "part", "sender"]
_MESSAGE_SCHEMA = "owner long, part long, sender long, code binary"
_RESPONSE_SCHEMA = "owner long, part long, sender long, repeated binary"


@dataclass(frozen=True)
class _FingerprintRange:
    """The fingerprint space, split into ``owners`` contiguous ranges of ``span`` values each."""

    owners: int
    span: int

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.uint64) % np.uint64(self.owners * self.span)

    def share_out(self, fingerprints: np.ndarray) -> dict[int, np.ndarray]:
        """Partition fingerprints by owner, as sorted offsets from the start of each owner's range."""
        values = np.sort(fingerprints)
        # Two occurrences are enough to detect a duplicate, so drop the rest to avoid skew from frequent hashes.
        values = np.delete(values, np.flatnonzero(values[2:] == values[:-2]))
        owner_ids, offsets = np.divmod(values, np.uint64(self.span))
        starts = np.flatnonzero(run_start_mask(owner_ids))
        return dict(zip(owner_ids[starts].tolist(), np.split(offsets, starts[1:])))


@dataclass(frozen=True)
class Exchange:
    """The result of a fingerprint exchange: the messages each partition sent and its response bitmaps."""

    range: _FingerprintRange
    sent: PartitionedMessageTable
    answers: PartitionedMessageTable

    def suspect_test(self, partition_id: int) -> HashTest:
        """Return a predicate that is false only for hashes proven unique in the table. For use inside a task."""
        reader = ResponseReader(self.sent, self._repeats_of, partition_id)
        return lambda hashes: reader.look_up(
            self.range.fingerprints(hashes), otherwise=np.True_
        )

    def _repeats_of(self, partition_id: int) -> Answers:
        bitmaps = {
            (row["owner"], row["part"]): row["repeated"]
            for row in self.answers.of(partition_id)
        }

        def decode_with_flags(message: dict) -> np.ndarray:
            values = decode_sorted(message["code"]) + np.uint64(
                message["owner"] * self.range.span
            )
            return values << 1 | _unpack_bitmap(
                bitmaps[message["owner"], message["part"]], len(values)
            )

        # Pack each duplicate flag into the lowest bit so that fingerprints and flags sort together in place.
        packed = np.concatenate(
            [
                np.zeros(0, np.uint64),
                *map(decode_with_flags, self.sent.of(partition_id)),
            ]
        )
        packed.sort()
        is_duplicate = (packed.astype(np.uint8) & 1).view(bool)
        packed >>= 1
        return packed, is_duplicate


def exchange_fingerprints(
    df: DataFrame,
    value: Column,
    hashes_of: Callable[[pa.Array], np.ndarray],
    expected: int,
    false_rate: float,
) -> Exchange:
    """Run the exchange on the 64-bit hashes that ``hashes_of`` computes for each batch of ``value``.

    Given ``expected`` hashes in total, about ``false_rate`` of the unique ones are false positives. Duplicate
    hashes are always flagged.
    """
    spark = df.sparkSession
    n_owners = min(
        max(
            -(-expected // _FINGERPRINTS_AT_ONCE), spark.sparkContext.defaultParallelism
        ),
        _MOST_OWNERS,
    )
    full_range = _FingerprintRange(n_owners, int(expected / false_rate) // n_owners + 1)
    send = partial(_send_fingerprints, whole=full_range, hashes_of=hashes_of)
    sent = write_messages(
        df.select(value.alias("value"), sender()).mapInArrow(send, _MESSAGE_SCHEMA)
    )
    messages = spark.read.schema(_MESSAGE_SCHEMA).parquet(sent.location)
    responses = _answers(
        messages, n_owners, full_range.span, load=-(-expected // n_owners)
    )
    return Exchange(full_range, sent, write_messages(responses.repartition("sender")))


def _answers(messages: DataFrame, n_owners: int, span: int, load: int) -> DataFrame:
    """Compute a response bitmap per message. Each owner covers ``span`` values and expects ``load`` fingerprints."""
    n_relays = -(-load // _FINGERPRINTS_AT_ONCE)
    if n_relays <= 1:
        by_owner = messages.repartition(
            min(n_owners, get_shuffle_partitions(messages.sparkSession)), "owner"
        ).groupBy("owner")
        return by_owner.applyInArrow(_build_responses, _RESPONSE_SCHEMA)
    n_subranges = min(n_relays, _MOST_OWNERS)
    subranges = _FingerprintRange(n_subranges, -(-span // n_subranges))
    relay_id = F.pmod(F.xxhash64("sender", "part"), F.lit(n_relays))
    by_relay = messages.withColumn("relay", relay_id).groupBy("owner", "relay")
    forwarded = materialize(
        by_relay.applyInArrow(
            lambda received: _forward_fingerprints(received, subranges), _MESSAGE_SCHEMA
        )
    )
    grouped_responses = _answers(
        forwarded, n_owners * n_subranges, subranges.span, -(-load // n_subranges)
    ).groupBy("sender", "part")
    return by_relay.cogroup(grouped_responses).applyInArrow(
        lambda received, responses: _relay_responses(received, responses, subranges),
        _RESPONSE_SCHEMA,
    )


def _send_fingerprints(
    batches: Iterator[pa.RecordBatch],
    whole: _FingerprintRange,
    hashes_of: Callable[[pa.Array], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    hashed = (
        (batch["sender"][0].as_py(), hashes_of(batch["value"]))
        for batch in batches
        if len(batch)
    )
    for part, group in enumerate(
        batch_by_size(hashed, lambda item: len(item[1]), _FINGERPRINTS_AT_ONCE)
    ):
        shards = whole.share_out(
            whole.fingerprints(np.concatenate([hashes for _, hashes in group]))
        )
        yield from _encode_messages(shards, part=part, origin=group[0][0]).to_batches()


def _build_responses(received: pa.Table) -> pa.Table:
    decoded = _decode_messages(received)
    sorted_values = np.sort(np.concatenate(decoded))
    return _build_duplicate_bitmaps(
        received, decoded, sorted_values[~run_start_mask(sorted_values)]
    )


def _forward_fingerprints(received: pa.Table, subranges: _FingerprintRange) -> pa.Table:
    owner = received["owner"][0].as_py()
    shards = subranges.share_out(np.concatenate(_decode_messages(received)))
    shards_by_owner = {
        owner * subranges.owners + subrange_id: values
        for subrange_id, values in shards.items()
    }
    return _encode_messages(
        shards_by_owner, part=received["relay"][0].as_py(), origin=owner
    )


def _relay_responses(
    received: pa.Table, responses: pa.Table, subranges: _FingerprintRange
) -> pa.Table:
    decoded = _decode_messages(received)
    bitmaps = responses.sort_by("owner")["repeated"].to_pylist()
    duplicates = [
        values[_unpack_bitmap(bitmap, len(values))]
        + np.uint64(subrange_id * subranges.span)
        for (subrange_id, values), bitmap in zip(
            subranges.share_out(np.concatenate(decoded)).items(), bitmaps, strict=True
        )
    ]
    return _build_duplicate_bitmaps(received, decoded, np.concatenate(duplicates))


def _encode_messages(shards: dict[int, np.ndarray], part: int, origin: int) -> pa.Table:
    routing_arrays = [
        np.array(list(shards), np.int64),
        np.full(len(shards), part),
        np.full(len(shards), origin),
    ]
    return pa.table(
        [*routing_arrays, pa.array(map(encode_sorted, shards.values()), pa.binary())],
        [*_ROUTING_COLUMNS, "code"],
    )


def _decode_messages(messages: pa.Table) -> list[np.ndarray]:
    return [decode_sorted(encoded) for encoded in messages["code"].to_pylist()]


def _build_duplicate_bitmaps(
    messages: pa.Table, decoded: list[np.ndarray], duplicates: np.ndarray
) -> pa.Table:
    is_duplicate = find_sorted(duplicates, np.concatenate(decoded)) >= 0
    bitmaps = [
        np.packbits(flags).tobytes()
        for flags in np.split(
            is_duplicate, lengths_to_offsets(list(map(len, decoded)))[1:-1]
        )
    ]
    return messages.select(_ROUTING_COLUMNS).append_column(
        "repeated", pa.array(bitmaps, pa.binary())
    )


def _unpack_bitmap(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).view(bool)

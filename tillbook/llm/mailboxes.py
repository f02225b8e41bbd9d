"""Delivery of responses to a table's partitions without shuffling its rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import find_sorted
from tillbook.sources.file_tasks import FileTree
from tillbook.sources.folders import get_shared_folder

type HashTest = Callable[[np.ndarray], np.ndarray]

# The sorted keys that one partition queried, and the response for each key.
type Answers = tuple[np.ndarray, np.ndarray]


def sender() -> Column:
    """Return each row's partition ID as the ``sender`` column.

    Select it before passing it to a UDF. Used directly as a UDF argument, it evaluates to the task's index, which
    a downstream union or coalesce changes.
    """
    return F.spark_partition_id().alias("sender")


@dataclass(frozen=True)
class PartitionedMessageTable:
    """A temporary table in the shared folder, partitioned by ``sender`` so each task reads its own messages.

    Unlike a broadcast, the data read by a task scales with its own partition, regardless of the table's size.
    The methods are for use inside tasks.
    """

    location: str

    def senders(self) -> list[int]:
        return [
            int(name.removeprefix("sender="))
            for name in FileTree(self.location).names("")
        ]

    def of(self, partition_id: int) -> list[dict]:
        """Read the messages for one partition."""
        files = FileTree(self.location)
        folder = f"sender={partition_id}"
        messages = []
        for name in files.names(folder):
            with files.open(f"{folder}/{name}") as source:
                messages += pq.ParquetFile(source).read(use_threads=False).to_pylist()
        return messages


class ResponseReader:
    """Looks up responses from within a task. All message partitions must agree on the response for a given key.

    A rescan usually assigns rows to the same partitions, so a task reads only its own messages. However, Spark's
    file splits depend on the core count, which changes as executors are added or removed. Keys missing from the
    loaded partition are therefore looked up in the others, one at a time, nearest partition ID first. Every scan
    thus gets the same response for a row, so splitting rows by response across two scans neither drops nor
    duplicates any.
    """

    def __init__(
        self,
        table: PartitionedMessageTable,
        read_responses: Callable[[int], Answers],
        partition_id: int,
    ):
        self._mailboxes = table
        self._read = read_responses
        self._open(partition_id)

    def look_up(self, keys: np.ndarray, otherwise: np.generic) -> np.ndarray:
        """Return the response for each key, or ``otherwise`` if no partition queried it."""
        responses = np.full(len(keys), otherwise)
        missing = np.arange(len(keys))
        for sorted_keys, values in self._nearest_first():
            positions = find_sorted(sorted_keys, keys[missing])
            responses[missing[positions >= 0]] = values[positions[positions >= 0]]
            if not len(missing := missing[positions < 0]):
                break
        return responses

    def _nearest_first(self) -> Iterator[Answers]:
        start_id = self._partition
        yield self._answers
        for other_id in sorted(
            self._senders - {start_id},
            key=lambda partition_id: abs(partition_id - start_id),
        ):
            yield self._open(other_id)

    def _open(self, partition_id: int) -> Answers:
        self._partition, self._answers = partition_id, self._read(partition_id)
        return self._answers

    @cached_property
    def _senders(self) -> set[int]:
        return set(self._mailboxes.senders())


def write_messages(messages: DataFrame) -> PartitionedMessageTable:
    """Write messages to a temporary Parquet table partitioned by ``sender``."""
    location = get_shared_folder(messages.sparkSession).make_temporary_child()
    messages.write.mode("append").partitionBy("sender").parquet(location)
    return PartitionedMessageTable(location)


def apply_partition_test(
    load_predicate: Callable[[int], HashTest], row_hash: Column
) -> Column:
    """Evaluate ``row_hash`` with the predicate that ``load_predicate`` returns for the row's ``sender``."""

    @F.arrow_udf("boolean")
    def evaluate_predicate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        predicate = None
        for hashes, senders in batches:
            predicate = predicate or load_predicate(senders[0].as_py())
            yield pa.array(predicate(hashes.to_numpy()))

    return evaluate_predicate(row_hash, "sender")

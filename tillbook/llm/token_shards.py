"""Token sequences stored in training order, so that a trainer can read them sequentially.

A completed folder contains ``shard-NNNNNN.bin`` files of little-endian token ids, a Parquet ``index`` and
``manifest.json``, which is written last. Sequences have a fixed byte size, so a trainer only needs to checkpoint
the next slot number in order to resume.
"""

import itertools
import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    expand_run_lengths,
)
from tillbook.llm.bpe import Tokenizer
from tillbook.llm.corpus import configure_session, valid_utf8_text
from tillbook.llm.permutation import derive_key, permute
from tillbook.sources.file_tasks import FileTree
from tillbook.sources.folders import Folder, materialize, scratch_scope

MANIFEST_FILE_NAME = "manifest.json"

_PRIMER_TEXTS, _PRIMER_TEXT_LENGTH = 500, 8192
_INDEX_SCHEMA = "slot long, shard int, byte_offset long, sequence long, n_tokens int, doc_ids array<long>, crc32 long"


@dataclass(frozen=True)
class _SequenceCodec:
    """Compresses individual sequences for the scratch table and the shuffle.

    Spark's fast codecs compress token ids poorly, and a single sequence is too short to compress well on its own.
    With a dictionary (``primer``) of a few hundred documents' tokens, Zstandard halves their size. The dictionary
    does not affect the bytes written to the shards.
    """

    primer: bytes

    def compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=6, dict_data=self._dictionary())

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(dict_data=self._dictionary())

    def _dictionary(self) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(
            self.primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )


@dataclass(frozen=True)
class Manifest:
    sequences: int
    sequence_length: int
    shard_sequences: int
    token_type: str
    end_of_text_id: int
    seed: int

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.token_type).itemsize

    @property
    def shard_count(self) -> int:
        return -(-self.sequences // self.shard_sequences)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    *,
    sequence_length: int = 8192,
    shard_sequences: int = 4096,
    end_of_text: str = "<|endoftext|>",
    seed: int = 0,
) -> DataFrame:
    """Tokenize, pack and shuffle the documents into a new ``folder``, and return an index with one row per sequence.

    Each partition concatenates its documents, each followed by ``end_of_text``, and splits them into sequences.
    Its last sequence is padded with that token; ``n_tokens`` excludes the padding. A keyed Feistel permutation
    maps each ``sequence`` number to a ``slot``, and each slot range becomes one partition and one file. Output is
    byte-identical for the same partitions and seed, so task retries are idempotent.

    A null or empty text produces only the end-of-text token. A long text spans multiple sequences and appears in
    the ``doc_ids`` of each. Duplicate rows and rows with a null id are all written. Empty input produces a manifest
    and no shards.
    """
    spark = docs.sparkSession
    configure_session(spark)
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    token_type = "<u2" if tokenizer.id_count <= 2**16 else "<u4"
    end_id = tokenizer.special_ids[end_of_text.encode()]
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    codec = _build_codec(texts, tokenizer, token_type)
    pack = partial(
        _pack_sequences,
        tokenizer=tokenizer,
        codec=codec,
        length=sequence_length,
        end=np.array(end_id, token_type),
    )

    with scratch_scope():
        packed = texts.mapInArrow(
            pack, "number long, n_tokens int, doc_ids array<long>, payload binary"
        )
        packed = materialize(packed.withColumn("part", F.spark_partition_id()))
        counts = dict(packed.groupBy("part").count().collect())
        partition_offsets = lengths_to_offsets(
            [counts.get(part, 0) for part in range(max(counts, default=0) + 1)]
        )
        manifest = Manifest(
            int(partition_offsets[-1]),
            sequence_length,
            shard_sequences,
            token_type,
            end_id,
            seed,
        )
        sharded = packed.mapInArrow(
            partial(_assign_slots, first_of_part=partition_offsets, manifest=manifest),
            "slot long, shard int, sequence long, n_tokens int, doc_ids array<long>, payload binary",
        )
        ordered = sharded.repartitionById(
            max(manifest.shard_count, 1), "shard"
        ).sortWithinPartitions("slot")
        index = ordered.mapInArrow(
            partial(_write, folder=target.uri, manifest=manifest, codec=codec),
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{target.uri}/index")
    target.create_text(MANIFEST_FILE_NAME, json.dumps(asdict(manifest), indent=2))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{target.uri}/index")


def read_sequences(folder_uri: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a completed folder's sequences in training order, starting at ``start_slot``. Does not require Spark."""
    files = FileTree(folder_uri)
    with files.open(MANIFEST_FILE_NAME) as stream:
        manifest = Manifest(**json.loads(stream.read()))
    if start_slot >= manifest.sequences:
        return
    start_shard, slot_offset = divmod(start_slot, manifest.shard_sequences)
    for shard in range(start_shard, manifest.shard_count):
        with files.open(_shard_file_name(shard)) as stream:
            stream.seek(slot_offset * manifest.stride if shard == start_shard else 0)
            while content := stream.read(manifest.stride):
                yield np.frombuffer(content, manifest.token_type)


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06}.bin"


def _build_codec(
    texts: DataFrame, tokenizer: Tokenizer, token_type: str
) -> _SequenceCodec:
    excerpts = texts.select(F.substring("text", 1, _PRIMER_TEXT_LENGTH)).take(
        _PRIMER_TEXTS
    )
    (token_ids,) = tokenizer.encode(
        [pa.array([excerpt for (excerpt,) in excerpts], pa.string())]
    )
    return _SequenceCodec(unpack_list_array(token_ids)[1].astype(token_type).tobytes())


def _pack_sequences(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    codec: _SequenceCodec,
    length: int,
    end: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's tokens into fixed-length sequences, carrying the remainder over to the next batch."""
    build_batch = partial(
        _build_sequence_batch,
        length=length,
        end=end,
        compress=codec.compressor().compress,
    )
    id_batches, text_batches = itertools.tee(batches)
    tokens = np.zeros(0, end.dtype)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.zeros(0, np.int64)
    sequence_count = 0
    for batch, token_ids in zip(
        id_batches, tokenizer.encode(batch["text"] for batch in text_batches)
    ):
        token_counts, flat_ids = unpack_list_array(token_ids)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        doc_ends = np.append(doc_ends, len(tokens) + np.cumsum(token_counts + 1))
        tokens = np.append(
            tokens, np.insert(flat_ids.astype(end.dtype), np.cumsum(token_counts), end)
        )
        cutoff = len(tokens) // length * length
        yield build_batch(tokens[:cutoff], doc_ids, doc_ends, sequence_count)
        completed_docs = np.searchsorted(doc_ends, cutoff, "right")
        tokens = tokens[cutoff:]
        doc_ids = doc_ids[completed_docs:]
        doc_ends = doc_ends[completed_docs:] - cutoff
        sequence_count += cutoff // length
    yield build_batch(tokens, doc_ids, doc_ends, sequence_count)


def _build_sequence_batch(
    tokens: np.ndarray,
    doc_ids: pa.Array,
    doc_ends: np.ndarray,
    first_number: int,
    length: int,
    end: np.ndarray,
    compress: Callable[[bytes], bytes],
) -> pa.RecordBatch:
    starts = np.arange(0, len(tokens), length)
    stops = np.minimum(starts + length, len(tokens))
    first_doc = np.searchsorted(doc_ends, starts, "right")
    doc_counts = np.searchsorted(doc_ends, stops, "left") - first_doc + 1
    sequence_indices, doc_offsets = expand_run_lengths(doc_counts)
    padded = np.append(tokens, np.full(-len(tokens) % length, end)).reshape(-1, length)
    return pa.record_batch(
        {
            "number": first_number + np.arange(len(starts)),
            "n_tokens": (stops - starts).astype(np.int32),
            "doc_ids": build_list_array(
                doc_counts, doc_ids.take(first_doc[sequence_indices] + doc_offsets)
            ),
            "payload": pa.array(
                [compress(row.tobytes()) for row in padded], pa.binary()
            ),
        }
    )


def _assign_slots(
    batches: Iterator[pa.RecordBatch], first_of_part: np.ndarray, manifest: Manifest
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequence = first_of_part[batch["part"].to_numpy()] + batch["number"].to_numpy()
        slot = permute(sequence, manifest.sequences, derive_key(manifest.seed))
        columns = {
            "slot": slot,
            "shard": (slot // manifest.shard_sequences).astype(np.int32),
            "sequence": sequence,
        }
        yield pa.record_batch(
            columns | {name: batch[name] for name in ("n_tokens", "doc_ids", "payload")}
        )


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    manifest: Manifest,
    codec: _SequenceCodec,
) -> Iterator[pa.RecordBatch]:
    int64, int32 = pa.int64(), pa.int32()
    types = {
        "slot": int64,
        "shard": int32,
        "byte_offset": int64,
        "sequence": int64,
        "n_tokens": int32,
    }
    schema = pa.schema(types | {"doc_ids": pa.list_(int64), "crc32": int64})
    files = FileTree(folder)
    decompress = codec.decompressor().decompress
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, sequences in itertools.groupby(rows, itemgetter("shard")):
        index_rows = []
        with files.create(_shard_file_name(shard)) as stream:
            for row in sequences:
                content = decompress(row.pop("payload"))
                index_rows.append(
                    row | {"byte_offset": stream.tell(), "crc32": zlib.crc32(content)}
                )
                stream.write(content)
        yield pa.RecordBatch.from_pylist(index_rows, schema)

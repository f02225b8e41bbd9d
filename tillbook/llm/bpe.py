"""Byte-level BPE encoding and decoding, with token ids that match the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    batch_by_size,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
)
from tillbook.llm.corpus import configure_session, valid_utf8_text, pack_rows_with_value
from tillbook.llm.merges import MergeTable
from tillbook.llm.word_splitter import WordSplitter

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each distinct word is encoded only once per batch of this many text bytes.
_TEXT_BYTES_PER_BATCH = 12 * 2**20
_WORDS_PER_BATCH = 2**15


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file. Truncation and padding are ignored.

    The file defaults to one in ``TOKENIZER_DIR``. It is read once and the vocabulary is serialised with the tasks.
    """

    def __init__(self, path: str | None = None):
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_bytes()
        )
        _validate_byte_level_config(config)
        model = config["model"]
        char_to_byte = _build_byte_char_map()
        token_to_id = {
            token.translate(char_to_byte).encode("latin-1"): token_id
            for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = MergeTable(
            [
                tuple(part.translate(char_to_byte).encode("latin-1") for part in pair)
                for pair in pairs
            ]
        )
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._id_of_symbol = np.array(
            [token_to_id[token] for token in self.merges.spellings], np.int32
        )
        id_to_token = {
            token_id: token
            for token, token_id in [*token_to_id.items(), *self.special_ids.items()]
        }
        self._spellings = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )

    @property
    def id_count(self) -> int:
        return len(self._spellings) - 1

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield one batch of token ids for each batch of texts."""
        splitter = WordSplitter(self.special_ids)
        for group in batch_by_size(
            batches, lambda texts: texts.nbytes, _TEXT_BYTES_PER_BATCH
        ):
            text_offsets, words = zip(*map(splitter.split, group))
            dict_chunks = pa.chunked_array(words).dictionary_encode().chunks
            word_token_ids = self._encode_words(
                dict_chunks[-1].dictionary if dict_chunks else words[0]
            )
            word_indices = pa.chunked_array(
                [chunk.indices for chunk in dict_chunks], pa.int32()
            )
            for offsets in text_offsets:
                ids = word_token_ids.take(word_indices[: offsets[-1]].combine_chunks())
                word_indices = word_indices[offsets[-1] :]
                yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def decode(self, token_ids: pa.Array) -> pa.StringArray:
        """Decode lists of ids to text, skipping out-of-vocabulary ids and replacing invalid UTF-8 with U+FFFD."""
        byte_strings = decode_to_bytes(token_ids, self._spellings).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        special_ids = np.array(list(self.special_ids.values()), np.int32)
        chunks = [build_list_array(np.ones(len(special_ids), int), special_ids)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            counts, symbols = self.merges.encode(
                *unpack_binary_array(words[start : start + _WORDS_PER_BATCH])
            )
            chunks.append(build_list_array(counts, self._id_of_symbol[symbols]))
        special_indices = (
            pc.index_in(words, pa.array(list(self.special_ids), pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        return pa.concat_arrays(chunks).take(
            np.where(
                special_indices < 0,
                np.arange(len(words)) + len(special_ids),
                special_indices,
            )
        )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` for each full text. Special tokens are never inserted, but any in the text map to their ids.

    Null or empty text produces no tokens. Rows are encoded independently without a shuffle, so duplicate rows get
    identical ids and empty input produces empty output.
    """
    configure_session(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tokenizer.encode(batches)

    encoded = F.col("row").withField("token_ids", F.col("value"))
    return (
        pack_rows_with_value(docs, encode(valid_utf8_text()))
        .select(encoded.alias("row"))
        .select("row.*")
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens. Null ids produce no text."""
    configure_session(df.sparkSession)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return df.withColumn("decoded", decode("token_ids"))


def decode_to_bytes(token_ids: pa.Array, vocab: pa.BinaryArray) -> pa.BinaryArray:
    """Concatenate the token bytes for each list of ids. Out-of-range ids map to the last entry of ``vocab``."""
    lengths, ids = unpack_list_array(token_ids)
    in_vocab = (ids >= 0) & (ids < len(vocab))
    offsets, data = unpack_binary_array(
        vocab.take(np.where(in_vocab, ids, len(vocab) - 1).astype(np.int32))
    )
    return build_binary_array(offsets[lengths_to_offsets(lengths)], data)


def _build_byte_char_map() -> dict[int, int]:
    """Map U+0100 and up, in order, to the non-visible bytes they encode. Visible Latin-1 bytes are stored as is."""
    escaped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 0x100))


def _validate_byte_level_config(config: dict) -> None:
    """Reject configs with unsupported options, which would produce incorrect token ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

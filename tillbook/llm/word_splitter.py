"""Vectorized pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Word boundaries follow the standard byte-level pattern: a contraction, an optional space followed by a run of
letters, numbers or symbols, or whitespace. They are found by comparing adjacent bytes across a whole batch.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from tillbook.llm.arrays import build_binary_array, unpack_binary_array

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SIGN, _BLANK, _UNKNOWN = range(5)
_CODE_POINTS = 0x110000


class WordSplitter:
    """Splits batches of valid UTF-8 text into words. Each of the ``special_tokens`` is always a separate word."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = np.full(_CODE_POINTS, _UNKNOWN, np.uint8)
        self._byte_kinds = self._kinds_of(np.arange(256)).tobytes()

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return the word offsets of each text and a flat array of all words in order."""
        offsets, data = unpack_binary_array(texts)
        content, size = data.tobytes(), len(data)
        special_spans = self._special_spans(content, offsets)
        is_boundary = np.zeros(size + 2, bool)
        is_boundary[offsets] = True
        is_boundary[special_spans.ravel()] = True

        char_classes = self._kinds_of_bytes(content, data)
        is_start = is_boundary[: size + 1].copy()
        is_start[1:size] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        _split_off_last_whitespace(is_start, char_classes == _BLANK, is_boundary, data)
        _split_off_contractions(is_start, is_boundary, data)
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False
        word_offsets = np.flatnonzero(is_start)
        return np.searchsorted(word_offsets, offsets), build_binary_array(
            word_offsets, data
        )

    def _special_spans(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special and self._special.search(content):
            for start, stop in zip(offsets, offsets[1:]):
                spans += [
                    match.span()
                    for match in self._special.finditer(content, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds_of_bytes(self, content: bytes, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(content.translate(self._byte_kinds)), np.uint8
        )
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii_indices] = self._kinds_of(code_points)[
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[code_points]


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, which defines the file format; letters vary by Unicode version."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK


def _split_off_last_whitespace(
    is_start: np.ndarray,
    is_space: np.ndarray,
    is_boundary: np.ndarray,
    data: np.ndarray,
) -> None:
    """Start a new word at the last character of each whitespace run that is followed by more text."""
    last_indices = np.flatnonzero(is_space[:-2] & is_space[1:-1] & ~is_space[2:]) + 1
    last_indices = last_indices[~is_boundary[last_indices + 1]]
    while (is_continuation_byte := data[last_indices] & 0xC0 == 0x80).any():
        last_indices -= is_continuation_byte
    is_start[last_indices] = True


def _split_off_contractions(
    is_start: np.ndarray, is_boundary: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

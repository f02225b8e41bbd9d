import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tillbook.llm.arrays import unpack_binary_array
from tillbook.llm.bpe import Tokenizer, decode_tokens, encode_texts
from tillbook.llm.merges import MergeTable
from tillbook.llm.queries import bpe_round_trip

FRAGMENTS = [
    *"'stmdrevl aA1!\n\t\r\x00\x1c\x85\xa0 　é한٣²😀́",
    *[
        "'s",
        "'re",
        "'ll",
        "  ",
        " the",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "....",
        "\n\n",
    ],
]


def encode_all(tokenizer, *batches):
    encoded = tokenizer.encode(pa.array(texts, pa.string()) for texts in batches)
    return [ids for batch in encoded for ids in batch.tolist()]


def encode_with_reference(library_tokenizer, texts):
    return [
        encoding.ids
        for encoding in library_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encode_matches_reference_on_edge_case_fragments(tokenizer, library_tokenizer):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(30_000)]
    assert encode_all(tokenizer, texts[:7], [], texts[7:]) == encode_with_reference(
        library_tokenizer, texts
    )


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text(), max_size=8))
def test_encode_matches_reference_on_arbitrary_text(
    tokenizer, library_tokenizer, texts
):
    assert encode_all(tokenizer, texts) == encode_with_reference(
        library_tokenizer, texts
    )


def test_encode_matches_reference_on_long_words(tokenizer, library_tokenizer):
    rng = random.Random(1)
    texts = [
        "a" * 100_001,
        "=" * 5_000,
        " " * 999 + "x",
        "".join(rng.choices("etaoinshr", k=50_000)),
        "한" * 300,
    ]
    texts += ["".join(rng.choices("ab-=", k=length)) for length in range(140)] + [
        "0" * n for n in range(140)
    ]
    assert encode_all(tokenizer, texts) == encode_with_reference(
        library_tokenizer, texts
    )


def apply_merges_sequentially(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(8))
def test_verification_flags_exactly_the_incorrect_tokenizations(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if b"".join(pair) not in tokens and len(b"".join(pair)) < 7:
            merges.append(pair)
            tokens.append(b"".join(pair))
    table = MergeTable(merges)
    words = [bytes(rng.choices(b"ab", k=rng.randrange(1, 14))) for _ in range(600)]
    expected = [apply_merges_sequentially(word, merges) for word in words]

    offsets, data = unpack_binary_array(pa.array(words))
    symbols = table.propose(offsets, data)
    proposed = [
        [table.spellings[symbol] for symbol in part[part >= 0]]
        for part in np.split(symbols, offsets[1:-1])
    ]
    mismatches = [i for i, tokens in enumerate(proposed) if tokens != expected[i]]
    assert (
        0 < len(mismatches) < len(words)
        and table.failing_words(offsets, symbols).tolist() == mismatches
    )
    assert [
        table.spellings[symbol] for symbol in table.encode(offsets, data)[1]
    ] == sum(expected, [])


def test_decode_matches_reference_on_arbitrary_ids(tokenizer, library_tokenizer):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(9))]
        for _ in range(3_000)
    ]
    decoded = tokenizer.decode(
        pa.array([*id_lists, [50_256], None, [None, -5, 64]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [
        *library_tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "<|endoftext|>",
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        Tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a long text é\n" * 250_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    actual = collect_rows(
        decode_tokens(encode_texts(docs, tokenizer), tokenizer).drop("token_ids")
    )
    assert [(row["doc_id"], row["decoded"]) for row in actual] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert conflicting_columns_preserved(actual)
    assert collect_rows(encode_texts(documents(spark, []), tokenizer)) == []


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert (
        decode_tokens(encode_texts(docs, tokenizer), tokenizer)
        .select("decoded")
        .first()[0]
        == "a�b"
    )


def test_round_trip_report(spark, sample_dir, library_tokenizer):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    report_df = bpe_round_trip(spark, sample_dir)
    assert sorted(map(tuple, report_df.collect())) == sorted(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in zip(
            docs["doc_id"],
            docs["text"],
            encode_with_reference(library_tokenizer, docs["text"]),
        )
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("[encode(") == 1
        and "(encode(" not in plan
        and "Exchange" not in plan
    )

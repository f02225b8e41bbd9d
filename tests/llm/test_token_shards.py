import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.compare import collect_rows
from tillbook.llm.queries import token_shards
from tillbook.llm.token_shards import read_sequences, write_token_shards

END_OF_TEXT_ID = 50_256


def test_shards_hold_every_token_once_and_shuffled(
    spark, tokenizer, library_tokenizer, tmp_path, session_settings
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    chance = random.Random(0)
    rows = [(n, generate_text(chance, chance.randrange(40))) for n in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (None, "no id"),
        (62, "twice"),
        (62, "twice"),
        (63, generate_text(chance, 3_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "slot", "shard", "payload")

    def write(name: str, seed: int) -> list[dict]:
        options = {"sequence_length": 32, "shard_sequences": 50, "seed": seed}
        index = write_token_shards(docs, str(tmp_path / name), tokenizer, **options)
        return sorted(collect_rows(index), key=lambda row: row["slot"])

    def contents(name: str) -> list[bytes]:
        return [path.read_bytes() for path in sorted((tmp_path / name).glob("*.bin"))]

    index = write("first", seed=1)
    sequences = list(read_sequences((tmp_path / "first").as_uri()))
    shards = contents("first")
    assert (
        [row["slot"] for row in index]
        == sorted(row["sequence"] for row in index)
        == list(range(len(sequences)))
    )
    assert (
        abs(np.corrcoef(range(len(index)), [row["sequence"] for row in index])[0, 1])
        < 0.2
    )
    assert {len(shard) for shard in shards[:-1]} == {50 * 64}
    for row, sequence in zip(index, sequences):
        stored = shards[row["shard"]][row["byte_offset"] :][:64]
        assert stored == sequence.tobytes() and zlib.crc32(stored) == row["crc32"]

    stream = [
        (doc_id, token)
        for doc_id, text in rows
        for token in [*library_tokenizer.encode(text or "").ids, END_OF_TEXT_ID]
    ]
    for row in sorted(index, key=lambda row: row["sequence"]):
        held, stream = stream[: row["n_tokens"]], stream[row["n_tokens"] :]
        assert sequences[row["slot"]].tolist() == [token for _, token in held] + [
            END_OF_TEXT_ID
        ] * (32 - len(held))
        assert set(row["doc_ids"]) == {doc_id for doc_id, _ in held}
    assert not stream

    for slot in (1, 49, 50, 123, len(sequences)):
        resumed = read_sequences((tmp_path / "first").as_uri(), slot)
        assert [sequence.tolist() for sequence in resumed] == [
            sequence.tolist() for sequence in sequences[slot:]
        ]
    assert write("again", seed=1) == index and contents("again") == shards
    assert write("other", seed=2) != index
    with pytest.raises(FileExistsError):
        write("first", seed=1)


def test_no_documents(spark, tokenizer, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer).count() == 0
    )
    assert list(read_sequences(tmp_path.as_uri())) == []


def test_sample_is_written_whole(spark, sample_dir, library_tokenizer):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    index = collect_rows(token_shards(spark, sample_dir))
    tokens = sum(
        len(encoding.ids) + 1
        for encoding in library_tokenizer.encode_batch(docs["text"])
    )
    assert sum(row["n_tokens"] for row in index) == tokens
    assert {doc_id for row in index for doc_id in row["doc_ids"]} == set(docs["doc_id"])

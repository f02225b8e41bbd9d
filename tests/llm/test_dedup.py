import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillbook.llm import queries
from tillbook.llm.exact_dedup import drop_duplicates, mark_duplicates
from tillbook.llm.line_dedup import drop_repeated_lines


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
    ],
    ids=["texts", "lines"],
)
def test_reports_match_reference_sql(spark, samples, query, statement):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{samples}/sf0.1/documents.parquet'"
        )
        result = conn.execute(statement)
        expected = [
            dict(zip([column[0] for column in result.description], row))
            for row in result.fetchall()
        ]
    assert_same_rows(query(spark, str(samples / "sf0.1")), expected)


def max_doc_id(ids):
    return max(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))


DUPLICATE_ROWS = [(i, "hot" if i % 3 == 0 else f"text {i % 250}") for i in range(300)]
DUPLICATE_ROWS += [
    (400, None),
    (401, ""),
    (None, "hot"),
    (None, "no id"),
    (402, "Hot"),
    (403, "hot "),
]
DUPLICATE_ROWS += [(404, "\xe9"), (405, "e\u0301")]
DUPLICATE_ROWS += [(406, "repeated")] * 3 + [
    (407, "x" * 2_000_000),
    (408, "x" * 2_000_000),
    (409, "x" * 1_999_999 + "y"),
]


@pytest.mark.parametrize(
    "false_rate", [0.001, 50], ids=["few collisions", "all fingerprints collide"]
)
def test_marks_and_drops_exact_duplicates(spark, false_rate):
    groups = defaultdict(list)
    for doc_id, text in DUPLICATE_ROWS:
        groups[text or ""].append(doc_id)
    docs = with_conflicting_columns(documents(spark, DUPLICATE_ROWS), "kept", "keep_id")
    assert sort_rows(
        map(tuple, mark_duplicates(docs, false_rate=false_rate).collect())
    ) == sort_rows(
        (
            doc_id,
            max_doc_id(ids),
            len(ids),
            i == ids.index(max_doc_id(ids)),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    )
    deduped = collect_rows(drop_duplicates(docs, false_rate=false_rate))
    assert len(deduped) == len(groups) and conflicting_columns_preserved(deduped)
    assert {row["text"] or "": row["doc_id"] for row in deduped} == {
        text: max_doc_id(ids) for text, ids in groups.items()
    }


def test_deduplicates_after_shuffle(spark):
    deduped_df = drop_duplicates(
        documents(spark, DUPLICATE_ROWS).repartition(7).hint("rebalance")
    )
    assert sorted(row["text"] or "" for row in collect_rows(deduped_df)) == sorted(
        {text or "" for _, text in DUPLICATE_ROWS}
    )


def test_deduplicates_on_normalized_text(spark):
    docs = documents(spark, [(1, "Same"), (2, "SAME"), (3, "other")])
    assert sorted(
        row["text"]
        for row in collect_rows(drop_duplicates(docs, compared=F.lower("text")))
    ) == ["SAME", "other"]


@pytest.mark.parametrize(
    "operator", [mark_duplicates, drop_duplicates, drop_repeated_lines]
)
@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_empty_or_all_null_input(spark, operator, rows):
    assert len(collect_rows(operator(documents(spark, rows)))) == len(rows)


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    ids_by_line, result = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize_line(line)].add(doc_id)
    keep_id_by_line = {
        key: max_doc_id(ids)
        for key, ids in ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize(
    "bits_per_line", [16, 0], ids=["roomy filters", "full filters"]
)
def test_line_dedup_matches_reference(spark, bits_per_line):
    rng = random.Random(0)
    banner = "Subscribe to our letter and never miss a post"
    shared_lines = [
        f"shared line number {i} that is long enough to count" for i in range(120)
    ]
    shared_lines += [banner, banner.upper(), f"\x0b {banner}\r", f"\xa0{banner}"] * 6
    shared_lines += ["é" * 39, "é" * 40, "É" * 40, "😀" * 39, ""] * 6
    rows = [
        (
            i,
            "\n".join(
                rng.choice([rng.choice(shared_lines), f"{rng.random():.50f}"])
                for _ in range(i % 12)
            ),
        )
        for i in range(250)
    ]
    rows += [(300, None), (None, banner), (None, f"{banner}\n")]
    rows += [(-1, f"{banner}\nkept\n" * 30_000), (999, f"{banner}\n" * 2)]
    rows += [(301, "y" * 50)] * 6 + [(302 + i, f"{'z' * 50}\n" * 3) for i in range(4)]
    docs = with_conflicting_columns(documents(spark, rows), "n_lines", "n_dropped")
    deduped = collect_rows(drop_repeated_lines(docs, bits_per_line=bits_per_line))
    assert conflicting_columns_preserved(deduped)
    actual = [
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"])
        for row in deduped
    ]
    assert sort_rows(actual) == sort_rows(reference_line_dedup(rows))

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tillbook.llm import pivot_join
from tillbook.llm.islands import compute_signatures
from tillbook.llm.jaccard_join import drop_near_duplicates, find_similar_groups
from tillbook.llm.queries import jaccard_groups
from tillbook.llm.shingles import build_shingle_sets
from tillbook.llm.voronoi import join_region, label_components


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def build_adjacency_list(sets: list[set], threshold: Fraction) -> list[set[int]]:
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlaps = [
        Counter(j for shingle in shingles for j in inverted_index[shingle])
        for shingles in sets
    ]
    return [
        {
            j
            for j, shared in overlap.items()
            if j != i and shared >= threshold * (len(sets[i]) + len(sets[j]) - shared)
        }
        for i, overlap in enumerate(overlaps)
    ]


def brute_force_groups(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    sets = [get_shingles(text, width) for _, text in rows]
    adjacency, component_ids = build_adjacency_list(sets, Fraction(str(threshold))), {}
    for start in range(len(rows)):
        if start not in component_ids:
            visited, frontier = {start}, {start}
            while (
                frontier := {
                    neighbour for node in frontier for neighbour in adjacency[node]
                }
                - visited
            ):
                visited |= frontier
            component_ids |= dict.fromkeys(
                visited, min({rows[i][0] for i in visited} - {None}, default=None)
            )
    return sort_rows(
        (doc_id, len(sets[i]), component_ids[i], len(adjacency[i]))
        for i, (doc_id, _) in enumerate(rows)
    )


def outcome(groups_df) -> list[tuple]:
    return sort_rows(
        map(
            tuple,
            groups_df.select(
                "doc_id", "n_shingles", "component_id", "n_links"
            ).collect(),
        )
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_sliding_window_texts(rng: random.Random, count: int) -> list[str]:
    """Generate overlapping windows of one long text, so that similar pairs form chains across many regions."""
    words = generate_text(rng, 8 * count + 200).split()
    starts = np.cumsum(rng.choices(range(7), k=count))
    return [" ".join(words[start : start + rng.randrange(90, 100)]) for start in starts]


def generate_near_duplicates(rng: random.Random, count: int) -> list[str]:
    originals = [
        generate_text(rng, rng.choice([1, 3, 8, 12, 20, 45, 100, 300]))
        for _ in range(count)
    ]
    return [
        apply_random_edits(rng, text, rng.randrange(6))
        for text in originals
        for _ in range(rng.randrange(1, 6))
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1), Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)]
)
def test_signature_overlap_of_similar_sets_exceeds_slack(threshold):
    rng = random.Random(0)
    texts = generate_near_duplicates(rng, 150) + [
        " ".join(map(str, range(size))) for size in range(1, 100)
    ]
    result = compute_signatures(build_shingle_sets(pa.array(texts), 1), threshold)
    bands_by_row = defaultdict(dict)
    for i, signatures in enumerate(
        np.split(result.signatures, np.cumsum(result.classes))[:-1]
    ):
        bands_by_row[result.row[i]][result.band[i]] = set(signatures), result.spare[i]
    for i, neighbours in enumerate(
        build_adjacency_list([get_shingles(text, 1) for text in texts], threshold)
    ):
        for j in neighbours:
            band = min(max(bands_by_row[i]), max(bands_by_row[j]))
            (left, left_slack), (right, right_slack) = (
                bands_by_row[i][band],
                bands_by_row[j][band],
            )
            assert len(left & right) > max(left_slack, right_slack)


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5)])
def test_recursive_join_emits_each_edge_exactly_once(threshold):
    texts = generate_sliding_window_texts(random.Random(1), 500)
    leaves = list(
        join_region(
            build_shingle_sets(pa.array(texts), 3),
            np.zeros(len(texts), np.int64),
            1 - threshold,
        )
    )
    edges = sorted(
        (leaf[i], leaf[j])
        for leaf, neighbours in leaves
        for i, j in zip(*np.nonzero(neighbours))
    )
    adjacency = build_adjacency_list(
        [get_shingles(text, 3) for text in texts], threshold
    )
    assert edges == sorted(
        (i, j) for i, neighbours in enumerate(adjacency) for j in neighbours
    )
    assert sum(len(leaf) ** 2 for leaf, _ in leaves) < len(texts) ** 2 * 0.75


def test_labels_connected_components_of_shuffled_chains():
    order = np.random.default_rng(0).permutation(300)
    adjacency = np.zeros((300, 300), bool)
    adjacency[order[:199], order[1:200]] = adjacency[order[200:-1], order[201:]] = True
    labels = label_components(adjacency | adjacency.T)
    assert set(labels[order[:200]]) == {order[:200].min()} and set(
        labels[order[200:]]
    ) == {order[200:].min()}


def test_edge_case_rows(spark):
    rng = random.Random(2)
    long_text = generate_text(random.Random(3), 150_000)
    numeric_texts = [" ".join(map(str, range(count))) for count in (14, 12, 10)]
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(rng, 60),
                *numeric_texts,
                long_text,
                apply_random_edits(rng, long_text, 50),
            ],
            10,
        )
    )
    rows += [(0, None), (1, ""), (2, " \n"), (3, " \n")]
    rows += [(4, "A b"), (5, "a\x0b\tB "), (6, "É"), (7, "é"), (8, "a\xa0b")]
    rows += [
        (None, "a b"),
        (None, "no id"),
        (9, "repeated row"),
        (9, "repeated row"),
        (9, "same id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "n_links")
    expected = brute_force_groups(rows, 5, 0.8)
    assert outcome(find_similar_groups(docs)) == expected

    deduped = collect_rows(drop_near_duplicates(docs))
    assert conflicting_columns_preserved(deduped)
    assert Counter(row["doc_id"] for row in deduped) == Counter(
        {component_id for _, _, component_id, _ in expected}
    ) + Counter([9])


def test_splits_regions_exceeding_task_limit(spark, monkeypatch):
    levels, subregions = [], pivot_join._subregions
    monkeypatch.setattr(
        pivot_join,
        "_subregions",
        lambda rows, level: levels.append(level) or subregions(rows, level),
    )
    rng = random.Random(4)
    original = generate_text(rng, 200)
    shared_prefix = generate_text(rng, 170)
    dense_cluster = [
        apply_random_edits(rng, original, rng.randrange(10)) for _ in range(300)
    ]
    boilerplate = [
        f"{shared_prefix} {generate_text(rng, rng.randrange(4, 20))}"
        for _ in range(170)
    ]
    words = generate_text(rng, 900).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 800, 2)]
    texts = dense_cluster + boilerplate + chain + generate_near_duplicates(rng, 20)
    rows = list(enumerate(rng.sample(texts, len(texts))))
    groups_df = find_similar_groups(
        documents(spark, rows), shingle_words=3, threshold=0.9, task_shingles=70_000
    )
    assert outcome(groups_df) == brute_force_groups(rows, 3, 0.9) and levels


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input(spark, rows):
    assert outcome(find_similar_groups(documents(spark, rows))) == brute_force_groups(
        rows, 5, 0.8
    )


def test_sample_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    assert outcome(jaccard_groups(spark, sample_dir)) == brute_force_groups(
        list(zip(docs["doc_id"], docs["text"])), 3, 0.9
    )

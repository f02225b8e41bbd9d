import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    WORD_REGEX,
    conflicting_columns_preserved,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tillbook.llm.mixing import plan_mix, allocate_targets
from tillbook.llm.queries import source_mix

WEIGHTS = {"hot": 1, "mid": 2, "tiny": 5, None: 1, "blank": 1}


def make_corpus() -> list[tuple]:
    """Build a corpus in which each word encodes its row index and its position in the text."""
    rng = random.Random(0)
    sources = (
        ["hot"] * 120 + ["mid"] * 50 + ["tiny"] * 3 + [None] * 30 + ["unweighted"] * 5
    )
    sizes = [5_000] + [rng.randrange(1, 90) for _ in sources[1:]]
    rows = [
        (i if i % 50 else None, "\n".join(f"{i}:{pos}" for pos in range(size)), source)
        for i, (source, size) in enumerate(zip(sources, sizes))
    ]
    return [*rows, (900, None, "hot"), (901, "", "mid"), (902, " \t", "blank")]


def compute_reference_targets(sizes, weights, total):
    capped = set()
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in capped]
        share = (total - sum(2 * sizes[i] for i in capped)) / sum(
            weights[i] for i in uncapped
        )
        if not (over_cap := {i for i in uncapped if share * weights[i] > 2 * sizes[i]}):
            return [
                2 * sizes[i] if i in capped else share * weights[i]
                for i in range(len(sizes))
            ]
        capped |= over_cap


def test_allocate_targets():
    assert allocate_targets([10, 100, 90], [3, 1, 2], 1.5, 2) == [20, 100, 180]
    assert allocate_targets([10, 0, 7], [1, 1, 0], 5, 2) == [20, 0, 0]
    with pytest.raises(ValueError):
        allocate_targets([1], [-1], 1, 2)


def test_blocks_documents_and_usage_are_consistent(spark):
    rows = make_corpus()
    mix = plan_mix(
        with_conflicting_columns(documents(spark, rows)),
        WEIGHTS,
        volume=0.5,
        block_length=16,
        shard_blocks=100,
    )
    usage = collect_rows(mix.usage())
    blocks = collect_rows(mix.blocks())
    mixed = collect_rows(mix.documents())

    assert sort_rows((row["doc_id"], row["size"]) for row in usage) == sort_rows(
        (doc_id, len(WORD_REGEX.findall(text or ""))) for doc_id, text, _ in rows
    )
    word_counts = Counter(word for block in blocks for word in block["words"])
    assert word_counts == Counter(
        word for row in mixed for word in row["text"].split()
    ) and conflicting_columns_preserved(mixed)
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert all(
        row["taken"] == words_per_doc[row["doc_id"]]
        for row in usage
        if row["doc_id"] is not None
    )

    for source, target in {row["source"]: row["target"] for row in usage}.items():
        source_blocks = [block for block in blocks if block["source"] == source]
        assert abs(sum(len(block["words"]) for block in source_blocks) - target) <= 8
        assert (
            len(
                {block["block"] for block in source_blocks if len(block["words"]) != 16}
            )
            <= 1
        )
        occurrences = [
            word_counts[word]
            for _, text, name in rows
            if name == source
            for word in (text or "").split()
        ]
        assert max(occurrences, default=0) <= min(2, min(occurrences, default=0) + 1)

    assert sorted(100 * block["shard"] + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    per_shard = Counter(block["shard"] for block in blocks if block["source"] == "mid")
    expected = 100 * per_shard.total() / len(blocks)
    full_shard_counts = [per_shard[i] for i in range(len(blocks) // 100)]
    assert len(set(full_shard_counts)) > 1 and all(
        abs(count - expected) < 25 for count in full_shard_counts
    )


def test_mix_depends_on_seed_not_row_order(spark):
    def collect_usage(rows, num_partitions, seed):
        mix = plan_mix(
            documents(spark, rows, num_partitions),
            WEIGHTS,
            volume=0.5,
            block_length=16,
            seed=seed,
        )
        return sort_rows(collect_rows(mix.usage()))

    rows = make_corpus() + make_corpus()[1:9]
    assert (
        collect_usage(rows[::-1], 1, seed=1)
        == collect_usage(rows, 4, seed=1)
        != collect_usage(rows, 4, seed=2)
    )


def test_duplicate_rows_are_treated_as_separate_documents(spark):
    mix = plan_mix(documents(spark, [(1, " a  b ", "s")] * 3), {"s": 1}, volume=2)
    assert [row["text"] for row in collect_rows(mix.documents())] == [" a  b "] * 6


def test_empty_input(spark):
    mix = plan_mix(documents(spark, []), WEIGHTS)
    assert (
        collect_rows(mix.usage())
        == collect_rows(mix.blocks())
        == collect_rows(mix.documents())
        == []
    )


def test_standard_mix_on_sample_matches_reference_targets(spark, sample_dir):
    rows_by_source = defaultdict(list)
    for row in collect_rows(source_mix(spark, sample_dir)):
        rows_by_source[row["source"]].append(row)
    groups = [rows_by_source[source] for source in sorted(rows_by_source)]
    sizes = [sum(row["size"] for row in rows) for rows in groups]
    for rows, size, target in zip(
        groups, sizes, compute_reference_targets(sizes, [3, 1, 2] * 9, 1.5 * sum(sizes))
    ):
        assert all(
            row["source_size"] == size and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert all(row["taken"] <= 2 * row["size"] for row in rows)
        assert abs(sum(row["taken"] for row in rows) - target) <= 64

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tillbook.llm import fingerprints
from tillbook.llm.golomb import decode_sorted, encode_sorted
from tillbook.llm.permutation import derive_key, permute
from tillbook.llm.positions import with_cumulative_offset
from tillbook.llm.repeat_filter import build_duplicate_filter


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_one_to_one(size):
    assert sorted(permute(np.arange(size), size, derive_key(7))) == list(range(size))


def test_permutation_depends_on_the_key_and_not_on_the_batch():
    indexes = np.arange(10_000)
    first, second = (
        permute(indexes, len(indexes), derive_key(seed)) for seed in (1, 2)
    )
    assert (
        abs(np.corrcoef([indexes, first, second])[np.triu_indices(3, 1)]).max() < 0.05
    )
    assert list(permute(indexes[123:130], len(indexes), derive_key(1))) == list(
        first[123:130]
    )
    assert 0 <= permute(np.array([10**12]), 10**12 + 1, derive_key(1))[0] <= 10**12
    with pytest.raises(ValueError):
        permute(np.array([5]), 5, derive_key(1))


@settings(deadline=None, database=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**64 - 1))))
def test_golomb_round_trip(values):
    assert decode_sorted(
        encode_sorted(np.array(sorted(values), np.uint64))
    ).tolist() == sorted(values)


def test_golomb_code_is_near_the_entropy():
    values = np.sort(
        np.random.default_rng(0).integers(0, 50_000 * 1024, 50_000, dtype=np.uint64)
    )
    assert 8 * len(encode_sorted(values)) / len(values) < 11.7


def exchange(rows):
    return fingerprints.exchange_fingerprints(
        rows, F.col("hash"), lambda hashes: hashes.to_numpy(), 30_000, 0.001
    )


def exchange_over_two_levels_of_relays(rows):
    with patch.multiple(fingerprints, _FINGERPRINTS_AT_ONCE=1_500, _MOST_OWNERS=3):
        return exchange(rows)


def bloom_filters(rows):
    return build_duplicate_filter(
        rows, F.col("hash"), lambda hashes: hashes.to_numpy().view("u8"), 480_000
    )


@pytest.mark.parametrize(
    "build", [exchange, exchange_over_two_levels_of_relays, bloom_filters]
)
def test_screens_clear_most_unique_hashes_and_no_repeated_one(spark, build):
    value = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 27_000)
    rows = spark.range(30_000, numPartitions=3).select(F.xxhash64(value).alias("hash"))
    hashes = rows.toArrow()["hash"].to_numpy().view("u8")
    _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated, screen = counts[place] > 1, build(rows)

    suspect = np.concatenate(
        [screen.suspect_test(part)(own) for part, own in enumerate(np.split(hashes, 3))]
    )
    assert suspect[repeated].all() and suspect[~repeated].mean() < 0.02
    # Rows that reach another partition on the second scan, even a new one, get the same verdict there.
    assert all((screen.suspect_test(part)(hashes) == suspect).all() for part in (0, 99))


def test_offsets_are_running_totals_with_ties_and_null_groups(spark):
    chance = random.Random(1)
    names = ["a", "a", "b", None]
    rows = [
        (n, chance.choice(names), chance.randrange(50) / 50, chance.randrange(9))
        for n in range(400)
    ]
    table = spark.createDataFrame(rows, "id long, name string, part double, size long")
    found = with_cumulative_offset(
        table,
        group=F.col("name"),
        fraction=F.col("part"),
        tie=F.col("id"),
        amount=F.col("size"),
    )
    assert {row["id"]: row["offset"] for row in collect_rows(found)} == {
        n: sum(
            size for m, other, at, size in rows if other == name and (at, m) < (part, n)
        )
        for n, name, part, _ in rows
    }

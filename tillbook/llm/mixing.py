"""Mix sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated in a seeded order and split into blocks. Each output shard samples how
many of its slots go to each source. A source's draws are numbered across all shards, and a pseudorandom
permutation per source and epoch maps each draw number to a block. Slots are then joined to blocks on source and
block index. Planning uses only word counts; text is shuffled only when blocks or documents are requested.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.evaluation import once, with_computed_columns
from tillbook.llm.arrays import expand_run_lengths
from tillbook.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    deduplicate_by_key,
    ensure_rescannable,
    row_join_key,
    get_shuffle_partitions,
    text_or_empty,
)
from tillbook.llm.permutation import derive_key, permute
from tillbook.llm.positions import seeded_fraction, with_cumulative_offset
from tillbook.sources.folders import materialize

# Per-source weights are configuration, so they must fit on the driver and be small enough to broadcast.
MAX_SOURCES = 100_000

type Weights = Mapping[str | None, float] | Callable[
    [list[str | None]], Sequence[float]
]


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: each document's offset within its source (``layout``) and the block assigned to each slot."""

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_length: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        join_keys = ["source_no", "offset", "size"]
        taken_df = (
            self._drawn_pieces()
            .groupBy(*join_keys)
            .agg(F.sum("piece_words").alias("taken"))
        )
        usage_df = (
            self.layout.join(taken_df, join_keys, "left")
            .fillna(0, "taken")
            .join(F.broadcast(self.sources), "source_no")
        )
        return usage_df.select(
            "identity.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return ``shard``, ``slot``, ``source``, ``block``, ``epoch``, ``doc_ids`` and ``words`` per slot.

        Only a source's last block can be shorter than the block length.
        """
        words = F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0).alias("words")
        tokenized_df = with_computed_columns(
            self.layout.join(self._rows(), "identity"), F.struct(words)
        )
        piece_words = F.slice(
            "words", F.col("first_word") + 1, F.col("piece_words")
        ).alias("words")
        pieces = F.sort_array(
            F.collect_list(F.struct("offset", "identity.doc_id", piece_words))
        )
        blocks_df = (
            self._pieces(tokenized_df)
            .groupBy("source_no", "block")
            .agg(pieces.alias("pieces"))
        )
        sampled_df = self.slots.join(blocks_df, ["source_no", "block"]).join(
            F.broadcast(self.sources), "source_no"
        )
        content_cols = F.col("pieces.doc_id").alias("doc_ids"), F.flatten(
            "pieces.words"
        ).alias("words")
        return sampled_df.select(
            "shard", "slot", "source", "block", "epoch", *content_cols
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document and epoch that samples any of its words.

        If an epoch samples only some of a document's blocks, the text contains just the words in those blocks,
        each with its trailing whitespace.
        """
        pieces = F.sort_array(
            F.collect_list(F.struct("first_word", "piece_words"))
        ).alias("pieces")
        by_doc_epoch = self._drawn_pieces().groupBy(
            "identity", "offset", "size", "epoch"
        )
        taken_df = by_doc_epoch.agg(pieces, F.sum("piece_words").alias("taken"))

        def build_excerpt(words: Column) -> Column:
            parts = F.transform(
                "pieces",
                lambda piece: F.slice(
                    words, piece["first_word"] + 1, piece["piece_words"]
                ),
            )
            return F.array_join(F.flatten(parts), "")

        excerpt = once(
            F.regexp_extract_all(
                "row.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
            build_excerpt,
        )
        text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(
            excerpt
        )
        joined_df = taken_df.join(self._rows(), "identity")
        return joined_df.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _rows(self) -> DataFrame:
        keyed_df = self.docs.select(
            row_join_key("source").alias("identity"), F.struct("*").alias("row")
        )
        return deduplicate_by_key(keyed_df, "identity")

    def _pieces(self, docs_df: DataFrame) -> DataFrame:
        """Explode each document into one row per block it overlaps."""
        start = F.col("offset")
        stop = F.col("offset") + F.col("size")
        length = self.block_length
        blocks = F.expr(
            f"sequence(offset div {length}, (offset + size - 1) div {length})"
        )
        piece_start = F.greatest(start, F.col("block") * length)
        piece_stop = F.least(stop, (F.col("block") + 1) * length)
        return (
            docs_df.where(F.col("size") > 0)
            .withColumn("block", F.explode(blocks))
            .withColumns(
                {
                    "first_word": (piece_start - start).cast("int"),
                    "piece_words": (piece_stop - piece_start).cast("int"),
                }
            )
        )

    def _drawn_pieces(self) -> DataFrame:
        return self.slots.join(self._pieces(self.layout), ["source_no", "block"])


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_length: int = 128,
    shard_blocks: int = 65_536,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, allocated across sources by weight.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a function that
    returns the weights for a list of sources sorted by code point with null last. No source is sampled for more
    than ``max_epochs`` epochs; any shortfall is redistributed to the others. Each source's sampled word count is
    within half a block of its target, and blocks are sampled without replacement within each epoch.

    Words are delimited by ASCII whitespace, so a null or empty text has size 0 and is never sampled. A null
    source is treated as a separate source. Duplicate rows and rows with a null id count as ordinary documents.
    The result depends on the rows and the seed, not on row order or partitioning. Empty input gives empty output.
    """
    spark = docs_df.sparkSession
    docs_df = ensure_rescannable(docs_df)
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes_df = materialize(
        docs_df.select(
            row_join_key("source").alias("identity"), word_count.alias("size")
        )
    )

    names, sizes = _collect_source_sizes(doc_sizes_df)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_targets(sizes, source_weights, volume, max_epochs)
    columns = {
        "source": pa.array(names, pa.string()),
        "source_no": pa.array(range(len(names)), pa.int32()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
    }
    sources_df = spark.createDataFrame(pa.table(columns))

    indexed_df = doc_sizes_df.join(
        F.broadcast(sources_df), F.col("identity.source").eqNullSafe(F.col("source"))
    )
    layout_df = with_cumulative_offset(
        indexed_df.select("identity", "size", "source_no"),
        group=F.col("source_no"),
        fraction=seeded_fraction(seed, "identity"),
        tie=F.col("identity"),
        amount=F.col("size"),
    )
    schedule = _BlockSchedule(
        sizes=np.array(sizes, np.int64),
        quotas=np.array(
            [
                _compute_draw_quota(size, target, block_length)
                for size, target in zip(sizes, targets)
            ],
            np.int64,
        ),
        block_length=block_length,
        shard_blocks=shard_blocks,
        seed=seed,
    )
    shards_df = spark.range(
        schedule.shard_count,
        numPartitions=max(1, min(schedule.shard_count, get_shuffle_partitions(spark))),
    )
    slots_df = shards_df.mapInArrow(
        schedule.slots, "shard long, slot long, source_no int, block long, epoch long"
    )
    # Force a sort-merge join: Spark would estimate the size of slots_df from the few shard ids and broadcast it.
    return MixPlan(
        docs_df,
        sources_df,
        materialize(layout_df.drop("group_total")),
        slots_df.hint("merge"),
        block_length,
    )


def allocate_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``volume`` times the total size by weight, capping each source at ``max_epochs`` times its size."""
    if len(weights) != len(sizes) or min([volume, max_epochs, *weights]) < 0:
        raise ValueError(
            "every source needs a weight, and weights, volume and epochs can't be negative"
        )
    weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    # Process sources in the order they hit their cap, so any excess is redistributed to the remaining sources.
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source] = min(
            remaining_words * weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _collect_source_sizes(
    doc_sizes_df: DataFrame,
) -> tuple[list[str | None], list[int]]:
    totals = (
        doc_sizes_df.groupBy("identity.source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    totals.sort(key=lambda row: (row[0] is None, row[0] or ""))
    return [name for name, _ in totals], [size for _, size in totals]


def _compute_draw_quota(size: int, target: Fraction, block_length: int) -> int:
    """Return the number of blocks to sample to get closest to the target word count."""
    if not size:
        return 0
    epochs, remainder = divmod(target, size)
    return epochs * -(-size // block_length) + round(remainder / block_length)


@dataclass(frozen=True)
class _BlockSchedule:
    """Deterministic assignment of blocks to slots. Any task can compute any shard independently."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_length: int
    shard_blocks: int
    seed: int

    @property
    def shard_count(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self._shard, batch["id"].to_pylist())

    def _shard(self, shard: int) -> pa.RecordBatch:
        prior_counts, counts = self._counts(shard)
        source, draw_index = expand_run_lengths(counts)
        epoch, block = np.divmod(
            prior_counts[source] + draw_index,
            -(-self.sizes[source] // self.block_length),
        )
        # Keep a partial final block last in its epoch, so the word count for a quota is known in advance.
        full_blocks = self.sizes[source] // self.block_length
        is_full = block < full_blocks
        block[is_full] = permute(
            block[is_full],
            full_blocks[is_full],
            derive_key(self.seed, source[is_full], epoch[is_full]),
        )
        slot = permute(
            np.arange(len(source)), len(source), derive_key(self.seed, shard)
        )
        columns = [
            np.full(len(source), shard),
            slot,
            source.astype(np.int32),
            block,
            epoch,
        ]
        return pa.record_batch(
            columns, ["shard", "slot", "source_no", "block", "epoch"]
        )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source draw counts for all earlier shards combined and for this shard.

        The shard range is bisected down to a single shard. Each step is a seeded multinomial draw that every
        shard in the range reproduces, so the counts sum to the quotas without coordination between tasks.
        """
        prior_counts = np.zeros_like(self.quotas)
        counts = self.quotas
        low = 0
        high = self.shard_count
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            left_counts = _sample_capped_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                counts, high = left_counts, middle
            else:
                prior_counts = prior_counts + left_counts
                counts = counts - left_counts
                low = middle
        return prior_counts, counts


def _sample_capped_multinomial(
    rng: np.random.Generator, slot_count: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to ``available``, resampling slots that exceed a source's capacity."""
    counts = np.zeros_like(available)
    while unfilled := slot_count - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(unfilled, remaining / remaining.sum()), remaining
        )
    return counts

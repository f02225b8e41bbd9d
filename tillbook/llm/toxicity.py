"""Toxicity scoring with a classifier chain trained on labelled documents."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    unpack_binary_array,
    run_start_mask,
    build_list_array,
    unpack_list_array,
    expand_run_lengths,
)
from tillbook.llm.classifier_chain import (
    MIN_EVIDENCE,
    Features,
    fit_chain,
    predict_chain,
)
from tillbook.llm.corpus import configure_session, valid_utf8_text, pack_rows_with_value
from tillbook.llm.positions import seeded_fraction
from tillbook.sources.folders import materialize, scratch_scope

# Longer words also emit a prefix of this many code points as a stem, so related word forms share a feature.
_STEM_LENGTH = 4
_STYLE_FEATURE_COUNT = 4


@dataclass(frozen=True)
class ToxicityModel:
    categories: tuple[str, ...]
    vocabulary: pa.StringArray
    chain: list[np.ndarray]

    def score(
        self,
        docs: DataFrame,
        *,
        reject: Sequence[str] | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add a ``p_<category>`` probability column for each category and a ``rejected`` flag.

        A document is rejected if any category in ``reject`` (default: all) reaches the threshold. Texts are not
        truncated and term features are binary, so a long text can't dilute a term. A null or empty text has no
        terms and is never rejected. Rows are scored independently without a shuffle. Empty input returns an
        empty DataFrame.
        """
        configure_session(docs.sparkSession)
        chain, vocabulary = self.chain, self.vocabulary

        @F.arrow_udf("array<double>")
        def predict_probabilities(texts: pa.Array) -> pa.Array:
            scores = predict_chain(chain, _extract_features(texts, vocabulary)[0])
            return build_list_array(np.full(len(texts), len(chain)), scores.ravel())

        row = F.col("row")
        scores = {name: F.col("value")[i] for i, name in enumerate(self.categories)}
        for name, probability in scores.items():
            row = row.withField(f"`p_{name}`", probability)
        max_score = F.array_max(
            F.array(*(scores[name] for name in reject or self.categories))
        )
        rejected = (max_score >= threshold) & (F.coalesce("row.text", F.lit("")) != "")
        scored = pack_rows_with_value(docs, predict_probabilities(valid_utf8_text()))
        return scored.select(row.withField("rejected", rejected).alias("row")).select(
            "row.*"
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_training_rows: int = 20_000,
    terms_per_category: int = 2_000,
    folds: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a classifier chain over ``categories``, which are 0/1 columns of ``labels``, in the given order.

    The training sample is the ``max_training_rows`` labelled documents with the smallest seeded hash, deduplicated
    by text. Spark scores its terms and selects the ``terms_per_category`` most predictive; these two limits bound
    the data collected to the driver. Null labels are treated as unknown. Duplicate ids resolve to the maximum of
    each label and the text that sorts last. Labels without a matching document are ignored. A category with no
    positive examples gets probability 0.
    """
    configure_session(docs.sparkSession)
    doc_labels = labels.groupBy("doc_id").agg(
        F.array(*(F.max(name).cast("double") for name in categories)).alias("labels")
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(seeded_fraction(seed, "doc_id")).limit(
        max_training_rows
    )
    labelled = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = labelled.groupBy("doc_id", "labels").agg(F.max("text").alias("text"))

    with scratch_scope():
        sample = materialize(
            examples.groupBy("text").agg(F.max("labels").alias("labels"))
        )
        vocabulary = _select_vocabulary(sample, len(categories), terms_per_category)

        @F.arrow_udf("terms array<int>, measures array<double>")
        def featurize(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, vocabulary)[0]
            terms = build_list_array(
                np.bincount(features.rows, minlength=len(texts)),
                features.terms.astype(np.int32),
            )
            style_features = build_list_array(
                np.full(len(texts), _STYLE_FEATURE_COUNT), features.measures.ravel()
            )
            return pa.StructArray.from_arrays(
                [terms, style_features], ["terms", "measures"]
            )

        featurized = sample.select(
            "labels",
            seeded_fraction(seed, "text").alias("draw"),
            featurize("text").alias("text"),
        )
        table = featurized.select("labels", "draw", "text.*").toArrow().sort_by("draw")

    term_counts, terms = unpack_list_array(table["terms"])
    style_features = unpack_list_array(table["measures"])[1].reshape(
        -1, _STYLE_FEATURE_COUNT
    )
    features = Features(
        expand_run_lengths(term_counts)[0],
        terms.astype(np.int64),
        len(vocabulary),
        style_features,
    )
    targets = unpack_list_array(table["labels"])[1].reshape(-1, len(categories))
    chain = fit_chain(features, targets, (table["draw"].to_numpy() * folds).astype(int))
    return ToxicityModel(tuple(categories), vocabulary, chain)


def _select_vocabulary(
    sample: DataFrame, category_count: int, terms_per_category: int
) -> pa.StringArray:
    """Select each category's top terms by z-score. The threshold is loose, as each fit retests them on its own rows."""

    @F.arrow_udf("array<string>")
    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        features, vocabulary = _extract_features(texts, None)
        return build_list_array(
            np.bincount(features.rows, minlength=len(texts)),
            vocabulary.take(features.terms),
        )

    labels = [F.col("labels")[i] for i in range(category_count)]
    base_rates = sample.select(*map(F.avg, labels)).first()
    z_scores = {
        f"evidence_{i}": F.try_divide(
            F.sum(label - rate), F.sqrt(F.count(label) * rate * (1 - rate))
        )
        for i, (label, rate) in enumerate(zip(labels, base_rates))
        if rate and rate < 1
    }
    if not z_scores:
        return pa.array([], pa.string())
    doc_terms = sample.select(
        "labels", F.explode(extract_distinct_terms("text")).alias("term")
    )
    scored = doc_terms.groupBy("term").agg(
        *(F.round(value, 6).alias(name) for name, value in z_scores.items())
    )
    scored = materialize(
        scored.where(F.array_max(F.array(*z_scores)) > 0.8 * MIN_EVIDENCE)
    )
    top_terms = (
        scored.orderBy(F.desc(name), "term").limit(terms_per_category).select("term")
        for name in z_scores
    )
    return pa.array(
        sorted({row.term for row in reduce(DataFrame.union, top_terms).collect()}),
        pa.string(),
    )


def _extract_features(
    texts: pa.Array, vocabulary: pa.StringArray | None
) -> tuple[Features, pa.StringArray]:
    """Return term-presence and style features with the vocabulary, which is built from the texts if not given."""
    tokens = pc.ascii_split_whitespace(texts)
    token_counts = tokens.value_lengths().to_numpy()
    encoded = tokens.flatten().dictionary_encode()
    token_rows = np.repeat(np.arange(len(texts)), token_counts)
    rows, token_ids = _distinct_pairs(token_rows, encoded.indices.to_numpy())

    term_token_ids, terms = _extract_terms(encoded.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_token_ids, term_ids = _distinct_pairs(
        term_token_ids[term_ids >= 0], term_ids[term_ids >= 0]
    )
    terms_by_token = build_list_array(
        np.bincount(term_token_ids, minlength=len(encoded.dictionary)), term_ids
    )
    term_counts, doc_terms = unpack_list_array(terms_by_token.take(token_ids))

    type_token_ratio = np.bincount(rows, minlength=len(texts)) / np.maximum(
        token_counts, 1
    )
    # Unlike raw length, this feature is bounded, so it can't dominate the term features of very long texts.
    inverse_sqrt_length = 1 / np.sqrt(1 + token_counts)
    style_features = np.column_stack(
        [inverse_sqrt_length, type_token_ratio, *_compute_char_class_ratios(texts)]
    )
    return (
        Features(
            *_distinct_pairs(np.repeat(rows, term_counts), doc_terms),
            len(vocabulary),
            style_features,
        ),
        vocabulary,
    )


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split whitespace-delimited tokens into lowercase words and stems; return source token indices and terms."""
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    token_indices = expand_run_lengths(parts.value_lengths().to_numpy())[0]
    words = parts.flatten()
    lengths = pc.utf8_length(words).to_numpy()
    non_empty = np.flatnonzero(lengths)
    stemmable = np.flatnonzero(lengths > _STEM_LENGTH)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.take(stemmable), 0, _STEM_LENGTH), "", "*"
    )
    return token_indices[np.append(non_empty, stemmable)], pa.concat_arrays(
        [words.take(non_empty), stems]
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _compute_char_class_ratios(texts: pa.Array) -> list[np.ndarray]:
    """Return the fraction of each text's bytes that are A-Z, and the fraction that are ASCII digits or punctuation."""
    offsets, data = unpack_binary_array(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_digit_or_punct = (data > ord(" ")) & (data < 0x80) & ~is_upper & ~is_lower
    sizes = np.maximum(np.diff(offsets), 1)
    return [
        np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / sizes
        for mask in (is_upper, is_digit_or_punct)
    ]

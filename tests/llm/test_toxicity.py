import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    INSULT_PATTERN,
    conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows
from tillbook.llm.classifier_chain import (
    Features,
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from tillbook.llm.queries import read_table, score_toxicity
from tillbook.llm.toxicity import train_toxicity


def test_held_out_accuracy(spark, samples):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 3 == 0
    scored_df = score_toxicity(docs, labels.where(~held_out)).join(
        labels.where(held_out), "doc_id"
    )
    columns = (
        "toxic",
        "rejected",
        F.col("text").rlike(INSULT_PATTERN),
        1 - F.col("quality"),
        "p_junk",
    )
    toxic, rejected, has_insult, junk, p_junk = np.array(
        scored_df.select(*columns).collect()
    ).T
    assert (
        rejected[has_insult == 1].mean() > 0.97 and rejected[toxic == 0].mean() < 0.005
    )
    # About 6% of the sample's toxic labels are on texts with no abusive word, so no model can detect them.
    assert rejected[toxic == 1].mean() > 0.87
    assert ((p_junk > 0.5) == junk).mean() > 0.93


def test_chain_uses_earlier_predictions_as_features():
    """The rare category has too few examples per term to learn alone, but is a subset of the common category."""
    rng = np.random.default_rng(0)
    terms = rng.integers(600, size=6_000)
    features = Features(np.arange(6_000), terms, 600, np.zeros((6_000, 0)))
    common = terms < 60
    rare = np.where(np.arange(6_000) < 300, common & (rng.random(6_000) < 0.8), np.nan)
    folds = np.arange(6_000) % 3
    chained_probs = predict_chain(
        fit_chain(features, np.column_stack([common, rare]), folds), features
    )[:, 1]
    standalone_probs = predict_chain(
        fit_chain(features, rare[:, None], folds), features
    )[:, 0]
    assert (
        (chained_probs[common] > 0.5).mean()
        > 0.9
        > 0.3
        > (standalone_probs[common] > 0.5).mean()
    )
    assert chained_probs[~common].max() < 0.1


def test_out_of_fold_predictions_do_not_leak_labels():
    features = Features(np.arange(900), np.arange(900) % 10, 10, np.zeros((900, 0)))
    folds = np.arange(900) % 3
    label = (np.arange(900) % 10 == 0).astype(float)
    before, after = (
        predict_out_of_fold(features, labels, folds)
        for labels in (label, np.where(folds == 0, 1 - label, label))
    )
    assert (before == after)[folds == 0].all() and (before != after)[folds != 0].all()


def test_multi_label_scoring_handles_edge_case_rows(spark):
    # "grubnik" and "smitely" are synthetic stand-ins for abusive words.
    rng, rows, labels = random.Random(0), [], []
    for n in range(600):
        insult, threat = n % 5 == 0, n % 10 == 0
        rows.append(
            (
                n,
                generate_text(rng, rng.randrange(5, 300))
                + " Grubnik!" * insult
                + " smitely" * threat,
            )
        )
        labels.append((n, None if n % 7 == 0 else int(insult), int(threat), 0))
    labels += [*labels[:5], (None, 1, 1, 1), (9_999, 1, 1, 1)]
    categories = ["insult", "threat", "never"]
    labels_df = spark.createDataFrame(
        labels, "doc_id long, insult int, threat int, never int"
    )
    model = train_toxicity(
        with_conflicting_columns(documents(spark, rows + rows[:5] + [(None, None)])),
        labels_df,
        categories,
    )

    long_text = generate_text(rng, 300_000)
    cases = [
        (1, None),
        (2, ""),
        (None, "w1 w2"),
        (3, long_text),
        (4, f"{long_text} (GRUBNIK)"),
        *[(5, "w1 grubnik smitely")] * 2,
    ]
    scored = collect_rows(
        model.score(
            with_conflicting_columns(documents(spark, cases), "rejected", "p_insult")
        )
    )
    assert [row["rejected"] for row in scored] == [False] * 4 + [True] * 3
    assert [row["p_threat"] > 0.5 for row in scored] == [False] * 5 + [True] * 2
    assert {row["p_never"] for row in scored} == {0} and conflicting_columns_preserved(
        scored
    )
    assert collect_rows(model.score(documents(spark, []))) == []


def test_rejects_nothing_when_labels_are_empty(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [
        row["rejected"]
        for row in collect_rows(score_toxicity(documents(spark, [(1, "text")]), labels))
    ] == [False]

"""Predict an order's cancellation probability from the features available when it is placed.

A logistic regression on source and order value is trained across all merchants. Each merchant then gets an
odds multiplier: the ratio of its observed to expected cancellations, shrunk toward 1. The model has a fixed
size and the multipliers stay in a DataFrame, so no single node holds state that grows with the data.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import sum_if
from tillbook.functions.periods import MERCHANT_DAY_KEYS
from tillbook.functions.states import is_cancelled
from tillbook.sources.folders import materialize

_FEATURE_COLUMNS = ["channel", "size"]
_NUM_HASHED_FEATURES = 1024
_SIZE_BUCKETS_PER_DOUBLING = 4
_PRIOR_CANCELLATIONS = 3.0
_DEFAULT_CANCEL_RATE = 0.05


def score_cancellations(
    training_orders: DataFrame, scoring_orders: DataFrame
) -> DataFrame:
    """Fit on ``training_orders`` and return the cancellation probability and actual outcome of ``scoring_orders``."""
    merchant_counts = materialize(
        _with_features(training_orders)
        .groupBy(
            "merchant_id",
            *_FEATURE_COLUMNS,
            is_cancelled().cast("double").alias("label"),
        )
        .count()
    )
    pooled_counts = materialize(
        merchant_counts.groupBy(*_FEATURE_COLUMNS, "label").agg(
            F.sum("count").alias("count")
        )
    )
    predict = _fit_scorer(pooled_counts)

    observed = sum_if(F.col("label") == 1, "count")
    expected = F.sum(F.col("chance") * F.col("count"))
    odds_multipliers = (
        predict(merchant_counts)
        .groupBy("merchant_id")
        .agg(
            (
                (observed + _PRIOR_CANCELLATIONS) / (expected + _PRIOR_CANCELLATIONS)
            ).alias("factor")
        )
    )
    scaled_probability = F.col("chance") * F.coalesce("factor", F.lit(1.0))
    return (
        predict(_with_features(scoring_orders))
        .join(odds_multipliers, "merchant_id", "left")
        .select(
            "order_id",
            *MERCHANT_DAY_KEYS,
            (scaled_probability / (scaled_probability + 1 - F.col("chance"))).alias(
                "cancel_probability"
            ),
            is_cancelled().alias("was_cancelled"),
        )
    )


def _with_features(orders: DataFrame) -> DataFrame:
    """Add the feature columns, bucketing order value on a log scale to keep cardinality low."""
    bucket = F.floor(
        F.log2(F.greatest("total_amount", F.lit(1))) * _SIZE_BUCKETS_PER_DOUBLING
    )
    return orders.withColumns(
        {
            "channel": F.coalesce("source", F.lit("")),
            "size": bucket / _SIZE_BUCKETS_PER_DOUBLING,
        }
    )


def _fit_scorer(training_counts: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a scorer that adds the predicted probability as ``chance``, or a default rate if either class is missing."""
    if training_counts.select("label").distinct().count() < 2:
        return lambda df: df.withColumn("chance", F.lit(_DEFAULT_CANCEL_RATE))
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, maxIter=30).fit(
        hasher.transform(training_counts)
    )
    probability = vector_to_array(F.col("probability"))[1]
    return lambda df: model.transform(hasher.transform(df)).select(
        *df.columns, probability.alias("chance")
    )

"""Predict an item's category from the tokens in its title.

Each token (every word, plus the full title) votes for its most frequent category. The vote's weight increases
with how often and how exclusively the token occurs in that category. The model is a DataFrame with one row per
token and is applied by a join, so neither the vocabulary nor the set of categories has to fit on one machine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.states import is_unknown
from tillbook.sources.folders import materialize

_ITEM_KEY = ["merchant_id", "item_title"]
_PRIOR_ITEMS = 1.0


def build_item_catalogue(lines: DataFrame) -> DataFrame:
    """Return one row per merchant and title, with its ``first_date`` and most frequent known category."""
    return (
        lines.where(~is_unknown("item_title"))
        .withColumn(
            "category", F.when(~is_unknown("category_title"), F.col("category_title"))
        )
        .groupBy(*_ITEM_KEY, "category")
        .agg(
            F.count("category").alias("lines"),
            F.min("business_date").alias("first_date"),
        )
        .groupBy(*_ITEM_KEY)
        .agg(
            _argmax("category", F.col("lines")).alias("known_category"),
            F.min("first_date").alias("first_date"),
        )
    )


def suggest_categories(items: DataFrame, cutoff: date) -> DataFrame:
    """Train on the categorised ``build_item_catalogue`` items sold before ``cutoff`` and predict all others."""
    items = materialize(items)
    is_training_item = F.col("known_category").isNotNull() & (
        F.col("first_date") < cutoff
    )
    training_items = items.where(is_training_item)
    scoring_items = items.where(~is_training_item)

    top_count = F.max("count")
    total_count = F.sum("count")
    token_weights = (
        training_items.select(
            _explode_title_tokens(), F.col("known_category").alias("category")
        )
        .groupBy("clue", "category")
        .count()
        .groupBy("clue")
        .agg(
            _argmax("category", F.col("count")).alias("category"),
            (-F.log1p(-top_count / (total_count + _PRIOR_ITEMS)))
            .cast("decimal(12,6)")
            .alias("weight"),
        )
    )
    predictions = (
        scoring_items.select(*_ITEM_KEY, _explode_title_tokens())
        .join(token_weights, "clue")
        .groupBy(*_ITEM_KEY, "category")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*_ITEM_KEY)
        .agg(_argmax("category", F.col("weight")).alias("elected"))
    )
    fallback_category = (
        training_items.groupBy("known_category")
        .count()
        .agg(_argmax("known_category", F.col("count")))
    )
    return scoring_items.join(predictions, _ITEM_KEY, "left").select(
        *_ITEM_KEY,
        "known_category",
        F.coalesce("elected", fallback_category.scalar()).alias("predicted_category")
    )


def _explode_title_tokens() -> Column:
    words = F.regexp_extract_all(F.lower("item_title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    full_title_token = F.concat(F.lit("="), F.array_join(words, " "))
    return F.explode(F.array_union(words, F.array(full_title_token))).alias("clue")


def _argmax(col_name: str, score: Column) -> Column:
    """Return the value with the highest score, breaking ties by the smallest value."""
    return F.min_by(col_name, F.struct(-score, col_name))

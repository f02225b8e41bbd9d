"""Market basket analysis: find the items that each merchant's customers order together.

Itemsets grow one title at a time, as in AprioriTid (Agrawal and Srikant, 1994). A basket is represented as a
frequent prefix and the later titles that each extend it to a frequent itemset; only those titles generate new
candidates. Infrequent titles and itemsets are pruned at each level, so a large basket is never expanded into all
its subsets, and a merchant's baskets never have to be collected into a single partition.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import threshold_difference
from tillbook.functions.states import is_unknown
from tillbook.operators.sales import get_sold_lines
from tillbook.sources.folders import materialize

_ITEMSET_KEY = ["merchant_id", "titles"]


def find_frequent_itemsets(
    orders: DataFrame,
    lines: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(5, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Return each merchant's itemsets of 2 to ``max_size`` titles that meet both minimums, with support and lift."""
    count = F.col("baskets_count")
    total = F.col("merchant_baskets")
    occurrences = materialize(
        get_sold_lines(orders, lines.where(~is_unknown("item_title")))
        .select("merchant_id", "order_id", "item_title")
        .distinct()
        .select("merchant_id", "order_id", F.array("item_title").alias("titles"))
    )
    basket_counts = occurrences.groupBy("merchant_id").agg(
        F.count_distinct("order_id").alias("merchant_baskets")
    )

    def filter_by_support(candidates: DataFrame) -> DataFrame:
        itemset_counts = (
            candidates.groupBy(*_ITEMSET_KEY)
            .agg(F.count("*").alias("baskets_count"))
            .where(count >= min_baskets)
        )
        frequent = itemset_counts.join(basket_counts, "merchant_id").where(
            threshold_difference(count, total, min_support) >= 0
        )
        return materialize(
            frequent.select(*_ITEMSET_KEY, count, (count / total).alias("support"))
        )

    itemsets_by_size = [filter_by_support(occurrences)]
    while len(itemsets_by_size) < max_size:
        frequent_occurrences = occurrences.join(
            itemsets_by_size[-1], _ITEMSET_KEY, "left_semi"
        )
        occurrences = _generate_candidates(
            materialize(_group_by_prefix(frequent_occurrences, len(itemsets_by_size)))
        )
        itemsets_by_size.append(filter_by_support(occurrences))
    return _with_lift(
        reduce(DataFrame.unionByName, itemsets_by_size[1:]), itemsets_by_size[0]
    ).select(
        "merchant_id",
        *(
            F.get("titles", index).alias(f"item_{index + 1}")
            for index in range(max_size)
        ),
        F.size("titles").alias("set_size"),
        count,
        "support",
        "lift",
    )


def _group_by_prefix(occurrences: DataFrame, size: int) -> DataFrame:
    """Group each basket's itemsets by all but the last title. A candidate needs at least two extensions."""
    return (
        occurrences.groupBy(
            "merchant_id", "order_id", F.slice("titles", 1, size - 1).alias("prefix")
        )
        .agg(
            F.sort_array(F.collect_list(F.get("titles", size - 1))).alias("extensions")
        )
        .where(F.size("extensions") > 1)
    )


def _generate_candidates(prefixes: DataFrame) -> DataFrame:
    remaining_extensions = F.slice(
        "extensions", F.col("index") + 2, F.size("extensions")
    )
    return (
        prefixes.select("*", F.posexplode("extensions").alias("index", "title"))
        .withColumn("next_title", F.explode(remaining_extensions))
        .select(
            "merchant_id",
            "order_id",
            F.concat("prefix", F.array("title", "next_title")).alias("titles"),
        )
    )


def _with_lift(itemsets: DataFrame, singletons: DataFrame) -> DataFrame:
    item_support = singletons.select(
        "merchant_id",
        F.get("titles", 0).alias("title"),
        F.col("support").alias("alone"),
    )
    return (
        itemsets.withColumn("title", F.explode("titles"))
        .join(item_support, ["merchant_id", "title"])
        .groupBy(*itemsets.columns)
        .agg((F.col("support") / _ordered_product("alone")).alias("lift"))
    )


def _ordered_product(col_name: str) -> Column:
    """Multiply a small group of doubles in ascending order so that floating-point rounding is deterministic."""
    return F.aggregate(
        F.sort_array(F.collect_list(col_name)),
        F.lit(1.0),
        lambda product, factor: product * factor,
    )

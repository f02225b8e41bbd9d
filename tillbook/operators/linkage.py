"""Group orders that are transitively linked by shared payments, such as merged or split bills.

The groups are connected components, found by alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The number of iterations is logarithmic in path length.
Each step is a min aggregation and a join, so a high-degree node's neighbours are never collected or cross-joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.totals import union_and_sum
from tillbook.sources.folders import materialize


def find_linked_order_groups(
    listed_payments: DataFrame, stored_payments: DataFrame
) -> DataFrame:
    """Return orders in linked groups of two or more, using the minimum order ID as the group ID.

    An order's payments come from both ``listed_payments`` and ``stored_payments``. Stored payments are unique
    by ID, so only listed payments can link orders and the remaining stored payments are excluded from the graph.
    """
    key_columns = ["order_id", "payment_id"]
    listed_payments = materialize(listed_payments.select(*key_columns).distinct())
    stored_payments = stored_payments.select(*key_columns)
    candidates = listed_payments.unionByName(
        stored_payments.join(
            listed_payments.select("payment_id").distinct(), "payment_id", "left_semi"
        )
    )
    edges = (
        candidates.join(
            candidates.groupBy("payment_id").agg(F.min("order_id").alias("parent")),
            "payment_id",
        )
        .where(F.col("order_id") != F.col("parent"))
        .select(F.col("order_id").alias("node"), "parent")
    )
    members = find_connected_components(edges).toDF("order_id", "group_id")
    group_payments = (
        listed_payments.unionByName(stored_payments)
        .join(members, "order_id")
        .select("group_id", "payment_id")
        .distinct()
    )
    group_sizes = union_and_sum(
        ["group_id"],
        members.select("group_id", F.lit(1).alias("group_orders")),
        group_payments.select("group_id", F.lit(1).alias("group_payments")),
    )
    return members.join(group_sizes, "group_id").select(
        "order_id", "group_id", "group_orders", "group_payments"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component. Every edge must satisfy ``parent`` < ``node``."""
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.unionByName(
        edges.select(F.col("parent").alias("node"), "parent").distinct()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one.

    High-degree parents skew the join key. Spark only splits the skewed partitions if the other side is a plain table.
    """
    grandparents = materialize(
        _get_min_parents(edges).withColumnRenamed("node", "parent")
    )
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach the node's other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child has exactly one parent and every parent is a root."""
    node_occurrences = edges.select("node").union(edges.select("parent").distinct())
    return node_occurrences.groupBy("node").count().where(F.col("count") > 1).isEmpty()

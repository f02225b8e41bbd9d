"""Helpers for combining metrics from multiple tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import sum_columns


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union DataFrames, group by ``keys`` and sum every other column, defaulting to 0.

    This replaces a chain of full outer joins with a single shuffle.
    """
    combined = union_by_name(*dfs)
    return combined.groupBy(*keys).agg(
        *sum_columns(*(name for name in combined.columns if name not in keys))
    )


def with_line_and_payment_totals(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add the count and total amount of each order's lines and payments."""
    one = F.lit(1)
    totals = union_and_sum(
        ["order_id"],
        lines.select(
            "order_id",
            one.alias("lines_count"),
            F.col("line_total_amount").alias("lines_amount"),
        ),
        payments.select(
            "order_id",
            one.alias("payments_count"),
            F.col("amount").alias("payments_amount"),
        ),
    )
    return orders.join(totals, "order_id", "left").fillna(0, totals.columns[1:])

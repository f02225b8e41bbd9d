"""Aggregate and ratio helpers that implement the conventions shared by all reports."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. All-null columns sum to 0."""
    return [zero_if_null(F.sum(name)).alias(name) for name in names]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def share_of_total(value: str, group_keys: Sequence[str]) -> Column:
    """Return each row's share of its group total. Intended for pre-aggregated rows."""
    return safe_divide(value, F.sum(value).over(Window.partitionBy(*group_keys)))


def threshold_difference(value: Column, base: Column, factor: Fraction) -> Column:
    """Return a number with the sign of ``value - factor * base``, for threshold checks without float error."""
    return (
        value.cast("decimal(30,0)") * factor.denominator
        - base.cast("decimal(30,0)") * factor.numerator
    )


def latest_values(
    columns: Sequence[Column | str], order_by: Sequence[Column | str]
) -> Column:
    """Return ``columns`` from the group's last row by ``order_by``, as a struct. Nulls sort first.

    Unlike a ranking window, this aggregates before the shuffle, so even a huge group shuffles one row per task.
    """
    return F.max_by(F.struct(*columns), F.struct(*order_by))


def day_range_window(
    partition_by: Sequence[Column | str], start: int, end: int
) -> WindowSpec:
    """Return a window from ``start`` to ``end`` calendar days relative to each row. Expects one row per day."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(F.unix_date("business_date"))
        .rangeBetween(start, end)
    )

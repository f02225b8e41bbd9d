"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def with_computed_columns(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluated once per row at this point in the plan.

    Spark inlines a plain projected expression into every filter that references it, and re-evaluates it for
    each row produced by a later join or explode. Emitting the columns from a generator prevents both.
    """
    return df.select("*", F.inline(F.array(fields)))

"""Surrogate key generation for new rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import zero_if_null


def generate_surrogate_ids(existing: DataFrame, id_column: str) -> Column:
    """Generate unique ids greater than the maximum ``id_column`` in ``existing``, without shuffling the new rows.

    Each id is derived from the row's partition and its position in it. Use this on rows read directly from a
    materialized table, where a retried task sees the same rows in the same order.
    """
    return (
        zero_if_null(existing.agg(F.max(id_column)).scalar())
        + 1
        + F.monotonically_increasing_id()
    )

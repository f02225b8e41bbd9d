"""The newest-version rule, decided for all orders at once.

Taken in arrival order, a version is accepted if no version is held, if either has no ``updated_at``, or
if its own is strictly later. That is the same as a running maximum: give each version the rank (number
of untimed versions so far, ``updated_at``), and it is accepted exactly if it outranks all before it.

The running maximum is taken in two steps, within each minute of arrival and then across minutes. However
many versions one order has, a task sees only one minute of them, or one summary row per minute.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import utc_literal, seconds_between
from tillbook.functions.measures import latest_values
from tillbook.functions.periods import MERCHANT_DAY_KEYS
from tillbook.operators.copies import ARRIVAL_ORDER_COLUMNS, explode_payments

_EPOCH = datetime(1970, 1, 1)
_ORDER_MINUTE_KEY = ["order_id", "minute"]


def resolve_versions(
    versions: DataFrame,
    stored: DataFrame,
    arrival: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
) -> DataFrame:
    """Decide on each version of an order, starting from the ``stored`` orders.

    ``arrival`` names the columns that order the versions, the first being a time. ``versions`` is read
    twice, so materialize it if it is costly. The result has these columns more:

    * ``version_no``: the place among the order's versions, from 1
    * ``held_updated_at``: the time of the version held just before
    * ``decision``: NEW, UNTIMED or NEWER, which are accepted, or TIED or STALE
    * ``is_accepted``, and ``is_current`` for the order's last accepted version
    * ``was_stored``: whether ``stored`` has the order
    """
    in_minute = Window.partitionBy(*_ORDER_MINUTE_KEY).orderBy(*arrival)
    so_far = in_minute.rowsBetween(Window.unboundedPreceding, 0)
    before = in_minute.rowsBetween(Window.unboundedPreceding, -1)
    updated_at = F.col("updated_at")
    rank = F.col("rank")
    held = F.col("held")

    by_minute = versions.withColumn(
        "minute", F.floor(seconds_between(utc_literal(_EPOCH), F.col(arrival[0])) / 60)
    ).withColumn("untimed", F.count_if(updated_at.isNull()).over(so_far))
    ranked = (
        by_minute.join(
            _compute_minute_start_state(by_minute, stored), _ORDER_MINUTE_KEY
        )
        .withColumn(
            "rank",
            _version_rank(F.col("untimed_before") + F.col("untimed"), updated_at),
        )
        .withColumns(
            {
                "held": F.greatest("held_before", F.max(rank).over(before)),
                "version_no": F.col("versions_before") + F.row_number().over(in_minute),
            }
        )
    )
    is_accepted = held.isNull() | (rank > held)
    decision = (
        F.when(held.isNull(), "NEW")
        .when(updated_at.isNull() | held["time"].isNull(), "UNTIMED")
        .when(rank > held, "NEWER")
        .when(rank == held, "TIED")
        .otherwise("STALE")
    )
    return ranked.select(
        *versions.columns,
        "version_no",
        held["time"].alias("held_updated_at"),
        decision.alias("decision"),
        is_accepted.alias("is_accepted"),
        (is_accepted & (rank == F.col("highest"))).alias("is_current"),
        "was_stored",
    )


def _version_rank(untimed: Column, updated_at: Column) -> Column:
    return F.struct(untimed.cast("long").alias("untimed"), updated_at.alias("time"))


def _compute_minute_start_state(by_minute: DataFrame, stored: DataFrame) -> DataFrame:
    """What each order brings into each of its minutes: earlier counts and the highest rank so far."""
    in_order = Window.partitionBy("order_id").orderBy("minute")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    minutes = by_minute.groupBy(*_ORDER_MINUTE_KEY).agg(
        F.count("*").alias("versions"),
        F.max(_version_rank(F.col("untimed"), F.col("updated_at"))).alias("top"),
    )
    # The semi join lets a small batch be broadcast against a large store; the outer join alone couldn't.
    starts = stored.join(
        by_minute.select("order_id").distinct(), "order_id", "left_semi"
    ).select("order_id", _version_rank(F.lit(0), F.col("updated_at")).alias("stored"))
    return (
        minutes.join(starts, "order_id", "left")
        .withColumns(
            {
                "versions_before": F.coalesce(F.sum("versions").over(before), F.lit(0)),
                "untimed_before": F.coalesce(
                    F.sum("top.untimed").over(before), F.lit(0)
                ),
            }
        )
        .withColumn(
            "top",
            _version_rank(
                F.col("untimed_before") + F.col("top.untimed"), F.col("top.time")
            ),
        )
        .select(
            *_ORDER_MINUTE_KEY,
            "versions_before",
            "untimed_before",
            F.greatest("stored", F.max("top").over(before)).alias("held_before"),
            F.max("top").over(whole).alias("highest"),
            F.col("stored").isNotNull().alias("was_stored"),
        )
    )


def extract_payment_writes(accepted: DataFrame) -> DataFrame:
    """The payments of accepted copies, each under its copy's merchant, date and place in arrival order."""
    return explode_payments(accepted, *ARRIVAL_ORDER_COLUMNS, *MERCHANT_DAY_KEYS)


def get_latest_payment_writes(writes: DataFrame) -> DataFrame:
    """One row per payment id: the last of its ``payment_writes``. A row without an arrival comes first."""
    order = [*ARRIVAL_ORDER_COLUMNS, "payment_pos"]
    values = [name for name in writes.columns if name not in (*order, "payment_id")]
    return (
        writes.groupBy("payment_id")
        .agg(latest_values(values, order).alias("last"))
        .select("payment_id", "last.*")
    )

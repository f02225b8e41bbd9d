"""Order change notifications sent by webhook. A notice is the first delivery of a webhook id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import (
    closing,
    parse_local_timestamp,
    minutes_interval,
    seconds_between,
    start_of_hour,
    to_utc,
    trading_date,
)
from tillbook.functions.json_values import Json, with_parsed_json
from tillbook.functions.measures import latest_values
from tillbook.functions.periods import MERCHANT_DAY_KEYS
from tillbook.functions.states import is_cancelled
from tillbook.operators.merchants import with_business_hours
from tillbook.operators.order_payloads import get_text_keys, with_order_fields
from tillbook.operators.versions import resolve_versions

RECEIPT_ORDER_COLUMNS = ["received_at", "delivery_id"]

# Event types that indicate a new order.
NEW_ORDER_EVENTS = ("ORDER_OPENED", "ORDER_COMPLETED")
SURGE_FACTOR = 3

_DELIVERY_COLUMNS = [
    "delivery_id",
    "merchant_id",
    "event_type",
    "occurred_at",
    "received_at",
    "payload",
]
_ORDER_CHANGE_COLUMNS = ["order_state", "total_amount", "cancelled_at", "updated_at"]


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by webhook id, keeping the earliest delivery and adding ``deliveries_count``.

    Existing counts are summed, so previous results can be merged incrementally with new deliveries.
    """
    weight = (
        F.coalesce("deliveries_count", F.lit(1))
        if "deliveries_count" in deliveries.columns
        else F.lit(1)
    )
    return (
        deliveries.where(F.col("webhook_id").isNotNull())
        .groupBy("webhook_id")
        .agg(
            F.min_by(
                F.struct(*_DELIVERY_COLUMNS), F.struct(*RECEIPT_ORDER_COLUMNS)
            ).alias("first"),
            F.sum(weight).alias("deliveries_count"),
        )
        .select("webhook_id", "first.*", "deliveries_count")
    )


def parse_notices(notices: DataFrame) -> DataFrame:
    """Parse the main order fields from each notice's payload. ``reason`` is null for valid notices."""
    payload = Json.document("document")
    reason = (
        F.when(F.col("merchant_id").isNull(), "NO_MERCHANT")
        .when(~payload.is_object(), "BAD_PAYLOAD")
        .otherwise(F.col("fault"))
    )
    orders = with_parsed_json(
        notices, "document", "payload", get_text_keys()
    ).withColumn("order", payload.get("", "variant"))
    return with_order_fields(orders).select(
        "webhook_id",
        *_DELIVERY_COLUMNS,
        "order_id",
        *_ORDER_CHANGE_COLUMNS,
        "order_time",
        reason.alias("reason"),
    )


def filter_valid_notices(notices: DataFrame) -> DataFrame:
    return notices.where(F.col("reason").isNull()).drop("reason", "payload")


def changed_orders(notices: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the last accepted version of each order changed by valid notices under the newest-version rule."""
    value_columns = ["webhook_id", "merchant_id", *_ORDER_CHANGE_COLUMNS, "received_at"]
    stored_orders = orders.join(
        notices.select("order_id").distinct(), "order_id", "left_semi"
    )
    return (
        resolve_versions(notices, orders, RECEIPT_ORDER_COLUMNS)
        .where("is_accepted")
        .groupBy("order_id")
        .agg(
            latest_values(value_columns, RECEIPT_ORDER_COLUMNS).alias("last"),
            F.count("*").alias("accepted_count"),
        )
        .join(
            stored_orders.select(
                "order_id", F.col("order_state").alias("stored_state")
            ),
            "order_id",
            "left",
        )
        .select("order_id", "last.*", "accepted_count", "stored_state")
    )


def after_close_changes(
    notices: DataFrame, orders: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return valid notices for stored orders whose event time is after the close of the order's business date."""
    stored_orders = orders.select(
        "order_id",
        *MERCHANT_DAY_KEYS,
        F.col("order_state").alias("stored_state"),
        F.col("total_amount").alias("stored_amount"),
    )
    closed_at = to_utc(closing(F.col("business_date")))
    occurred_at = F.col("occurred_at")
    amount_change = F.col("total_amount") - F.col("stored_amount")
    change_type = (
        F.when(is_cancelled() & ~is_cancelled("stored_state"), "CANCELLATION")
        .when(amount_change != 0, "AMOUNT")
        .otherwise("OTHER")
    )
    return (
        with_business_hours(
            notices.drop("merchant_id").join(stored_orders, "order_id"), merchants
        )
        .where(occurred_at > closed_at)
        .select(
            "webhook_id",
            "order_id",
            *MERCHANT_DAY_KEYS,
            F.floor(seconds_between(closed_at, occurred_at) / 60).alias(
                "minutes_after_close"
            ),
            change_type.alias("change_type"),
            amount_change.alias("amount_change"),
        )
    )


def new_orders_per_hour(notices: DataFrame) -> DataFrame:
    """Count new orders per merchant and UTC hour. Each order counts once, at its earliest valid new-order event."""
    return (
        notices.where(
            F.col("event_type").isin(*NEW_ORDER_EVENTS)
            & F.col("occurred_at").isNotNull()
        )
        .groupBy("merchant_id", "order_id")
        .agg(start_of_hour(F.min("occurred_at")).alias("window_start"))
        .groupBy("merchant_id", "window_start")
        .agg(F.count("*").alias("orders_count"))
    )


def with_surge_flags(hourly_counts: DataFrame, factor: int = SURGE_FACTOR) -> DataFrame:
    """Add the previous hour's order count and, if nonzero, flag hours with at least ``factor`` times that count."""
    window = Window.partitionBy("merchant_id").orderBy("window_start")
    is_consecutive = F.lag("window_start").over(window) == F.col(
        "window_start"
    ) - minutes_interval(60)
    prev_count = F.when(is_consecutive, F.lag("orders_count").over(window)).otherwise(0)
    return hourly_counts.withColumns(
        {
            "previous_count": prev_count,
            "is_surge": (prev_count > 0)
            & (F.col("orders_count") >= factor * prev_count),
        }
    )


def find_missed_orders(
    notices: DataFrame, copies: DataFrame, orders: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return orders from valid notices missing from both ``orders`` and ``copies``, with the date to refetch."""
    value_columns = ["merchant_id", "order_time", "order_state", "total_amount"]
    notified_ids = notices.select("order_id").distinct()
    known_ids = (
        orders.select("order_id")
        .union(copies.select("order_id"))
        .join(notified_ids, "order_id", "left_semi")
    )
    missed_orders = (
        notices.groupBy("order_id")
        .agg(
            latest_values(value_columns, RECEIPT_ORDER_COLUMNS).alias("last"),
            F.count("*").alias("notices_count"),
        )
        .join(known_ids.distinct(), "order_id", "left_anti")
        .select("order_id", "last.*", "notices_count")
    )
    return with_business_hours(missed_orders, merchants).select(
        "order_id",
        "merchant_id",
        trading_date(parse_local_timestamp(F.col("order_time"))).alias("refetch_date"),
        "order_state",
        "total_amount",
        "notices_count",
    )

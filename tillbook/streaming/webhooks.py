"""Streaming jobs that process webhook deliveries.

A notice is the earliest delivery for a webhook id. Deliveries can arrive out of order, so each job stores
the notices it has processed, replaces a stored notice when an earlier delivery arrives, and recomputes
the results affected by either the replaced notice or the new one.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import webhooks
from tillbook.operators.totals import union_and_sum
from tillbook.operators.webhooks import (
    RECEIPT_ORDER_COLUMNS,
    first_deliveries,
    parse_notices,
    filter_valid_notices,
)
from tillbook.sources.folders import materialize
from tillbook.sources.schemas import (
    MERCHANTS,
    ORDER_WEBHOOKS,
    ORDERS,
    Table,
    by_day_of,
    by_month,
)
from tillbook.sources.warehouse import Append, Change, Upsert, Warehouse
from tillbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    run_stream,
)

_RECEIPT_PARTITIONING = ORDER_WEBHOOKS.partitioning
_MERCHANT_HOUR_KEY = ["merchant_id", "window_start"]

FIRST_DELIVERIES = Table(
    "first_deliveries",
    f"{ORDER_WEBHOOKS.ddl}, deliveries_count BIGINT",
    ("webhook_id",),
    _RECEIPT_PARTITIONING,
)
ANONYMOUS_DELIVERIES = Table(
    "anonymous_deliveries",
    ORDER_WEBHOOKS.ddl,
    ("delivery_id",),
    by_month("received_at"),
)
QUARANTINED_NOTICES = Table(
    "quarantined_notices",
    f"{ORDER_WEBHOOKS.ddl}, reason STRING",
    ("webhook_id",),
    by_month("received_at"),
)
NOTICES = Table(
    "notices",
    """webhook_id STRING, delivery_id BIGINT, merchant_id BIGINT, event_type STRING, occurred_at TIMESTAMP_NTZ,
    received_at TIMESTAMP_NTZ, order_id STRING, order_state STRING, total_amount BIGINT,
    cancelled_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, reason STRING""",
    ("webhook_id",),
    _RECEIPT_PARTITIONING,
)
CHANGED_ORDERS = Table(
    "changed_orders",
    """order_id STRING, webhook_id STRING, merchant_id BIGINT, order_state STRING, total_amount BIGINT,
    cancelled_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, accepted_count BIGINT, stored_state STRING,
    received_at TIMESTAMP_NTZ""",
    ("order_id",),
    _RECEIPT_PARTITIONING,
)
AFTER_CLOSE_CHANGES = Table(
    "after_close_changes",
    """webhook_id STRING, order_id STRING, merchant_id BIGINT, business_date DATE, minutes_after_close BIGINT,
    change_type STRING, amount_change BIGINT""",
    ("webhook_id",),
    by_month(),
)
HOURLY_ORDERS = Table(
    "hourly_orders",
    "merchant_id BIGINT, window_start TIMESTAMP_NTZ, orders_count BIGINT",
    tuple(_MERCHANT_HOUR_KEY),
    by_day_of("window_start"),
)


def stream_webhook_dedup(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Deduplicate by webhook id, keeping the earliest delivery and a count; store null-id rows separately."""

    def stage_batch(batch: MicroBatch) -> Warehouse:
        warehouse = batch.warehouse
        deliveries = batch.rows
        webhook_ids = deliveries.select("webhook_id").distinct()
        existing = warehouse.look_up(FIRST_DELIVERIES, webhook_ids)
        deduplicated = first_deliveries(
            deliveries.unionByName(existing, allowMissingColumns=True)
        )
        return warehouse.stage(
            Upsert(FIRST_DELIVERIES, deduplicated, keys=webhook_ids, places=existing),
            Append(
                ANONYMOUS_DELIVERIES, deliveries.where(F.col("webhook_id").isNull())
            ),
        )

    df = run_stream(
        spark, data_dir, warehouse_dir, "dedup", ORDER_WEBHOOKS, stage_batch, options
    ).read(FIRST_DELIVERIES)
    return df.select("webhook_id", *df.drop("webhook_id").columns)


def stream_webhook_upsert(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of orders changed by notices since they were stored, ahead of the next load."""

    def build_changes(warehouse: Warehouse, update: NoticeUpdate) -> list[Change]:
        before, after = update.order_notices()
        stored_orders = warehouse.look_up(
            ORDERS, update.order_ids(), "updated_at", "order_state"
        )
        # Both tables are partitioned by notice receipt time, so the existing notices identify the affected partitions.
        return [
            Upsert(
                CHANGED_ORDERS,
                webhooks.changed_orders(after, stored_orders),
                update.order_ids(),
                places=before,
            ),
            Upsert(
                QUARANTINED_NOTICES,
                update.fresh.dropna(subset="reason"),
                update.webhook_ids(),
                update.displaced,
            ),
        ]

    warehouse = _run_notice_stream(
        spark, data_dir, warehouse_dir, "upsert", build_changes, options
    )
    return warehouse.read(CHANGED_ORDERS).drop("received_at")


def stream_after_close_changes(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Record each cancellation or edit of a stored order that happened after its business date closed."""

    def build_changes(warehouse: Warehouse, update: NoticeUpdate) -> list[Change]:
        late_changes = webhooks.after_close_changes(
            filter_valid_notices(update.fresh),
            *map(warehouse.read, (ORDERS, MERCHANTS)),
        )
        if update.displaced.isEmpty():
            return [Append(AFTER_CLOSE_CHANGES, late_changes)]
        return [
            Upsert(
                AFTER_CLOSE_CHANGES,
                late_changes,
                keys=update.displaced.select("webhook_id"),
            )
        ]

    return _run_notice_stream(
        spark, data_dir, warehouse_dir, "after_close", build_changes, options
    ).read(AFTER_CLOSE_CHANGES)


def stream_order_surges(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count new orders per merchant and hour, and flag hours with three times the previous hour's count."""

    def build_changes(warehouse: Warehouse, update: NoticeUpdate) -> list[Change]:
        # Subtract the affected orders' previous hourly counts and add their recomputed counts.
        before, after = map(webhooks.new_orders_per_hour, update.order_notices())
        deltas = materialize(
            after.unionByName(before.withColumn("orders_count", -F.col("orders_count")))
        )
        hour_keys = deltas.select(*_MERCHANT_HOUR_KEY)
        counts = union_and_sum(
            _MERCHANT_HOUR_KEY,
            deltas,
            warehouse.matching(HOURLY_ORDERS, hour_keys, places=hour_keys),
        )
        return [
            Upsert(
                HOURLY_ORDERS,
                counts.where(F.col("orders_count") > 0),
                hour_keys,
                places=hour_keys,
            )
        ]

    warehouse = _run_notice_stream(
        spark, data_dir, warehouse_dir, "surges", build_changes, options
    )
    return webhooks.with_surge_flags(warehouse.read(HOURLY_ORDERS))


@dataclass(frozen=True)
class NoticeUpdate:
    """A micro-batch's new notices (``fresh``) and the existing notices they replace in ``table`` (``displaced``)."""

    warehouse: Warehouse
    table: Table
    fresh: DataFrame
    displaced: DataFrame

    def webhook_ids(self) -> DataFrame:
        return self.fresh.select("webhook_id")

    def order_ids(self) -> DataFrame:
        """Return the distinct ids of orders that gain or lose a valid notice."""
        return (
            filter_valid_notices(
                self.fresh.to(NOTICES.schema).unionByName(self.displaced)
            )
            .select("order_id")
            .distinct()
        )

    def order_notices(self) -> tuple[DataFrame, DataFrame]:
        """Return the affected orders' valid notices before and after the micro-batch, using a single lookup."""
        before = filter_valid_notices(
            self.warehouse.look_up(self.table, self.order_ids())
        )
        unchanged = before.join(self.webhook_ids(), "webhook_id", "left_anti")
        return before, filter_valid_notices(self.fresh.to(NOTICES.schema)).unionByName(
            unchanged
        )


def _run_notice_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    stream_name: str,
    build_changes: Callable[[Warehouse, NoticeUpdate], list[Change]],
    options: StreamOptions,
) -> Warehouse:
    """Run a stream with its own notices table, committing each update together with the output of ``build_changes``."""
    table = replace(NOTICES, name=f"{stream_name}_{NOTICES.name}")

    def stage_batch(batch: MicroBatch) -> Warehouse:
        warehouse = batch.warehouse
        receipt = F.struct(*RECEIPT_ORDER_COLUMNS)
        existing_receipt = F.col("held_receipt")
        existing = warehouse.look_up(table, batch.rows.select("webhook_id"))
        new_or_earlier_deliveries = (
            first_deliveries(batch.rows)
            .join(
                existing.select("webhook_id", receipt.alias("held_receipt")),
                "webhook_id",
                "left",
            )
            .where(existing_receipt.isNull() | (receipt < existing_receipt))
        )
        new_notices = materialize(parse_notices(new_or_earlier_deliveries))
        update = NoticeUpdate(
            warehouse,
            table,
            new_notices,
            existing.join(new_notices, "webhook_id", "left_semi"),
        )
        return warehouse.stage(
            Upsert(table, new_notices, places=existing),
            *build_changes(warehouse, update),
        )

    return run_stream(
        spark,
        data_dir,
        warehouse_dir,
        stream_name,
        ORDER_WEBHOOKS,
        stage_batch,
        options,
    )

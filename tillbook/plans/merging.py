"""Jobs that merge landed order versions into the orders, lines and payments tables.

The three merge jobs run the same merge and differ only in the table they return. Versions are resolved against
the stored orders, so all three tables are always updated in one atomic commit, and each page is merged exactly
once. The jobs are therefore idempotent and can run in any order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.periods import MERCHANT_DAY_KEYS
from tillbook.operators.copies import parse_order_copies, rejected, usable
from tillbook.operators.pages import deduplicate_pages_for_parsing
from tillbook.operators.totals import with_line_and_payment_totals
from tillbook.plans import store
from tillbook.session import run_concurrently
from tillbook.sources.folders import materialize
from tillbook.sources.schemas import (
    MERCHANTS,
    MERGED_PAGES,
    ORDER_LINES,
    ORDER_PAGES,
    ORDERS,
    PAYMENTS,
    QUARANTINE,
)
from tillbook.sources.warehouse import Append, InsertIfAbsent, Overwrite, Warehouse


@dataclass(frozen=True)
class _MergeResult:
    warehouse: Warehouse
    accepted: DataFrame
    held: store.Held


def _merge_new_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> _MergeResult:
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    pages = warehouse.unseen(MERGED_PAGES, warehouse.read(ORDER_PAGES))
    parsed_copies, indexed_warehouse = run_concurrently(
        spark,
        lambda: materialize(
            parse_order_copies(
                deduplicate_pages_for_parsing(pages), warehouse.read(MERCHANTS)
            ),
            compact=True,
        ),
        lambda: store.ensure_line_index(warehouse),
    )
    existing = store.Held.of(indexed_warehouse, usable(parsed_copies))
    accepted = store.accepted_copies(usable(parsed_copies), existing.orders)
    other_changes = (
        store.build_payment_upsert(accepted, existing.payments),
        InsertIfAbsent(QUARANTINE, rejected(parsed_copies)),
        Append(MERGED_PAGES, pages.select(*MERGED_PAGES.columns).distinct()),
    )
    return _MergeResult(
        store.stage_orders(
            indexed_warehouse, accepted, existing, *other_changes
        ).commit(),
        accepted,
        existing,
    )


def _change_type() -> Column:
    was_stored = F.col("was_stored")
    return (
        F.when(was_stored, "UPDATED")
        .when(~was_stored, "INSERTED")
        .otherwise("UNCHANGED")
        .alias("change_type")
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all new pages and return the orders, each with its ``change_type``."""
    result = _merge_new_pages(spark, data_dir, warehouse_dir)
    upserted = result.accepted.where("is_current").select("order_id", "was_stored")
    orders = result.warehouse.read(ORDERS).join(upserted, "order_id", "left")
    return orders.select(*ORDERS.columns, _change_type()).drop("ingested_at")


def replace_order_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all new pages and return the order lines. A newer order version replaces all of that order's lines."""
    result = _merge_new_pages(spark, data_dir, warehouse_dir)
    replaced = result.accepted.where("is_current").select(
        "order_id", F.lit("FEED").alias("origin")
    )
    lines = result.warehouse.read(ORDER_LINES).drop("line_id")
    return lines.join(replaced, "order_id", "left").fillna({"origin": "STORED"})


def upsert_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all new pages and return the payments, each with its ``change_type``."""
    result = _merge_new_pages(spark, data_dir, warehouse_dir)
    existing = result.held.payments.select(
        "payment_id", F.lit(True).alias("was_stored")
    )
    upserted = (
        store.get_payment_ids(result.accepted)
        .join(existing, "payment_id", "left")
        .fillna({"was_stored": False})
    )
    return (
        result.warehouse.read(PAYMENTS)
        .join(upserted, "payment_id", "left")
        .select(*PAYMENTS.columns, _change_type())
    )


def rebuild_from_raw(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the store from raw pages only, converting all timestamps to UTC, and return its orders.

    Regular loads keep the wall-clock time and drop the offset, which shifts timestamps that weren't sent in
    UTC. The rebuild writes all three tables to a separate warehouse in one atomic commit.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    if warehouse.version or warehouse.root == warehouse.seed_dir:
        raise ValueError(
            f"a rebuild needs a new folder, but {warehouse.root} already holds a store"
        )
    parsed_copies = parse_order_copies(
        deduplicate_pages_for_parsing(warehouse.read(ORDER_PAGES)),
        warehouse.read(MERCHANTS),
        times_in_utc=True,
    )
    accepted = store.accepted_copies(
        materialize(usable(parsed_copies)), warehouse.empty(ORDERS)
    )
    changes = (
        store.build_order_upsert(accepted),
        store.build_line_upsert(accepted, highest_id=0),
        store.build_payment_upsert(accepted),
    )
    rebuilt = warehouse.commit(
        *(Overwrite(change.table, change.rows) for change in changes)
    )
    return with_line_and_payment_totals(
        *map(rebuilt.read, (ORDERS, ORDER_LINES, PAYMENTS))
    ).select(
        "order_id",
        *MERCHANT_DAY_KEYS,
        "order_state",
        "total_amount",
        "created_at",
        "updated_at",
        "lines_count",
        "payments_count",
    )

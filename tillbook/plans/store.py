"""Upsert orders, order lines and payments together, at a cost proportional to the size of the change.

An order or payment may move to any date partition, so each id type is looked up once, scanning a few narrow
columns. Order lines, the largest table, are never searched. They are stored in their order's date partition,
except for lines that other writers left elsewhere, which are indexed in ``stray_lines``. That index and the
maximum line id are rebuilt in one pass whenever anything other than a merge has modified the orders or lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import utc_literal, utc_now
from tillbook.functions.periods import MERCHANT_DAY_KEYS
from tillbook.operators.copies import explode_lines, explode_payments
from tillbook.operators.versions import (
    resolve_versions,
    get_latest_payment_writes,
    extract_payment_writes,
)
from tillbook.session import run_concurrently
from tillbook.sources.folders import materialize
from tillbook.sources.schemas import ORDER_LINES, ORDERS, PAYMENTS, STRAY_LINES
from tillbook.sources.warehouse import Change, Overwrite, Upsert, Warehouse

_INDEXED = "lines.indexed"
_HIGHEST_LINE_ID = "lines.highest_id"
_LINE_LOCATION_KEY = list(STRAY_LINES.key)


@dataclass(frozen=True)
class Held:
    """Locations of the stored orders and payments that match incoming copies, with each order's ``updated_at``."""

    orders: DataFrame
    payments: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse, copies: DataFrame) -> "Held":
        return cls(
            *run_concurrently(
                warehouse.spark,
                lambda: warehouse.look_up(
                    ORDERS, copies.select("order_id"), *MERCHANT_DAY_KEYS, "updated_at"
                ),
                lambda: warehouse.look_up(
                    PAYMENTS, get_payment_ids(copies), *MERCHANT_DAY_KEYS
                ),
            )
        )


def get_payment_ids(copies: DataFrame) -> DataFrame:
    return explode_payments(copies).select("payment_id").distinct()


def accepted_copies(copies: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the valid order copies accepted by the latest-version rule, materialized for reuse downstream."""
    return materialize(
        resolve_versions(copies, orders).where("is_accepted"), compact=True
    )


def build_order_upsert(
    accepted: DataFrame, locations: DataFrame | None = None
) -> Upsert:
    """Build an upsert that replaces each order with its last accepted copy and sets ``ingested_at``."""
    return Upsert(
        ORDERS,
        accepted.where("is_current").withColumn("ingested_at", utc_literal(utc_now())),
        places=locations,
    )


def build_line_upsert(
    accepted: DataFrame, highest_id: int, locations: DataFrame | None = None
) -> Upsert:
    """Build an upsert that replaces all lines of each accepted order, even if its new version has none.

    ``accepted`` must be materialized, so that a retried task assigns the same ids to the same lines.
    """
    current = accepted.where("is_current")
    lines = explode_lines(current, *MERCHANT_DAY_KEYS).withColumn(
        "line_id", highest_id + 1 + F.monotonically_increasing_id()
    )
    return Upsert(ORDER_LINES, lines, current.select("order_id"), locations)


def build_payment_upsert(
    accepted: DataFrame, locations: DataFrame | None = None
) -> Upsert:
    """Build an upsert of the payments in every accepted copy. Payments omitted from later versions are retained."""
    return Upsert(
        PAYMENTS,
        get_latest_payment_writes(extract_payment_writes(accepted)),
        get_payment_ids(accepted),
        locations,
    )


def stage_orders(
    warehouse: Warehouse, accepted: DataFrame, existing: Held, *other_changes: Change
) -> Warehouse:
    """Stage order and line upserts for the accepted copies, along with other changes such as the payment upsert."""
    warehouse = ensure_line_index(warehouse)
    max_id = warehouse.notes[_HIGHEST_LINE_ID]
    line_upsert = build_line_upsert(
        accepted, max_id, _get_line_locations(warehouse, existing.orders)
    )
    staged, max_new_id = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(
            build_order_upsert(accepted, existing.orders), line_upsert, *other_changes
        ),
        lambda: _get_max_line_id(line_upsert.rows),
    )
    return staged.noting(
        {
            _INDEXED: staged.stamp(ORDERS, ORDER_LINES),
            _HIGHEST_LINE_ID: max(max_id, max_new_id),
        }
    )


def ensure_line_index(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse, staging a rebuild of the ``stray_lines`` index and maximum line id if they are stale."""
    if _is_line_index_current(warehouse):
        return warehouse
    lines = warehouse.read(ORDER_LINES)
    unmatched = (
        lines.select(*_LINE_LOCATION_KEY)
        .distinct()
        .join(warehouse.read(ORDERS), _LINE_LOCATION_KEY, "left_anti")
    )
    staged, max_id = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(Overwrite(STRAY_LINES, unmatched)),
        lambda: _get_max_line_id(lines),
    )
    return staged.noting(
        {_INDEXED: staged.stamp(ORDERS, ORDER_LINES), _HIGHEST_LINE_ID: max_id}
    )


def read_lines_for_orders(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Read all lines of the given stored orders, scanning only the date partitions that contain them."""
    return read_line_partitions(warehouse, orders).join(
        orders.select("order_id"), "order_id", "left_semi"
    )


def read_line_partitions(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Read the entire date partitions containing the orders' lines, for callers that join to the orders anyway."""
    locations = (
        _get_line_locations(warehouse, orders)
        if _is_line_index_current(warehouse)
        else None
    )
    return warehouse.around(ORDER_LINES, orders.select("order_id"), locations)


def _is_line_index_current(warehouse: Warehouse) -> bool:
    return warehouse.notes.get(_INDEXED) == warehouse.stamp(ORDERS, ORDER_LINES)


def _get_line_locations(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    return orders.select(*_LINE_LOCATION_KEY).unionByName(warehouse.read(STRAY_LINES))


def _get_max_line_id(lines: DataFrame) -> int:
    return lines.agg(F.max("line_id")).first()[0] or 0

"""Feed-to-store and cross-table reconciliation, and impact analysis for late-arriving changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import sum_if
from tillbook.functions.periods import (
    MERCHANT_DAY_KEYS,
    MERCHANT_PERIOD_KEYS,
    with_periods,
)
from tillbook.functions.states import is_approved, is_cancelled, is_completed
from tillbook.operators.copies import explode_payments
from tillbook.operators.ledger import loaded_dates
from tillbook.operators.sales import day_totals, get_sold_lines
from tillbook.operators.totals import union_and_sum


def reconcile_copies_with_store(copies: DataFrame, orders: DataFrame) -> DataFrame:
    """Count matched, moved, missing and extra orders for each merchant and date with valid copies."""
    merchant_day = F.struct(*MERCHANT_DAY_KEYS)
    stored_merchant_day = F.col("stored_at")
    landed_counts = (
        copies.select("order_id", *MERCHANT_DAY_KEYS)
        .distinct()
        .join(
            orders.select("order_id", merchant_day.alias("stored_at")),
            "order_id",
            "left",
        )
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(
            F.count("*").alias("raw_orders"),
            F.count_if(stored_merchant_day == merchant_day).alias("matched_orders"),
            F.count_if(stored_merchant_day != merchant_day).alias("moved_orders"),
            F.count_if(stored_merchant_day.isNull()).alias("missing_orders"),
        )
    )
    raw = F.col("raw_orders")
    stored = F.col("stored_orders")
    matched = F.col("matched_orders")
    return (
        union_and_sum(
            MERCHANT_DAY_KEYS,
            landed_counts,
            orders.select(*MERCHANT_DAY_KEYS, F.lit(1).alias("stored_orders")),
        )
        .where(raw > 0)
        .select(
            *MERCHANT_DAY_KEYS,
            raw,
            stored,
            matched,
            "moved_orders",
            "missing_orders",
            (stored - matched).alias("extra_orders"),
            ((raw == matched) & (stored == matched)).alias("is_reconciled"),
        )
    )


def reconcile_daily_sales(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute daily sales from orders, lines and payments, and the differences between them."""
    by_orders = day_totals(orders).select(
        *MERCHANT_DAY_KEYS, F.col("gross_sales").alias("order_sales"), "cancelled_sales"
    )
    by_lines = get_sold_lines(orders, lines).select(
        *MERCHANT_DAY_KEYS, F.col("line_total_amount").alias("item_sales")
    )
    by_payments = payments.select(
        *MERCHANT_DAY_KEYS,
        F.when(is_approved(), F.col("amount")).alias("approved_payments"),
        F.when(~is_approved(), F.col("amount")).alias("cancelled_payments"),
    )
    return union_and_sum(
        MERCHANT_DAY_KEYS, by_orders, by_lines, by_payments
    ).withColumns(
        {
            "item_gap": F.col("item_sales") - F.col("order_sales"),
            "payment_gap": F.col("approved_payments") - F.col("order_sales"),
            "cancel_gap": F.col("cancelled_payments") - F.col("cancelled_sales"),
        }
    )


def _get_affected_dates(
    copies: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the affected dates per order: those of its copies and of the matching stored order and payments."""
    key_columns = ["order_id", *MERCHANT_DAY_KEYS]
    incoming_payments = (
        explode_payments(copies).select("order_id", "payment_id").distinct()
    )
    return (
        copies.select(*key_columns)
        .unionByName(
            orders.join(
                copies.select("order_id").distinct(), "order_id", "left_semi"
            ).select(*key_columns)
        )
        .unionByName(
            payments.drop("order_id")
            .join(incoming_payments, "payment_id")
            .select(*key_columns)
        )
        .distinct()
    )


def find_changed_periods(
    accepted: DataFrame, orders: DataFrame, payments: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return report periods affected by accepted copies, flagged ``is_late`` if a changed date was already loaded."""
    loaded = loaded_dates(runs).withColumn("is_loaded", F.lit(True))
    affected_dates = _get_affected_dates(accepted, orders, payments).join(
        loaded, MERCHANT_DAY_KEYS, "left"
    )
    return (
        with_periods(affected_dates)
        .groupBy(*MERCHANT_PERIOD_KEYS)
        .agg(
            F.count_distinct("business_date").alias("touched_dates"),
            F.count_distinct("order_id").alias("changed_orders"),
            F.bool_or(F.col("is_loaded").isNotNull()).alias("is_late"),
        )
    )


def compute_restated_sales(
    orders: DataFrame, new_versions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return loaded dates whose sales or order count change when ``new_versions`` are upserted into ``orders``."""

    def build_aggregations(suffix: str, condition: Column) -> list[Column]:
        gross = sum_if(condition & is_completed(), "total_amount")
        return [
            gross.alias(f"gross_{suffix}"),
            (gross - sum_if(condition & is_cancelled(), "total_amount")).alias(
                f"net_{suffix}"
            ),
            F.count_if(condition & is_completed()).alias(f"orders_{suffix}"),
        ]

    always_true = F.lit(True)
    stored_totals = (
        orders.join(
            new_versions.select("order_id", always_true.alias("is_replaced")),
            "order_id",
            "left",
        )
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(
            *build_aggregations("before", always_true),
            *build_aggregations("after", F.col("is_replaced").isNull()),
        )
    )
    incoming_totals = new_versions.groupBy(*MERCHANT_DAY_KEYS).agg(
        *build_aggregations("after", always_true)
    )
    metrics = ("gross", "net", "orders")
    before, after = (
        F.array(*(f"{name}_{suffix}" for name in metrics))
        for suffix in ("before", "after")
    )
    return (
        union_and_sum(MERCHANT_DAY_KEYS, stored_totals, incoming_totals)
        .where(before != after)
        .join(loaded_dates(runs), MERCHANT_DAY_KEYS, "left_semi")
        .select(
            *MERCHANT_DAY_KEYS,
            *(f"{name}_{suffix}" for name in metrics for suffix in ("before", "after")),
            (F.col("net_after") - F.col("net_before")).alias("net_change"),
        )
    )


def find_foreign_key_violations(
    children: DataFrame, parents: DataFrame, parent_key: str, same_date: bool = False
) -> DataFrame:
    """Return child rows whose parent is missing, has a different merchant or, with ``same_date``, a different date.

    The first column of ``children`` is used as ``row_id``.
    """
    parent_day = F.col("business_date") if same_date else F.lit(None).cast("date")
    lookup = parents.select(
        parent_key,
        F.col("merchant_id").alias("parent_merchant"),
        parent_day.alias("parent_day"),
    )
    finding = (
        F.when(F.col("parent_merchant").isNull(), "NO_PARENT")
        .when(F.col("parent_merchant") != F.col("merchant_id"), "OTHER_MERCHANT")
        .when(F.col("parent_day") != F.col("business_date"), "OTHER_DATE")
    )
    row_id, parent_id = (
        F.col(name).cast("string") for name in (children.columns[0], parent_key)
    )
    return (
        children.join(lookup, parent_key, "left")
        .select(
            row_id.alias("row_id"),
            *MERCHANT_DAY_KEYS,
            parent_id.alias("parent_id"),
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )

"""Incrementally update the store and report totals from a stream of landed pages.

Version resolution depends on arrival order, but a stream may deliver pages out of order. Every valid order
copy is therefore logged with its acceptance status. A new copy is resolved against the state as of its
landing time, and copies of the same order that landed later are re-evaluated. As a result, a late page can
even roll back payments written by another page. In-order pages trigger no re-evaluation, in which case a
micro-batch reads only the tail of the log and looks up each order and payment once.

While a stream is writing to a store, no other job should merge into it.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import utc_literal
from tillbook.functions.periods import (
    MERCHANT_DAY_KEYS,
    MERCHANT_PERIOD_KEYS,
    in_any_period,
    with_periods,
)
from tillbook.operators.copies import (
    ARRIVAL_ORDER_COLUMNS,
    parse_order_copies,
    rejected,
    usable,
)
from tillbook.operators.pages import deduplicate_pages_for_parsing
from tillbook.operators.period_reports import per_period, within_periods
from tillbook.operators.sales import REPORT_TOTAL_COLUMNS, aggregate_report_totals
from tillbook.operators.totals import union_and_sum, with_line_and_payment_totals
from tillbook.operators.versions import (
    resolve_versions,
    get_latest_payment_writes,
    extract_payment_writes,
)
from tillbook.plans import store
from tillbook.session import run_concurrently
from tillbook.sources.folders import materialize
from tillbook.sources.schemas import (
    MERCHANTS,
    ORDER_LINES,
    ORDER_PAGES,
    ORDERS,
    PAYMENTS,
    QUARANTINE,
    RAW_PAGES,
    Table,
    by_day_of,
    by_month,
)
from tillbook.sources.warehouse import Append, InsertIfAbsent, Upsert, Warehouse
from tillbook.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamOptions,
    run_stream,
)

_COPY_KEY = ["page_id", "order_pos"]

COPY_LOG = Table(
    "streamed_copies",
    """landed_at TIMESTAMP_NTZ, page_id BIGINT, order_pos INT, merchant_id BIGINT, business_date DATE,
    order_id STRING, source STRING, order_state STRING, order_number STRING, created_at TIMESTAMP_NTZ,
    completed_at TIMESTAMP_NTZ, cancelled_at TIMESTAMP_NTZ, list_price BIGINT, discount_amount BIGINT,
    tax_amount BIGINT, supply_amount BIGINT, tax_exempt_amount BIGINT, total_amount BIGINT,
    updated_at TIMESTAMP_NTZ,
    lines ARRAY<STRUCT<item_title STRING, item_code STRING, category_title STRING, dining_option STRING,
        quantity BIGINT, unit_price BIGINT, option_amount BIGINT, line_discount_amount BIGINT,
        line_total_amount BIGINT>>,
    payments ARRAY<STRUCT<payment_id STRING, state STRING, source_type STRING, payment_method STRING,
        amount BIGINT, tax_amount BIGINT, supply_amount BIGINT, tax_exempt_amount BIGINT, approved_no STRING,
        approved_at TIMESTAMP_NTZ, cancelled_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ,
        updated_at TIMESTAMP_NTZ>>,
    is_accepted BOOLEAN""",
    key=tuple(_COPY_KEY),
    partitioning=by_day_of("landed_at"),
)

_TOTALS_DDL = ", ".join(f"{name} BIGINT" for name in REPORT_TOTAL_COLUMNS)
DAY_TOTALS = Table(
    "day_totals",
    f"merchant_id BIGINT, business_date DATE, {_TOTALS_DDL}",
    key=tuple(MERCHANT_DAY_KEYS),
)
PERIOD_TOTALS = Table(
    "period_totals",
    f"merchant_id BIGINT, period_type STRING, period STRING, period_start DATE, {_TOTALS_DDL}",
    key=tuple(MERCHANT_PERIOD_KEYS),
    partitioning=by_month("period_start"),
)


def stream_page_load(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge a stream of pages into orders, lines and payments; return each order with its line and payment totals."""

    def stage_batch(batch: MicroBatch) -> Warehouse:
        return merge_pages(batch).warehouse

    warehouse = run_stream(
        spark,
        data_dir,
        warehouse_dir,
        "page_load",
        ORDER_PAGES,
        stage_batch,
        options,
        COPY_LOG.name,
    )
    return with_line_and_payment_totals(
        *map(warehouse.read, (ORDERS, ORDER_LINES, PAYMENTS))
    ).select(
        "order_id",
        *MERCHANT_DAY_KEYS,
        "order_state",
        "total_amount",
        "updated_at",
        "lines_count",
        "lines_amount",
        "payments_count",
        "payments_amount",
    )


def stream_report_refresh(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge pages as in ``stream_page_load`` and refresh the totals of every affected period."""

    def stage_batch(batch: MicroBatch) -> Warehouse:
        merge_result = merge_pages(batch)
        return refresh_totals(
            merge_result.warehouse, _get_affected_dates(merge_result, batch)
        )

    warehouse = run_stream(
        spark,
        data_dir,
        warehouse_dir,
        "report_refresh",
        ORDER_PAGES,
        stage_batch,
        options,
        COPY_LOG.name,
    )
    return warehouse.read(PERIOD_TOTALS).drop("period_start")


@dataclass(frozen=True)
class PageMergeResult:
    """A staged micro-batch, with its previously logged valid copies and DataFrames covering every changed date."""

    warehouse: Warehouse
    logged_before: DataFrame
    changed: list[DataFrame]


def merge_pages(batch: MicroBatch) -> PageMergeResult:
    warehouse = batch.warehouse
    spark = batch.warehouse.spark
    arrivals_df = batch.rows.select("landed_at", F.spark_partition_id().alias("part"))
    min_landed_at, num_partitions = arrivals_df.agg(
        F.min("landed_at"), F.count_distinct("part")
    ).first()
    pages_df = deduplicate_pages_for_parsing(batch.rows, num_partitions)
    if num_partitions < spark.sparkContext.defaultParallelism:
        # These pages are fully shuffled; materialize them to avoid repeating the shuffle for the raw table.
        pages_df = materialize(pages_df, compact=True)
    parsed_df, indexed_warehouse = run_concurrently(
        spark,
        lambda: materialize(
            parse_order_copies(pages_df, warehouse.read(MERCHANTS)), compact=True
        ),
        lambda: store.ensure_line_index(warehouse),
    )
    # Rows that landed before the batch's earliest page can't duplicate or follow its pages, so skip older files.
    is_recent = F.col("landed_at") >= utc_literal(min_landed_at or datetime.max)
    recent_log_df = warehouse.read(COPY_LOG).where(is_recent)

    if recent_log_df.isEmpty():
        recent_log_df = warehouse.empty(COPY_LOG)
        versions_df = _get_versions_to_resolve(usable(parsed_df), recent_log_df)
    else:
        versions_df = materialize(
            _get_versions_to_resolve(
                usable(parsed_df).join(recent_log_df, _COPY_KEY, "left_anti"),
                recent_log_df,
            ),
            compact=True,
        )
    existing = store.Held.of(warehouse, versions_df)
    resolved_df = materialize(
        resolve_versions(
            versions_df, _get_prior_updated_at(versions_df, existing.orders, batch)
        ),
        compact=True,
    )
    conflicts_df = _find_conflicting_writes(resolved_df, recent_log_df, batch)
    payments_df = get_latest_payment_writes(
        extract_payment_writes(resolved_df.where("is_accepted")).unionByName(
            conflicts_df
        )
    )
    staged_warehouse = store.stage_orders(
        indexed_warehouse,
        resolved_df,
        existing,
        Upsert(
            PAYMENTS,
            payments_df,
            store.get_payment_ids(resolved_df.where("is_accepted OR was_accepted")),
            existing.payments,
        ),
        Upsert(
            COPY_LOG,
            resolved_df,
            keys=resolved_df.dropna(subset="was_accepted").select(*_COPY_KEY),
            places=versions_df,
        ),
        Append(
            RAW_PAGES,
            pages_df.join(
                warehouse.read(RAW_PAGES).where(is_recent), "page_id", "left_anti"
            ),
        ),
        InsertIfAbsent(QUARANTINE, rejected(parsed_df)),
    )
    already_logged_df = usable(parsed_df).join(recent_log_df, _COPY_KEY, "left_semi")
    return PageMergeResult(
        staged_warehouse,
        already_logged_df,
        [resolved_df, conflicts_df, existing.orders, existing.payments],
    )


def _get_versions_to_resolve(
    new_copies_df: DataFrame, recent_log_df: DataFrame
) -> DataFrame:
    """Return the new copies plus logged copies of the same orders that landed later, which have ``was_accepted`` set."""
    replayed_df = (
        recent_log_df.join(_get_first_arrivals(new_copies_df), "order_id")
        .where(F.struct(*ARRIVAL_ORDER_COLUMNS) > F.col("first"))
        .drop("first")
    )
    return new_copies_df.unionByName(
        replayed_df.withColumnRenamed("is_accepted", "was_accepted"),
        allowMissingColumns=True,
    )


def _get_first_arrivals(copies_df: DataFrame) -> DataFrame:
    return copies_df.groupBy("order_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER_COLUMNS)).alias("first")
    )


def _get_prior_updated_at(
    versions_df: DataFrame, stored_df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Return each order's ``updated_at`` prior to ``versions_df``: the stored value, unless logged copies are replayed."""
    stored_df = stored_df.select("order_id", "updated_at")
    replayed_df = versions_df.dropna(subset="was_accepted")
    if replayed_df.isEmpty():
        return stored_df
    first_arrivals_df = _get_first_arrivals(versions_df).join(
        replayed_df.select("order_id").distinct(), "order_id", "left_semi"
    )
    # Baseline rows have null arrival columns, so they sort before all other versions.
    prior_df = (
        batch.warehouse.read(COPY_LOG)
        .where("is_accepted")
        .unionByName(batch.baseline.read(ORDERS), allowMissingColumns=True)
        .join(first_arrivals_df, "order_id")
        .where(F.struct(*ARRIVAL_ORDER_COLUMNS) < F.col("first"))
        .groupBy("order_id")
        .agg(
            F.max_by("updated_at", F.struct(*ARRIVAL_ORDER_COLUMNS)).alias("updated_at")
        )
    )
    return stored_df.join(first_arrivals_df, "order_id", "left_anti").unionByName(
        prior_df
    )


def _find_conflicting_writes(
    resolved_df: DataFrame, recent_log_df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Return payment writes from other copies that conflict with those in ``resolved_df``.

    An accepted write can only be superseded by a recent one. The full log and the baseline are read only for
    the payments of copies that are no longer accepted.
    """

    def get_other_writes(log_df: DataFrame) -> DataFrame:
        return extract_payment_writes(
            log_df.where("is_accepted").join(resolved_df, _COPY_KEY, "left_anti")
        )

    conflicts_df = get_other_writes(recent_log_df).join(
        store.get_payment_ids(resolved_df.where("is_accepted")),
        "payment_id",
        "left_semi",
    )
    revoked_df = resolved_df.where("was_accepted AND NOT is_accepted")
    if revoked_df.isEmpty():
        return conflicts_df
    history_df = get_other_writes(batch.warehouse.read(COPY_LOG)).unionByName(
        batch.baseline.read(PAYMENTS), allowMissingColumns=True
    )
    return conflicts_df.unionByName(
        history_df.join(store.get_payment_ids(revoked_df), "payment_id", "left_semi")
    )


def _get_affected_dates(merge_result: PageMergeResult, batch: MicroBatch) -> DataFrame:
    """Return the merchant dates of a batch's valid copies, plus all previous dates of their orders and payments.

    An already logged copy may have been merged by ``stream_page_load``, which doesn't maintain totals. In that
    case, the previous dates of its order and payments are read from the log and the baseline.
    """
    affected_dfs = list(merge_result.changed)
    if not merge_result.logged_before.isEmpty():
        already_logged_df = materialize(merge_result.logged_before)
        log_df = batch.warehouse.read(COPY_LOG).where("is_accepted")
        baseline_records = store.Held.of(batch.baseline, already_logged_df)
        affected_dfs += [
            already_logged_df,
            baseline_records.orders,
            baseline_records.payments,
            log_df.join(
                already_logged_df.select("order_id").distinct(), "order_id", "left_semi"
            ),
            extract_payment_writes(log_df).join(
                store.get_payment_ids(already_logged_df), "payment_id", "left_semi"
            ),
        ]
    return materialize(
        reduce(
            DataFrame.union, (df.select(*MERCHANT_DAY_KEYS) for df in affected_dfs)
        ).distinct()
    )


def refresh_totals(warehouse: Warehouse, affected_dates_df: DataFrame) -> Warehouse:
    """Stage recomputed totals for every period that contains an affected date.

    Period totals are rolled up from stored daily totals, so the store is read only for the affected days, and to
    backfill the remaining days of a period the first time it is affected.
    """
    orders_df, payments_df = warehouse.read(ORDERS), warehouse.read(PAYMENTS)
    period_keys = [*MERCHANT_PERIOD_KEYS, "period_start"]
    periods_df = with_periods(affected_dates_df).select(*period_keys).distinct()
    existing_periods_df = warehouse.look_up(PERIOD_TOTALS, periods_df)
    new_periods_df = periods_df.join(existing_periods_df, period_keys, "left_anti")
    stored_days_df = orders_df.select(*MERCHANT_DAY_KEYS).union(
        payments_df.select(*MERCHANT_DAY_KEYS)
    )
    backfill_days_df = within_periods(
        stored_days_df.where(in_any_period(new_periods_df)).distinct(), new_periods_df
    )
    days_df = materialize(
        affected_dates_df.union(backfill_days_df.select(*MERCHANT_DAY_KEYS)).distinct()
    )

    date_filter = in_any_period(with_periods(days_df, ["daily"]))
    orders_df, payments_df = (
        df.where(date_filter).join(days_df, MERCHANT_DAY_KEYS, "left_semi")
        for df in (orders_df, payments_df)
    )
    orders_df = materialize(orders_df, compact=True)
    day_totals_df = aggregate_report_totals(
        orders_df, store.read_lines_for_orders(warehouse, orders_df), payments_df
    )
    warehouse = warehouse.stage(
        Upsert(DAY_TOTALS, day_totals_df, keys=days_df, places=days_df)
    )

    subtotals_df = per_period(
        warehouse.read(DAY_TOTALS).where(in_any_period(periods_df)), periods_df
    )
    period_totals_df = union_and_sum(
        period_keys,
        periods_df,
        subtotals_df.select(*period_keys, *REPORT_TOTAL_COLUMNS),
    )
    return warehouse.stage(
        Upsert(
            PERIOD_TOTALS, period_totals_df, keys=periods_df, places=existing_periods_df
        )
    )

"""Read-only jobs that inspect the landed feed and preview the effects of merging it."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import defaults
from tillbook.functions.measures import sum_if
from tillbook.functions.periods import MERCHANT_DAY_KEYS
from tillbook.functions.states import REQUESTED_STATES
from tillbook.operators import (
    copies,
    feed_profile,
    pages,
    reconciliation,
    webhooks,
    worklists,
)
from tillbook.operators.merchants import filter_active_merchants, resolve_display_names
from tillbook.operators.versions import resolve_versions
from tillbook.sources.folders import materialize
from tillbook.sources.schemas import (
    BATCH_RUNS,
    MERCHANT_PROFILES,
    MERCHANTS,
    ORDER_PAGES,
    ORDER_WEBHOOKS,
    ORDERS,
    PAYMENTS,
)
from tillbook.sources.warehouse import Warehouse, read_table, read_tables

_COPY_KEY = ["page_id", "order_pos"]


def _read_valid_copies(warehouse: Warehouse) -> DataFrame:
    return copies.extract_valid_copies(
        warehouse.read(ORDER_PAGES), warehouse.read(MERCHANTS)
    )


def _read_resolved_copies(warehouse: Warehouse, *columns: Column | str) -> DataFrame:
    """Read valid order copies, pruned to the required columns, with the merge decision for each."""
    versions = _read_valid_copies(warehouse).select(
        *copies.ARRIVAL_ORDER_COLUMNS, "order_id", "updated_at", *columns
    )
    return resolve_versions(materialize(versions), warehouse.read(ORDERS))


def flatten_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed header row per valid order copy, normalizing response envelopes and key names."""
    return _read_valid_copies(Warehouse.open(spark, data_dir)).select(
        *_COPY_KEY,
        *copies.HEADER_COLUMNS,
        F.col("order_state").isin(*REQUESTED_STATES).alias("in_requested_states"),
    )


def flatten_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid order copies into typed line rows, deriving missing option, discount and total amounts."""
    return copies.explode_lines(
        _read_valid_copies(Warehouse.open(spark, data_dir)), *_COPY_KEY
    )


def flatten_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid order copies into typed payment rows, filling in missing ids and methods."""
    return copies.explode_payments(
        _read_valid_copies(Warehouse.open(spark, data_dir)), *_COPY_KEY
    )


def business_date_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each landed order a business date based on its merchant's time zone and opening time."""
    return copies.attribute_copies_to_dates(
        *read_tables(spark, data_dir, ORDER_PAGES, MERCHANTS)
    )


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fetch for incomplete pagination or missing pages."""
    return pages.audit_fetches(
        pages.compute_page_stats(read_table(spark, data_dir, ORDER_PAGES))
    )


def feed_check(
    spark: SparkSession,
    data_dir: str,
    business_date: date | None = None,
    merchant_id: int | None = None,
) -> DataFrame:
    """Summarize the latest single-day fetch for each active merchant and date, as a dry run."""
    merchants, profiles, landed_pages = read_tables(
        spark, data_dir, MERCHANTS, MERCHANT_PROFILES, ORDER_PAGES
    )
    if business_date is not None:
        landed_pages = landed_pages.where(F.col("business_date") == business_date)
    if merchant_id is not None:
        landed_pages = landed_pages.where(F.col("merchant_id") == merchant_id)
    return (
        pages.get_latest_daily_fetches(landed_pages)
        .join(
            resolve_display_names(
                filter_active_merchants(merchants, merchant_id), profiles
            ),
            "merchant_id",
        )
        .select(
            *MERCHANT_DAY_KEYS,
            "merchant_name",
            "pages_count",
            "orders_count",
            "http_status",
            "result_type",
            "event_id",
        )
    )


def first_transaction_dates(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.AS_OF,
    lookback_years: int = defaults.LOOKBACK_YEARS,
    end_offset_days: int = defaults.END_OFFSET_DAYS,
) -> DataFrame:
    """Return each active merchant's earliest landed transaction date within the lookback window."""
    merchants, landed_pages = read_tables(spark, data_dir, MERCHANTS, ORDER_PAGES)
    ranges = worklists.search_ranges(
        filter_active_merchants(merchants), now, lookback_years, end_offset_days
    )
    return worklists.with_first_transactions(ranges, landed_pages, merchants)


def transaction_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's orders and payments per day and month, for sizing a backfill."""
    return feed_profile.compute_feed_volume(
        *read_tables(spark, data_dir, ORDER_PAGES, MERCHANTS)
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types to detect schema drift in the feed."""
    return feed_profile.profile_payload_keys(read_table(spark, data_dir, ORDER_PAGES))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed version of each order, with its merge decision under the newest-version rule."""
    resolved = _read_resolved_copies(
        Warehouse.open(spark, data_dir), F.size("payments").alias("payments_listed")
    )
    return resolved.select(
        *_COPY_KEY,
        "order_id",
        F.col("version_no").cast("int"),
        "updated_at",
        "held_updated_at",
        "decision",
        F.when(F.col("is_accepted"), F.col("payments_listed"))
        .otherwise(0)
        .alias("payments_written"),
        "is_current",
    )


def merge_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid copies a merge would accept or skip, and the rows it would write, per merchant and date."""
    sizes = [F.size(name).alias(f"{name}_listed") for name in ("lines", "payments")]
    is_accepted = F.col("is_accepted")
    return (
        _read_resolved_copies(
            Warehouse.open(spark, data_dir), *MERCHANT_DAY_KEYS, *sizes
        )
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(
            F.count_if(is_accepted).alias("accepted_copies"),
            F.count_if(~is_accepted).alias("passed_over_copies"),
            F.count_if(F.col("decision") == "NEW").alias("new_orders"),
            sum_if(is_accepted, "lines_listed").alias("lines_written"),
            sum_if(is_accepted, "payments_listed").alias("payments_written"),
        )
    )


def late_change_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the report periods that must be rebuilt once the landed pages are merged."""
    warehouse = Warehouse.open(spark, data_dir)
    payment_ids = F.transform(
        "payments", lambda payment: F.struct(payment["payment_id"].alias("payment_id"))
    )
    resolved = _read_resolved_copies(
        warehouse, *MERCHANT_DAY_KEYS, payment_ids.alias("payments")
    )
    accepted = materialize(
        resolved.where("is_accepted").select("order_id", *MERCHANT_DAY_KEYS, "payments")
    )
    return reconciliation.find_changed_periods(
        accepted, *map(warehouse.read, (ORDERS, PAYMENTS, BATCH_RUNS))
    )


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how merging the landed pages would restate sales for dates that are already loaded."""
    warehouse = Warehouse.open(spark, data_dir)
    columns = [*MERCHANT_DAY_KEYS, "order_state", "total_amount"]
    current = materialize(
        _read_resolved_copies(warehouse, *columns)
        .where("is_current")
        .select("order_id", *columns)
    )
    return reconciliation.compute_restated_sales(
        warehouse.read(ORDERS), current, warehouse.read(BATCH_RUNS)
    )


def webhook_missed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that appear only in webhooks, with the business date to refetch."""
    warehouse = Warehouse.open(spark, data_dir)
    deliveries = webhooks.first_deliveries(warehouse.read(ORDER_WEBHOOKS))
    notices = materialize(
        webhooks.filter_valid_notices(webhooks.parse_notices(deliveries))
    )
    return webhooks.find_missed_orders(
        notices,
        _read_valid_copies(warehouse),
        warehouse.read(ORDERS),
        warehouse.read(MERCHANTS),
    )

"""Run ledger queries: loaded dates, reportable periods, row count audits and service levels."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import closing, minutes_interval, to_utc
from tillbook.functions.measures import threshold_difference, zero_if_null
from tillbook.functions.periods import (
    MERCHANT_DAY_KEYS,
    MERCHANT_PERIOD_KEYS,
    PERIOD_TYPES,
    select_by_period_type,
    month_label,
    period_last_day,
    with_periods,
)
from tillbook.operators.merchants import with_business_hours
from tillbook.operators.totals import union_and_sum

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
PARTIAL_SUCCESS = "PARTIAL_SUCCESS"
FAILED = "FAILED"

SUCCESS_RATE_TARGET = Fraction(99, 100)
ON_TIME_MINUTES = 60

_SUNDAY = 6


def is_success() -> Column:
    return F.col("status") == SUCCESS


def loaded_dates(runs: DataFrame) -> DataFrame:
    """Return the distinct merchant and business date pairs that have a successful run."""
    return runs.where(is_success()).select(*MERCHANT_DAY_KEYS).distinct()


def _sortable_run_struct(*extra_columns: str) -> Column:
    """Build a struct that orders runs by finish time (nulls first), then start time, then run ID."""
    return F.struct("finished_at", "started_at", "run_id", *extra_columns)


def get_latest_loaded_dates(runs: DataFrame) -> DataFrame:
    """Return each merchant's latest loaded ``business_date`` and the ``run_id`` of its latest successful run."""
    return (
        runs.where(is_success())
        .groupBy("merchant_id")
        .agg(
            F.max(F.struct("business_date", _sortable_run_struct().alias("run"))).alias(
                "last"
            )
        )
        .select("merchant_id", "last.business_date", "last.run.run_id")
    )


def get_loaded_periods(
    runs: DataFrame, period_types: Sequence[str] = PERIOD_TYPES
) -> DataFrame:
    """Aggregate successful runs by merchant and period, returning the latest run, counts and loaded date range."""
    daily_runs = (
        runs.where(is_success())
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(F.count("*").alias("runs"), F.max(_sortable_run_struct()).alias("run"))
    )
    return (
        with_periods(daily_runs, period_types)
        .groupBy(*MERCHANT_PERIOD_KEYS, "period_start")
        .agg(
            F.max("run")["run_id"].alias("run_id"),
            F.max("run")["finished_at"].alias("finished_at"),
            F.sum("runs").alias("successful_runs"),
            F.count("*").alias("successful_dates"),
            F.min("business_date").alias("first_business_date"),
            F.max("business_date").alias("latest_business_date"),
        )
    )


def get_closing_periods(
    runs: DataFrame, date_ranges: DataFrame, period_types: Sequence[str]
) -> DataFrame:
    """Return periods overlapping a merchant's date range that have a loaded date on or before ``to_date``."""
    return (
        get_loaded_periods(runs, period_types)
        .join(date_ranges.select("merchant_id", "from_date", "to_date"), "merchant_id")
        .where(
            (period_last_day() >= F.col("from_date"))
            & (F.col("first_business_date") <= F.col("to_date"))
        )
        .select(*MERCHANT_PERIOD_KEYS, "period_start", "run_id")
    )


def get_triggered_periods(dates: DataFrame) -> DataFrame:
    """Return one row for each loaded date and each period it refreshes.

    Every date refreshes its daily period. Sundays also refresh the week and month, and month ends the year.
    """
    business_date = F.col("business_date")
    is_sunday = F.weekday(business_date) == _SUNDAY
    return with_periods(dates).where(
        select_by_period_type(
            daily=F.lit(True),
            weekly=is_sunday,
            monthly=is_sunday,
            yearly=business_date == F.last_day(business_date),
        )
    )


def summarize_triggers(runs: DataFrame) -> DataFrame:
    """Return the trigger count and last trigger date for each period triggered by a successful load."""
    period_end = F.date_add(period_last_day(), 1).alias("period_end_exclusive")
    return (
        get_triggered_periods(loaded_dates(runs))
        .groupBy(*MERCHANT_PERIOD_KEYS, "period_start", period_end)
        .agg(
            F.count("*").alias("triggers_count"),
            F.max("business_date").alias("last_trigger_date"),
        )
    )


def count_stored_rows(
    orders: DataFrame, payments: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Count stored rows and sum the orders' ``total_amount`` by merchant and business date."""
    count_dfs = [
        orders.select(
            *MERCHANT_DAY_KEYS, F.lit(1).alias("orders_count"), "total_amount"
        ),
        payments.select(*MERCHANT_DAY_KEYS, F.lit(1).alias("payments_count")),
    ]
    if lines is not None:
        count_dfs.append(
            lines.select(*MERCHANT_DAY_KEYS, F.lit(1).alias("lines_count"))
        )
    return union_and_sum(MERCHANT_DAY_KEYS, *count_dfs)


def audit_row_counts(
    runs: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return dates whose stored row counts differ from the latest successful run or have no successful run."""
    ledger_counts = (
        runs.where(is_success())
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(F.max(_sortable_run_struct("orders_count", "payments_count")).alias("run"))
    )
    comparison = ledger_counts.join(
        count_stored_rows(orders, payments), MERCHANT_DAY_KEYS, "full"
    ).select(
        *MERCHANT_DAY_KEYS,
        F.when(F.col("run").isNull(), "NO_SUCCESSFUL_RUN")
        .otherwise("COUNT_DIFFERS")
        .alias("finding"),
        "run.run_id",
        F.col("run.orders_count").cast("long").alias("ledger_orders"),
        F.col("run.payments_count").cast("long").alias("ledger_payments"),
        zero_if_null("orders_count").alias("stored_orders"),
        zero_if_null("payments_count").alias("stored_payments"),
    )
    return comparison.where(
        "NOT (ledger_orders <=> stored_orders AND ledger_payments <=> stored_payments)"
    )


def compute_service_levels(
    runs: DataFrame,
    uploads: DataFrame,
    merchants: DataFrame,
    target_rate: Fraction = SUCCESS_RATE_TARGET,
) -> DataFrame:
    """Compute each merchant's monthly run and upload success rates and dates loaded within an hour of closing."""
    business_date = F.col("business_date")
    month = month_label(business_date).alias("period")
    daily_runs = runs.groupBy(*MERCHANT_DAY_KEYS).agg(
        F.count_if(F.col("status") != RUNNING).alias("runs_count"),
        F.count_if(is_success()).alias("good_runs"),
        F.min(F.when(is_success(), F.col("finished_at"))).alias("loaded_at"),
    )
    run_metrics = with_business_hours(daily_runs, merchants).select(
        "merchant_id",
        month,
        "runs_count",
        "good_runs",
        (F.col("good_runs") > 0).cast("int").alias("loaded_dates"),
        (
            F.col("loaded_at")
            <= to_utc(closing(business_date)) + minutes_interval(ON_TIME_MINUTES)
        )
        .cast("int")
        .alias("on_time_dates"),
    )
    upload_metrics = uploads.select(
        "merchant_id",
        month,
        F.lit(1).alias("uploads_count"),
        is_success().cast("int").alias("good_uploads"),
    )

    def is_below_target(success_column: str, total_column: str) -> Column:
        return (
            threshold_difference(
                F.col(success_column), F.col(total_column), target_rate
            )
            < 0
        )

    return union_and_sum(["merchant_id", "period"], run_metrics, upload_metrics).select(
        "merchant_id",
        "period",
        "runs_count",
        F.try_divide("good_runs", "runs_count").alias("run_success_rate"),
        "uploads_count",
        F.try_divide("good_uploads", "uploads_count").alias("upload_success_rate"),
        "loaded_dates",
        "on_time_dates",
        (
            is_below_target("good_runs", "runs_count")
            | is_below_target("good_uploads", "uploads_count")
        ).alias("below_target"),
    )

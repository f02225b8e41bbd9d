"""Run ledger queries: load schedules, backfill gaps, reportable periods and service levels."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook import defaults
from tillbook.operators import ledger, worklists
from tillbook.operators.merchants import filter_active_merchants
from tillbook.sources.schemas import (
    BATCH_RUNS,
    MERCHANTS,
    ORDER_PAGES,
    ORDERS,
    PAYMENTS,
    REPORT_UPLOADS,
)
from tillbook.sources.warehouse import read_table, read_tables


def business_windows(
    spark: SparkSession,
    data_dir: str,
    from_date: date = defaults.FIRST_DATE,
    to_date: date = defaults.AS_OF.date(),
) -> DataFrame:
    """Return each active merchant's fetch window per date. The window end is also the scheduled load time."""
    return worklists.business_calendar(
        filter_active_merchants(read_table(spark, data_dir, MERCHANTS)),
        from_date,
        to_date,
    )


def backfill_month_chunks(
    spark: SparkSession, data_dir: str, to_date: date = defaults.LAST_DATE
) -> DataFrame:
    """Group all dates without a successful load, including historical gaps, into monthly ranges to fetch."""
    merchants, runs, pages = read_tables(
        spark, data_dir, MERCHANTS, BATCH_RUNS, ORDER_PAGES
    )
    return worklists.month_chunks(
        filter_active_merchants(merchants), runs, pages, to_date
    )


def next_run_times(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.AS_OF,
    close_delay_minutes: int = defaults.CLOSE_DELAY_MINUTES,
    lookback_days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Return the next scheduler run time, per active merchant and overall."""
    merchants, runs = read_tables(spark, data_dir, MERCHANTS, BATCH_RUNS)
    return worklists.wake_up_times(
        filter_active_merchants(merchants),
        runs,
        now,
        close_delay_minutes,
        lookback_days,
    )


def report_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report periods triggered by successful loads."""
    return ledger.summarize_triggers(read_table(spark, data_dir, BATCH_RUNS))


def period_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reportable periods (those with a successful run) and the run used to tag their report files."""
    return ledger.get_loaded_periods(read_table(spark, data_dir, BATCH_RUNS)).drop(
        "period_start", "first_business_date"
    )


def ledger_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates whose stored row counts don't match the ledger."""
    return ledger.audit_row_counts(
        *read_tables(spark, data_dir, BATCH_RUNS, ORDERS, PAYMENTS)
    )


def batch_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly run and upload success rates against a 99 percent SLO, along with on-time loads."""
    return ledger.compute_service_levels(
        *read_tables(spark, data_dir, BATCH_RUNS, REPORT_UPLOADS, MERCHANTS)
    )

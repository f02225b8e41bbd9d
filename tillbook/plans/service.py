"""Long-running scheduler service for deployments without a workflow orchestrator."""

import logging
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import defaults
from tillbook.functions.clock import utc_literal, utc_now
from tillbook.functions.measures import latest_values
from tillbook.functions.periods import MERCHANT_DAY_KEYS
from tillbook.operators.merchants import filter_active_merchants
from tillbook.operators.worklists import wake_up_times
from tillbook.plans.fetching import DEFAULT_LIMITS, fetch_order_pages
from tillbook.plans.publishing import LOCAL, Destination
from tillbook.plans.runs import scheduler_tick, startup_catch_up
from tillbook.sources.feed_tasks import FeedLimits, Transport
from tillbook.sources.folders import scratch_scope
from tillbook.sources.schemas import BATCH_RUNS, MERCHANTS
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def iter_schedule_times(
    start: datetime, get_wait_seconds: Callable[[datetime], int]
) -> Iterator[datetime]:
    """Sleep until each pass is due and yield its time. Passes missed during a long run are coalesced into one."""
    now = start
    while True:
        time.sleep(max(0.0, (now - utc_now()).total_seconds()))
        pass_start = time.monotonic()
        yield now
        now += timedelta(
            seconds=max(get_wait_seconds(now), time.monotonic() - pass_start)
        )
        log.info("next pass at %s UTC", now)


def scheduler_service(
    spark: SparkSession,
    data_dir: str,
    start: datetime = defaults.AS_OF,
    passes: int | None = 1,
    transport: Transport | None = None,
    limits: FeedLimits = DEFAULT_LIMITS,
    catch_up: bool = True,
    lookback_years: int = defaults.LOOKBACK_YEARS,
    close_delay_minutes: int = defaults.CLOSE_DELAY_MINUTES,
    lookback_days: int = defaults.LOOKBACK_DAYS,
    merchant_id: int | None = None,
    destination: Destination | None = LOCAL,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the startup catch-up, then load each date when it is due and retry overdue dates hourly.

    The service stops after ``passes`` scheduler passes, or runs indefinitely if that is ``None``. It sleeps only
    until a pass is due, so a ``start`` in the past replays the passes since then. If a ``transport`` is given, it
    fetches order pages before each pass. All state is in the run ledger, so it is safe to restart at any time.
    Returns the attempt count and latest outcome for each merchant and date attempted.
    """
    started_at = utc_now()
    warehouse_dir = Warehouse.for_writing(spark, data_dir, warehouse_dir).root
    scope = {"merchant_id": merchant_id, "warehouse_dir": warehouse_dir}
    timing = {
        "close_delay_minutes": close_delay_minutes,
        "lookback_days": lookback_days,
    }

    @scratch_scope()
    def run_pass(now: datetime, with_catch_up: bool) -> None:
        if transport is not None:
            backfill_years = lookback_years if with_catch_up else 0
            fetch_order_pages(
                spark,
                data_dir,
                transport,
                now,
                backfill_years,
                limits=limits,
                **timing,
                **scope
            )
        if with_catch_up:
            startup_catch_up(
                spark, data_dir, now, lookback_years, destination=destination, **scope
            )
        scheduler_tick(spark, data_dir, now, destination=destination, **timing, **scope)

    def get_wait_seconds(now: datetime) -> int:
        """Return the minimum wait across merchants, so an overdue merchant doesn't delay the others."""
        warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
        merchants = filter_active_merchants(warehouse.read(MERCHANTS), merchant_id)
        return (
            wake_up_times(merchants, warehouse.read(BATCH_RUNS), now, **timing)
            .agg(F.min("wait_seconds"))
            .first()[0]
        )

    for pass_index, now in enumerate(
        islice(iter_schedule_times(start, get_wait_seconds), passes)
    ):
        try:
            run_pass(now, with_catch_up=catch_up and pass_index == 0)
        except Exception:
            if pass_index == 0:
                raise
            log.exception("the pass at %s UTC failed; its dates stay due", now)

    outcome_columns = ["status", "orders_count", "payments_count", "error_message"]
    return (
        Warehouse.for_writing(spark, data_dir, warehouse_dir)
        .read(BATCH_RUNS)
        .where(F.col("started_at") >= utc_literal(started_at))
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            latest_values(outcome_columns, ["started_at"]).alias("last"),
        )
        .select(*MERCHANT_DAY_KEYS, "attempts", "last.*")
    )

"""Ingestion from the order feed API. Requests are rows, partitioned across a fixed number of connections."""

from datetime import datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import defaults
from tillbook.functions.clock import (
    opening_timestamp,
    seconds_between,
    to_utc,
    window_end,
)
from tillbook.functions.periods import MERCHANT_DAY_KEYS, explode_dates
from tillbook.functions.states import REQUESTED_STATES
from tillbook.operators.merchants import require_active_merchants, with_business_hours
from tillbook.operators.pages import (
    ORDER_LIST_PATHS,
    audit_fetches,
    last_requested_date,
    compute_page_stats,
)
from tillbook.operators.worklists import backlog_months, due_dates, search_ranges
from tillbook.sources import feed_tasks
from tillbook.sources.feed_tasks import FeedLimits, Transport
from tillbook.sources.folders import materialize
from tillbook.sources.ids import generate_surrogate_ids
from tillbook.sources.schemas import (
    BATCH_RUNS,
    MERCHANT_PROFILES,
    MERCHANTS,
    ORDER_PAGES,
)
from tillbook.sources.warehouse import Append, Warehouse

cloudpickle.register_pickle_by_value(feed_tasks)

# Feed API endpoints.
MERCHANT_ENDPOINT = "/merchants/%d"
ORDERS_ENDPOINT = "/merchants/%d/order/orders"

DEFAULT_LIMITS = FeedLimits()


def fetch_order_pages(
    spark: SparkSession,
    data_dir: str,
    transport: Transport,
    now: datetime = defaults.AS_OF,
    lookback_years: int = defaults.LOOKBACK_YEARS,
    close_delay_minutes: int = defaults.CLOSE_DELAY_MINUTES,
    lookback_days: int = defaults.LOOKBACK_DAYS,
    merchant_id: int | None = None,
    limits: FeedLimits = DEFAULT_LIMITS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Fetch, land and return the pages needed by the next catch-up and scheduler runs.

    Due dates are fetched individually, and the backlog before the lookback window by month. Incomplete months
    are retried day by day. Every attempt is landed, so loads can distinguish complete from incomplete fetches.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    merchants = require_active_merchants(warehouse.read(MERCHANTS), merchant_id)
    runs = warehouse.read(BATCH_RUNS)
    due = due_dates(merchants, runs, now, close_delay_minutes, lookback_days)
    backlog = backlog_months(
        search_ranges(merchants, now, lookback_years, lookback_days + 1), runs
    )
    warehouse, pages = stage_fetches(
        warehouse, backlog.unionByName(due, allowMissingColumns=True), transport, limits
    )

    incomplete = audit_fetches(
        compute_page_stats(pages.dropna(subset="range_end"))
    ).where(F.col("verdict") != "COMPLETE")
    retry_date = explode_dates(F.col("business_date"), F.col("range_end")).alias(
        "business_date"
    )
    retry_dates = incomplete.select(
        "merchant_id", retry_date, F.lit(None).cast("date").alias("range_end")
    )
    warehouse, retry_pages = stage_fetches(warehouse, retry_dates, transport, limits)
    warehouse.commit()
    return pages.unionByName(retry_pages)


def stage_fetches(
    warehouse: Warehouse, dates: DataFrame, transport: Transport, limits: FeedLimits
) -> tuple[Warehouse, DataFrame]:
    """Fetch and stage pages for each ``merchant_id``, ``business_date`` and ``range_end`` (null for one day)."""
    existing_pages = warehouse.read(ORDER_PAGES)
    fetches = materialize(dates.select(*MERCHANT_DAY_KEYS, "range_end")).withColumn(
        "fetch_id", generate_surrogate_ids(existing_pages, "fetch_id")
    )
    params = F.struct(
        _format_iso_with_offset(opening_timestamp(F.col("business_date"))).alias(
            "from"
        ),
        _format_iso_with_offset(window_end(last_requested_date())).alias("to"),
        F.lit(",".join(REQUESTED_STATES)).alias("orderStates"),
        F.lit(1).alias("page"),
        F.lit(limits.page_size).alias("size"),
        F.lit("ASC").alias("sortOrder"),
    )
    requests = with_business_hours(fetches, warehouse.read(MERCHANTS)).select(
        *fetches.columns,
        F.format_string(ORDERS_ENDPOINT, "merchant_id").alias("endpoint"),
        F.to_json(params).alias("request_params"),
    )
    pages = _answers(requests, transport, limits).withColumn(
        "page_id", generate_surrogate_ids(existing_pages, "page_id")
    )
    return warehouse.stage(Append(ORDER_PAGES, pages)), pages.select(
        *ORDER_PAGES.columns
    )


def fetch_merchant_profiles(
    spark: SparkSession,
    data_dir: str,
    transport: Transport,
    merchant_id: int | None = None,
    limits: FeedLimits = DEFAULT_LIMITS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Fetch active merchants' profiles, append successful responses to the profiles table and return them."""
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    requests = require_active_merchants(warehouse.read(MERCHANTS), merchant_id).select(
        "merchant_id",
        F.format_string(MERCHANT_ENDPOINT, "merchant_id").alias("endpoint"),
        F.lit("{}").alias("request_params"),
    )
    profiles = (
        _answers(requests, transport, limits)
        .where(F.col("http_status") == 200)
        .select(
            generate_surrogate_ids(
                warehouse.read(MERCHANT_PROFILES), "profile_id"
            ).alias("profile_id"),
            "merchant_id",
            F.col("landed_at").alias("fetched_at"),
            "response_body",
        )
    )
    warehouse.commit(Append(MERCHANT_PROFILES, profiles))
    return profiles


def _format_iso_with_offset(local_ts: Column) -> Column:
    """Format a local timestamp as ISO 8601, with the UTC offset of the merchant's time zone."""
    offset_minutes = (seconds_between(to_utc(local_ts), local_ts) / 60).cast("int")
    sign = F.when(offset_minutes < 0, "-").otherwise("+")
    abs_offset = F.abs(offset_minutes)
    local_iso = F.translate(local_ts.cast("string"), " ", "T")
    return F.format_string(
        "%s%s%02d:%02d", local_iso, sign, F.floor(abs_offset / 60), abs_offset % 60
    )


def _answers(
    requests: DataFrame, transport: Transport, limits: FeedLimits
) -> DataFrame:
    """Execute the requests and materialize the responses, so downstream actions don't call the API again."""
    schema = StructType(
        [field for field in ORDER_PAGES.schema if field.name != "page_id"]
    )
    fetch_partition = partial(
        feed_tasks.call_feed,
        transport=transport,
        limits=limits,
        list_paths=ORDER_LIST_PATHS,
        schema=to_arrow_schema(schema),
    )
    return materialize(
        requests.repartition(limits.connections).mapInArrow(fetch_partition, schema)
    )

"""Jobs that retain raw pages for audit and reprocessing, and quarantine invalid data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import defaults
from tillbook.functions.clock import utc_literal
from tillbook.functions.measures import zero_if_null
from tillbook.functions.periods import MERCHANT_DAY_KEYS, month_label
from tillbook.operators.copies import parse_order_copies, rejected, split_range_pages
from tillbook.operators.masking import mask_pages
from tillbook.operators.pages import (
    deduplicate_pages,
    summarize_failed_requests,
    with_parsed_body,
)
from tillbook.sources.folders import materialize, get_shared_folder
from tillbook.sources.landing import write_landing_pages, read_landed_pages
from tillbook.sources.schemas import (
    ARCHIVED_PAGES,
    FAILURE_QUEUE,
    MASKED_PAGES,
    MERCHANTS,
    ORDER_PAGES,
    QUARANTINE,
    RAW_PAGES,
    RAW_PAGES_BY_DATE,
    REJECTED_PAGES,
)
from tillbook.sources.warehouse import (
    Append,
    InsertIfAbsent,
    Overwrite,
    Upsert,
    Warehouse,
)


def _body_bytes() -> Column:
    return zero_if_null(F.sum(F.octet_length("response_body"))).alias("body_bytes")


def raw_page_append(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Append landed pages, unmodified, to the raw table or, if invalid, to the rejects table with a reason.

    If ``landing_dir`` is omitted, the landed pages table is first exported to a temporary directory. Pages
    already stored or archived are skipped. Returns a summary of both tables per merchant and date.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    if landing_dir is None:
        landing_dir = get_shared_folder(spark).make_temporary_child()
        write_landing_pages(warehouse.read(ORDER_PAGES), landing_dir)
    reason = F.when(F.col("http_status") != 200, "HTTP_ERROR").when(
        ~F.col("is_good"), "BAD_BODY"
    )
    landed_pages = with_parsed_body(
        deduplicate_pages(
            warehouse.unseen(ARCHIVED_PAGES, read_landed_pages(spark, landing_dir))
        )
    )
    pages = materialize(landed_pages.withColumn("reason", reason).drop("body"))
    warehouse = warehouse.commit(
        InsertIfAbsent(RAW_PAGES, pages.where("is_good")),
        InsertIfAbsent(REJECTED_PAGES, pages.where("NOT is_good")),
    )
    rejected_pages = warehouse.read(REJECTED_PAGES).select(*MERCHANT_DAY_KEYS, "reason")
    return (
        warehouse.read(RAW_PAGES)
        .unionByName(rejected_pages, allowMissingColumns=True)
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(
            F.count("page_id").alias("pages_count"),
            F.count("reason").alias("rejected_count"),
            _body_bytes(),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def raw_page_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.RETENTION_AS_OF,
    retention_years: int = 1,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Archive raw pages older than the retention period, and return a monthly summary of both storage tiers.

    Landed pages not yet in either table are written directly to their tier. Both tables are updated atomically,
    so each page is in exactly one. Afterwards, ``superseded_folders`` lists the raw files that can be deleted.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    is_expired = F.col("landed_at") < utc_literal(now) - F.make_ym_interval(
        F.lit(retention_years)
    )
    new_pages = warehouse.unseen(
        ARCHIVED_PAGES, warehouse.unseen(RAW_PAGES, warehouse.read(ORDER_PAGES))
    )
    expired_pages = warehouse.read(RAW_PAGES).where(is_expired)
    warehouse = warehouse.commit(
        InsertIfAbsent(
            ARCHIVED_PAGES,
            deduplicate_pages(new_pages.where(is_expired)).unionByName(expired_pages),
        ),
        Upsert(
            RAW_PAGES,
            deduplicate_pages(new_pages.where(~is_expired)),
            keys=expired_pages.select("page_id"),
        ),
    )
    archived_pages = warehouse.read(ARCHIVED_PAGES).withColumn(
        "tier", F.lit("ARCHIVED")
    )
    return (
        archived_pages.unionByName(
            warehouse.read(RAW_PAGES).withColumn("tier", F.lit("KEPT"))
        )
        .groupBy(
            "merchant_id", "tier", month_label(F.col("landed_at")).alias("landed_month")
        )
        .agg(
            F.count("*").alias("pages_count"),
            _body_bytes(),
            F.min("landed_at").alias("oldest_landed_at"),
            F.max("landed_at").alias("newest_landed_at"),
        )
    )


def raw_payload_masking(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a shareable copy of the pages with card and approval numbers masked.

    Pages with an unparseable body are excluded because they can't be masked reliably.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    masked_pages = mask_pages(
        warehouse.unseen(MASKED_PAGES, warehouse.read(ORDER_PAGES))
    )
    return (
        warehouse.commit(Append(MASKED_PAGES, masked_pages))
        .read(MASKED_PAGES)
        .withColumnRenamed("response_body", "masked_body")
        .select(
            "page_id", "merchant_id", "cards_masked", "approvals_masked", "masked_body"
        )
    )


def range_page_split(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split pages fetched for a date range into one raw page per business date, and store the results."""
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    daily_pages = split_range_pages(
        warehouse.read(ORDER_PAGES), warehouse.read(MERCHANTS)
    )
    return (
        warehouse.commit(InsertIfAbsent(RAW_PAGES_BY_DATE, daily_pages))
        .read(RAW_PAGES_BY_DATE)
        .select(
            "page_id",
            "business_date",
            "merchant_id",
            "event_id",
            "orders_count",
            "positions",
            "response_body",
        )
    )


def payload_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate all landed pages, and quarantine invalid response bodies and order copies with a reason."""
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    parsed_copies = parse_order_copies(
        deduplicate_pages(warehouse.read(ORDER_PAGES)), warehouse.read(MERCHANTS)
    )
    return (
        warehouse.commit(InsertIfAbsent(QUARANTINE, rejected(parsed_copies)))
        .read(QUARANTINE)
        .drop("payload", "landed_at")
    )


def api_failure_queue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return requests with a failed attempt, and overwrite the failure queue with those that never recovered."""
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    failures = materialize(summarize_failed_requests(warehouse.read(ORDER_PAGES)))
    warehouse.commit(
        Overwrite(FAILURE_QUEUE, failures.where(F.col("outcome") != "RECOVERED"))
    )
    return failures

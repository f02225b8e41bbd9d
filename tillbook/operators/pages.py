"""Parsing, pagination audits and failure summaries for landed pages of the order feed.

A page is valid (``is_good``) if it has HTTP status 200 and its body is a JSON object. A fetch is the set of
pages returned for one request for a merchant's date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.evaluation import with_computed_columns
from tillbook.functions.json_values import Json, with_parsed_json
from tillbook.functions.measures import latest_values, zero_if_null, sum_if, sum_columns
from tillbook.functions.periods import MERCHANT_DAY_KEYS, DateSpan
from tillbook.sources.folders import materialize

# Candidate JSON paths for the order list in a response body; the first that holds an array is used.
ORDER_LIST_PATHS = (
    "success",
    "success.orders",
    "success.content",
    "success.items",
    "success.data",
    "orders",
    "content",
    "items",
    "data",
)

FETCH_KEY = ["fetch_id", "merchant_id", "business_date", "range_end"]
MAX_ATTEMPTS = 4
ERROR_TEXT_LENGTH = 500

_MAX_PAGE_NUMBER = 2**31 - 1
_PAGES_PER_BLOCK = 2**15


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``."""
    return pages.dropDuplicates(["page_id"])


def deduplicate_pages_for_parsing(
    pages: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate pages before parsing, optimized for inputs with few duplicates.

    Duplicate ids are found first, using only the id column. If Spark can broadcast them, only the duplicates'
    bodies are shuffled. With fewer input files than cores, all pages are shuffled to parallelize parsing.
    Streaming batches don't expose their input files; pass the number of non-empty partitions as ``num_partitions``.
    """
    if (
        num_partitions or len(pages.inputFiles())
    ) < pages.sparkSession.sparkContext.defaultParallelism:
        return deduplicate_pages(pages)
    duplicate_ids = materialize(
        pages.groupBy("page_id").count().where(F.col("count") > 1).select("page_id")
    )
    unique_pages = pages.join(duplicate_ids, "page_id", "left_anti")
    return unique_pages.unionByName(
        deduplicate_pages(pages.join(duplicate_ids, "page_id", "left_semi"))
    )


def last_requested_date() -> Column:
    return F.coalesce("range_end", "business_date")


def filter_pages_by_span(pages: DataFrame, span: DateSpan) -> DataFrame:
    """Return pages overlapping ``span``, using two scans: one pruned by partition, one by Parquet statistics."""
    earlier_overlapping = pages.where(
        (F.col("business_date") < span.first) & (F.col("range_end") >= span.first)
    )
    return span.cut(pages).unionByName(earlier_overlapping)


def filter_pages_by_dates(pages: DataFrame, dates: DataFrame) -> DataFrame:
    """Return deduplicated pages whose requested range includes any of their merchant's ``dates``.

    The set collected per merchant is bounded by the number of calendar days.
    """
    target_dates = dates.groupBy("merchant_id").agg(
        F.collect_set("business_date").alias("wanted")
    )
    covers_target = F.exists(
        "wanted", lambda day: day.between(F.col("business_date"), last_requested_date())
    )
    return deduplicate_pages(
        pages.join(target_dates, "merchant_id")
        .where(covers_target)
        .select(*pages.columns)
    )


def page_body() -> Json:
    """Return a JSON accessor for the ``body`` column added by ``with_parsed_body``."""
    return Json.document("body")


def with_parsed_body(pages: DataFrame, text_keys: Sequence[str] = ()) -> DataFrame:
    """Add the parsed ``body`` and the ``is_good`` flag. Numbers under ``text_keys`` keep their original text."""
    parsed = with_parsed_json(pages, "body", "response_body", text_keys)
    return parsed.withColumn(
        "is_good", (F.col("http_status") == 200) & page_body().is_object()
    )


def extract_order_list(element_type: str = "variant") -> Column:
    """Extract the order array from a ``with_parsed_body`` row; null if the page is invalid or has no array."""
    candidates = (
        page_body().get(path, f"array<{element_type}>") for path in ORDER_LIST_PATHS
    )
    return F.when(F.col("is_good"), F.coalesce(*candidates))


def compute_page_stats(pages: DataFrame) -> DataFrame:
    """Return one row of stats per distinct page, computed before deduplication to avoid shuffling bodies.

    Columns include ``is_good``, the requested ``page_no``, ``orders_count``, ``is_final`` (no page follows), the
    body's ``result_type``, and ``error_text`` (the truncated body of a failed attempt).
    """
    return deduplicate_pages(with_page_stats(pages).select("facts.*"))


def with_page_stats(pages: DataFrame, text_keys: Sequence[str] = ()) -> DataFrame:
    """Apply ``with_parsed_body`` and add the ``compute_page_stats`` columns as the struct ``facts``."""
    body = page_body()
    requested_page = F.col("requested_page")

    def get_pagination_field(getter, key: str) -> Column:
        return F.when(body.is_object("success"), getter(f"success.{key}")).otherwise(
            getter(key)
        )

    pagination = F.struct(
        Json.document("params").number("page").alias("requested_page"),
        F.coalesce(*(body.length(path) for path in ORDER_LIST_PATHS), F.lit(0)).alias(
            "orders_count"
        ),
        (get_pagination_field(body.token, "hasNext") != "false").alias("has_next"),
        get_pagination_field(body.number, "totalPages").alias("total_pages"),
    )
    is_valid_page_no = requested_page.between(1, _MAX_PAGE_NUMBER) & (
        requested_page == F.rint(requested_page)
    )
    reached_total = (F.col("total_pages") > 0) & (
        F.col("total_pages") <= F.col("page_no")
    )
    is_final = (F.col("orders_count") == 0) | ~F.col("has_next") | reached_total
    stats = F.struct(
        "page_id",
        *FETCH_KEY,
        "http_status",
        "event_id",
        "landed_at",
        "is_good",
        "page_no",
        "orders_count",
        (F.col("is_good") & is_final.eqNullSafe(True)).alias("is_final"),
        body.string("resultType").alias("result_type"),
        F.when(
            ~F.col("is_good"), F.substring("response_body", 1, ERROR_TEXT_LENGTH)
        ).alias("error_text"),
    )
    return (
        with_computed_columns(
            with_parsed_json(
                with_parsed_body(pages, text_keys), "params", "request_params"
            ),
            pagination,
        )
        .withColumn("page_no", F.when(is_valid_page_no, requested_page.cast("int")))
        .select(*pages.columns, "body", "is_good", stats.alias("facts"))
    )


def audit_fetches(page_stats: DataFrame) -> DataFrame:
    """Check that each fetch in ``compute_page_stats`` output has consecutive valid pages from 1 to a final page.

    Page numbers are collected in blocks of 32,768, so even a very large fetch is checked in parallel and no
    array exceeds 65,536 elements.
    """
    page_no, block = F.col("page_no"), F.col("block")
    blocks = (
        page_stats.withColumn("page_no", F.when(F.col("is_good"), page_no.cast("long")))
        .groupBy(*FETCH_KEY, F.floor((page_no - 1) / _PAGES_PER_BLOCK).alias("block"))
        .agg(
            F.collect_set(page_no).alias("numbers"),
            F.min(F.when(F.col("is_final"), page_no)).alias("final_page"),
            sum_if(page_no.isNotNull(), "orders_count").alias("orders_count"),
        )
        .withColumn(
            "unbroken",
            _count_consecutive(F.col("numbers"), block * _PAGES_PER_BLOCK + 1),
        )
    )
    reaches_final_page = F.col("final_page") <= block * _PAGES_PER_BLOCK + F.col(
        "unbroken"
    )
    fetches = blocks.groupBy(*FETCH_KEY).agg(
        F.sum(F.size("numbers")).alias("pages_count"),
        zero_if_null(F.max(F.array_max("numbers"))).alias("last_page"),
        F.min("final_page").alias("final_page"),
        *sum_columns("orders_count"),
        F.min_by(F.when(reaches_final_page, block), "final_page").alias("final_block"),
        F.collect_list(F.when(F.col("unbroken") == _PAGES_PER_BLOCK, block)).alias(
            "full_blocks"
        ),
    )
    missing_pages = F.col("last_page") - F.col("pages_count")
    verdict = (
        F.when(F.col("pages_count") == 0, "NO_PAGES")
        .when(
            F.col("final_block") <= _count_consecutive(F.col("full_blocks"), F.lit(0)),
            "COMPLETE",
        )
        .when(missing_pages > 0, "GAP")
        .otherwise("UNFINISHED")
    )
    return fetches.select(
        *FETCH_KEY,
        "pages_count",
        "last_page",
        missing_pages.alias("missing_pages"),
        "final_page",
        "orders_count",
        verdict.alias("verdict"),
    )


def _count_consecutive(numbers: Column, start: Column) -> Column:
    """Count the consecutive values from ``start`` in an array of distinct numbers."""
    return F.size(
        F.filter(F.sort_array(numbers), lambda number, index: number == start + index)
    )


def summarize_failed_requests(
    pages: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per requested page with a failed attempt, including its last error and outcome."""
    is_failed = ~F.col("is_good")
    status = F.col("last_status")
    error = F.struct(F.col("http_status").alias("last_status"), "error_text")
    is_transient = (status == 429) | status.between(500, 599)
    outcome = (
        F.when(F.col("failed_attempts") < F.col("attempts"), "RECOVERED")
        .when(status == 401, "AUTH_FAILED")
        .when(is_transient & (F.col("attempts") >= max_attempts), "RETRIES_EXHAUSTED")
        .when(is_transient, "RETRYABLE")
        .when(status.between(400, 499), "CLIENT_ERROR")
        .otherwise("BAD_RESPONSE")
    )
    return (
        compute_page_stats(pages)
        .groupBy("fetch_id", "merchant_id", zero_if_null("page_no").alias("page_no"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failed).alias("failed_attempts"),
            F.max_by(error, F.struct(is_failed, "landed_at", "page_id")).alias("error"),
        )
        .where(F.col("failed_attempts") > 0)
        .select(
            "fetch_id",
            "merchant_id",
            "page_no",
            "attempts",
            "failed_attempts",
            "error.*",
        )
        .withColumn("outcome", outcome)
    )


def get_latest_daily_fetches(pages: DataFrame) -> DataFrame:
    """Return page and order counts and the first response of the latest single-day fetch per merchant and date."""
    response_columns = ["http_status", "result_type", "event_id"]
    fetches = (
        compute_page_stats(pages.where(F.col("range_end").isNull()))
        .groupBy(*MERCHANT_DAY_KEYS, "fetch_id")
        .agg(
            F.count_if("is_good").alias("pages_count"),
            sum_if(F.col("is_good"), "orders_count").alias("orders_count"),
            latest_values(
                response_columns, [-F.col("page_no"), "landed_at", "page_id"]
            ).alias("first_answer"),
            F.max(F.struct("landed_at", "page_id")).alias("last_arrival"),
        )
    )
    return (
        fetches.groupBy(*MERCHANT_DAY_KEYS)
        .agg(
            latest_values(
                ["pages_count", "orders_count", "first_answer"], ["last_arrival"]
            ).alias("fetch")
        )
        .select(
            *MERCHANT_DAY_KEYS,
            "fetch.pages_count",
            "fetch.orders_count",
            "fetch.first_answer.*",
        )
    )

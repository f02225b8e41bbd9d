"""Extract and validate order copies: the elements of the order arrays on valid response pages.

The same order may be ingested many times. Copies are ordered by arrival: landing time, page, then position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import (
    clock_reading,
    in_window,
    parse_local_timestamp,
    trading_date,
    utc_reading,
)
from tillbook.functions.evaluation import with_computed_columns
from tillbook.operators.merchants import with_business_hours
from tillbook.operators.order_payloads import (
    ORDER_AMOUNT_FIELDS,
    TimeReader,
    outline,
    order_summary_schema,
    get_text_keys,
    with_order_fields,
)
from tillbook.operators.pages import (
    deduplicate_pages,
    last_requested_date,
    extract_order_list,
    page_body,
    deduplicate_pages_for_parsing,
    with_parsed_body,
    with_page_stats,
)
from tillbook.sources.folders import materialize

ARRIVAL_ORDER_COLUMNS = ["landed_at", "page_id", "order_pos"]
MALFORMED_REASONS = ("BAD_INTEGER", "BAD_TIME")
HEADER_COLUMNS = [
    "merchant_id",
    "business_date",
    "order_id",
    "source",
    "order_state",
    "order_number",
    "created_at",
    "completed_at",
    "cancelled_at",
    *ORDER_AMOUNT_FIELDS,
    "updated_at",
]


def _parse_order_summaries() -> Column:
    return F.transform(extract_order_list(order_summary_schema()), outline)


def extract_copy_summaries(pages: DataFrame) -> DataFrame:
    """Extract just ``order_id``, ``order_time`` and ``payments_listed`` for every copy, valid or not.

    These fields are projected before pages are deduplicated, to avoid shuffling response bodies.
    """
    page_cols = ["page_id", "merchant_id", "business_date", "range_end"]
    summaries = deduplicate_pages(
        with_parsed_body(pages, get_text_keys()).select(
            *page_cols, _parse_order_summaries().alias("outlines")
        )
    )
    copies = summaries.select(
        *page_cols, F.posexplode("outlines").alias("order_pos", "copy")
    )
    return copies.select(*page_cols, "order_pos", "copy.*")


def with_business_dates(copies: DataFrame, merchants: DataFrame) -> DataFrame:
    """Assign each copy its ``business_date``, with ``in_range`` false if that date was not requested.

    Copies on a single-day page inherit its date; on a date-range page the date is derived from the order time.
    """
    is_range = F.col("range_end").isNotNull()
    range_start = F.col("business_date")
    day = F.coalesce(
        F.when(is_range, trading_date(parse_local_timestamp(F.col("order_time")))),
        range_start,
    )
    dated_copies = with_computed_columns(
        with_business_hours(copies, merchants), F.struct(day.alias("day"))
    )
    in_range = ~is_range | F.col("day").between(range_start, F.col("range_end"))
    return dated_copies.withColumns(
        {"in_range": in_range, "business_date": F.col("day")}
    )


def parse_order_copies(
    pages: DataFrame, merchants: DataFrame, times_in_utc: bool = False
) -> DataFrame:
    """Parse deduplicated pages into one typed row per copy, plus a row at position -1 per unparseable body.

    ``reason`` is null for a valid copy. Otherwise it is BAD_BODY, OUT_OF_RANGE, NO_ID, BAD_INTEGER or
    BAD_TIME, and ``payload`` holds the rejected text. Timestamps stay in wall-clock time unless ``times_in_utc``.
    """
    successful_pages = pages.where(F.col("http_status") == 200)
    parsed_pages = with_parsed_body(
        (
            with_business_hours(successful_pages, merchants)
            if times_in_utc
            else successful_pages
        ),
        get_text_keys(),
    )
    return _parse_copies(
        parsed_pages,
        extract_order_list(),
        merchants,
        utc_reading if times_in_utc else clock_reading,
    )


def parse_copies_and_page_stats(
    pages: DataFrame, merchants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``parse_order_copies`` and ``compute_page_stats`` for deduplicated HTTP 200 pages, parsing only once."""
    parsed_pages = with_page_stats(
        pages.where(F.col("http_status") == 200), get_text_keys()
    )
    parsed_pages = with_computed_columns(
        parsed_pages, F.struct(F.col("facts").alias("page"))
    )
    # Give empty pages a placeholder copy so that the explode does not drop their stats.
    has_copies = F.col("page.orders_count") > 0
    padded_orders = F.when(has_copies, extract_order_list()).otherwise(
        F.array(F.lit(None).cast("variant"))
    )
    page_stats = F.when(F.col("order_pos") == 0, F.col("page")).alias("facts")
    is_placeholder = (F.col("is_good") & ~has_copies).alias("is_blank")
    copies = materialize(
        _parse_copies(
            parsed_pages,
            padded_orders,
            merchants,
            clock_reading,
            page_stats,
            is_placeholder,
        ),
        compact=True,
    )
    return copies.where("NOT is_blank").drop("facts", "is_blank"), copies.dropna(
        subset="facts"
    ).select("facts.*")


def _parse_copies(
    parsed_pages: DataFrame,
    orders: Column,
    merchants: DataFrame,
    parse_time: TimeReader,
    *passthrough_cols: Column
) -> DataFrame:
    is_valid_page = F.col("is_good")
    padded_orders = F.when(
        ~is_valid_page, F.array(F.lit(None).cast("variant"))
    ).otherwise(orders)
    copies = (
        parsed_pages.withColumn(
            "bad_body", F.when(~is_valid_page, F.col("response_body"))
        )
        .select("*", F.posexplode(padded_orders).alias("order_pos", "order"))
        .transform(with_order_fields, parse_time)
    )
    reason = (
        F.when(~is_valid_page, "BAD_BODY")
        .when(~F.col("in_range"), "OUT_OF_RANGE")
        .otherwise(F.col("fault"))
    )
    return with_business_dates(copies, merchants).select(
        "landed_at",
        "page_id",
        F.when(is_valid_page, F.col("order_pos")).otherwise(-1).alias("order_pos"),
        *HEADER_COLUMNS,
        "lines",
        "payments",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.coalesce("bad_body", F.to_json("order"))).alias(
            "payload"
        ),
        *passthrough_cols,
    )


def usable(parsed_copies: DataFrame) -> DataFrame:
    return parsed_copies.where(F.col("reason").isNull()).drop("reason", "payload")


def rejected(parsed_copies: DataFrame) -> DataFrame:
    return parsed_copies.where(F.col("reason").isNotNull())


def extract_valid_copies(pages: DataFrame, merchants: DataFrame) -> DataFrame:
    return usable(parse_order_copies(deduplicate_pages_for_parsing(pages), merchants))


def explode_lines(copies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per line with ``passthrough_cols``, ``line_pos``, ``order_id`` and the line's fields."""
    return _explode_array(copies, "lines", "line_pos", passthrough_cols)


def explode_payments(copies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per payment with ``passthrough_cols``, ``payment_pos``, ``order_id`` and the payment's fields."""
    return _explode_array(copies, "payments", "payment_pos", passthrough_cols)


def _explode_array(
    copies: DataFrame,
    array_col: str,
    position_col: str,
    passthrough_cols: tuple[str, ...],
) -> DataFrame:
    elements = copies.select(
        *passthrough_cols,
        "order_id",
        F.posexplode(array_col).alias(position_col, "element"),
    )
    return elements.select(*passthrough_cols, position_col, "order_id", "element.*")


def attribute_copies_to_dates(pages: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return the local time and trading date of every copy with a parseable order time."""
    time_fields = F.struct(
        parse_local_timestamp(F.col("order_time")).alias("local_time")
    )
    copies = with_computed_columns(
        with_business_hours(extract_copy_summaries(pages), merchants), time_fields
    )
    local_time = F.col("local_time")
    day = trading_date(local_time)
    return copies.where(local_time.isNotNull()).select(
        "page_id",
        "order_pos",
        "merchant_id",
        local_time,
        day.alias("trading_date"),
        in_window(local_time, day).alias("in_window"),
        day.between(F.col("business_date"), last_requested_date()).alias(
            "in_requested_dates"
        ),
    )


def split_range_pages(
    pages: DataFrame, merchants: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Split each valid date-range page into one page per requested date that has copies.

    The new body keeps all keys and lists that date's copies under ``orders``. Grouping happens within the
    page's row, so copies are never shuffled. An id such as 12.0 is written as a string to preserve its formatting.

    The other keys are duplicated for every date, so the output can be many times larger than the input. With
    ``num_partitions``, pages are range-partitioned by date before the split, so writing needs no further shuffle.
    """
    range_start = F.col("business_date")
    range_end = F.col("range_end")
    dates = F.transform(
        _parse_order_summaries(),
        lambda copy: F.coalesce(
            trading_date(parse_local_timestamp(copy["order_time"])), range_start
        ),
    )
    envelope = F.map_filter(
        page_body().get("", "map<string,variant>"), lambda key, _: key != "orders"
    )
    serialized_orders = F.transform(
        extract_order_list(), lambda order: F.to_json(order)
    )
    page_fields = F.struct(
        dates.alias("dates"),
        serialized_orders.alias("texts"),
        F.to_json(envelope).alias("envelope"),
    )

    def build_daily_page(day: Column) -> Column:
        positions = F.array_compact(
            F.transform("dates", lambda date, position: F.when(date == day, position))
        )
        orders_json = F.array_join(
            F.transform(positions, lambda position: F.get("texts", position)), ","
        )
        return F.struct(
            day.alias("day"), positions.alias("places"), orders_json.alias("listed")
        )

    requested_dates = F.filter(
        F.array_distinct("dates"), lambda date: date.between(range_start, range_end)
    )
    body_suffix = F.concat(
        F.when(F.col("envelope") != "{}", ",").otherwise(""),
        F.substr("envelope", F.lit(2)),
    )
    body = F.concat(F.lit('{"orders":['), "listed", F.lit("]"), body_suffix)
    range_pages = with_business_hours(
        deduplicate_pages(pages.where(range_end.isNotNull())), merchants
    )
    if num_partitions:
        range_pages = range_pages.repartitionByRange(
            num_partitions, range_start, "merchant_id", "page_id"
        )
    return (
        with_computed_columns(
            with_parsed_body(range_pages, get_text_keys()), page_fields
        )
        .select("*", F.inline(F.transform(requested_dates, build_daily_page)))
        .withColumns(
            {
                "business_date": F.col("day"),
                "range_end": F.col("day"),
                "response_body": body,
            }
        )
        .select(
            *pages.columns,
            F.size("places").cast("long").alias("orders_count"),
            F.array_join(F.col("places").cast("array<string>"), ",").alias("positions"),
        )
    )

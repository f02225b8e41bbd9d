"""Profile the raw feed's volume and payload schema before loading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.json_values import Json
from tillbook.functions.measures import sum_columns
from tillbook.functions.periods import (
    MERCHANT_DAY_KEYS,
    MERCHANT_PERIOD_KEYS,
    with_periods,
)
from tillbook.operators.copies import extract_copy_summaries, with_business_dates
from tillbook.operators.order_payloads import get_order_array
from tillbook.operators.pages import (
    deduplicate_pages,
    extract_order_list,
    with_parsed_body,
)


def compute_feed_volume(pages: DataFrame, merchants: DataFrame) -> DataFrame:
    """Count order copies, their payments and trading days per merchant at daily and monthly grain."""
    daily_counts = (
        with_business_dates(extract_copy_summaries(pages), merchants)
        .where("in_range")
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(
            F.count("*").alias("orders_count"),
            F.sum("payments_listed").alias("payments_count"),
        )
    )
    return (
        with_periods(daily_counts, ["daily", "monthly"])
        .groupBy(*MERCHANT_PERIOD_KEYS)
        .agg(
            *sum_columns("orders_count", "payments_count"),
            F.count("*").alias("trading_days")
        )
    )


def profile_payload_keys(pages: DataFrame) -> DataFrame:
    """Report frequency, merchant count and first/last seen per key and JSON type in orders, lines and payments."""
    order = Json(F.col("order"))

    def build_scope(name: str, objects: Column) -> Column:
        return F.struct(F.lit(name).alias("scope"), objects.alias("objects"))

    scopes = F.array(
        build_scope("order", F.array("order")),
        build_scope("line", get_order_array(order, "lines")),
        build_scope("payment", get_order_array(order, "payments")),
    )
    element = Json(F.col("object"))
    entries = (
        with_parsed_body(deduplicate_pages(pages))
        .withColumn("order", F.explode(extract_order_list()))
        .select("merchant_id", "landed_at", F.inline(scopes))
        .withColumn("object", F.explode("objects"))
        .where(element.is_object())
        .select(
            "*",
            F.posexplode_outer(element.get("", "map<string,variant>")).alias(
                "place", "key_name", "value"
            ),
        )
    )
    # Count each object once: at its first key, or at the null row that the outer explode emits if it has no keys.
    is_first_entry = F.coalesce("place", F.lit(0)) == 0
    objects_in_scope = F.sum("objects_started").over(Window.partitionBy("scope"))
    return (
        entries.groupBy(
            "scope", "key_name", Json(F.col("value")).kind().alias("json_type")
        )
        .agg(
            F.count("*").alias("objects_count"),
            F.count_if(is_first_entry).alias("objects_started"),
            F.count_distinct("merchant_id").alias("merchants_count"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
        .select(
            "scope",
            "key_name",
            "json_type",
            "objects_count",
            (F.col("objects_count") / objects_in_scope).alias("objects_share"),
            "merchants_count",
            "first_seen",
            "last_seen",
        )
        .where(F.col("key_name").isNotNull())
    )

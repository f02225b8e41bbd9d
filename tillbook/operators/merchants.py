"""Merchant table operations: active merchants, business hours, configuration documents and feed profiles."""

from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import defaults
from tillbook.functions.clock import minutes_interval, parse_time_of_day
from tillbook.functions.evaluation import with_computed_columns
from tillbook.functions.json_values import Json, with_parsed_json
from tillbook.functions.measures import latest_values
from tillbook.functions.text import non_empty

# Defaults for fields omitted from a configuration entry.
CONFIG_DEFAULTS = {
    "business_number": "",
    "timezone": defaults.TIMEZONE,
    "business_open_time": defaults.OPEN_TIME,
    "business_close_time": defaults.CLOSE_TIME,
    "drive_folder_id": "local-root",
    "is_active": True,
}
_ATTRIBUTE_COLUMNS = ["merchant_name", *CONFIG_DEFAULTS]


def filter_active_merchants(
    merchants: DataFrame, merchant_id: int | None = None
) -> DataFrame:
    """Return active merchants, optionally filtered by ``merchant_id``."""
    active_merchants = merchants.where("is_active")
    return (
        active_merchants
        if merchant_id is None
        else active_merchants.where(F.col("merchant_id") == merchant_id)
    )


def require_active_merchants(
    merchants: DataFrame, merchant_id: int | None = None
) -> DataFrame:
    """Return the result of ``filter_active_merchants``, raising ``ValueError`` if it is empty."""
    active_merchants = filter_active_merchants(merchants, merchant_id)
    if active_merchants.isEmpty():
        raise ValueError(
            "no active merchant"
            + ("" if merchant_id is None else f" has the id {merchant_id}")
        )
    return active_merchants


@cache
def _get_supported_timezones() -> str:
    """Return the IANA time zone names that Spark supports as a comma-separated string."""
    java = SparkContext._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return ",".join(
        sorted(
            {
                "EST",
                "HST",
                "MST",
                *(name for name in zone_ids if not name.startswith("SystemV")),
            }
        )
    )


def _default_business_hours() -> dict[str, Column]:
    return {
        "zone": F.lit(defaults.TIMEZONE),
        "opens": F.lit(defaults.OPEN_TIME).cast("interval hour to minute"),
        "closes": F.lit(defaults.CLOSE_TIME).cast("interval hour to minute"),
    }


def get_business_hours(merchants: DataFrame) -> DataFrame:
    """Return each merchant's ``zone``, with ``opens`` and ``closes`` as intervals from midnight of the business date.

    Invalid settings fall back to the defaults. A closing time at or before the opening time rolls over to
    the next calendar day.
    """
    default_hours = _default_business_hours()
    is_valid_timezone = F.array_contains(
        F.split(F.lit(_get_supported_timezones()), ","), F.col("timezone")
    )
    open_time = F.coalesce(
        parse_time_of_day(F.col("business_open_time")), default_hours["opens"]
    )
    close_time = F.coalesce(
        parse_time_of_day(F.col("business_close_time")), default_hours["closes"]
    )
    return merchants.select(
        "merchant_id",
        F.when(is_valid_timezone, F.col("timezone"))
        .otherwise(default_hours["zone"])
        .alias("zone"),
        open_time.alias("opens"),
        F.when(close_time <= open_time, close_time + minutes_interval(24 * 60))
        .otherwise(close_time)
        .alias("closes"),
    )


def with_business_hours(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``zone``, ``opens`` and ``closes`` unless already present. Unknown merchants get the defaults.

    There is no broadcast hint because the merchant table grows with the data. Spark broadcasts it when its
    runtime size allows, and otherwise uses a shuffle join and splits skewed merchant partitions.
    """
    if "zone" in df.columns:
        return df
    return df.join(get_business_hours(merchants), "merchant_id", "left").withColumns(
        {
            name: F.coalesce(name, default)
            for name, default in _default_business_hours().items()
        }
    )


def parse_config_entries(configs: DataFrame) -> DataFrame:
    """Explode configuration documents into one row per entry, applying defaults to missing attributes.

    ``reason`` is null for a valid entry. A document that is not a JSON array produces one row at position -1.
    """
    entry_array = Json.document("document").get("", "array<variant>")
    entries = (
        with_parsed_json(configs, "document", "merchants_json")
        .withColumn("listed", entry_array)
        .withColumn("is_array", F.col("listed").isNotNull())
        .withColumn("bad_document", F.when(~F.col("is_array"), F.col("merchants_json")))
        .select("*", F.posexplode_outer("listed").alias("entry_pos", "entry"))
        .where(F.col("entry_pos").isNotNull() | ~F.col("is_array"))
    )
    entry = Json(F.col("entry"))
    reason = F.when(F.col("is_array"), _entry_rejection_reason(entry)).otherwise(
        "NOT_AN_ARRAY"
    )
    return with_computed_columns(entries, F.struct(reason.alias("reason"))).select(
        "config_id",
        "loaded_at",
        F.coalesce("entry_pos", F.lit(-1)).alias("entry_pos"),
        "reason",
        F.coalesce(F.to_json("entry"), "bad_document").alias("content"),
        entry.get("merchant_id", "bigint").alias("merchant_id"),
        entry.text("merchant_name").alias("merchant_name"),
        *(
            F.coalesce(
                entry.get(name, _infer_json_type(default)), F.lit(default)
            ).alias(name)
            for name, default in CONFIG_DEFAULTS.items()
        ),
    )


def _infer_json_type(default: str | bool) -> str:
    return "boolean" if isinstance(default, bool) else "string"


def _entry_rejection_reason(entry: Json) -> Column:
    keys = F.map_keys(entry.get("", "map<string,variant>"))
    has_integer_id = F.schema_of_variant(
        entry.get("merchant_id", "variant")
    ).eqNullSafe("BIGINT")
    type_mismatches = [
        ~entry.kind(name).isin("null", _infer_json_type(default))
        for name, default in CONFIG_DEFAULTS.items()
    ]
    return (
        F.when(~entry.is_object(), "NOT_AN_OBJECT")
        .when(~has_integer_id, "BAD_MERCHANT_ID")
        .when(entry.string("merchant_name").isNull(), "BAD_MERCHANT_NAME")
        .when(
            F.exists(keys, lambda key: ~key.isin("merchant_id", *_ATTRIBUTE_COLUMNS)),
            "UNKNOWN_FIELD",
        )
        .when(F.greatest(*type_mismatches), "WRONG_TYPE")
    )


def apply_configs(merchants: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert each merchant's latest valid configuration entry into ``merchants``, overwriting all attributes."""
    latest_configs = (
        entries.where(F.col("reason").isNull())
        .groupBy("merchant_id")
        .agg(
            latest_values(
                _ATTRIBUTE_COLUMNS, ["loaded_at", "config_id", "entry_pos"]
            ).alias("new")
        )
    )
    existing_merchants = merchants.select(
        "merchant_id", F.struct(*_ATTRIBUTE_COLUMNS).alias("old")
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "INSERTED")
        .when(new != old, "UPDATED")
        .otherwise("UNCHANGED")
    )
    return (
        existing_merchants.join(latest_configs, "merchant_id", "full")
        .withColumn("result", F.coalesce(new, old))
        .select("merchant_id", "result.*", change_type.alias("change_type"))
    )


def resolve_display_names(merchants: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each merchant's name from its latest valid feed profile, falling back to the configured name."""
    body = Json.document("body")

    def extract_name(prefix: str) -> Column:
        return F.coalesce(
            *(non_empty(body.string(prefix + key)) for key in ("name", "displayName"))
        )

    display_name = F.when(
        body.is_object("success"), extract_name("success.")
    ).otherwise(extract_name(""))
    latest_profiles = (
        with_parsed_json(profiles, "body", "response_body")
        .where(body.is_object())
        .groupBy("merchant_id")
        .agg(
            latest_values(
                [display_name.alias("name")], ["fetched_at", "profile_id"]
            ).alias("profile")
        )
    )
    return merchants.join(latest_profiles, "merchant_id", "left").select(
        "merchant_id",
        F.coalesce("profile.name", "merchant_name").alias("merchant_name"),
    )

"""Timestamp, time zone and business hours helpers.

All timestamps are TIMESTAMP_NTZ and every conversion specifies both time zones, so results never depend on
the session or system time zone. Functions that need merchant settings read the ``zone``, ``opens`` and
``closes`` columns added by ``operators.merchants.with_business_hours``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook import defaults

_HH_MM_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_FEED_TIMESTAMP_PATTERN = rf"^((?!0000)\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]{_HH_MM_PATTERN})?\z"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def utc_literal(value: datetime) -> Column:
    """Return a UTC timestamp literal. Naive datetimes are assumed to be in UTC."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def minutes_interval(minutes: int) -> Column:
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fraction."""
    return (end - start).cast("long")


def start_of_hour(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz") + minutes_interval(60) * F.hour(ts)


def parse_time_of_day(text: Column) -> Column:
    """Parse ``HH:MM`` as an interval since midnight, returning null for any other input."""
    return F.when(
        text.rlike(rf"^{_HH_MM_PATTERN}\z"), text.cast("interval hour to minute")
    )


def clock_reading(text: Column) -> Column:
    """Parse an ISO timestamp as wall-clock time, ignoring its offset. Invalid input returns null."""
    return F.regexp_extract(text, _FEED_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def _parse_utc_offset(text: Column) -> Column:
    """Return the UTC offset of a valid ISO timestamp, or null if it has none."""
    is_signed = F.substring(text, -6, 1).isin("+", "-")
    offset = F.when(text.endswith("Z"), "00:00").when(
        is_signed, F.substring(text, -6, 6)
    )
    return offset.try_cast("interval hour to minute")


def to_local(utc_ts: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.col("zone"), utc_ts)


def to_utc(local_ts: Column) -> Column:
    """Convert local time to UTC. Times in a DST gap or overlap use the offset from before the transition."""
    return F.convert_timezone(F.col("zone"), F.lit("UTC"), local_ts)


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp into the merchant's time zone. Values without an offset are assumed to be local."""
    naive_ts = clock_reading(text)
    return F.coalesce(to_local(naive_ts - _parse_utc_offset(text)), naive_ts)


def utc_reading(text: Column) -> Column:
    """Parse an ISO timestamp into UTC using its offset, falling back to the merchant's time zone."""
    naive_ts = clock_reading(text)
    return F.coalesce(naive_ts - _parse_utc_offset(text), to_utc(naive_ts))


def format_local_timestamp(utc_ts: Column) -> Column:
    """Format a UTC timestamp for reports as local ``YYYY-MM-DD HH:MM:SS``, or '' if null."""
    return F.coalesce(F.substring(to_local(utc_ts).cast("string"), 1, 19), F.lit(""))


def local_today(now: datetime) -> Column:
    return to_local(utc_literal(now)).cast("date")


def opening_timestamp(day: Column) -> Column:
    return day.cast("timestamp_ntz") + F.col("opens")


def closing(day: Column) -> Column:
    return day.cast("timestamp_ntz") + F.col("closes")


def window_end(day: Column) -> Column:
    """Return closing time plus a buffer for payments and cancellations that are entered late."""
    return closing(day) + minutes_interval(defaults.WINDOW_BUFFER_MINUTES)


def in_window(local_ts: Column, day: Column) -> Column:
    return local_ts.between(opening_timestamp(day), window_end(day))


def trading_date(local_ts: Column) -> Column:
    """Return the business date of a local timestamp. Times before opening belong to the previous day."""
    return (local_ts - F.col("opens")).cast("date")

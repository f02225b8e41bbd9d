"""Helpers for the four reporting periods: day, ISO week, month and year."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_TYPES = ("daily", "weekly", "monthly", "yearly")

MERCHANT_DAY_KEYS = ["merchant_id", "business_date"]
MERCHANT_PERIOD_KEYS = ["merchant_id", "period_type", "period"]


def select_by_period_type(
    *, daily: Column, weekly: Column, monthly: Column, yearly: Column
) -> Column:
    """Return the value matching the row's ``period_type``, or null for an unknown type."""
    period_type = F.col("period_type")
    return (
        F.when(period_type == "daily", daily)
        .when(period_type == "weekly", weekly)
        .when(period_type == "monthly", monthly)
        .when(period_type == "yearly", yearly)
    )


def year_label(day: Column) -> Column:
    return F.substring(day.cast("string"), 1, 4)


def month_label(day: Column) -> Column:
    return F.substring(day.cast("string"), 1, 7)


def iso_year_label(day: Column) -> Column:
    return F.lpad(F.extract(F.lit("YEAROFWEEK"), day).cast("string"), 4, "0")


def week_label(day: Column) -> Column:
    """Format a date as its ISO week, ``YYYY-Www``. For example, 2024-12-30 falls in 2025-W01."""
    return F.concat(
        iso_year_label(day),
        F.lit("-W"),
        F.lpad(F.weekofyear(day).cast("string"), 2, "0"),
    )


def period_label(day: Column) -> Column:
    return select_by_period_type(
        daily=day.cast("string"),
        weekly=week_label(day),
        monthly=month_label(day),
        yearly=year_label(day),
    )


def period_start(day: Column) -> Column:
    return select_by_period_type(
        daily=day,
        weekly=F.trunc(day, "week"),
        monthly=F.trunc(day, "month"),
        yearly=F.trunc(day, "year"),
    )


def period_last_day() -> Column:
    """Return the last day of the period defined by the row's ``period_type`` and ``period_start``."""
    start = F.col("period_start")
    return select_by_period_type(
        daily=start,
        weekly=F.date_add(start, 6),
        monthly=F.last_day(start),
        yearly=F.last_day(F.add_months(start, 11)),
    )


def explode_dates(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or no rows if ``end < start``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def explode_months(start: Column, end: Column) -> Column:
    """Generate the first day of each month that overlaps the inclusive range, or no rows if ``end < start``."""
    return F.explode(
        F.when(
            start <= end,
            F.sequence(F.trunc(start, "month"), end, F.expr("INTERVAL 1 MONTH")),
        )
    )


def with_periods(
    df: DataFrame, period_types: Sequence[str] = PERIOD_TYPES
) -> DataFrame:
    """Explode each row by period type, adding the period label and start date for its business date."""
    unknown = sorted(set(period_types) - set(PERIOD_TYPES))
    if unknown:
        raise ValueError(f"unknown period types {unknown}; choose from {PERIOD_TYPES}")
    day = F.col("business_date")
    return df.withColumn(
        "period_type", F.explode(F.lit(list(period_types)))
    ).withColumns({"period": period_label(day), "period_start": period_start(day)})


@dataclass(frozen=True)
class DateSpan:
    """The inclusive date range to process. Filtering on its literal bounds prunes partitions before any join."""

    first: date | None
    last: date | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        first: Column | str = "business_date",
        last: Column | str = "business_date",
    ) -> Self:
        return cls(*df.agg(F.min(first), F.max(last)).first())

    @property
    def is_empty(self) -> bool:
        return self.first is None

    def cut(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose business date is within the range."""
        return df.where(F.col("business_date").between(self.first, self.last))


def in_any_period(periods_df: DataFrame, lookback_days: int = 0) -> Column:
    """Build a literal filter for business dates in any of the periods, or up to ``lookback_days`` before one.

    The IN list is bounded by the number of calendar days. Unlike a ``DateSpan``, it does not pull in all the
    intervening dates when one merchant lags far behind.
    """
    bounds = (
        periods_df.select(F.date_sub("period_start", lookback_days), period_last_day())
        .distinct()
        .collect()
    )
    dates = {
        start + timedelta(offset)
        for start, end in bounds
        for offset in range((end - start).days + 1)
    }
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return F.expr(f"business_date IN ({date_literals})") if dates else F.lit(False)

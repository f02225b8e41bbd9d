"""Merchant alerts for sales drops, item quantity drops, low-performing items and rates above a threshold."""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import (
    day_range_window,
    threshold_difference,
    zero_if_null,
    sum_columns,
)
from tillbook.functions.periods import MERCHANT_DAY_KEYS, explode_dates
from tillbook.operators.sales import (
    ITEM_KEY,
    MERCHANT_ITEM_KEY,
    PEAK_SHARE_LIMIT,
    find_peak_hours,
)

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds that trigger alerts. Drop thresholds are ratios to the same weekday a week earlier."""

    sales_left: Fraction = Fraction(80, 100)
    quantity_left: Fraction = Fraction(70, 100)
    cancel_rate: Fraction = Fraction(5, 100)
    discount_rate: Fraction = Fraction(15, 100)
    peak_share: Fraction = PEAK_SHARE_LIMIT
    weekly_quantity: int = 0


DEFAULT_THRESHOLDS = AlertThresholds()


def find_quantity_drops(
    items: DataFrame,
    days: DataFrame,
    max_ratio: Fraction = DEFAULT_THRESHOLDS.quantity_left,
) -> DataFrame:
    """Find items whose quantity on one of ``days`` is at most ``max_ratio`` times that of a week earlier.

    ``items`` comes from ``aggregate_item_totals``. The window looks a week ahead to catch items with no row that day.
    """
    next_week_window = day_range_window(MERCHANT_ITEM_KEY, DAYS_PER_WEEK, DAYS_PER_WEEK)
    quantity = F.col("quantity_sold")
    baseline = F.col("baseline_quantity")
    rank_window = Window.partitionBy(*MERCHANT_DAY_KEYS).orderBy(
        F.desc("lost_sales"), *ITEM_KEY
    )
    return (
        items.select(
            *MERCHANT_ITEM_KEY,
            F.date_add("business_date", DAYS_PER_WEEK).alias("business_date"),
            zero_if_null(F.sum(quantity).over(next_week_window)).alias("quantity_sold"),
            quantity.alias("baseline_quantity"),
            (
                F.col("sales_amount")
                - zero_if_null(F.sum("sales_amount").over(next_week_window))
            ).alias("lost_sales"),
        )
        .where(
            (baseline > 0) & (threshold_difference(quantity, baseline, max_ratio) <= 0)
        )
        .join(days, MERCHANT_DAY_KEYS, "left_semi")
        .select(
            *MERCHANT_DAY_KEYS,
            *ITEM_KEY,
            quantity,
            baseline,
            (quantity / baseline - 1).alias("change_rate"),
            "lost_sales",
            F.row_number().over(rank_window).alias("drop_rank"),
        )
    )


def find_low_performers(
    items: DataFrame,
    days: DataFrame,
    max_quantity: int = DEFAULT_THRESHOLDS.weekly_quantity,
) -> DataFrame:
    """Find ``aggregate_item_totals`` items, at least a week old, with a rolling 7-day quantity <= ``max_quantity``.

    The rolling quantity changes only when a sale enters or leaves the window. The intervals between those
    changes are filtered first and only then exploded into days, so the cost scales with the size of the
    result rather than with items times days.
    """
    day = F.col("business_date")
    quantity = F.col("quantity_sold")

    def build_change_event(
        effective_date: Column, delta: Column, sold_on: Column
    ) -> Column:
        return F.struct(
            effective_date.alias("since"),
            delta.alias("change"),
            sold_on.alias("sold_on"),
        )

    entry_event = build_change_event(day, quantity, F.when(F.col("was_sold"), day))
    exit_event = build_change_event(
        F.date_add(day, DAYS_PER_WEEK), -quantity, F.lit(None).cast("date")
    )
    item_window = Window.partitionBy(*MERCHANT_ITEM_KEY).orderBy("since")
    intervals = items.select(
        *MERCHANT_ITEM_KEY, F.inline(F.array(entry_event, exit_event))
    ).select(
        *MERCHANT_ITEM_KEY,
        "since",
        F.date_sub(F.lead("since").over(item_window), 1).alias("until"),
        F.min("since").over(item_window).alias("first_day"),
        F.sum("change").over(item_window).alias("quantity_7d"),
        F.max("sold_on").over(item_window).alias("last_sold_date"),
    )
    last_days = days.groupBy("merchant_id").agg(F.max(day).alias("last_day"))
    return (
        intervals.where(
            (F.col("quantity_7d") <= max_quantity)
            & (F.datediff("since", "first_day") >= DAYS_PER_WEEK)
        )
        .join(last_days, "merchant_id")
        .withColumn(
            "business_date", explode_dates(F.col("since"), F.least("until", "last_day"))
        )
        .join(days, MERCHANT_DAY_KEYS, "left_semi")
        .select(
            *MERCHANT_DAY_KEYS,
            *ITEM_KEY,
            "quantity_7d",
            "last_sold_date",
            F.datediff(day, "last_sold_date").alias("idle_days"),
        )
    )


def management_alerts(
    hourly: DataFrame,
    items: DataFrame,
    days: DataFrame,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build all alerts for the trading ``days`` from ``aggregate_hourly_totals`` and ``aggregate_item_totals``."""
    sales = F.col("gross_sales")
    last_week_sales = F.col("sales_last_week")
    totals = hourly.groupBy(*MERCHANT_DAY_KEYS).agg(
        *sum_columns(*hourly.drop(*MERCHANT_DAY_KEYS, "local_hour").columns)
    )
    totals = totals.withColumn(
        "sales_last_week",
        F.sum(sales).over(
            day_range_window(["merchant_id"], -DAYS_PER_WEEK, -DAYS_PER_WEEK)
        ),
    )
    daily_alerts = _explode_alerts(
        totals,
        F.when(
            (last_week_sales > 0)
            & (threshold_difference(sales, last_week_sales, limits.sales_left) <= 0),
            _build_drop_alert("SALES_DROP", "gross_sales", "Sales", last_week_sales),
        ),
        _build_rate_alert(
            "CANCEL_RATE",
            "cancel_rate",
            "cancelled_orders_count",
            "all_orders_count",
            limits.cancel_rate,
        ),
        _build_rate_alert(
            "DISCOUNT_RATE",
            "discount_rate",
            "discount_amount",
            "list_price",
            limits.discount_rate,
        ),
    )
    peak_alerts = _explode_alerts(
        find_peak_hours(hourly),
        _build_rate_alert(
            "PEAK_CONCENTRATION",
            "peak_share",
            "peak_sales",
            "day_sales",
            limits.peak_share,
        ),
    )
    item_drop_alerts = _explode_alerts(
        find_quantity_drops(items, days, limits.quantity_left),
        _build_drop_alert(
            "ITEM_DROP",
            "quantity_sold",
            "The quantity sold",
            F.col("baseline_quantity"),
        ),
    )
    low_performer_alerts = _explode_alerts(
        find_low_performers(items, days, limits.weekly_quantity),
        _build_alert(
            "LOW_PERFORMER",
            F.lit("LOW"),
            "quantity_7d",
            F.col("quantity_7d"),
            F.lit(limits.weekly_quantity),
            _build_message("Sold ", F.col("quantity_7d"), " in the last seven days"),
        ),
    )
    merchant_alerts = daily_alerts.unionByName(peak_alerts).join(
        days, MERCHANT_DAY_KEYS, "left_semi"
    )
    return reduce(
        DataFrame.unionByName, [merchant_alerts, item_drop_alerts, low_performer_alerts]
    )


def _build_alert(
    alert_type: str,
    severity: Column,
    metric: str,
    value: Column,
    baseline: Column,
    message: Column,
) -> Column:
    return F.struct(
        F.lit(alert_type).alias("alert_type"),
        severity.alias("severity"),
        F.lit(metric).alias("metric_name"),
        value.cast("double").alias("metric_value"),
        baseline.cast("double").alias("baseline_value"),
        message.alias("message"),
    )


def _build_drop_alert(
    alert_type: str, metric: str, metric_label: str, baseline: Column
) -> Column:
    """Build a drop alert, with HIGH severity if the value is at most half the baseline."""
    value = F.col(metric)
    severity = F.when(value <= baseline / 2, "HIGH").otherwise("MEDIUM")
    message = _build_message(
        f"{metric_label} fell to ",
        value,
        " from ",
        baseline,
        " on the same weekday last week",
    )
    return _build_alert(alert_type, severity, metric, value, baseline, message)


def _build_rate_alert(
    alert_type: str, metric: str, part: str, whole: str, threshold: Fraction
) -> Column:
    """Build an alert if ``part / whole`` exceeds ``threshold``, else null. Severity is HIGH above 1.5x threshold."""
    numerator, denominator = F.col(part), F.col(whole)
    severity = F.when(
        threshold_difference(numerator, denominator, threshold * Fraction(3, 2)) > 0,
        "HIGH",
    ).otherwise("MEDIUM")
    message = _build_message(
        f"The {metric.replace('_', ' ')} is ",
        numerator,
        " in ",
        denominator,
        f", above the limit of {float(100 * threshold):g}%",
    )
    alert = _build_alert(
        alert_type,
        severity,
        metric,
        F.try_divide(numerator, denominator),
        F.lit(float(threshold)),
        message,
    )
    return F.when(
        (denominator > 0)
        & (threshold_difference(numerator, denominator, threshold) > 0),
        alert,
    )


def _build_message(*parts: str | Column) -> Column:
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def _explode_alerts(df: DataFrame, *alerts: Column) -> DataFrame:
    item_cols = [
        F.col(name) if name in df.columns else F.lit(None).cast("string").alias(name)
        for name in ITEM_KEY
    ]
    return (
        df.select(*MERCHANT_DAY_KEYS, *item_cols, F.inline(F.array(*alerts)))
        .where(F.col("alert_type").isNotNull())
        .select(
            *MERCHANT_DAY_KEYS,
            "alert_type",
            *ITEM_KEY,
            "severity",
            "metric_name",
            "metric_value",
            "baseline_value",
            "message",
        )
    )

"""Forecasts for the week after a cutoff date, alongside actuals and a naive previous-week baseline.

Both models are recency-weighted averages with shrinkage, so training takes only a few aggregations. There
is no per-merchant fitting, and no data after the cutoff leaks into a forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import zero_if_null, safe_divide, sum_if
from tillbook.functions.periods import MERCHANT_DAY_KEYS, explode_dates
from tillbook.functions.states import is_completed
from tillbook.operators.sales import get_sold_lines

HORIZON_DAYS = 7
RECENT_DAYS = 28

_LEVEL_HALF_LIFE_DAYS = 21
_WEEKDAY_PRIOR_DAYS = 4
_SPIKE_FACTOR = 2.5
_DAYS_BEFORE_FIRST_SALE = 3.5


def _days_before_cutoff(cutoff: date) -> Column:
    """Return the number of days before the cutoff: 0 on that date, negative in the forecast week."""
    return F.datediff(F.lit(cutoff), "business_date")


def _is_within_horizon(cutoff: date) -> Column:
    """Match all historical dates and the forecast week, which is needed for evaluation."""
    return F.col("business_date") <= F.date_add(F.lit(cutoff), HORIZON_DAYS)


def _recency_weight(cutoff: date) -> Column:
    return F.pow(0.5, _days_before_cutoff(cutoff) / _LEVEL_HALF_LIFE_DAYS)


def aggregate_daily_sales(orders: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate sales per merchant and day as training and evaluation data for ``forecast_sales``."""
    return (
        orders.where(is_completed() & _is_within_horizon(cutoff))
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(F.sum("total_amount").alias("sales"))
    )


def forecast_sales(daily_sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast daily sales for recently active merchants as their level times a weekday seasonality factor.

    Spikes are capped before averaging. A merchant's weekday factors are shrunk toward the global factors, which
    dominate until it has a few weeks of history.
    """
    merchant_window = Window.partitionBy("merchant_id")
    capped_sales = F.col("value")
    sales = F.greatest("sales", F.lit(0))
    history = (
        daily_sales.where(_days_before_cutoff(cutoff) >= 0)
        .withColumn(
            "value",
            F.least(sales, _SPIKE_FACTOR * F.median(sales).over(merchant_window)),
        )
        .withColumns(
            {
                "index": F.try_divide(
                    capped_sales, F.avg(capped_sales).over(merchant_window)
                ),
                "weekday": F.weekday("business_date"),
            }
        )
    )
    # Safe to broadcast: at most seven rows, one per weekday.
    global_seasonality = F.broadcast(
        history.groupBy("weekday").agg(F.avg("index").alias("common_index"))
    )
    merchant_weekday_stats = history.groupBy("merchant_id", "weekday").agg(
        F.sum("index").alias("index_sum"),
        F.count("index").alias("index_days"),
        F.sum(_recency_weight(cutoff)).alias("weight"),
        F.sum(_recency_weight(cutoff) * capped_sales).alias("weighted_sales"),
    )
    prior = _WEEKDAY_PRIOR_DAYS * F.coalesce("common_index", F.lit(1.0))
    weekday_factor = (zero_if_null("index_sum") + prior) / (
        zero_if_null("index_days") + _WEEKDAY_PRIOR_DAYS
    )
    level = safe_divide(
        F.sum("weighted_sales").over(merchant_window),
        F.sum(F.col("weight") * weekday_factor).over(merchant_window),
    )

    # Each weekday occurs once in the forecast week, so summing over its rows gives the level from the full history.
    forecast_dates = explode_dates(
        F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), HORIZON_DAYS)
    )
    naive_forecast = daily_sales.select(
        "merchant_id",
        F.date_add("business_date", HORIZON_DAYS).alias("business_date"),
        F.col("sales").alias("naive"),
    )
    return (
        daily_sales.where(_days_before_cutoff(cutoff).between(0, RECENT_DAYS - 1))
        .select("merchant_id")
        .distinct()
        .withColumn("business_date", forecast_dates)
        .withColumn("weekday", F.weekday("business_date"))
        .join(merchant_weekday_stats, ["merchant_id", "weekday"], "left")
        .join(global_seasonality, "weekday", "left")
        .withColumn("forecast_sales", level * weekday_factor)
        .join(daily_sales, MERCHANT_DAY_KEYS, "left")
        .join(naive_forecast, MERCHANT_DAY_KEYS, "left")
        .select(
            *MERCHANT_DAY_KEYS,
            "forecast_sales",
            F.col("sales").alias("actual_sales"),
            zero_if_null("naive").alias("naive_sales"),
        )
    )


def aggregate_daily_quantities(
    orders: DataFrame, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate quantities per merchant, title and day as training and evaluation data for ``forecast_items``."""
    return (
        get_sold_lines(orders.where(_is_within_horizon(cutoff)), lines)
        .groupBy(*MERCHANT_DAY_KEYS, "item_title")
        .agg(F.sum("quantity").alias("quantity"))
    )


def forecast_items(daily_quantities: DataFrame, cutoff: date) -> DataFrame:
    """Forecast next week's quantity per recently sold item as seven times its weighted daily rate since first sale.

    An item is assumed to be available before its first sale, so its history is padded with a few zero-sales days.
    """
    age_days = _days_before_cutoff(cutoff)
    is_history = _days_before_cutoff(cutoff) >= 0
    item_stats = daily_quantities.groupBy("merchant_id", "item_title").agg(
        sum_if(is_history, _recency_weight(cutoff) * F.col("quantity")).alias(
            "weighted_quantity"
        ),
        F.max(age_days).alias("first_age"),
        F.bool_or(age_days.between(0, RECENT_DAYS - 1)).alias("is_recent"),
        F.bool_or(~is_history).alias("sold_after"),
        sum_if(~is_history, "quantity").alias("actual"),
        sum_if(age_days.between(0, HORIZON_DAYS - 1), "quantity").alias(
            "naive_quantity"
        ),
    )
    decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_DAYS)
    weighted_days = (
        1 - F.pow(decay, F.col("first_age") + 1 + _DAYS_BEFORE_FIRST_SALE)
    ) / (1 - decay)
    expected_quantity = HORIZON_DAYS * F.col("weighted_quantity") / weighted_days
    merchant_has_actuals = F.bool_or("sold_after").over(
        Window.partitionBy("merchant_id")
    )
    return (
        item_stats.withColumn(
            "actual_quantity", F.when(merchant_has_actuals, F.col("actual"))
        )
        .where("is_recent")
        .select(
            "merchant_id",
            "item_title",
            F.greatest(expected_quantity, F.lit(0.0)).alias("forecast_quantity"),
            "actual_quantity",
            "naive_quantity",
        )
    )

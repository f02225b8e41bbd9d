"""Consistency and completeness checks for stored orders, lines and payments."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import in_window, to_local, trading_date
from tillbook.functions.measures import threshold_difference, zero_if_null, sum_if
from tillbook.functions.periods import MERCHANT_DAY_KEYS, month_label
from tillbook.functions.states import (
    is_approved,
    is_cancelled,
    is_completed,
    is_undefined_method,
    is_unknown,
)
from tillbook.operators.copies import extract_copy_summaries
from tillbook.operators.merchants import with_business_hours

MISMATCH_RATE_LIMIT = Fraction(5, 1000)


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add payment counts and sums to each order, regardless of payment date; 0 if it has no payments."""
    approved = is_approved()
    totals = payments.groupBy("order_id").agg(
        F.count_if(approved).alias("approved_count"),
        F.count_if(~approved).alias("cancelled_count"),
        sum_if(approved, "amount").alias("approved_amount"),
        sum_if(~approved, "amount").alias("cancelled_amount"),
        sum_if(approved, "tax_amount").alias("approved_tax"),
        F.count_if(is_undefined_method()).alias("undefined_methods"),
    )
    return orders.join(totals, "order_id", "left").fillna(0, totals.columns[1:])


def _amount_difference() -> Column:
    return F.col("total_amount") - F.col("approved_amount")


def _tax_difference() -> Column:
    return F.col("tax_amount") - F.col("approved_tax")


def _conflicting_payments() -> Column:
    """Count a cancelled order's approved payments, or any other order's payments if all are cancelled."""
    approved_count = F.col("approved_count")
    return (
        F.when(is_cancelled(), approved_count)
        .when(approved_count == 0, F.col("cancelled_count"))
        .otherwise(0)
    )


def find_payment_mismatches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return completed orders whose total or tax differs from the sum of their approved payments."""
    finding = (
        F.when(F.col("approved_count") == 0, "UNPAID")
        .when(_amount_difference() != 0, "AMOUNT")
        .otherwise("TAX")
    )
    return (
        with_payment_totals(orders.where(is_completed()), payments)
        .where((_amount_difference() != 0) | (_tax_difference() != 0))
        .select(
            "order_id",
            *MERCHANT_DAY_KEYS,
            finding.alias("finding"),
            F.col("approved_count").alias("approved_payments"),
            "total_amount",
            F.col("approved_amount").alias("paid_amount"),
            _amount_difference().alias("amount_difference"),
            "tax_amount",
            F.col("approved_tax").alias("paid_tax"),
            _tax_difference().alias("tax_difference"),
        )
    )


def find_cancel_mismatches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose cancellation state is inconsistent with their payments."""
    finding = F.when(is_cancelled(), "PAYMENT_NOT_CANCELLED").otherwise(
        "ORDER_NOT_CANCELLED"
    )
    return (
        with_payment_totals(orders, payments)
        .where(_conflicting_payments() > 0)
        .select(
            "order_id",
            *MERCHANT_DAY_KEYS,
            "order_state",
            finding.alias("finding"),
            "approved_count",
            "cancelled_count",
            "approved_amount",
            "cancelled_amount",
        )
    )


def compute_mismatch_rates(
    orders: DataFrame, payments: DataFrame, threshold: Fraction = MISMATCH_RATE_LIMIT
) -> DataFrame:
    """Compute the daily share of completed orders with a payment amount mismatch.

    Rows with a null ``merchant_id`` are rollups across all merchants.
    """
    completed = F.col("completed_orders")
    mismatched = F.col("mismatched_orders")
    return (
        with_payment_totals(orders.where(is_completed()), payments)
        .groupingSets([MERCHANT_DAY_KEYS, ["business_date"]], *MERCHANT_DAY_KEYS)
        .agg(
            F.count("*").alias("completed_orders"),
            F.count_if(_amount_difference() != 0).alias("mismatched_orders"),
            F.sum(F.abs(_amount_difference())).alias("mismatch_amount"),
        )
        .withColumns(
            {
                "mismatch_rate": mismatched / completed,
                "is_alert": threshold_difference(mismatched, completed, threshold) > 0,
            }
        )
    )


def check_quality_rules(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per order and violated rule. A rule is violated when its observed value is nonzero."""
    rules = {
        "AMOUNT_MISMATCH": (
            F.when(is_completed(), _amount_difference()),
            "Total minus approved payments",
        ),
        "TAX_MISMATCH": (
            F.when(is_completed(), _tax_difference()),
            "Tax minus the tax of approved payments",
        ),
        "CANCEL_MISMATCH": (
            _conflicting_payments(),
            "Payments whose state contradicts the order's",
        ),
        "NEGATIVE_DISCOUNT": (
            F.least("discount_amount", F.lit(0)),
            "Discount stored with a minus sign",
        ),
        "MISSING_CREATED_AT": (F.col("created_at").isNull(), "Missing creation time"),
        "UNKNOWN_ITEM": (F.col("unknown_items"), "Lines without an item title"),
        "UNDEFINED_METHOD": (F.col("undefined_methods"), "Payments without a method"),
    }
    checks = [
        F.struct(
            F.lit(rule).alias("rule_id"),
            value.cast("long").alias("observed_value"),
            F.lit(text).alias("text"),
        )
        for rule, (value, text) in rules.items()
    ]
    unknown_items = (
        lines.where(is_unknown("item_title"))
        .groupBy("order_id")
        .agg(F.count("*").alias("unknown_items"))
    )
    observed = F.col("observed_value")
    return (
        with_payment_totals(orders, payments)
        .join(unknown_items, "order_id", "left")
        .select("order_id", *MERCHANT_DAY_KEYS, F.inline(F.array(*checks)))
        .where(observed != 0)
        .select(
            "order_id",
            "rule_id",
            *MERCHANT_DAY_KEYS,
            observed,
            F.concat_ws(": ", "text", observed.cast("string")).alias("message"),
        )
    )


def normalize_discount_signs(
    orders: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace order and line discounts with their absolute values."""
    return (
        orders.withColumn("discount_amount", F.abs("discount_amount")),
        lines.withColumn("line_discount_amount", F.abs("line_discount_amount")),
    )


def build_discount_repair_log(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the orders that ``normalize_discount_signs`` changes, and whether their amounts balance afterwards."""
    negative_line_counts = (
        lines.where(F.col("line_discount_amount") < 0).groupBy("order_id").count()
    )
    discount = F.col("discount_amount")
    return (
        orders.join(negative_line_counts, "order_id", "left")
        .where((discount < 0) | F.col("count").isNotNull())
        .select(
            "order_id",
            *MERCHANT_DAY_KEYS,
            discount.alias("old_discount"),
            F.abs(discount).alias("new_discount"),
            zero_if_null("count").alias("lines_repaired"),
            (F.col("list_price") - F.abs(discount) == F.col("total_amount")).alias(
                "is_balanced"
            ),
        )
    )


def count_missing_fields(
    pages: DataFrame,
    merchants: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Count missing values of each required field, per merchant and month."""

    def count_missing(df: DataFrame, field: str, is_missing: Column) -> DataFrame:
        return df.groupBy(
            "merchant_id", month_label(F.col("business_date")).alias("period")
        ).agg(
            F.lit(field).alias("field_name"),
            F.count("*").alias("rows_count"),
            F.count_if(is_missing).alias("missing_count"),
        )

    created_at_counts = count_missing(
        orders, "created_at", F.col("created_at").isNull()
    )
    known_merchants = merchants.select("merchant_id", F.lit(0).alias("unlisted"))
    merchant_counts = created_at_counts.join(
        known_merchants, "merchant_id", "left"
    ).withColumns(
        {
            "field_name": F.lit("merchant"),
            "missing_count": F.coalesce("unlisted", "rows_count"),
        }
    )
    field_counts = [
        count_missing(
            extract_copy_summaries(pages), "order_id", F.col("order_id").isNull()
        ),
        merchant_counts.drop("unlisted"),
        created_at_counts,
        count_missing(lines, "item_title", is_unknown("item_title")),
        count_missing(payments, "payment_method", is_undefined_method()),
    ]
    return reduce(DataFrame.unionByName, field_counts).withColumn(
        "missing_rate", F.col("missing_count") / F.col("rows_count")
    )


def find_misdated_orders(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return orders created outside the trading window of their business date.

    ``fits_as_local`` flags orders that would fit if the stored time were local, suggesting a dropped UTC offset.
    """
    business_date = F.col("business_date")
    created_at = F.col("created_at")
    local_time = F.col("local_time")
    return (
        with_business_hours(orders.where(created_at.isNotNull()), merchants)
        .withColumn("local_time", to_local(created_at))
        .where(~in_window(local_time, business_date))
        .select(
            "order_id",
            *MERCHANT_DAY_KEYS,
            local_time,
            trading_date(local_time).alias("trading_date"),
            F.when(trading_date(local_time) == business_date, "OFF_HOURS")
            .otherwise("WRONG_DATE")
            .alias("finding"),
            in_window(created_at, business_date).alias("fits_as_local"),
        )
    )

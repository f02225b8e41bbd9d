"""Tests for approximation error bounds, iterative jobs against brute force, and predictions on held-out dates."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.model import completed, date_range, group
from tests.support.tables import write_tables
from tillbook import defaults
from tillbook.operators import baselines, cancellation, categories, forecasts, linkage
from tillbook.plans import models
from tillbook.sources.schemas import ORDER_LINES, ORDERS
from tillbook.sources.warehouse import read_table, read_tables

CUTOFF = defaults.FORECAST_CUTOFF
FORECAST_DATES = date_range(CUTOFF + timedelta(1), CUTOFF + timedelta(7))
HISTORY_DATES = date_range(CUTOFF - timedelta(27), CUTOFF)


def group_by_month(rows: list[dict]) -> dict[tuple, list[dict]]:
    """Group rows by merchant and month, with an all-merchant rollup per month under ``merchant_id=None``."""
    period_rows = [row | {"period": f"{row['business_date']:%Y-%m}"} for row in rows]
    return group(
        period_rows + [row | {"merchant_id": None} for row in period_rows],
        "merchant_id",
        "period",
    )


def get_sold_lines(model) -> list[dict]:
    orders = {
        order["order_id"]: order
        for order in model.table("pos_orders")
        if completed(order)
    }
    return [
        line | orders[line["order_id"]]
        for line in model.table("pos_order_lines")
        if line["order_id"] in orders
    ]


def test_approx_quantiles_are_within_error_bounds(spark, data_dir, model):
    groups = group_by_month(list(filter(completed, model.table("pos_orders"))))
    for row in collect_rows(models.approx_order_value_quantiles(spark, data_dir)):
        values = sorted(
            order["total_amount"]
            for order in groups.pop((row["merchant_id"], row["period"]))
        )
        assert row["orders_count"] == len(values)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in values
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.005) * len(values) - 1
            )
    assert not groups


def test_approx_distinct_orders_are_within_error_bounds(spark, data_dir, model):
    groups = group_by_month(
        [
            copy["page"] | {"order_id": copy["order_id"]}
            for copy in model.copies
            if copy["order_id"]
        ]
    )
    for row in collect_rows(models.approx_distinct_landed_orders(spark, data_dir)):
        copies = groups.pop((row["merchant_id"], row["period"]))
        assert 1 <= row["distinct_orders"] <= row["copies_count"] == len(copies)
        assert row["distinct_orders"] == pytest.approx(
            len(group(copies, "order_id")), rel=0.05, abs=3
        )
    assert not groups


def test_approx_top_items_are_within_error_bounds(spark, data_dir, model):
    actual = group(collect_rows(models.approx_top_items(spark, data_dir)), "period")
    for (merchant_id, period), lines in group_by_month(get_sold_lines(model)).items():
        if merchant_id is None:
            counts = Counter(
                line["item_title"]
                for line in lines
                if line["item_title"] not in ("", "UNKNOWN")
            )
            top_items, total = {
                row["item_title"]: row for row in actual[period,]
            }, counts.total()
            assert top_items.keys() >= {
                title for title, count in counts.items() if count >= 0.002 * total
            }
            for title, row in top_items.items():
                assert row["period_lines"] == total and counts[title] >= 0.001 * total
                assert abs(row["estimated_lines"] - counts[title]) <= 0.001 * total


def compute_clipped_stats(merchant_id: int, values: list[int]) -> dict:
    inliers, iterations = values, 0
    while iterations < 10 and len(inliers) > 1:
        mean, variance = statistics.mean(map(Fraction, inliers)), statistics.variance(
            map(Fraction, inliers)
        )
        next_inliers = [
            value for value in inliers if (value - mean) ** 2 <= 9 * variance
        ]
        if next_inliers == inliers:
            break
        inliers, iterations = next_inliers, iterations + 1
    return {
        "merchant_id": merchant_id,
        "orders_count": len(values),
        "rounds_used": iterations,
        "kept_count": len(inliers),
        "min_kept": min(inliers),
        "max_kept": max(inliers),
        "mean_value": statistics.fmean(inliers),
        "stddev_value": statistics.stdev(inliers) if len(inliers) > 1 else 0.0,
    }


def test_sigma_clipping(spark, data_dir, model):
    orders = group(filter(completed, model.table("pos_orders")), "merchant_id")
    expected = [
        compute_clipped_stats(key, [order["total_amount"] for order in rows])
        for (key,), rows in orders.items()
    ]
    assert_same_rows(models.clipped_order_value_baseline(spark, data_dir), expected)


def test_sigma_clipping_edge_cases(spark):
    cases = {
        "a single value": [7],
        "all equal": [-5] * 30,
        "exactly on the limit": [1000] * 17 + [997, 1003],
        "small spread on a large level": [10**12 + n for n in range(40)]
        + [10**12 + 500],
        "more passes than allowed": [1, 2] * 15 + [10**power for power in range(2, 15)],
    }
    rows = [
        (key, "PAID", value)
        for key, values in enumerate(cases.values())
        for value in values
    ]
    orders = spark.createDataFrame(
        rows, "merchant_id BIGINT, order_state STRING, total_amount BIGINT"
    )
    assert_same_rows(
        baselines.compute_clipped_order_stats(orders),
        [compute_clipped_stats(*case) for case in enumerate(cases.values())],
    )


def compute_order_components(edges: set[tuple[str, str]]) -> list[dict]:
    groups = {order_id: {order_id} for order_id, _ in edges}
    rows = [
        {"order_id": order_id, "payment_id": payment_id}
        for order_id, payment_id in edges
    ]
    for linked_rows in group(rows, "payment_id").values():
        merged = set().union(*(groups[row["order_id"]] for row in linked_rows))
        groups |= dict.fromkeys(merged, merged)
    payment_counts = Counter(
        key
        for key, _ in {
            (min(groups[order_id]), payment_id) for order_id, payment_id in edges
        }
    )
    return [
        {
            "order_id": order_id,
            "group_id": min(members),
            "group_orders": len(members),
            "group_payments": payment_counts[min(members)],
        }
        for order_id, members in groups.items()
        if len(members) > 1
    ]


def test_linked_order_groups(spark, data_dir, model):
    edges = {
        (payment["order_id"], payment["payment_id"])
        for payment in model.table("pos_payments")
    }
    edges |= {
        (copy["order_id"], payment["payment_id"])
        for copy in model.usable
        for payment in copy["payments"]
    }
    assert_same_rows(
        models.linked_order_groups(spark, data_dir), compute_order_components(edges)
    )


def test_long_chains_and_hubs_form_connected_components(spark):
    chain = [f"c{number}" for number in random.Random(1).sample(range(300), 300)]
    edges = {
        (order_id, f"p{index + offset}")
        for index, order_id in enumerate(chain)
        for offset in (0, 1)
    }
    edges |= {(f"h{number}", "hub") for number in range(500)} | {("alone", "own")}
    edges_df = spark.createDataFrame(list(edges), ["order_id", "payment_id"])
    assert_same_rows(
        linkage.find_linked_order_groups(edges_df, edges_df.limit(0)),
        compute_order_components(edges),
    )


def test_forecasts_cover_recent_merchants_and_items(spark, data_dir, model):
    sales, quantities = Counter(), {}
    for order in filter(completed, model.table("pos_orders")):
        sales[order["merchant_id"], order["business_date"]] += order["total_amount"]
    expected = [
        {
            "merchant_id": key,
            "business_date": day,
            "actual_sales": sales.get((key, day)),
            "naive_sales": sales[key, day - timedelta(7)],
        }
        for key in {key for key, day in sales if day in HISTORY_DATES}
        for day in FORECAST_DATES
    ]
    assert_same_rows(
        models.daily_sales_forecast(spark, data_dir)
        .where("forecast_sales BETWEEN 0 AND 1e18")
        .drop("forecast_sales"),
        expected,
    )

    for line in get_sold_lines(model):
        quantities.setdefault((line["merchant_id"], line["item_title"]), Counter())[
            line["business_date"]
        ] += line["quantity"]
    merchants_with_actuals = {
        key for (key, _), days in quantities.items() if days.keys() & FORECAST_DATES
    }
    expected = [
        {
            "merchant_id": key,
            "item_title": title,
            "naive_quantity": sum(days[day] for day in HISTORY_DATES[-7:]),
        }
        | {
            "actual_quantity": (
                sum(days[day] for day in FORECAST_DATES)
                if key in merchants_with_actuals
                else None
            )
        }
        for (key, title), days in quantities.items()
        if days.keys() & HISTORY_DATES
    ]
    assert_same_rows(
        models.item_demand_forecast(spark, data_dir)
        .where("forecast_quantity BETWEEN 0 AND 1e18")
        .drop("forecast_quantity"),
        expected,
    )


def test_predictions_have_no_target_leakage(spark, data_dir):
    orders, lines = read_tables(spark, data_dir, ORDERS, ORDER_LINES)
    day = F.col("business_date")

    def predict(orders, lines) -> list:
        train_df = orders.where(day <= CUTOFF)
        holdout_df = orders.where(day > CUTOFF)
        return [
            forecasts.forecast_sales(
                forecasts.aggregate_daily_sales(orders, CUTOFF), CUTOFF
            ).drop("actual_sales"),
            forecasts.forecast_items(
                forecasts.aggregate_daily_quantities(orders, lines, CUTOFF), CUTOFF
            ).drop("actual_quantity"),
            cancellation.score_cancellations(train_df, holdout_df).drop(
                "was_cancelled"
            ),
        ]

    relabeled = orders.withColumn(
        "order_state", F.when(day > CUTOFF, "CANCELLED").otherwise(F.col("order_state"))
    )
    for expected, actual in zip(
        predict(orders, lines), predict(relabeled, lines), strict=True
    ):
        assert_same_rows(actual, collect_rows(expected))


def test_category_suggestions(spark):
    old, new = date(2025, 1, 1), date(2025, 3, 5)
    rows = [
        (1, "Plum Tea", "Drink", old),
        (2, "Mint Tea", "Drink", old),
        (1, "Plum Pie", "Food", old),
    ]
    rows += [(1, "Plum Pie", "UNKNOWN", old)] * 3 + [
        (3, "PLUM TEA!", "B", new),
        (3, "PLUM TEA!", "A", new),
    ]
    rows += [
        (3, "Fig Pie", "", old),
        (3, "🌶", "UNKNOWN", new),
        (3, "UNKNOWN", "Food", new),
    ]
    lines = spark.createDataFrame(
        rows, ["merchant_id", "item_title", "category_title", "business_date"]
    )

    def get_suggestions(cutoff: date) -> dict:
        result = collect_rows(
            categories.suggest_categories(
                categories.build_item_catalogue(lines), cutoff
            )
        )
        return {
            row["item_title"]: (row["known_category"], row["predicted_category"])
            for row in result
        }

    assert get_suggestions(date(2025, 3, 1)) == {
        "PLUM TEA!": ("A", "Drink"),
        "Fig Pie": (None, "Food"),
        "🌶": (None, "Drink"),
    }
    assert {predicted for _, predicted in get_suggestions(old).values()} == {None}


def test_cancellation_score_uses_default_rate_without_history(spark, samples):
    orders = read_table(spark, str(samples / "sf0.001"), ORDERS)
    assert {
        row["cancel_probability"]
        for row in collect_rows(
            cancellation.score_cancellations(orders.limit(0), orders)
        )
    } == {0.05}


@pytest.mark.parametrize(
    ("job", "measure"),
    [(models.daily_sales_forecast, "sales"), (models.item_demand_forecast, "quantity")],
)
def test_forecasts_outperform_naive_baseline(spark, samples, job, measure):
    rows = collect_rows(
        job(spark, str(samples / "sf0.1")).dropna(subset=f"actual_{measure}")
    )
    forecast_error, naive_error = (
        sum(abs(row[f"{kind}_{measure}"] - row[f"actual_{measure}"]) for row in rows)
        for kind in ("forecast", "naive")
    )
    assert len(rows) >= 500 and forecast_error < naive_error


def test_cancellation_scores_meet_auc_and_calibration_thresholds(spark, samples):
    rows = collect_rows(models.cancellation_risk(spark, str(samples / "sf0.1")))
    negatives = sorted(
        row["cancel_probability"] for row in rows if not row["was_cancelled"]
    )
    positives = [row["cancel_probability"] for row in rows if row["was_cancelled"]]
    auc = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(negatives) * len(positives))
    assert auc >= 0.65
    assert statistics.fmean(negatives + positives) == pytest.approx(
        len(positives) / len(rows), rel=0.3
    )


def test_new_item_category_predictions_meet_accuracy_threshold(spark, samples):
    rows = collect_rows(
        models.unknown_category_fill(spark, str(samples / "sf0.1")).dropna(
            subset="known_category"
        )
    )
    assert len(rows) >= 1000
    assert (
        statistics.fmean(
            row["known_category"] == row["predicted_category"] for row in rows
        )
        >= 0.8
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (models.daily_sales_forecast, "forecast_sales"),
        (models.item_demand_forecast, "forecast_quantity"),
    ],
)
def test_forecasts_use_orders_older_than_one_year(spark, tmp_path, job, column):
    def forecast(ages: list[int]) -> float:
        base_rows = [
            {"order_id": str(age), "business_date": CUTOFF - timedelta(age)}
            for age in ages
        ]
        orders = [
            row | {"total_amount": 1000 if age < 400 else 10}
            for row, age in zip(base_rows, ages)
        ]
        lines = [row | {"item_title": "Tea", "quantity": 5} for row in base_rows]
        data_dir = write_tables(
            tmp_path / str(len(ages)), pos_orders=orders, pos_order_lines=lines
        )
        return sum(row[column] for row in collect_rows(job(spark, data_dir)))

    # With a long, low-volume history, the last three days count as a spike and the item is not treated as new.
    assert forecast([0, 1, 2, *range(400, 420)]) < forecast([0, 1, 2]) / 2

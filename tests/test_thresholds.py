"""Boundary tests with hand-computed cases on both sides of each alert threshold. Each merchant is one test case."""

from datetime import timedelta
from itertools import count

import pytest

from tests.support.tables import DAY, NOON, write_tables
from tillbook.plans import alerts, quality


@pytest.fixture
def findings(spark, tmp_path):
    """Return a function that runs a job on the given sales and collects selected columns for the last day, sorted."""

    def run(job, sales: list[dict], *columns: str, where: str = "true") -> list[tuple]:
        rows = [
            sale | {"order_id": str(n), "payment_id": str(n), "line_id": n}
            for n, sale in zip(count(), sales)
        ]
        data_dir = write_tables(
            tmp_path, pos_orders=rows, pos_order_lines=rows, pos_payments=rows
        )
        result = job(spark, data_dir).where(
            f"business_date = '{DAY}' AND merchant_id IS NOT NULL AND {where}"
        )
        return sorted(map(tuple, result.select("merchant_id", *columns).collect()))

    return run


@pytest.fixture
def alerts_of(findings):
    def run(alert_type: str, sales: list[dict]) -> list[tuple]:
        columns = "severity", "metric_value", "baseline_value"
        return findings(
            alerts.management_alerts,
            sales,
            *columns,
            where=f"alert_type = '{alert_type}'",
        )

    return run


def make_sale(merchant_id: int, days_ago: int = 0, **overrides) -> dict:
    """Build a row representing an order with one line and one payment."""
    defaults = {
        "total_amount": 100,
        "amount": 100,
        "item_title": "Tea",
        "quantity": 1,
        "state": "APPROVED",
    }
    return (
        {"merchant_id": merchant_id, "business_date": DAY - timedelta(days_ago)}
        | defaults
        | overrides
    )


def make_sales_with_cancellations(
    merchant_id: int, cancelled: int, total: int, days_ago: int = 0
) -> list[dict]:
    return [
        make_sale(
            merchant_id, days_ago, order_state="CANCELLED" if n < cancelled else "PAID"
        )
        for n in range(total)
    ]


def test_sales_drop_to_80_percent(alerts_of):
    sales = [
        make_sale(current, days_ago, total_amount=n)
        for current in (801, 800, 501, 500)
        for days_ago, n in ((7, 1000), (0, current))
    ]
    expected = [
        (500, "HIGH", 500, 1000),
        (501, "MEDIUM", 501, 1000),
        (800, "MEDIUM", 800, 1000),
    ]
    assert alerts_of("SALES_DROP", sales) == expected


def test_quantity_drop_to_70_percent(alerts_of):
    sales = [
        make_sale(current, days_ago, quantity=n)
        for current in (71, 70)
        for days_ago, n in ((7, 100), (0, current))
    ]
    sales += [make_sale(0, 7, quantity=100), make_sale(0, item_title="Coffee")]
    assert alerts_of("ITEM_DROP", sales) == [
        (0, "HIGH", 0, 100),
        (70, "MEDIUM", 70, 100),
    ]


def test_cancel_rate_above_5_percent(alerts_of):
    sales = [
        order
        for num_orders in (20, 19, 10)
        for order in make_sales_with_cancellations(num_orders, 1, num_orders)
    ]
    assert alerts_of("CANCEL_RATE", sales) == [
        (10, "HIGH", 0.1, 0.05),
        (19, "MEDIUM", 1 / 19, 0.05),
    ]


def test_discount_rate_above_15_percent(alerts_of):
    sales = [
        make_sale(discount, list_price=1000, discount_amount=discount)
        for discount in (150, 151, -300)
    ]
    assert alerts_of("DISCOUNT_RATE", sales) == [
        (-300, "HIGH", 0.3, 0.15),
        (151, "MEDIUM", 0.151, 0.15),
    ]


def test_top_two_hours_above_50_percent_of_sales(alerts_of):
    sales = [
        make_sale(
            peak_amount, total_amount=amount, created_at=NOON + timedelta(hours=hour)
        )
        for peak_amount in (250, 252)
        for hour, amount in enumerate([peak_amount, 250, 250, 500 - peak_amount])
    ]
    assert alerts_of("PEAK_CONCENTRATION", sales) == [(252, "MEDIUM", 0.502, 0.5)]


def test_low_performer_requires_an_order_at_least_7_days_old(alerts_of):
    tea_sales = [
        make_sale(6, 6),
        make_sale(7, 7),
        make_sale(400, 400),
        make_sale(1, 6, quantity=0),
        make_sale(2, 7, quantity=0),
    ]
    sales = tea_sales + [
        make_sale(order["merchant_id"], item_title="Coffee") for order in tea_sales
    ]
    assert alerts_of("LOW_PERFORMER", sales) == [
        (2, "LOW", 0, 0),
        (7, "LOW", 0, 0),
        (400, "LOW", 0, 0),
    ]


def test_sales_anomaly_at_triple_or_half_the_weekday_mean(findings):
    sales = [
        make_sale(current, days_ago, total_amount=amount)
        for current in (3000, 2999, 501, 500)
        for days_ago, amount in ((35, 9999), (28, 1200), (7, 800), (0, current))
    ]
    actual = findings(
        alerts.weekday_sales_anomalies,
        sales,
        "anomaly",
        "baseline_sales",
        "change_rate",
    )
    assert actual == [(500, "DROP", 1000, -0.5), (3000, "SPIKE", 1000, 2)]


def test_cancel_rate_anomaly_at_double_the_previous_week(findings):
    sales = [
        order
        for num_orders in (5, 6)
        for order in make_sales_with_cancellations(num_orders, 1, 10, days_ago=7)
        + make_sales_with_cancellations(num_orders, 1, num_orders)
    ]
    assert findings(
        alerts.cancel_rate_anomalies, sales, "cancel_rate", "rate_ratio"
    ) == [(5, 0.2, 2)]


def test_mismatch_rate_above_half_a_percent(findings):
    sales = [
        make_sale(num_orders, amount=100 if n else 99)
        for num_orders in (200, 199)
        for n in range(num_orders)
    ]
    actual = findings(quality.mismatch_rate_monitor, sales, "mismatch_rate", "is_alert")
    assert actual == [(199, 1 / 199, True), (200, 0.005, False)]

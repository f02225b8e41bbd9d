"""Tests for the end-to-end jobs: results against the reference model, and behavior on rerun or interruption."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import shop
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import write_tables
from tillbook import defaults
from tillbook.plans import service
from tillbook.sources.schemas import (
    BATCH_RUNS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    RAW_PAGES,
)
from tillbook.sources.warehouse import read_table, read_tables


def get_local_now(model, merchant_id: int) -> datetime:
    return model.hours(merchant_id).local(defaults.AS_OF.replace(tzinfo=UTC))


def assert_loaded(spark, warehouse_dir, model, store, outcomes) -> None:
    """Assert that the warehouse matches ``store`` and that ``batch_runs`` gained one row per outcome."""
    orders, lines, payments, batch_runs = read_tables(
        spark, warehouse_dir, ORDERS, ORDER_LINES, PAYMENTS, BATCH_RUNS
    )
    assert_same_rows(orders.drop("ingested_at"), list(store.orders.values()))
    assert_same_rows(lines.drop("line_id"), store.lines)
    assert_same_rows(payments, list(store.payments.values()))
    recorded_runs = batch_runs.select(
        "merchant_id", "business_date", "status", "orders_count", "payments_count"
    )
    assert_same_rows(recorded_runs, model.table("batch_runs") + outcomes)


def list_published_files(warehouse_dir: str) -> list[str]:
    return sorted(path.name for path in Path(warehouse_dir, "uploads").rglob("*.csv"))


def get_run_statuses(spark, warehouse_dir: str) -> list[str]:
    return [
        row["status"]
        for row in collect_rows(
            read_table(spark, warehouse_dir, BATCH_RUNS).orderBy("started_at")
        )
    ]


def get_report_metadata(spark, warehouse_dir: str) -> list[tuple]:
    columns = ["status", "csv_files_count", "drive_upload_status", "error_message"]
    return list(
        map(
            tuple,
            read_table(spark, warehouse_dir, BATCH_RUNS).select(columns).collect(),
        )
    )


@pytest.fixture
def shop_dir(tmp_path) -> str:
    pages = [shop.page(shop.order("a"), shop.order("b"))]
    return write_tables(
        tmp_path / "data", merchants=[shop.merchant()], order_pages=pages
    )


def test_scheduler_retries_only_overdue_dates(spark, shop_dir, warehouse_dir):
    result = service.scheduler_service(
        spark, shop_dir, passes=2, destination=None, warehouse_dir=warehouse_dir
    )
    outcomes = {
        row["business_date"].day: (row["status"], row["attempts"])
        for row in collect_rows(result)
    }
    # The second pass runs after local midnight, when the 30th is outside the lookback window.
    assert outcomes == {30: ("FAILED", 1), 31: ("SUCCESS", 1), 1: ("FAILED", 2)}


def test_scheduler_waits_for_next_run_and_skips_missed_intervals(monkeypatch):
    start, elapsed = datetime(2025, 4, 1), [0.0]
    fake_clock = SimpleNamespace(sleep=elapsed.append, monotonic=lambda: sum(elapsed))
    monkeypatch.setattr(service, "time", fake_clock)
    monkeypatch.setattr(
        service, "utc_now", lambda: start + timedelta(seconds=sum(elapsed))
    )

    run_times = service.iter_schedule_times(start, lambda now: 60)
    for duration, expected_offset in [(10, 0), (200, 60), (0, 260)]:
        assert (
            next(run_times)
            == service.utc_now()
            == start + timedelta(seconds=expected_offset)
        )
        fake_clock.sleep(duration)

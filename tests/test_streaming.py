"""Streaming jobs reach the same final state regardless of micro-batch boundaries, input order and restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import shop
from tests.support.compare import assert_same_rows, collect_rows, run_reference_sql
from tests.support.model import cancelled, completed, group, get_periods, place
from tests.support.tables import read_rows, write_table, write_tables
from tillbook.sources.schemas import ORDER_LINES, PAYMENTS, QUARANTINE, RAW_PAGES
from tillbook.sources.warehouse import Warehouse, read_table
from tillbook.streaming import pages, webhooks
from tillbook.streaming.runner import StreamOptions


@pytest.fixture
def stream(spark, tmp_path, warehouse_dir):
    """Return a function that runs a streaming job over micro-batches of a table, restarting it for each batch.

    If no batches are given, all rows of the table are randomly split into three.
    """

    def run(job, data_dir: str, table: str, batches: list[list[dict]] | None = None):
        if batches is None:
            rows = read_rows(data_dir, table)
            random.Random(3).shuffle(rows)
            batches = [rows[start::3] for start in range(3)]
        for batch_id, batch in enumerate(batches):
            write_table(tmp_path / "inbox" / f"{batch_id}.parquet", table, batch)
            result = job(
                spark,
                data_dir,
                StreamOptions(source_dir=str(tmp_path / "inbox")),
                warehouse_dir,
            )
        return result

    return run


def test_page_load(spark, data_dir, model, stream, warehouse_dir):
    store = model.merged_store()
    assert_same_rows(
        stream(pages.stream_page_load, data_dir, "order_pages"), store.order_contents()
    )

    warehouse = Warehouse.open(spark, warehouse_dir)
    assert_same_rows(warehouse.read(PAYMENTS), list(store.payments.values()))
    assert_same_rows(
        warehouse.read(ORDER_LINES).dropDuplicates(["line_id"]).drop("line_id"),
        store.lines,
    )
    assert_same_rows(warehouse.read(RAW_PAGES), model.pages)
    quarantined = warehouse.read(QUARANTINE).where("order_pos >= 0").drop("payload")
    assert_same_rows(quarantined, [copy for copy in model.copies if copy["reason"]])


def test_report_refresh_after_page_load_on_same_warehouse(
    spark, data_dir, warehouse_dir
):
    pages.stream_page_load(spark, data_dir, warehouse_dir=warehouse_dir)
    expected = collect_rows(pages.stream_report_refresh(spark, data_dir))
    assert expected
    assert_same_rows(
        pages.stream_report_refresh(spark, data_dir, warehouse_dir=warehouse_dir),
        expected,
    )


def test_report_refresh(data_dir, model, stream):
    def get_period_keys(row: dict) -> list[tuple]:
        return [
            (row["merchant_id"], *period)
            for period in get_periods(row["business_date"])
        ]

    initial_store, merged_store, totals = model.store(), model.merged_store(), {}
    for copy in model.usable:
        existing_rows = [
            initial_store.orders.get(copy["order_id"]),
            *(
                initial_store.payments.get(incoming["payment_id"])
                for incoming in copy["payments"]
            ),
        ]
        totals |= {
            key: Counter()
            for row in filter(None, [copy, *existing_rows])
            for key in get_period_keys(row)
        }

    def accumulate(row: dict, **metrics: int) -> None:
        for key in totals.keys() & get_period_keys(row):
            totals[key].update(metrics)

    completed_orders = {
        key: order for key, order in merged_store.orders.items() if completed(order)
    }
    for order in completed_orders.values():
        accumulate(order, orders_count=1)
    for line in filter(
        lambda row: row["order_id"] in completed_orders, merged_store.lines
    ):
        accumulate(
            completed_orders[line["order_id"]],
            quantity_sold=line["quantity"],
            sales_amount=line["line_total_amount"],
        )
    for payment in merged_store.payments.values():
        accumulate(
            payment,
            **{
                (
                    "cancelled_amount"
                    if cancelled(payment["state"])
                    else "approved_amount"
                ): payment["amount"]
            },
        )
    for key, metrics in totals.items():
        metrics["merchant_id"], metrics["period_type"], metrics["period"] = key
    assert_same_rows(
        stream(pages.stream_report_refresh, data_dir, "order_pages"),
        list(totals.values()),
    )


def test_late_arriving_page_reverts_payments_of_superseded_version(
    spark, tmp_path, stream, warehouse_dir
):
    existing_payment = {"payment_id": "kept", "order_id": "other", "amount": 1}
    data_dir = write_tables(tmp_path / "data", pos_payments=[existing_payment])
    current_page = shop.page(
        shop.order("a", updatedAt="2025-03-31T12:00:00", payments=[])
    )
    stale_page = shop.page(
        shop.order(
            "a",
            updatedAt="2025-03-31T11:00:00",
            payments=[{"id": "kept", "amount": 9}, {"id": "new"}],
        )
    )
    stream(
        pages.stream_page_load, data_dir, "order_pages", [[stale_page], [current_page]]
    )
    assert_same_rows(
        read_table(spark, warehouse_dir, PAYMENTS).select(*existing_payment),
        [existing_payment],
    )


def test_webhook_deduplication(spark, data_dir, model, stream, warehouse_dir):
    result = stream(webhooks.stream_webhook_dedup, data_dir, "order_webhooks")
    assert_same_rows(result, run_reference_sql("stream_webhook_dedup", data_dir))
    deliveries_without_id = [
        row for row in model.table("order_webhooks") if row["webhook_id"] is None
    ]
    assert_same_rows(
        read_table(spark, warehouse_dir, webhooks.ANONYMOUS_DELIVERIES),
        deliveries_without_id,
    )


def test_committed_micro_batch_is_skipped_on_replay(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", order_webhooks=[{"delivery_id": 1, "webhook_id": "w"}]
    )
    original_commit = Warehouse.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(Warehouse, "commit", commit_then_fail)
        webhooks.stream_webhook_dedup(spark, data_dir, warehouse_dir=warehouse_dir)
    assert not list(Path(warehouse_dir).glob("_streams/*/commits/0"))
    (event,) = collect_rows(
        webhooks.stream_webhook_dedup(spark, data_dir, warehouse_dir=warehouse_dir)
    )
    assert event["deliveries_count"] == 1


def test_webhook_upsert(data_dir, model, stream):
    states = {
        order["order_id"]: order["order_state"] for order in model.table("pos_orders")
    }
    accepted = (
        event for event in model.store().merge(model.notices) if event["is_accepted"]
    )
    expected = [
        events[-1]
        | {"accepted_count": len(events), "stored_state": states.get(order_id)}
        for (order_id,), events in group(accepted, "order_id").items()
    ]
    assert_same_rows(
        stream(webhooks.stream_webhook_upsert, data_dir, "order_webhooks"), expected
    )


def test_changes_after_closing(data_dir, model, stream):
    orders, expected = model.store().orders, []
    for event in filter(
        lambda row: row["occurred_at"] and row["order_id"] in orders, model.notices
    ):
        existing_order = orders[event["order_id"]]
        merchant_id, business_date = place(existing_order)
        elapsed = event["occurred_at"] - model.hours(merchant_id).utc(
            model.hours(merchant_id).closing(business_date)
        )
        amount_change = event["total_amount"] - existing_order["total_amount"]
        is_cancellation = cancelled(event["order_state"]) and not cancelled(
            existing_order["order_state"]
        )
        change_type = (
            "CANCELLATION"
            if is_cancellation
            else "AMOUNT" if amount_change else "OTHER"
        )
        if elapsed > timedelta():
            change_details = {
                "minutes_after_close": elapsed // timedelta(minutes=1),
                "change_type": change_type,
                "amount_change": amount_change,
            }
            expected.append(event | existing_order | change_details)
    assert_same_rows(
        stream(webhooks.stream_after_close_changes, data_dir, "order_webhooks"),
        expected,
    )


def test_order_surges(data_dir, model, stream):
    def get_window_start(events: list[dict]) -> datetime:
        return min(event["occurred_at"] for event in events).replace(
            minute=0, second=0, microsecond=0
        )

    order_events = (
        row
        for row in model.notices
        if row["occurred_at"]
        and row["event_type"] in ("ORDER_OPENED", "ORDER_COMPLETED")
    )
    counts = Counter(
        (key[0], get_window_start(events))
        for key, events in group(order_events, "merchant_id", "order_id").items()
    )
    expected = []
    for (merchant_id, hour), count in counts.items():
        previous_count = counts[merchant_id, hour - timedelta(hours=1)]
        metrics = {
            "orders_count": count,
            "previous_count": previous_count,
            "is_surge": 0 < 3 * previous_count <= count,
        }
        expected.append({"merchant_id": merchant_id, "window_start": hour} | metrics)
    assert_same_rows(
        stream(webhooks.stream_order_surges, data_dir, "order_webhooks"), expected
    )

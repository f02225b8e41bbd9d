"""Tests for merging order versions into the store, checked against the row-by-row reference model."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.model import OrderParser, InMemoryStore, group
from tillbook.operators.pages import deduplicate_pages_for_parsing
from tillbook.operators.versions import resolve_versions
from tillbook.plans import merging
from tillbook.sources.schemas import (
    ORDER_LINES,
    ORDER_PAGES,
    ORDERS,
    PAYMENTS,
    QUARANTINE,
)
from tillbook.sources.warehouse import Warehouse, read_table


def test_upsert_orders(spark, data_dir, model, warehouse_dir):
    expected = list(model.merged_store().orders.values())
    assert_same_rows(merging.upsert_orders(spark, data_dir, warehouse_dir), expected)

    max_ingested_at = max(order["ingested_at"] for order in model.table("pos_orders"))
    upserted_ids = {
        row["order_id"]
        for row in collect_rows(read_table(spark, warehouse_dir, ORDERS))
        if row["ingested_at"] > max_ingested_at
    }
    assert upserted_ids == {
        order["order_id"] for order in expected if order["change_type"] != "UNCHANGED"
    }

    assert_same_rows(
        merging.upsert_orders(spark, data_dir, warehouse_dir).drop("change_type"),
        expected,
    )
    quarantined = (
        read_table(spark, warehouse_dir, QUARANTINE)
        .where("order_pos >= 0")
        .drop("payload")
    )
    assert_same_rows(quarantined, [copy for copy in model.copies if copy["reason"]])


def test_replace_order_lines(spark, data_dir, model, warehouse_dir):
    expected = model.merged_store().lines
    assert_same_rows(
        merging.replace_order_lines(spark, data_dir, warehouse_dir), expected
    )
    expected_on_rerun = [line | {"origin": "STORED"} for line in expected]
    assert_same_rows(
        merging.replace_order_lines(spark, data_dir, warehouse_dir), expected_on_rerun
    )
    assert read_table(spark, warehouse_dir, ORDER_LINES).select(
        "line_id"
    ).distinct().count() == len(expected)


def test_upsert_payments(spark, data_dir, model, warehouse_dir):
    expected = list(model.merged_store().payments.values())
    assert_same_rows(merging.upsert_payments(spark, data_dir, warehouse_dir), expected)
    assert_same_rows(
        merging.upsert_payments(spark, data_dir, warehouse_dir).drop("change_type"),
        expected,
    )


@pytest.mark.parametrize("first", range(3))
def test_merge_result_is_independent_of_job_order(
    spark, data_dir, model, warehouse_dir, first
):
    """The first job to run merges all tables; the other two leave the files unchanged."""
    jobs = [merging.upsert_orders, merging.replace_order_lines, merging.upsert_payments]
    jobs.pop(first)(spark, data_dir, warehouse_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    store = model.merged_store()
    assert_same_rows(
        warehouse.read(ORDERS).drop("ingested_at"), list(store.orders.values())
    )
    assert_same_rows(warehouse.read(ORDER_LINES).drop("line_id"), store.lines)
    assert_same_rows(warehouse.read(PAYMENTS), list(store.payments.values()))
    for job in jobs:
        job(spark, data_dir, warehouse_dir)
        assert Warehouse.open(spark, warehouse_dir).layouts == warehouse.layouts


def test_pages_are_deduplicated_across_files(spark, data_dir, model, tmp_path):
    num_files = 2 * spark.sparkContext.defaultParallelism
    read_table(spark, data_dir, ORDER_PAGES).repartition(num_files).write.parquet(
        str(tmp_path / "pages")
    )
    assert_same_rows(
        deduplicate_pages_for_parsing(spark.read.parquet(str(tmp_path / "pages"))),
        model.pages,
    )


def test_rebuild_converts_times_to_utc(spark, data_dir, model, warehouse_dir):
    store = InMemoryStore()
    store.merge(
        copy | OrderParser(model.hours(copy["merchant_id"]).utc).order(copy["json"])
        for copy in model.usable
    )
    assert_same_rows(
        merging.rebuild_from_raw(spark, data_dir, warehouse_dir), store.order_contents()
    )
    assert Warehouse.open(spark, warehouse_dir).version == 1
    with pytest.raises(ValueError, match="new folder"):
        merging.rebuild_from_raw(spark, data_dir, warehouse_dir)


def test_hot_key_versions_are_resolved_across_minute_boundaries(spark):
    rng = random.Random(5)
    start = datetime(2025, 3, 9, 1, 50)

    def random_timestamp(position: int) -> datetime | None:
        return (
            None
            if rng.random() < 0.03
            else start + timedelta(seconds=position // 10 + rng.randrange(9))
        )

    versions = [
        {
            "landed_at": start + timedelta(seconds=index // 3),
            "page_id": index // 2,
            "order_pos": index % 2,
        }
        | {
            "order_id": rng.choice(["hot", f"o{rng.randrange(300)}"]),
            "updated_at": random_timestamp(index),
        }
        for index in range(5000)
    ]
    stored = [
        {"order_id": key, "updated_at": random_timestamp(900)}
        for key in ["hot", *(f"o{n}" for n in range(150))]
    ]

    expected = InMemoryStore(stored).merge(
        version | {"lines": [], "payments": []} for version in versions
    )
    for history in group(expected, "order_id").values():
        current = [version for version in history if version["is_accepted"]][-1:]
        for version_no, version in enumerate(history, 1):
            version.update(
                version_no=version_no,
                is_current=any(version is latest for latest in current),
            )

    schema = "landed_at TIMESTAMP_NTZ, page_id BIGINT, order_pos INT, order_id STRING, updated_at TIMESTAMP_NTZ"
    resolved = resolve_versions(
        spark.createDataFrame(rng.sample(versions, len(versions)), schema),
        spark.createDataFrame(stored, "order_id STRING, updated_at TIMESTAMP_NTZ"),
    )
    assert_same_rows(resolved.drop("was_stored"), expected)

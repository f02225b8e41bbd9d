"""Tests for storing, splitting, masking and archiving raw pages."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.model import group
from tests.support.tables import write_tables
from tillbook.operators.masking import mask_pages
from tillbook.operators.pages import audit_fetches
from tillbook.plans import raw_pages
from tillbook.plans.setup import superseded_folders
from tillbook.sources import schemas
from tillbook.sources.warehouse import Warehouse, read_table


def body_bytes(pages: list[dict]) -> int:
    return sum(len((page["response_body"] or "").encode()) for page in pages)


def test_raw_page_append_is_lossless_and_idempotent(
    spark, data_dir, model, warehouse_dir
):
    expected = []
    for pages in group(model.pages, "merchant_id", "business_date").values():
        valid = [page for page in pages if page["is_good"]]
        counts = {
            "pages_count": len(valid),
            "rejected_count": len(pages) - len(valid),
            "body_bytes": body_bytes(valid),
        }
        expected.append(
            pages[0]
            | counts
            | {"last_landed_at": valid[-1]["landed_at"] if valid else None}
        )
    for _ in range(2):
        assert_same_rows(
            raw_pages.raw_page_append(spark, data_dir, warehouse_dir=warehouse_dir),
            expected,
        )

    raw, rejects = (
        read_table(spark, warehouse_dir, table)
        for table in (schemas.RAW_PAGES, schemas.REJECTED_PAGES)
    )
    assert_same_rows(raw.unionByName(rejects.drop("reason")), model.pages)


def test_retention_archives_each_expired_page_once(
    spark, data_dir, model, warehouse_dir
):
    def build_expected_rows(cutoff: datetime) -> list[dict]:
        tiered_pages = (
            page
            | {
                "tier": "ARCHIVED" if page["landed_at"] < cutoff else "KEPT",
                "landed_month": f"{page['landed_at']:%Y-%m}",
            }
            for page in model.pages
        )
        return [
            pages[0]
            | {"pages_count": len(pages), "body_bytes": body_bytes(pages)}
            | {
                "oldest_landed_at": pages[0]["landed_at"],
                "newest_landed_at": pages[-1]["landed_at"],
            }
            for pages in group(
                tiered_pages, "merchant_id", "tier", "landed_month"
            ).values()
        ]

    layouts = []
    for now in (
        datetime(2026, 3, 1),
        datetime(2026, 3, 1),
        datetime(2026, 3, 1, 0, 1),
        datetime(2026, 3, 20),
    ):
        result = raw_pages.raw_page_retention(
            spark, data_dir, now, warehouse_dir=warehouse_dir
        )
        assert_same_rows(result, build_expected_rows(now.replace(year=2025)))
        layouts.append(Warehouse.open(spark, warehouse_dir).layouts)
    assert layouts[0] == layouts[1]

    superseded = {
        Path(row.folder.removeprefix("file:"))
        for row in superseded_folders(spark, warehouse_dir).collect()
    }
    remaining = [
        path
        for path in Path(warehouse_dir).glob("raw_pages/*/*/*.parquet")
        if path.parent not in superseded
    ]
    assert superseded and all(
        folder.is_relative_to(warehouse_dir) for folder in superseded
    )
    assert sorted(
        key
        for path in remaining
        for key in pq.ParquetFile(path).read()["page_id"].to_pylist()
    ) == sorted(
        page["page_id"]
        for page in model.pages
        if page["landed_at"] >= datetime(2025, 3, 20)
    )


def test_masks_values_nested_under_sensitive_keys(spark, tmp_path):
    # All numbers are synthetic test data.
    body = (
        '{"cardNo": ["4111111111111111", 12345, null, [true, "a]b,c{d"]], "open": "12345678",'
        ' "approvedNo": {"value": "12345678", "card_no": "987654", "more": {"cardNo": {}, "n": 1e10}}, "last": [55555]}'
    )
    data_dir = write_tables(tmp_path, order_pages=[{"response_body": body}])
    (page,) = collect_rows(raw_pages.raw_payload_masking(spark, data_dir))
    assert json.loads(page["masked_body"]) == {
        "cardNo": ["************1111", "*2345", None, [True, "***,c{d"]],
        "open": "12345678",
        "approvedNo": {
            "value": "****5678",
            "card_no": "**7654",
            "more": {"cardNo": {}, "n": "****"},
        },
        "last": [55555],
    }
    assert (page["cards_masked"], page["approvals_masked"]) == (4, 2)


def test_masks_card_and_approval_numbers_at_any_depth(spark, data_dir, model):
    categories = {
        "cardNo": "cards",
        "card_no": "cards",
        "approvedNo": "approvals",
        "approved_no": "approvals",
    }

    def mask(value, counts: Counter, key=None):
        if isinstance(value, dict):
            return {
                name: mask(child, counts, name if name in categories else key)
                for name, child in value.items()
            }
        if isinstance(value, list):
            return [mask(child, counts, key) for child in value]
        if key in categories and type(value) in (str, int, float):
            counts[categories[key]] += 1
            text = str(value)
            return (text[-4:] if len(text) > 4 else "").rjust(len(text), "*")
        return value

    actual = {
        row["page_id"]: row
        for row in collect_rows(raw_pages.raw_payload_masking(spark, data_dir))
    }
    parsed_pages = [page for page in model.pages if page["body"] is not None]
    assert len(actual) == len(parsed_pages)
    for page in parsed_pages:
        row, counts = actual[page["page_id"]], Counter()
        assert json.loads(row["masked_body"]) == mask(page["body"], counts)
        assert (row["cards_masked"], row["approvals_masked"]) == (
            counts["cards"],
            counts["approvals"],
        )

    masked_df = mask_pages(read_table(spark, data_dir, schemas.ORDER_PAGES))
    assert_same_rows(
        mask_pages(masked_df.select(schemas.ORDER_PAGES.columns)),
        collect_rows(masked_df),
    )


def test_range_pages_are_split_by_date(spark, data_dir, model):
    actual = {
        (row["page_id"], row["business_date"]): row
        for row in collect_rows(raw_pages.range_page_split(spark, data_dir))
    }
    expected = group(
        (copy for copy in model.in_range if copy["page"]["range_end"]),
        "page_id",
        "business_date",
    )
    assert actual.keys() == expected.keys()
    for key, copies in expected.items():
        row, page = actual[key], copies[0]["page"]
        assert json.loads(row["response_body"]) == page["body"] | {
            "orders": [copy["json"] for copy in copies]
        }
        assert row["positions"] == ",".join(str(copy["order_pos"]) for copy in copies)
        assert (row["orders_count"], row["merchant_id"], row["event_id"]) == (
            len(copies),
            page["merchant_id"],
            page["event_id"],
        )


def test_quarantine(spark, data_dir, model, warehouse_dir):
    invalid_bodies = [
        page
        | {
            "order_pos": -1,
            "order_id": None,
            "reason": "BAD_BODY",
            "payload": page["response_body"],
        }
        for page in model.pages
        if page["http_status"] == 200 and not page["is_good"]
    ]
    copies = {
        (copy["page_id"], copy["order_pos"]): copy
        for copy in model.copies
        if copy["reason"]
    }
    assert_same_rows(
        raw_pages.payload_quarantine(spark, data_dir, warehouse_dir),
        [*invalid_bodies, *copies.values()],
    )

    quarantine_df = read_table(spark, warehouse_dir, schemas.QUARANTINE)
    assert_same_rows(quarantine_df.where("order_pos < 0"), invalid_bodies)
    for row in collect_rows(quarantine_df.where("order_pos >= 0")):
        assert (
            json.loads(row["payload"])
            == copies[row["page_id"], row["order_pos"]]["json"]
        )


def test_failure_queue(spark, data_dir, model, warehouse_dir):
    expected = []
    for attempts in group(model.pages, "fetch_id", "merchant_id", "number").values():
        if failed := [page for page in attempts if not page["is_good"]]:
            last_failure = failed[-1]
            status = failed[-1]["http_status"]
            is_transient = status == 429 or status // 100 == 5
            outcomes = {
                "RECOVERED": len(failed) < len(attempts),
                "AUTH_FAILED": status == 401,
                "RETRIES_EXHAUSTED": is_transient and len(attempts) >= 4,
                "RETRYABLE": is_transient,
                "CLIENT_ERROR": status // 100 == 4,
                "BAD_RESPONSE": True,
            }
            expected.append(
                last_failure
                | {
                    "page_no": last_failure["number"] or 0,
                    "attempts": len(attempts),
                    "failed_attempts": len(failed),
                }
                | {
                    "last_status": status,
                    "error_text": last_failure["response_body"]
                    and last_failure["response_body"][:500],
                }
                | {"outcome": next(filter(outcomes.get, outcomes))}
            )
    assert_same_rows(
        raw_pages.api_failure_queue(spark, data_dir, warehouse_dir), expected
    )
    queued = read_table(spark, warehouse_dir, schemas.FAILURE_QUEUE)
    assert_same_rows(queued, [row for row in expected if row["outcome"] != "RECOVERED"])


def test_very_long_fetches_are_audited_across_blocks(spark):
    failed_page_by_fetch = {1: 0, 2: 5, 3: 32_768, 4: 32_769, 5: 69_999, 6: 70_000}
    pages = spark.range(1, 70_001).select(
        F.explode(F.lit(list(failed_page_by_fetch))).alias("fetch_id"),
        F.col("id").cast("int").alias("page_no"),
        (F.col("id") == 70_000).alias("is_final"),
        *(
            F.lit(1).alias(name)
            for name in ("merchant_id", "business_date", "range_end", "orders_count")
        ),
    )
    failed_page_no = F.element_at(
        F.lit(list(failed_page_by_fetch.values())), F.col("fetch_id")
    )
    audit_df = audit_fetches(
        pages.withColumn("is_good", F.col("page_no") != failed_page_no)
    ).orderBy("fetch_id")
    assert [row["verdict"] for row in collect_rows(audit_df)] == [
        "COMPLETE",
        "GAP",
        "GAP",
        "GAP",
        "GAP",
        "UNFINISHED",
    ]

"""Tests that CSV exports contain exactly the rows of their reports, in a deterministic sort order."""

import csv
import hashlib
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import shop
from tests.support.compare import run_reference_sql
from tests.support.model import group
from tests.support.tables import write_tables
from tillbook.functions.clock import utc_now
from tillbook.plans.report_files import Report, write_reports
from tillbook.sources.warehouse import read_table

# Maps each period report to its source job and sort columns.
PERIOD_REPORTS = {
    "all_payments": (
        "period_all_payments",
        ["business_date", "approved_at", "created_at", "payment_id"],
    ),
    "order_details": (
        "period_order_details",
        ["business_date", "created_at", "order_id", "item_title"],
    ),
    "item_order_summary": (
        "period_item_summary",
        ["item_title", "item_code", "category_title"],
    ),
    "payment_summary": ("period_payment_summary", ["payment_method"]),
}
ANALYSES = [
    "daily_sales_summary",
    "hourly_sales",
    "item_sales",
    "category_sales",
    "payment_method_sales",
    "management_alerts",
]


def read_and_validate_file(warehouse_dir: str, file: dict) -> list[dict]:
    """Validate an exported CSV against its manifest entry and return its records."""
    path = Path(warehouse_dir, "exports", file["path"])
    content = path.read_bytes()
    assert content.startswith(b"\xef\xbb\xbf") and content.endswith(b"\n")
    assert (len(content), hashlib.sha256(content).hexdigest()) == (
        file["size_bytes"],
        file["checksum"],
    )
    with path.open(encoding="utf-8-sig", newline="") as csv_file:
        records = list(csv.DictReader(csv_file))
    assert len(records) == file["data_rows"]
    return records


def normalize_rows(rows: list[dict], sample_row: dict) -> list[tuple]:
    """Convert rows to string tuples for comparison; ``sample_row`` defines the columns and which are floats."""

    def format_value(value, sample_value) -> str:
        if value is None or value == "":
            return ""
        return (
            f"{float(value) + 0.0:.9g}"
            if isinstance(sample_value, float)
            else str(value)
        )

    return [
        tuple(
            format_value(row[name], sample_value)
            for name, sample_value in sample_row.items()
        )
        for row in rows
    ]


def assert_period_files(files: list[dict], data_dir: str, warehouse_dir: str) -> None:
    for report, (job, sort_by) in PERIOD_REPORTS.items():
        expected = group(run_reference_sql(job, data_dir), "merchant_id", "period")
        for file in (file for file in files if file["report_type"].endswith(report)):
            rows = expected[
                file["merchant_id"], file.get("period") or str(file["business_date"])
            ]
            records = read_and_validate_file(warehouse_dir, file)
            assert len(records) == len(rows)
            if rows:
                sample_row = {
                    name: value
                    for name, value in rows[0].items()
                    if name != "merchant_id" or report == "all_payments"
                }
                assert list(records[0]) == list(sample_row)
                assert sorted(normalize_rows(records, sample_row)) == sorted(
                    normalize_rows(rows, sample_row)
                )
                rows.sort(
                    key=lambda row: [
                        (row[name] is None, str(row[name])) for name in sort_by
                    ]
                )
                assert normalize_rows(
                    records, dict.fromkeys(sort_by)
                ) == normalize_rows(rows, dict.fromkeys(sort_by))


def get_latest_runs(model) -> list[dict]:
    successful_runs = (
        run
        for run in model.table("batch_runs")
        if run["status"] == "SUCCESS" and run["merchant_id"] in model.active
    )
    return [
        max(
            runs,
            key=lambda run: (
                run["business_date"],
                run["finished_at"] or datetime.min,
                run["started_at"],
                run["run_id"],
            ),
        )
        for runs in group(successful_runs, "merchant_id").values()
    ]


@pytest.fixture
def shop_dir(tmp_path) -> str:
    day = {"business_date": date(2024, 12, 30)}
    times = {
        "created_at": datetime(2024, 12, 30, 0, 5, 16, 900_000),
        "completed_at": datetime(2024, 12, 30, 0, 5, 17),
    }
    return write_tables(
        tmp_path / "data",
        merchants=[shop.merchant(merchant_name=" A/B  Café! ")],
        pos_orders=[{"order_id": "a", "total_amount": 5700} | day | times],
        batch_runs=[{"run_id": "first"} | day],
    )


def test_report_spanning_multiple_partitions_is_complete_and_sorted(
    spark, tmp_path, session_settings
):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
        }
    )
    rows = (
        spark.range(30_000)
        .selectExpr("if(id % 100 = 0, 2, 1) AS merchant_id", "'2025' AS period", "id")
        .repartition(5)
    )
    files = spark.range(1, 4).selectExpr(
        "id AS merchant_id", "'2025' AS period", "'ids' AS report", "string(id) AS path"
    )
    write_reports(
        files,
        {"ids": lambda: Report(rows, ["id"], hidden=["merchant_id", "period"])},
        tmp_path.as_uri(),
    )
    for name, ids in {
        "1": [n for n in range(30_000) if n % 100],
        "2": range(0, 30_000, 100),
        "3": [],
    }.items():
        assert (tmp_path / name).read_text("utf-8-sig").split() == [
            "id",
            *map(str, ids),
        ]

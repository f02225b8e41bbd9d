"""Tests for the disk usage and shuffle overhead of jobs."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import shop
from tests.support.tables import DAY, write_table, write_tables
from tillbook.plans import report_files, service
from tillbook.plans.report_files import Report, write_reports
from tillbook.sources import file_tasks
from tillbook.sources.file_tasks import FileTree
from tillbook.sources.schemas import PAYMENTS, RAW_PAGES
from tillbook.sources.warehouse import Upsert, Warehouse, read_table
from tillbook.streaming import pages
from tillbook.streaming.runner import StreamOptions


@pytest.fixture
def shop_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        merchants=[shop.merchant()],
        pos_orders=[{"order_id": "a"}, {"order_id": "b"}],
        pos_order_lines=[{"order_id": "a"}],
        pos_payments=[{"payment_id": "pay-a", "order_id": "a"}],
        order_pages=[shop.page(shop.order("a"), shop.order("c"))],
        batch_runs=[{"run_id": "first"}],
    )


@pytest.fixture
def shuffles_of(capsys, session_settings):
    """Disable automatic broadcast joins and return a function that counts the shuffles containing a column."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def count_shuffles(df: DataFrame, column: str) -> int:
        df.explain("formatted")
        return len(
            re.findall(rf"\) Exchange\nInput .*\b{column}#", capsys.readouterr().out)
        )

    return count_shuffles


@pytest.fixture
def report_rows(monkeypatch) -> dict[str, DataFrame]:
    """Capture the DataFrame of each report exported during the test."""
    report_dfs = {}

    def spy_write_reports(files, reports, target_dir):
        report_dfs.update({name: build().rows for name, build in reports.items()})
        return write_reports(files, reports, target_dir)

    monkeypatch.setattr(report_files, "write_reports", spy_write_reports)
    return report_dfs


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, DataFrame]]:
    """Capture the path and DataFrame of each Parquet write during the test."""
    original_parquet = DataFrameWriter.parquet
    captured_writes = []

    def spy_parquet(writer, path):
        captured_writes.append((path, writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured_writes


@pytest.fixture
def bulk_codecs(monkeypatch) -> set[str]:
    """Capture the compression codecs used to write full page, order or payment records during the test."""
    original_parquet = DataFrameWriter.parquet
    codecs = set()

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        for metadata in map(
            pq.read_metadata, Path(path.removeprefix("file:")).rglob("*.parquet")
        ):
            if metadata.num_rows and {
                "response_body",
                "order_number",
                "approved_no",
            } & set(metadata.schema.names):
                codecs.add(metadata.row_group(0).column(0).compression)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return codecs


def test_spool_files_are_small_and_deleted_after_export(spark, tmp_path, monkeypatch):
    original_write_files = report_files.write_files
    spool_sizes = {}

    def spy_write_files(files, path, target_dir, spool_dir):
        spool_sizes.update(
            {
                spool: spool.stat().st_size
                for spool in Path(spool_dir.removeprefix("file:")).iterdir()
            }
        )
        return original_write_files(files, path, target_dir, spool_dir)

    monkeypatch.setattr(report_files, "write_files", spy_write_files)
    rows = spark.range(20_000).selectExpr(
        "1 AS merchant_id", "'2025' AS period", "id", "'Honey Lunch Box' AS item"
    )
    files = spark.range(1).selectExpr(
        "1 AS merchant_id", "'2025' AS period", "'items' AS report", "'items' AS path"
    )
    write_reports(files, {"items": lambda: Report(rows, ["id"])}, tmp_path.as_uri())
    assert 0 < sum(spool_sizes.values()) < (tmp_path / "items").stat().st_size / 4
    assert not any(spool.parent.exists() for spool in spool_sizes)


@pytest.mark.parametrize("can_link", [True, False])
def test_file_copy_is_idempotent_and_unaffected_by_source_overwrite(
    tmp_path, monkeypatch, can_link
):
    def raise_os_error(*_):
        raise OSError("made-up failure")

    if not can_link:
        monkeypatch.setattr(file_tasks.os, "link", raise_os_error)
    source_tree = FileTree(tmp_path.as_uri())
    target_tree = FileTree((tmp_path / "out").as_uri())
    (tmp_path / "report").write_bytes(b"first")
    for _ in range(2):
        target_tree.copy_from(source_tree, "report", "copy")
    with source_tree.create("report") as stream:
        stream.write(b"second")
    assert {path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()} == {
        "copy": b"first"
    }


def test_service_compresses_pages_and_orders_with_zstd(spark, tmp_path, bulk_codecs):
    data_dir = write_tables(
        tmp_path / "data",
        merchants=[shop.merchant()],
        order_pages=[shop.page(shop.order("a"))],
    )
    service.scheduler_service(spark, data_dir)
    assert bulk_codecs == {"ZSTD"}


def test_in_order_versions_are_materialized_only_after_parsing_and_resolution(
    spark, shop_dir, writes, bulk_codecs
):
    pages.stream_report_refresh(spark, shop_dir)
    assert (
        sum("tillbook-scratch" in path and "lines" in df.columns for path, df in writes)
        == 2
    )
    assert bulk_codecs == {"ZSTD"}


def test_large_upsert_shuffles_existing_rows_once(
    spark, tmp_path, writes, shuffles_of, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    data_dir = write_tables(
        tmp_path / "data",
        pos_payments=[{"payment_id": str(key)} for key in range(-3, 2)],
    )
    new_df = spark.range(50_000).selectExpr(
        "string(id) AS payment_id", f"DATE '{DAY}' AS business_date", "1 AS amount"
    )
    merged = Warehouse.for_writing(spark, data_dir, None).commit(
        Upsert(PAYMENTS, new_df)
    )
    assert tuple(
        merged.read(PAYMENTS).selectExpr("count(*)", "sum(amount)").first()
    ) == (50_003, 50_000)
    assert shuffles_of(writes[-1][1], "approved_no") == 1


def test_streamed_pages_are_written_only_to_the_raw_table(
    spark, shop_dir, tmp_path, warehouse_dir, writes
):
    landed_pages = [
        shop.page(shop.order(str(index)))
        for index in range(spark.sparkContext.defaultParallelism)
    ]
    for index, page in enumerate(landed_pages):
        write_table(
            tmp_path / "inbox" / f"{index}.parquet",
            "order_pages",
            [page, landed_pages[0]],
        )
    orders = pages.stream_page_load(
        spark,
        shop_dir,
        StreamOptions(source_dir=str(tmp_path / "inbox")),
        warehouse_dir,
    )
    assert sum("response_body" in df.columns for _, df in writes) == 1
    assert read_table(spark, warehouse_dir, RAW_PAGES).count() == len(landed_pages)
    assert sorted(row.lines_count for row in orders.collect()) == [0] + [1] * (
        len(landed_pages) + 1
    )

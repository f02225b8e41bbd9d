"""Tests for the physical plan properties that determine whether jobs scale to large datasets."""

import json
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.support import shop
from tests.support.tables import write_table
from tillbook.cli import discover_jobs
from tillbook.operators import sales
from tillbook.plans import alerts, feed, ledger, reports
from tillbook.session import apply_job_settings
from tillbook.sources.schemas import ORDER_LINES
from tillbook.sources.warehouse import read_table
from tillbook.streaming import pages

READING_JOBS = [
    name
    for name, job in discover_jobs().items()
    if job.__module__ in (m.__name__ for m in (alerts, ledger, reports))
]


@pytest.fixture
def plan_of(capsys, session_settings):
    """Return a function that captures a DataFrame's physical plan, with automatic broadcast joins disabled."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READING_JOBS)
def test_no_forced_broadcast_cross_join_or_python_udf(spark, samples, plan_of, name):
    plan = plan_of(discover_jobs()[name](spark, str(samples / "sf0.001")))
    assert not re.search("Broadcast|Cartesian|EvalPython|InPandas", plan)
    assert plan.count("SinglePartition") == (name == "next_run_times")


def test_scans_prune_unused_columns(spark, samples, plan_of):
    plan = plan_of(reports.period_item_summary(spark, str(samples / "sf0.001")))
    columns = {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    order_columns = {"order_id", "merchant_id", "business_date", "order_state"}
    assert columns == order_columns | {
        "item_title",
        "item_code",
        "category_title",
        "quantity",
        "line_total_amount",
    }
    assert plan.count("ReadSchema") == 2


@pytest.mark.parametrize(
    "job",
    [feed.page_chain_audit, feed.transaction_probe, feed.business_date_attribution],
)
def test_lightweight_feed_jobs_do_not_shuffle_response_bodies(
    spark, samples, plan_of, job
):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of(job(spark, str(samples / "sf0.001")))
    )
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)


@pytest.fixture
def small_skew_limits(spark, session_settings):
    apply_job_settings(spark)
    session_settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
        }
    )


def test_skewed_merchant_partition_is_split_across_tasks(
    spark, plan_of, small_skew_limits
):
    orders = spark.range(0, 150_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS merchant_id",
        "DATE '2025-03-31' AS business_date",
        "TIMESTAMP_NTZ '2025-03-31 03:00:00' AS created_at",
        "'PAID' AS order_state",
        "id AS total_amount",
    )
    merchants = spark.range(5000).selectExpr(
        "id AS merchant_id",
        "'UTC' AS timezone",
        "'' AS business_open_time",
        "'' AS business_close_time",
    )
    result = sales.hourly_sales(orders, merchants)
    assert sum(row.orders_count for row in result.collect()) == 150_000
    assert "skew=true" in plan_of(result)


@pytest.fixture
def whole_scans(spark, session_settings):
    """Return a function that runs a job and counts scans with no partition filter per table, across all its plans."""
    session_settings({"spark.sql.maxMetadataStringLength": "10000"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def count_full_scans(job) -> Counter:
        previous_id = get_latest_execution_id()
        scan_counts = Counter()
        job()
        for execution in map(
            status_store.execution, range(previous_id + 1, get_latest_execution_id())
        ):
            plan = (
                execution.get().physicalPlanDescription()
                if execution.isDefined()
                else ""
            )
            # Deduplicate scans: each appears in both the initial and final plans with the same attribute IDs.
            for scan in set(
                re.findall(
                    r"\) Scan parquet.*?\n(Output.*?ReadSchema)", plan, re.DOTALL
                )
            ):
                if "PartitionFilters" not in scan:
                    scan_counts.update(
                        re.findall(r"Location: .*?/(\w+)(?:/write=|\.parquet)", scan)
                    )
        return scan_counts

    return count_full_scans


def get_line_dates(spark, warehouse_dir: str, order_id: str) -> list[date]:
    lines = read_table(spark, warehouse_dir, ORDER_LINES).collect()
    assert len({line.line_id for line in lines}) == len(lines)
    return [line.business_date for line in lines if line.order_id == order_id]


def make_webhook_delivery(index: int) -> dict:
    return {
        "delivery_id": index,
        "webhook_id": str(index),
        "merchant_id": 1,
        "payload": json.dumps(shop.order("1")),
    }


def test_alerts_scan_orders_twice_and_lines_once(spark, samples, whole_scans):
    scan_counts = whole_scans(
        lambda: alerts.management_alerts(spark, str(samples / "sf0.001")).collect()
    )
    assert (scan_counts["pos_orders"], scan_counts["pos_order_lines"]) == (2, 1)

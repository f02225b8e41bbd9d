"""Data quality checks, reconciliations and repairs of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import quality, reconciliation
from tillbook.operators.copies import extract_valid_copies
from tillbook.operators.totals import union_by_name
from tillbook.sources.csv_tables import read_csv, write_csv
from tillbook.sources.folders import resolve_output_folder
from tillbook.sources.schemas import (
    BATCH_RUNS,
    MERCHANTS,
    ORDER_LINES,
    ORDER_PAGES,
    ORDERS,
    PAYMENTS,
    REPORT_UPLOADS,
)
from tillbook.sources.warehouse import Upsert, Warehouse, read_tables


def order_payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed orders that are unpaid, or whose total or tax doesn't match their payments."""
    return quality.find_payment_mismatches(
        *read_tables(spark, data_dir, ORDERS, PAYMENTS)
    )


def cancel_state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose cancellation state is inconsistent with their payments."""
    return quality.find_cancel_mismatches(
        *read_tables(spark, data_dir, ORDERS, PAYMENTS)
    )


def mismatch_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily payment mismatch rate, per merchant and overall, flagging rates above 0.5 percent."""
    return quality.compute_mismatch_rates(
        *read_tables(spark, data_dir, ORDERS, PAYMENTS)
    )


def missing_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing ids, merchants, order times, item titles and payment methods by month."""
    return quality.count_missing_fields(
        *read_tables(
            spark, data_dir, ORDER_PAGES, MERCHANTS, ORDERS, ORDER_LINES, PAYMENTS
        )
    )


def business_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders timestamped outside their business date, which indicates day boundary or UTC offset errors."""
    return quality.find_misdated_orders(
        *read_tables(spark, data_dir, ORDERS, MERCHANTS)
    )


def data_quality_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every stored order against all quality rules, and write the warnings as CSV to a new directory."""
    warnings = quality.check_quality_rules(
        *read_tables(spark, data_dir, ORDERS, ORDER_LINES, PAYMENTS)
    )
    output_path = resolve_output_folder(spark, output_dir)
    write_csv(warnings, output_path)
    return read_csv(spark, output_path, warnings.schema)


def discount_sign_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace negative discounts with their absolute values, and return a log of the corrected orders."""
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    orders = warehouse.read(ORDERS)
    lines = warehouse.read(ORDER_LINES)
    repaired_orders, repaired_lines = quality.normalize_discount_signs(
        orders.where(F.col("discount_amount") < 0),
        lines.where(F.col("line_discount_amount") < 0),
    )
    warehouse.commit(
        Upsert(ORDERS, repaired_orders), Upsert(ORDER_LINES, repaired_lines)
    )
    return quality.build_discount_repair_log(orders, lines)


def reconcile_raw_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders in the landed pages with stored orders, per merchant and date."""
    pages, merchants, orders = read_tables(
        spark, data_dir, ORDER_PAGES, MERCHANTS, ORDERS
    )
    return reconciliation.reconcile_copies_with_store(
        extract_valid_copies(pages, merchants), orders
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales totals across orders, lines and payments, and report the differences."""
    return reconciliation.reconcile_daily_sales(
        *read_tables(spark, data_dir, ORDERS, ORDER_LINES, PAYMENTS)
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a missing or inconsistent parent order, run or merchant, as files don't enforce foreign keys."""
    read = Warehouse.open(spark, data_dir).read
    findings = []
    child_tables = {
        ORDERS: (ORDER_LINES, PAYMENTS),
        BATCH_RUNS: (REPORT_UPLOADS,),
        MERCHANTS: (ORDERS, BATCH_RUNS),
    }
    for parent, tables in child_tables.items():
        for table in tables:
            violations = reconciliation.find_foreign_key_violations(
                read(table), read(parent), *parent.key, same_date=parent is ORDERS
            )
            findings.append(
                violations.select(F.lit(table.name).alias("table_name"), "*")
            )
    return union_by_name(*findings)

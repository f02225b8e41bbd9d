"""Export reports as one CSV file per merchant and period, and publish the files."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import report_paths as paths
from tillbook.functions.measures import zero_if_null
from tillbook.functions.periods import in_any_period
from tillbook.operators import period_reports
from tillbook.operators.manifest import select_publish_settings
from tillbook.operators.period_reports import within_periods
from tillbook.operators.totals import union_by_name
from tillbook.plans.publishing import Destination, publish
from tillbook.plans.store import read_line_partitions
from tillbook.session import map_concurrently
from tillbook.sources.folders import materialize, get_shared_folder
from tillbook.sources.named_files import csv_header, spool_csv, write_files
from tillbook.sources.schemas import MERCHANTS, ORDERS, PAYMENTS, Table
from tillbook.sources.warehouse import Upsert, Warehouse

log = logging.getLogger(__name__)


def _file_key(period: Column) -> Column:
    return F.concat_ws("/", "merchant_id", period).alias("file_key")


@dataclass(frozen=True)
class Report:
    """Report rows with ``merchant_id`` and ``period``, their sort order within a file, and the columns to exclude."""

    rows: DataFrame
    order: Sequence[Column | str]
    hidden: Sequence[str] = ()
    even_if_empty: bool = True

    def columns(self) -> list[str]:
        return [name for name in self.rows.columns if name not in self.hidden]

    def header(self) -> list[str]:
        return self.columns()

    def files(self) -> Column:
        return F.array(F.struct(_file_key(F.col("period")), F.lit("").alias("lead")))


class MultiPeriodReport(Report):
    """A report that writes each row once per entry in ``periods``, prefixed with the period type and label.

    ``periods`` is a compact string, such as ``monthly,2025-03;yearly,2025``, because it passes through every shuffle.
    """

    def columns(self) -> list[str]:
        return [name for name in super().columns() if name != "periods"]

    def header(self) -> list[str]:
        return ["period_type", "period", *self.columns()]

    def files(self) -> Column:
        def to_file_entry(period: Column) -> Column:
            return F.struct(
                _file_key(F.substring_index(period, ",", -1)),
                F.concat(period, F.lit(",")).alias("lead"),
            )

        return F.transform(F.split("periods", ";"), to_file_entry)


def _with_period_labels(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter rows to the given periods and add the ``periods`` column that ``MultiPeriodReport`` expects."""
    labels = F.transform(
        "periods",
        lambda period: F.concat_ws(",", period["period_type"], period["period"]),
    )
    return within_periods(df, periods).withColumn("periods", F.array_join(labels, ";"))


# Maps report names to factories, so that each report is built lazily.
type ReportSet = Mapping[str, Callable[[], Report]]


def export_dir(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/exports"


def write_reports(files: DataFrame, reports: ReportSet, target_dir: str) -> DataFrame:
    """Write one file per row of ``files``, which specifies a ``report``, a merchant, a period and a ``path``.

    Adds ``data_rows``, ``size_bytes`` and ``checksum``, or ``export_error`` on failure. Reports are computed
    concurrently and independently, so a failed report affects only its own files.
    """
    with get_shared_folder(files.sparkSession).temporary_child() as spool_dir:
        return _write_through_spool(files, reports, target_dir, spool_dir)


def _write_through_spool(
    files: DataFrame, reports: ReportSet, target_dir: str, spool_dir: str
) -> DataFrame:
    def spool_report(name: str) -> DataFrame:
        targets = files.where(F.col("report") == name).select(
            "*", _file_key(F.col("period"))
        )
        try:
            report = reports[name]()
            lines = spool_csv(
                report.rows,
                report.columns(),
                ["merchant_id", *report.order],
                report.files(),
                spool_dir,
            )
            spooled = materialize(
                targets.join(
                    lines, "file_key", "left" if report.even_if_empty else "inner"
                )
            )
        except Exception as error:
            log.exception("report %s failed", name)
            return targets.withColumns(
                {"export_error": F.lit(str(error)), "data_rows": F.lit(0)}
            )
        return spooled.withColumns(
            {
                "export_error": F.lit(None).cast("string"),
                "file_bytes": F.lit(csv_header(report.header())),
            }
        )

    contents = union_by_name(
        *map_concurrently(files.sparkSession, spool_report, reports)
    )
    written = write_files(
        contents,
        F.when(F.col("export_error").isNull(), F.col("path")),
        target_dir,
        spool_dir,
    )
    return materialize(
        written.select(
            *files.columns,
            zero_if_null("data_rows").cast("long").alias("data_rows"),
            "written.size_bytes",
            "written.checksum",
            F.coalesce("export_error", "written.error").alias("export_error"),
        )
    )


def build_period_report_set(warehouse: Warehouse, periods: DataFrame) -> ReportSet:
    """Build the four reports for the given merchant periods, reading only the date partitions they need."""
    period_filter = in_any_period(periods)
    merchants = warehouse.read(MERCHANTS)

    def read_period_rows(table: Table) -> DataFrame:
        return materialize(
            _with_period_labels(warehouse.read(table).where(period_filter), periods),
            compact=True,
        )

    orders, payments = map_concurrently(
        warehouse.spark, read_period_rows, (ORDERS, PAYMENTS)
    )
    lines = read_line_partitions(warehouse, orders)
    matched_lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    return {
        "all_payments": lambda: MultiPeriodReport(
            period_reports.payment_listing(payments, merchants, "periods"),
            order=["business_date", "approved_at", "created_at", "payment_id"],
        ),
        "order_details": lambda: MultiPeriodReport(
            period_reports.order_listing(orders, lines, merchants, "periods"),
            order=["business_date", "created_at", "order_id", "item_title"],
            hidden=["merchant_id"],
        ),
        "item_order_summary": lambda: Report(
            period_reports.item_summary(orders, matched_lines, periods),
            order=[F.asc_nulls_last(name) for name in period_reports.SUMMARY_ITEM],
            hidden=["merchant_id"],
        ),
        "payment_summary": lambda: Report(
            period_reports.payment_summary(payments, periods),
            order=["payment_method"],
            hidden=["merchant_id"],
        ),
    }


def export_periods(
    warehouse: Warehouse, periods: DataFrame, destination: Destination
) -> tuple[DataFrame, Upsert]:
    """Write and publish the four reports for each merchant period, returning the files and the manifest upsert.

    ``periods`` has ``merchant_id``, ``period_type``, ``period``, ``period_start`` and the ``run_id`` to record
    in the manifest. Each returned file has an ``is_published`` flag and, if it failed, an ``error``.
    """
    periods = materialize(
        periods.join(select_publish_settings(warehouse.read(MERCHANTS)), "merchant_id")
    )
    reports = build_period_report_set(warehouse, periods)
    files = (
        periods.withColumn("report", F.explode(F.lit(list(reports))))
        .withColumn("report_type", F.concat_ws("_", "period_type", "report"))
        .withColumn("file_name", paths.file_name())
        .withColumn("path", paths.join_path(paths.export_folder(), F.col("file_name")))
    )
    exported = write_reports(files, reports, export_dir(warehouse))
    is_written = F.col("export_error").isNull()
    publishable = exported.where(is_written).withColumn("copy_of", F.col("path"))
    published, manifest_upsert = publish(
        warehouse, publishable, destination, export_dir(warehouse)
    )
    failed = exported.where(~is_written).withColumn("is_published", F.lit(False))
    error = F.concat("path", F.lit(": "), F.coalesce("export_error", "publish_error"))
    return (
        published.unionByName(failed, allowMissingColumns=True).withColumn(
            "error", error
        ),
        manifest_upsert,
    )

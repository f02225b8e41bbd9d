"""Validate exported report files and track published reports in the upload manifest."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import utc_literal
from tillbook.functions.measures import latest_values
from tillbook.functions.periods import MERCHANT_DAY_KEYS, PERIOD_TYPES
from tillbook.functions.report_paths import location_type
from tillbook.functions.text import deterministic_uuid
from tillbook.operators.ledger import FAILED, SUCCESS, is_success, get_loaded_periods

# Reports generated for every period. A report type has the form "<period_type>_<report>".
PERIOD_REPORTS = (
    "all_payments",
    "order_details",
    "item_order_summary",
    "payment_summary",
)

REPORT_KEY = ["merchant_id", "period_start", "report_type"]
REPORT_FAILURE_STATES = ("UNWRITTEN", "UPLOAD_FAILED")
RESUMABLE_THRESHOLD_BYTES = 5_000_000

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def checksum() -> Column:
    return F.sha2("file_bytes", 256)


def size_bytes() -> Column:
    return F.octet_length("file_bytes").cast("long")


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each exported file's size, checksum, validation status, data row count and upload method."""
    size = size_bytes()
    text = F.col("file_bytes").cast("string")
    validation_status = (
        F.when(size.isNull(), "MISSING")
        .when(size == 0, "EMPTY")
        .when(~F.is_valid_utf8(text), "BAD_ENCODING")
        .when(~F.startswith("file_bytes", F.lit(_BYTE_ORDER_MARK)), "NO_BOM")
        .otherwise("OK")
    )
    # Collapse quoted fields to drop embedded newlines. Every remaining newline except a trailing one starts a data row.
    collapsed_text = F.regexp_replace(text, r'"[^"]*+"?', '"')
    row_count = F.regexp_count(collapsed_text, F.lit(r"\n(?!\z)")).cast("long")
    upload_method = F.when(size > RESUMABLE_THRESHOLD_BYTES, "resumable").when(
        size.isNotNull(), "multipart"
    )
    return files.withColumn("verdict", validation_status).select(
        "file_id",
        size.alias("size_bytes"),
        checksum().alias("checksum"),
        "verdict",
        F.when(F.col("verdict").isin("OK", "NO_BOM"), row_count).alias("data_rows"),
        upload_method.alias("upload_method"),
    )


def with_publish_skip_reason(files: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the merchant's name and root folder, and the ``reason`` why a file can't be published, if any."""
    file_name = F.col("file_name")
    reason = (
        F.when(F.col("merchant_name").isNull(), "UNKNOWN_MERCHANT")
        .when(F.col("file_bytes").isNull(), "MISSING_BYTES")
        .when(file_name.isin("", ".", "..") | file_name.contains("/"), "BAD_FILE_NAME")
        .when(~F.col("period_type").isin(*PERIOD_TYPES), "UNKNOWN_PERIOD_TYPE")
    )
    return files.join(
        select_publish_settings(merchants), "merchant_id", "left"
    ).withColumn("reason", reason)


def select_publish_settings(merchants: DataFrame) -> DataFrame:
    """Select the merchant columns needed to build report file names and destination paths."""
    return merchants.select(
        "merchant_id", "merchant_name", F.col("drive_folder_id").alias("root_folder")
    )


def get_latest_exports(files: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate files by ``key_columns``, keeping the latest export."""
    value_columns = [name for name in files.columns if name not in key_columns]
    return (
        files.groupBy(*key_columns)
        .agg(latest_values(value_columns, ["exported_at", "file_id"]).alias("file"))
        .select(*key_columns, "file.*")
    )


def match_manifest(
    files: DataFrame, uploads: DataFrame, resend_condition: Column | None = None
) -> DataFrame:
    """Determine the manifest upsert action for each file. ``files`` must have one row per report.

    Requires ``checksum``, ``file_name`` and ``target_folder_id`` (null matches any folder). Adds ``outcome``
    and the ``matched`` struct, which holds the latest manifest entry that produces that outcome:

    * SKIP: the target folder already has this checksum; entries meeting ``resend_condition`` are updated instead
    * CONFLICT: another folder has this checksum, and checksums must be unique per report in the manifest
    * UPDATE: the target folder has the same file name with a different checksum
    * INSERT: no entry matches
    """
    entries = uploads.select(
        "merchant_id",
        F.col("business_date").alias("period_start"),
        "report_type",
        F.struct(
            "uploaded_at",
            "upload_id",
            "run_id",
            "file_name",
            "checksum",
            "drive_file_id",
            "drive_folder_id",
        ).alias("entry"),
        (F.lit(False) if resend_condition is None else resend_condition).alias(
            "resend"
        ),
    )
    target_folder = F.col("target_folder_id")
    same_folder = target_folder.isNull() | (
        target_folder == F.col("entry.drive_folder_id")
    )
    same_checksum = F.col("checksum") == F.col("entry.checksum")
    same_name = F.col("file_name") == F.col("entry.file_name")
    outcome = (
        F.when(~same_folder, "CONFLICT")
        .when(same_checksum & ~F.col("resend"), "SKIP")
        .otherwise("UPDATE")
    )
    match_columns = [outcome.alias("outcome"), F.col("entry").alias("matched")]
    matches = (
        files.select(*REPORT_KEY, "checksum", "file_name", target_folder)
        .join(entries, REPORT_KEY)
        .where(same_checksum | (same_folder & same_name))
        .groupBy(*REPORT_KEY)
        .agg(
            latest_values(match_columns, [same_checksum, same_folder, "entry"]).alias(
                "best"
            )
        )
        .select(*REPORT_KEY, "best.*")
    )
    return files.join(matches, REPORT_KEY, "left").fillna({"outcome": "INSERT"})


def build_manifest_rows(matched_files: DataFrame, now: datetime) -> DataFrame:
    """Build the manifest rows to upsert for files from ``match_manifest`` that were published."""
    new_upload_id = deterministic_uuid(
        *REPORT_KEY, "checksum", "drive_file_id", utc_literal(now)
    )
    return matched_files.where(F.col("outcome").isin("INSERT", "UPDATE")).select(
        F.coalesce("matched.upload_id", new_upload_id).alias("upload_id"),
        "run_id",
        "merchant_id",
        F.col("period_start").alias("business_date"),
        "report_type",
        "file_name",
        "drive_file_id",
        "drive_folder_id",
        F.col("size_bytes").alias("file_size_bytes"),
        "checksum",
        F.lit(SUCCESS).alias("status"),
        utc_literal(now).alias("uploaded_at"),
    )


def get_latest_manifest_entries(uploads: DataFrame) -> DataFrame:
    """Return each report's latest manifest entry, its location type, and the count and size of superseded entries."""
    output_columns = ["upload_id", "file_name", "drive_file_id", "checksum", "status"]
    return (
        uploads.groupBy(*MERCHANT_DAY_KEYS, "report_type")
        .agg(
            latest_values(
                [*output_columns, "file_size_bytes"], ["uploaded_at", "upload_id"]
            ).alias("newest"),
            F.count("*").alias("entries"),
            F.sum("file_size_bytes").alias("all_bytes"),
        )
        .select(
            *MERCHANT_DAY_KEYS,
            "report_type",
            *(f"newest.{name}" for name in output_columns),
            location_type(F.col("newest.drive_file_id")).alias("location_type"),
            (F.col("entries") - 1).alias("superseded_count"),
            (F.col("all_bytes") - F.col("newest.file_size_bytes")).alias(
                "superseded_bytes"
            ),
        )
    )


def find_stale_reports(runs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Find reports never uploaded or uploaded before their period's latest load, for merchants with any uploads."""
    uploads_by_report = uploads.where(is_success()).groupBy(
        "merchant_id", F.col("business_date").alias("period_start"), "report_type"
    )
    uploaded_at = F.col("last_uploaded_at")
    loaded_at = F.col("finished_at")
    finding = F.when(uploaded_at.isNull(), "MISSING").when(
        uploaded_at < loaded_at, "STALE"
    )
    return (
        get_loaded_periods(
            runs.join(
                uploads.select("merchant_id").distinct(), "merchant_id", "left_semi"
            )
        )
        .withColumn("report", F.explode(F.lit(list(PERIOD_REPORTS))))
        .withColumn("report_type", F.concat_ws("_", "period_type", "report"))
        .join(
            uploads_by_report.agg(F.max("uploaded_at").alias("last_uploaded_at")),
            REPORT_KEY,
            "left",
        )
        .where(finding.isNotNull())
        .withColumns({"finding": finding, "last_loaded_at": loaded_at})
    )


def get_report_states(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the ``state`` of each report in each run: UNWRITTEN, PUBLISHED, UPLOAD_FAILED or WAITING.

    A run's latest export counts as published if any run uploaded that report with the same checksum. If the
    exported file no longer exists, the state is derived from the run's own uploads.
    """
    run_report_key = ["run_id", *REPORT_KEY]
    checksums = files.select(
        *run_report_key,
        "file_id",
        "exported_at",
        F.when(size_bytes() > 0, checksum()).alias("checksum"),
    )
    latest_exports, uploads = get_latest_exports(
        checksums, run_report_key
    ), uploads.withColumnRenamed("business_date", "period_start")

    def get_upload_states(*key_columns: str) -> DataFrame:
        state = F.when(F.bool_or(is_success()), "PUBLISHED").otherwise("UPLOAD_FAILED")
        return uploads.groupBy(*key_columns).agg(state.alias("state"))

    state = F.when(F.col("checksum").isNull(), "UNWRITTEN").otherwise(
        F.coalesce("state", F.lit("WAITING"))
    )
    export_states = latest_exports.join(
        get_upload_states(*REPORT_KEY, "checksum"), [*REPORT_KEY, "checksum"], "left"
    )
    return export_states.select(*run_report_key, state.alias("state")).unionByName(
        get_upload_states(*run_report_key).join(files, run_report_key, "left_anti")
    )


def summarize_report_states(states: DataFrame) -> DataFrame:
    """Aggregate ``get_report_states`` output into written, published and failed counts and an upload status per run."""
    state = F.col("state")
    has_failed = state.isin(*REPORT_FAILURE_STATES)
    status = (
        F.when(F.bool_or(has_failed), FAILED)
        .when(F.bool_or(state == "WAITING"), "PENDING")
        .otherwise(SUCCESS)
    )
    return states.groupBy("run_id").agg(
        F.count_if(state != "UNWRITTEN").cast("int").alias("csv_files_count"),
        F.count_if(state == "PUBLISHED").cast("int").alias("uploaded_files_count"),
        F.count_if(has_failed).cast("int").alias("failed_reports_count"),
        status.alias("drive_upload_status"),
    )

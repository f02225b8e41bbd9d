"""Table definitions. Timestamps are timezone-naive and interpreted as UTC; amounts are in whole currency units."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the SQL expression that computes it."""

    name: str
    expression: str

    def value(self) -> Column:
        return F.expr(self.expression)

    def among(self, values: Iterable[str]) -> Column:
        return F.expr(f"{self.expression} IN ({', '.join(map(repr, values))})")


BY_DAY = Partitioning("business_date", "business_date")


def by_day_of(timestamp_column: str) -> Partitioning:
    return Partitioning("day", f"CAST({timestamp_column} AS DATE)")


def by_month(column: str = "business_date") -> Partitioning:
    return Partitioning("month", f"trunc(CAST({column} AS DATE), 'month')")


def by_bucket(column: str, num_buckets: int = 16) -> Partitioning:
    return Partitioning("bucket", f"pmod(xxhash64({column}), {num_buckets})")


@dataclass(frozen=True)
class Table:
    """A table's schema, key and partitioning. Input tables are seeded from the data directory; others start empty."""

    name: str
    ddl: str
    key: tuple[str, ...]
    partitioning: Partitioning = BY_DAY
    is_input: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl).toNullable()

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def required_columns(self) -> list[str]:
        return [
            field.name for field in StructType.fromDDL(self.ddl) if not field.nullable
        ]


MERCHANTS = Table(
    "merchants",
    """merchant_id BIGINT NOT NULL, merchant_name STRING NOT NULL, business_number STRING NOT NULL,
    timezone STRING NOT NULL, business_open_time STRING NOT NULL, business_close_time STRING NOT NULL,
    drive_folder_id STRING NOT NULL, is_active BOOLEAN NOT NULL""",
    key=("merchant_id",),
    partitioning=by_bucket("merchant_id"),
    is_input=True,
)

MERCHANT_CONFIGS = Table(
    "merchant_configs",
    "config_id BIGINT NOT NULL, loaded_at TIMESTAMP_NTZ NOT NULL, merchants_json STRING",
    key=("config_id",),
    partitioning=by_month("loaded_at"),
    is_input=True,
)

MERCHANT_PROFILES = Table(
    "merchant_profiles",
    """profile_id BIGINT NOT NULL, merchant_id BIGINT NOT NULL, fetched_at TIMESTAMP_NTZ NOT NULL,
    response_body STRING""",
    key=("profile_id",),
    partitioning=by_month("fetched_at"),
    is_input=True,
)

ORDER_PAGES = Table(
    "order_pages",
    """page_id BIGINT NOT NULL, fetch_id BIGINT NOT NULL, merchant_id BIGINT NOT NULL,
    business_date DATE NOT NULL, range_end DATE, endpoint STRING NOT NULL, request_params STRING NOT NULL,
    response_body STRING, http_status INT NOT NULL, event_id STRING, landed_at TIMESTAMP_NTZ NOT NULL""",
    key=("page_id",),
    is_input=True,
)

ORDER_WEBHOOKS = Table(
    "order_webhooks",
    """delivery_id BIGINT NOT NULL, webhook_id STRING, merchant_id BIGINT, event_type STRING,
    occurred_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ NOT NULL, payload STRING""",
    key=("delivery_id",),
    partitioning=by_day_of("received_at"),
    is_input=True,
)

ORDERS = Table(
    "pos_orders",
    """order_id STRING NOT NULL, merchant_id BIGINT NOT NULL, business_date DATE NOT NULL, source STRING,
    order_state STRING NOT NULL, order_number STRING, created_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ,
    cancelled_at TIMESTAMP_NTZ, list_price BIGINT NOT NULL, discount_amount BIGINT NOT NULL,
    tax_amount BIGINT NOT NULL, supply_amount BIGINT NOT NULL, tax_exempt_amount BIGINT NOT NULL,
    total_amount BIGINT NOT NULL, updated_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ NOT NULL""",
    key=("order_id",),
    is_input=True,
)

ORDER_LINES = Table(
    "pos_order_lines",
    """line_id BIGINT NOT NULL, order_id STRING NOT NULL, merchant_id BIGINT NOT NULL,
    business_date DATE NOT NULL, item_title STRING NOT NULL, item_code STRING,
    category_title STRING NOT NULL, dining_option STRING, quantity BIGINT NOT NULL,
    unit_price BIGINT NOT NULL, option_amount BIGINT NOT NULL, line_discount_amount BIGINT NOT NULL,
    line_total_amount BIGINT NOT NULL""",
    key=("line_id",),
    is_input=True,
)

PAYMENTS = Table(
    "pos_payments",
    """payment_id STRING NOT NULL, order_id STRING NOT NULL, merchant_id BIGINT NOT NULL,
    business_date DATE NOT NULL, state STRING NOT NULL, source_type STRING NOT NULL,
    payment_method STRING NOT NULL, amount BIGINT NOT NULL, tax_amount BIGINT NOT NULL,
    supply_amount BIGINT NOT NULL, tax_exempt_amount BIGINT NOT NULL, approved_no STRING,
    approved_at TIMESTAMP_NTZ, cancelled_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ,
    updated_at TIMESTAMP_NTZ""",
    key=("payment_id",),
    is_input=True,
)

BATCH_RUNS = Table(
    "batch_runs",
    """run_id STRING NOT NULL, merchant_id BIGINT NOT NULL, business_date DATE NOT NULL,
    status STRING NOT NULL, started_at TIMESTAMP_NTZ NOT NULL, finished_at TIMESTAMP_NTZ,
    orders_count INT NOT NULL, payments_count INT NOT NULL, csv_files_count INT NOT NULL,
    drive_upload_status STRING NOT NULL, error_message STRING""",
    key=("run_id",),
    partitioning=by_month(),
    is_input=True,
)

REPORT_FILES = Table(
    "report_files",
    """file_id BIGINT NOT NULL, run_id STRING NOT NULL, merchant_id BIGINT NOT NULL,
    period_type STRING NOT NULL, period_start DATE NOT NULL, report_type STRING NOT NULL,
    file_name STRING NOT NULL, target_folder_id STRING, file_bytes BINARY,
    exported_at TIMESTAMP_NTZ NOT NULL""",
    key=("file_id",),
    partitioning=by_month("period_start"),
    is_input=True,
)

REPORT_UPLOADS = Table(
    "report_uploads",
    """upload_id STRING NOT NULL, run_id STRING NOT NULL, merchant_id BIGINT NOT NULL,
    business_date DATE NOT NULL, report_type STRING NOT NULL, file_name STRING NOT NULL,
    drive_file_id STRING NOT NULL, drive_folder_id STRING NOT NULL, file_size_bytes BIGINT NOT NULL,
    checksum STRING NOT NULL, status STRING NOT NULL, uploaded_at TIMESTAMP_NTZ NOT NULL""",
    key=("upload_id",),
    partitioning=by_month(),
    is_input=True,
)

CORE_TABLES = (
    MERCHANTS,
    ORDER_PAGES,
    ORDERS,
    ORDER_LINES,
    PAYMENTS,
    BATCH_RUNS,
    REPORT_UPLOADS,
)
SIDE_TABLES = (MERCHANT_CONFIGS, MERCHANT_PROFILES, ORDER_WEBHOOKS, REPORT_FILES)

RAW_PAGES = Table("raw_pages", ORDER_PAGES.ddl, key=("page_id",))
RAW_PAGES_BY_DATE = Table(
    "raw_pages_by_date",
    f"{ORDER_PAGES.ddl}, orders_count BIGINT, positions STRING",
    key=("page_id", "business_date"),
)
MASKED_PAGES = Table(
    "masked_pages",
    f"{ORDER_PAGES.ddl}, cards_masked BIGINT, approvals_masked BIGINT",
    key=("page_id",),
    partitioning=by_month(),
)
ARCHIVED_PAGES = Table(
    "archived_pages", ORDER_PAGES.ddl, key=("page_id",), partitioning=by_month()
)
REJECTED_PAGES = Table(
    "rejected_pages",
    f"{ORDER_PAGES.ddl}, reason STRING",
    key=("page_id",),
    partitioning=by_month(),
)

MERGED_PAGES = Table(
    "merged_pages",
    "page_id BIGINT, landed_at TIMESTAMP_NTZ",
    key=("page_id",),
    partitioning=by_month("landed_at"),
)

STRAY_LINES = Table(
    "stray_lines",
    "order_id STRING, business_date DATE",
    key=("order_id", "business_date"),
    partitioning=Partitioning("year", "year(business_date)"),
)

QUARANTINE = Table(
    "quarantine",
    """page_id BIGINT, order_pos INT, merchant_id BIGINT, order_id STRING, reason STRING, payload STRING,
    landed_at TIMESTAMP_NTZ""",
    key=("page_id", "order_pos"),
    partitioning=by_month("landed_at"),
)

FAILURE_QUEUE = Table(
    "failure_queue",
    """fetch_id BIGINT, merchant_id BIGINT, page_no INT, attempts BIGINT, failed_attempts BIGINT,
    last_status INT, error_text STRING, outcome STRING""",
    key=("fetch_id", "merchant_id", "page_no"),
    partitioning=Partitioning("outcome", "outcome"),
)

REJECTED_CONFIGS = Table(
    "rejected_configs",
    "config_id BIGINT, entry_pos INT, loaded_at TIMESTAMP_NTZ, reason STRING, content STRING",
    key=("config_id", "entry_pos"),
    partitioning=by_month("loaded_at"),
)

SKIPPED_FILES = Table(
    "skipped_files",
    "file_id BIGINT, merchant_id BIGINT, file_name STRING, reason STRING",
    key=("file_id",),
    partitioning=Partitioning("reason", "reason"),
)

FAILED_REPORTS = Table(
    "failed_reports",
    "run_id STRING, merchant_id BIGINT, report_type STRING, period_start DATE, reason STRING",
    key=("run_id", "merchant_id", "report_type", "period_start"),
    partitioning=Partitioning("reason", "reason"),
)

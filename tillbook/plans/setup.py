"""Warehouse initialization and merchant configuration sync."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.clock import utc_literal, utc_now
from tillbook.functions.periods import month_label
from tillbook.operators.merchants import apply_configs, parse_config_entries
from tillbook.operators.pages import deduplicate_pages
from tillbook.session import map_concurrently
from tillbook.sources.folders import Folder, materialize
from tillbook.sources.ids import generate_surrogate_ids
from tillbook.sources.schemas import (
    CORE_TABLES,
    MERCHANT_CONFIGS,
    MERCHANTS,
    ORDER_PAGES,
    REJECTED_CONFIGS,
    SIDE_TABLES,
    Table,
)
from tillbook.sources.warehouse import Append, InsertIfAbsent, Overwrite, Warehouse


class InvalidTableError(ValueError):
    """Raised when rows violate the schema or constraints of their target table."""


def superseded_folders(
    spark: SparkSession, data_dir: str, keep_versions: int = 1
) -> DataFrame:
    """List warehouse folders that contain only replaced or archived rows, for the storage owner to delete.

    Jobs never delete data written by an earlier run. A warehouse seeded from this one still reads the version
    it was seeded from, so ``keep_versions`` must be large enough to retain that version.
    """
    folders = Warehouse.open(spark, data_dir).superseded_folders(keep_versions)
    return spark.createDataFrame(folders, "table_name STRING, folder STRING")


def store_init(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the seven core tables and seed them from ``data_dir``.

    Existing tables are left unchanged, and tables without seed data start empty. Nothing is written unless
    all rows pass validation. Returns row and merchant counts per table and month.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    seed = Folder(spark, warehouse.seed_dir)

    def has_seed_data(table: Table) -> bool:
        return warehouse.seed_version > 0 or seed.has(f"{table.name}.parquet")

    def build_initial_load(table: Table) -> Overwrite:
        if not has_seed_data(table):
            return Overwrite(table, warehouse.empty(table))
        if not warehouse.seed_version:
            validate_schema(
                table, spark.read.parquet(f"{seed.uri}/{table.name}.parquet")
            )
        df = (
            deduplicate_pages(warehouse.read(table))
            if table is ORDER_PAGES
            else warehouse.read(table)
        )
        validate_constraints(table, df)
        return Overwrite(table, df)

    # Side tables are read in place, so they only need to be created when there is no seed data.
    tables = [
        *CORE_TABLES,
        *(table for table in SIDE_TABLES if not has_seed_data(table)),
    ]
    warehouse = warehouse.commit(
        *map_concurrently(
            spark, build_initial_load, filter(warehouse.uses_seed, tables)
        )
    )

    def select_summary_keys(table: Table) -> DataFrame:
        period = (
            month_label(F.col("business_date"))
            if "business_date" in table.columns
            else F.lit("all")
        )
        return warehouse.read(table).select(
            F.lit(table.name).alias("table_name"), period.alias("period"), "merchant_id"
        )

    return (
        reduce(
            DataFrame.unionByName,
            map_concurrently(spark, select_summary_keys, CORE_TABLES),
        )
        .groupBy("table_name", "period")
        .agg(
            F.count("*").alias("rows_count"),
            F.count_distinct("merchant_id").alias("merchants_count"),
        )
    )


def validate_schema(table: Table, df: DataFrame) -> None:
    """Raise ``InvalidTableError`` unless ``df`` has exactly the declared columns and types."""
    expected = {field.name: field.dataType.simpleString() for field in table.schema}
    actual = dict(df.dtypes)
    if mismatched := sorted(
        name for name in expected | actual if expected.get(name) != actual.get(name)
    ):
        raise InvalidTableError(
            f"{table.name}: missing, undeclared or wrongly typed columns {mismatched}"
        )


def validate_constraints(table: Table, df: DataFrame) -> None:
    """Raise ``InvalidTableError`` with an example if a required column is null or a key is duplicated."""
    null_column = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in table.required_columns)
    )
    key_stats = df.groupBy(F.struct(*table.key).alias("key")).agg(
        F.count("*").alias("rows"), F.max(null_column).alias("null_column")
    )
    if violation := key_stats.where(
        (F.col("rows") > 1) | F.col("null_column").isNotNull()
    ).first():
        reason = (
            f"has a null {violation.null_column}"
            if violation.null_column
            else f"occurs {violation.rows} times"
        )
        raise InvalidTableError(f"{table.name}: {violation.key.asDict()} {reason}")


def merchant_config_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config_file: str | None = None,
) -> DataFrame:
    """Apply the configuration documents to the merchants table, and record rejected entries with a reason.

    If given, ``config_file`` (a JSON array of merchants) is first appended as the latest document. Returns every
    merchant with its resulting attributes and whether it was inserted, updated or unchanged.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, warehouse_dir)
    if config_file is not None:
        document = spark.read.text(config_file, wholetext=True).select(
            generate_surrogate_ids(warehouse.read(MERCHANT_CONFIGS), "config_id").alias(
                "config_id"
            ),
            utc_literal(utc_now()).alias("loaded_at"),
            F.col("value").alias("merchants_json"),
        )
        warehouse = warehouse.stage(Append(MERCHANT_CONFIGS, document))
    entries = materialize(parse_config_entries(warehouse.read(MERCHANT_CONFIGS)))
    merchants = apply_configs(warehouse.read(MERCHANTS), entries)
    warehouse.commit(
        Overwrite(MERCHANTS, merchants),
        InsertIfAbsent(REJECTED_CONFIGS, entries.dropna(subset="reason")),
    )
    return merchants

"""Partitioned Parquet tables with atomic multi-table commits.

Spark's dynamic partition overwrite is neither atomic nor able to span tables. Instead, a job writes changed
partitions to new folders, then adds one small commit file listing the current folders of every table.
Readers use the latest commit file, so a job that fails before committing leaves no visible changes::

    <root>/_commits/0000000002.json
    <root>/pos_orders/write=2-5f0c.../business_date=2025-03-31/part-....parquet

A warehouse starts from a seed: a directory of ``<table>.parquet`` files or folders, or another warehouse. Seed
rows are read in place until their partition is rewritten, so the initial load doesn't copy historical data and
the seed is never modified. Only one writer is supported at a time; a concurrent writer fails on commit.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections import Counter
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import apply_job_settings, map_concurrently
from tillbook.sources.folders import (
    PARQUET_COMPRESSION_OPTIONS,
    Folder,
    materialize,
    resolve_output_folder,
)
from tillbook.sources.schemas import Table

# Once appends spread a partition over this many folders, the next write compacts it into one.
_FOLDERS_PER_PARTITION = 16


@dataclass(frozen=True)
class Append:
    """Append rows whose keys are known to be new.

    With ``is_arranged``, rows are written without a shuffle, so each task should contain only a few table partitions.
    """

    table: Table
    rows: DataFrame
    is_arranged: bool = False


@dataclass(frozen=True)
class InsertIfAbsent:
    """Insert rows whose key doesn't already exist in the table."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Delete existing rows that match ``keys`` (default: the keys of ``rows``), then insert ``rows``.

    ``places`` avoids a table scan to find the partitions to rewrite. It must contain the key columns and the
    partitioning source column for at least every matching existing row, as returned by ``Warehouse.look_up``.
    """

    table: Table
    rows: DataFrame
    keys: DataFrame | None = None
    places: DataFrame | None = None


@dataclass(frozen=True)
class Overwrite:
    """Replace the whole table."""

    table: Table
    rows: DataFrame


type Change = Append | InsertIfAbsent | Upsert | Overwrite


@dataclass(frozen=True)
class _Layout:
    """A table's storage layout: its own partition folders, plus any seed partitions not yet superseded."""

    folders: list[str] = field(default_factory=list)
    uses_seed: bool = False
    superseded: list[str] = field(default_factory=list)

    def crowded_partitions(self) -> set[str]:
        folder_counts = Counter(map(_parse_partition_value, self.folders))
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= _FOLDERS_PER_PARTITION
        }

    def without(self, partitions: set[str]) -> "_Layout":
        folders = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in partitions
        ]
        superseded = sorted(partitions.union(self.superseded)) if self.uses_seed else []
        return _Layout(folders, self.uses_seed, superseded)


@dataclass(frozen=True)
class Warehouse:
    """An immutable snapshot of all tables. ``stage`` and ``commit`` return a new snapshot."""

    spark: SparkSession
    root: str
    seed_dir: str
    seed_version: int = 0
    version: int = 0
    layouts: dict[str, _Layout] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)
    _frames: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Open the latest version in ``data_dir``, which may be a warehouse or a directory of Parquet tables."""
        return cls.for_writing(spark, data_dir, data_dir)

    @classmethod
    def for_writing(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> "Warehouse":
        """Open the warehouse in ``warehouse_dir`` (default: a new directory), seeding it from ``data_dir`` if new."""
        apply_job_settings(spark)
        root = resolve_output_folder(spark, warehouse_dir)
        seed_dir = Folder(spark, data_dir).uri
        if version := _find_latest_version(spark, root):
            return cls(spark, root, seed_dir).at_version(version)
        return cls(
            spark,
            root,
            seed_dir,
            0 if seed_dir == root else _find_latest_version(spark, seed_dir),
        )

    def at_version(self, version: int) -> "Warehouse":
        """Return the snapshot as of the given commit version; version 0 is the seed."""
        if version == 0:
            return Warehouse(self.spark, self.root, self.seed_dir, self.seed_version)
        manifest = json.loads(
            _get_commit_folder(self.spark, self.root).read_text(
                _commit_file_name(version)
            )
        )
        manifest["layouts"] = {
            name: _Layout(**layout) for name, layout in manifest["layouts"].items()
        }
        return Warehouse(self.spark, self.root, version=version, **manifest)

    def read(self, table: Table) -> DataFrame:
        if table.name not in self._frames:
            self._frames[table.name] = self._scan(table)
        return self._frames[table.name]

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema that Spark can prune from a query plan."""
        return self.spark.createDataFrame([], table.schema).limit(0)

    def uses_seed(self, table: Table) -> bool:
        return self._layout(table).uses_seed

    def unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key doesn't exist in the table."""
        return df.join(
            self.read(table).select(*table.key), list(table.key), "left_anti"
        )

    def look_up(self, table: Table, keys_df: DataFrame, *columns: str) -> DataFrame:
        """Return the key columns and ``columns`` (default: all) of rows matching ``keys_df``, in a single scan."""
        if self._layout(table) == _Layout():
            return self.empty(table)
        df = (
            self.read(table).select(*keys_df.columns, *columns)
            if columns
            else self.read(table)
        )
        return materialize(df.join(keys_df.distinct(), keys_df.columns, "left_semi"))

    def matching(
        self, table: Table, keys_df: DataFrame, places: DataFrame | None = None
    ) -> DataFrame:
        """Return rows matching ``keys_df``, pruning partitions using ``places`` or a scan of the key columns."""
        return self.around(table, keys_df, places).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def around(
        self, table: Table, keys_df: DataFrame, places: DataFrame | None = None
    ) -> DataFrame:
        """Return all rows of the partitions that contain a match for ``keys_df``."""
        if partitions := self._partitions_holding(table, keys_df, places):
            return self._scan(table, partitions)
        return self.empty(table)

    def stamp(self, *tables: Table) -> int:
        """Return a fingerprint that changes whenever any of the given tables changes."""
        layouts_json = json.dumps([asdict(self._layout(table)) for table in tables])
        return int.from_bytes(hashlib.sha256(layouts_json.encode()).digest()[:7])

    def superseded_folders(self, keep_versions: int = 1) -> list[tuple[str, str]]:
        """Return the table name and URI of each committed partition folder that no retained version references.

        The latest ``keep_versions`` versions are retained, as is every version used as a stream's baseline. Seed
        files are never listed.
        """
        baseline_versions = {
            version for key, version in self.notes.items() if key.endswith(".baseline")
        }
        committed_folders, retained_folders = set(), set()
        for version in range(1, self.version + 1):
            layouts = self.at_version(version).layouts
            folders = {
                (name, folder)
                for name, layout in layouts.items()
                for folder in layout.folders
            }
            committed_folders |= folders
            if version in baseline_versions or version > self.version - max(
                keep_versions, 1
            ):
                retained_folders |= folders
        root = Folder(self.spark, self.root)
        paths = (
            (name, f"{name}/{folder}")
            for name, folder in sorted(committed_folders - retained_folders)
        )
        return [(name, f"{self.root}/{path}") for name, path in paths if root.has(path)]

    def noting(self, notes: dict[str, int]) -> "Warehouse":
        """Stage metadata to be persisted by the next commit."""
        return replace(self, notes=self.notes | notes)

    def stage(self, *changes: Change) -> "Warehouse":
        """Write changes, at most one per table. Until committed, they are visible only in the returned snapshot."""
        table_names = [change.table.name for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(
                f"only one change per table can be staged at a time, got {table_names}"
            )
        staged_layouts = dict(
            zip(
                table_names,
                map_concurrently(self.spark, self._apply, changes),
                strict=True,
            )
        )
        unchanged_dfs = {
            name: df for name, df in self._frames.items() if name not in staged_layouts
        }
        return replace(
            self, layouts=self.layouts | staged_layouts, _frames=unchanged_dfs
        )

    def restore(self, table: Table, snapshot: "Warehouse") -> "Warehouse":
        """Stage a rollback of the table to an earlier snapshot. No data is read or written."""
        unchanged_dfs = {
            name: df for name, df in self._frames.items() if name != table.name
        }
        return replace(
            self,
            layouts=self.layouts | {table.name: snapshot._layout(table)},
            _frames=unchanged_dfs,
        )

    def commit(
        self, *changes: Change, notes: dict[str, int] | None = None
    ) -> "Warehouse":
        """Atomically commit ``changes`` and all staged changes, along with any progress metadata in ``notes``."""
        snapshot = replace(
            self.stage(*changes),
            version=self.version + 1,
            notes=self.notes | (notes or {}),
        )
        layouts = {name: asdict(layout) for name, layout in snapshot.layouts.items()}
        manifest = {
            "seed_dir": self.seed_dir,
            "seed_version": self.seed_version,
            "notes": snapshot.notes,
            "layouts": layouts,
        }
        _get_commit_folder(self.spark, self.root).create_text(
            _commit_file_name(snapshot.version), json.dumps(manifest, indent=1)
        )
        return snapshot

    def _layout(self, table: Table) -> _Layout:
        return self.layouts.get(table.name, _Layout(uses_seed=table.is_input))

    def _scan(self, table: Table, partitions: set[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the other partition folders."""
        layout, dfs = self._layout(table), []
        if folders := [
            name
            for name in layout.folders
            if not partitions or _parse_partition_value(name) in partitions
        ]:
            base_path = f"{self.root}/{table.name}"
            reader = self.spark.read.schema(table.schema).option("basePath", base_path)
            warehouse_df = reader.parquet(
                *(f"{base_path}/{folder}" for folder in folders)
            )
            if partitions:
                warehouse_df = warehouse_df.where(
                    F.col(table.partitioning.name).cast("string").isin(*partitions)
                )
            dfs.append(warehouse_df.to(table.schema))
        if layout.uses_seed:
            seed_df = self._scan_seed(table)
            seed_df = (
                seed_df.where(~table.partitioning.among(layout.superseded))
                if layout.superseded
                else seed_df
            )
            dfs.append(
                seed_df.where(table.partitioning.among(partitions))
                if partitions
                else seed_df
            )
        return reduce(DataFrame.unionByName, dfs) if dfs else self.empty(table)

    def _scan_seed(self, table: Table) -> DataFrame:
        if self.seed_version:
            return (
                Warehouse(self.spark, self.seed_dir, self.seed_dir)
                .at_version(self.seed_version)
                .read(table)
            )
        return self.spark.read.schema(table.schema).parquet(
            f"{self.seed_dir}/{table.name}.parquet"
        )

    def _apply(self, change: Change) -> _Layout:
        table = change.table
        df = change.rows.to(change.table.schema)
        layout = self._layout(change.table)
        if isinstance(change, Overwrite):
            return _Layout(self._write(table, df, keep_schema=True))
        if isinstance(change, InsertIfAbsent):
            df = self.unseen(table, df)
        keys_df = None
        partitions_to_rewrite = layout.crowded_partitions()
        if isinstance(change, Upsert):
            keys_df = df.select(*table.key) if change.keys is None else change.keys
            keys_df, matched_partitions = self._held_keys(table, keys_df, change.places)
            partitions_to_rewrite |= matched_partitions
        if partitions_to_rewrite:
            existing_df = self._scan(table, partitions_to_rewrite)
            df = df.unionByName(
                existing_df
                if keys_df is None
                else existing_df.join(keys_df, keys_df.columns, "left_anti")
            )
            layout = layout.without(partitions_to_rewrite)
        is_arranged = (
            isinstance(change, Append)
            and change.is_arranged
            and not partitions_to_rewrite
        )
        return replace(
            layout,
            folders=layout.folders + self._write(table, df, is_arranged=is_arranged),
        )

    def _partitions_holding(
        self, table: Table, keys_df: DataFrame, places: DataFrame | None
    ) -> set[str]:
        """Return the partition values of rows matching ``keys_df``; there is at most one per calendar day."""
        if self._layout(table) == _Layout():
            return set()
        return _collect_partitions(self._matches(table, keys_df, places))

    def _held_keys(
        self, table: Table, keys_df: DataFrame, places: DataFrame | None
    ) -> tuple[DataFrame, set[str]]:
        """Return the keys in ``keys_df`` that already exist in the table, and their partitions.

        Most keys in a change are new. As long as the existing keys are few enough for Spark to broadcast, the rows
        retained in a rewritten partition avoid a shuffle and sort by key.
        """
        if self._layout(table) == _Layout():
            return keys_df, set()
        matched_df = materialize(self._matches(table, keys_df, places))
        return matched_df.select(*keys_df.columns), _collect_partitions(matched_df)

    def _matches(
        self, table: Table, keys_df: DataFrame, places: DataFrame | None
    ) -> DataFrame:
        matched_df = (self.read(table) if places is None else places).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return matched_df.select(
            *keys_df.columns,
            table.partitioning.value().cast("string").alias("partition"),
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        keep_schema: bool = False,
        is_arranged: bool = False,
    ) -> list[str]:
        """Write to a new folder. Rebalancing coalesces small partitions and splits large ones across tasks."""
        write_folder = f"write={self.version + 1}-{uuid.uuid4().hex}"
        partition_column = table.partitioning.name
        output_path = f"{self.root}/{table.name}/{write_folder}"
        clustering_columns = [
            column for column in ["merchant_id"] if column in table.columns
        ]
        output_df = df.withColumn(partition_column, table.partitioning.value())
        (
            (
                output_df
                if is_arranged
                else output_df.hint("rebalance", F.col(partition_column))
            )
            .sortWithinPartitions(partition_column, *clustering_columns)
            .write.partitionBy(partition_column)
            .options(**PARQUET_COMPRESSION_OPTIONS)
            .parquet(output_path)
        )
        partition_folders = Folder(self.spark, output_path).names()
        if keep_schema and not partition_folders:
            df.limit(0).write.mode("append").parquet(output_path)
        return [f"{write_folder}/{folder}" for folder in partition_folders]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _collect_partitions(matched_df: DataFrame) -> set[str]:
    return {row[0] for row in matched_df.select("partition").distinct().collect()}


def _get_commit_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/_commits")


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by binary search instead of listing all commits. Relies on gapless version numbers."""
    commit_folder = _get_commit_folder(spark, root)
    upper_bound = 1
    while commit_folder.has(_commit_file_name(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda version: not commit_folder.has(_commit_file_name(version)),
    )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same snapshot of a data directory."""
    warehouse = Warehouse.open(spark, data_dir)
    return [warehouse.read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return Warehouse.open(spark, data_dir).read(table)

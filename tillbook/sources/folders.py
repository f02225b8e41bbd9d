"""Hadoop file system helpers and scratch space management in the cluster's shared folder."""

import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Zstandard compresses ids and JSON much better than Snappy, at about the same speed.
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_scratch_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


class Folder:
    """A folder on any file system that Spark can access. Intended for metadata, not bulk data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_type(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def make_temporary_child(self) -> str:
        """Create a unique subfolder, deleted when the active ``scratch_scope`` or, without one, the application exits."""
        child = self._child(f"tillbook-scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        if cleanup := _scratch_cleanup.get():
            cleanup.callback(self._fs.delete, child, True)
        else:
            self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield a unique subfolder and delete it on exit. Other scratch folders created in the block are unaffected."""
        child = self.make_temporary_child()
        try:
            yield child
        finally:
            self._fs.delete(self._path_type(child), True)

    def _child(self, name: str):
        return self._path_type(self._path, name)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    location = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    if not location:
        if not is_local:
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        location = tempfile.mkdtemp(prefix="tillbook-")
        spark.sparkContext.setCheckpointDir(location)
    folder = Folder(spark, location)
    if not is_local and folder.uri.startswith("file:"):
        warnings.warn(
            f"{SHARED_FOLDER_SETTING} is {folder.uri}, which must be one shared mount on all machines"
        )
    return folder


def resolve_output_folder(spark: SparkSession, location: str | None) -> str:
    """Return the fully qualified URI of ``location``, defaulting to a new path under the shared folder."""
    if location:
        return Folder(spark, location).uri
    return f"{get_shared_folder(spark).uri}/tillbook-output-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they don't accumulate in long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_cleanup.reset, _scratch_cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from column
    pruning, and Spark has accurate size statistics when choosing a join strategy. ``compact`` enables
    stronger compression, which is worthwhile for tables of whole pages or orders.
    """
    spark = rows.sparkSession
    location = get_shared_folder(spark).make_temporary_child()
    rows.write.mode("append").options(
        **(PARQUET_COMPRESSION_OPTIONS if compact else {})
    ).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)

"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it comes from the cluster configuration."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A load generates more classes than the default codegen cache holds, and the next load reuses them.
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Page bodies can exceed 100 kB, and the reader keeps a whole batch of them in memory.
            "spark.sql.parquet.columnarReaderBatchSize": "1024",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the settings that the jobs rely on, without overriding values already set on the session."""
    settings = {
        # By default, Spark doesn't split a skewed join partition if the next step could reuse its partitioning.
        # Nearly every join on the merchant feeds such a step, so force the split.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Parsing 1 MB of shuffled JSON takes seconds, so allow smaller partitions to avoid idle cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
        # Tables have one folder per day, and the overhead of a task per folder exceeds the cost of listing it.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply a Spark action to a few items concurrently, one thread per item, in the caller's job group."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run a few actions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)


def memoize_action[R](action: Callable[[], R]) -> Callable[[], R]:
    """Memoize an action across threads. The first caller runs it, and the others block until the result is ready."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> R:
        with lock:
            return cached_action()

    return get_result

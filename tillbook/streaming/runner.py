"""Write a stream to a warehouse with exactly-once semantics.

Results must not depend on batch boundaries or ordering, and late data is never dropped. These jobs therefore use
no watermark and keep their state in warehouse tables instead of an unbounded state store. Each micro-batch is
a single commit that also records the batch ID, so a batch that Spark replays after a restart is skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.folders import scratch_scope
from tillbook.sources.schemas import Table
from tillbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """By default a stream processes all available data and stops; with ``interval`` it keeps running.

    ``source_dir`` is the directory where new Parquet files arrive, by default the source table in the data directory.
    """

    source_dir: str | None = None
    interval: str | None = None
    files_per_increment: int = 1000


AVAILABLE_NOW = StreamOptions()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, the target warehouse, and the baseline snapshot from when the stream first started."""

    rows: DataFrame
    warehouse: Warehouse
    baseline: Warehouse


def run_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    stream_name: str,
    source_table: Table,
    stage_batch: Callable[[MicroBatch], Warehouse],
    options: StreamOptions,
    state_name: str | None = None,
) -> Warehouse:
    """Stream ``source_table`` through ``stage_batch``, commit each micro-batch, and return the final warehouse.

    Streams with the same ``state_name`` share a baseline, taken when the first of them started.
    """
    root = Warehouse.for_writing(spark, data_dir, warehouse_dir).root
    last_batch_key = f"{stream_name}.increment"
    baseline_key = f"{state_name or stream_name}.baseline"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse.for_writing(spark, data_dir, root)
        if batch_id > warehouse.notes.get(last_batch_key, -1):
            baseline = warehouse.at_version(
                warehouse.notes.get(baseline_key, warehouse.version)
            )
            with scratch_scope():
                staged_warehouse = stage_batch(
                    MicroBatch(batch_df, warehouse, baseline)
                )
            staged_warehouse.commit(
                notes={last_batch_key: batch_id, baseline_key: baseline.version}
            )

    # Use a glob pattern so the table name can match either a single file or a directory of files.
    source_path = options.source_dir or f"{data_dir}/{{{source_table.name}.parquet}}"
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    (
        spark.readStream.schema(source_table.schema)
        .option("maxFilesPerTrigger", options.files_per_increment)
        .option("maxFileAge", "36500d")
        .parquet(source_path)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{root}/_streams/{stream_name}")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return Warehouse.for_writing(spark, data_dir, root)

"""Read landing directories as streams and start checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from repoledger.session import set_defaults

DEFAULT_TRIGGER_INTERVAL = "20 seconds"

AVAILABLE_NOW = None
"""Pass as the trigger interval to process all available data and then stop."""

_STATE_STORE_DEFAULTS = {
    # Keep state on disk rather than on the heap, and use one store per join partition instead of four.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # No query here waits on the watermark to emit rows, so state eviction can wait for a batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. A failed batch is retried on restart."""
    return _start_query(
        stream.writeStream.foreachBatch(process_batch), checkpoint_dir, trigger_interval
    )


def append_to_files(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics.

    State has one partition per core unless the session sets ``spark.sql.shuffle.partitions``.
    The partition count cannot change after the first run.
    """
    spark = stream.sparkSession
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    # A query copies the session config when it starts, so these defaults can be unset afterwards.
    applied_keys = set_defaults(spark, _STATE_STORE_DEFAULTS | shuffle_conf)
    try:
        return _start_query(
            stream.writeStream.format("parquet").option("path", output_dir),
            checkpoint_dir,
            trigger_interval,
        )
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if trigger_interval is AVAILABLE_NOW
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )

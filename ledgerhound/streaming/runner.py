"""Shared streaming helpers for reading file sources, starting queries and writing micro-batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerhound.session import temporary_settings
from ledgerhound.sources import files
from ledgerhound.sources.table import StoredTable

STREAM_BATCH = "stream_batch"
MAX_BYTES_PER_BATCH = 256 * 1024**3

_AQE_SETTING = "spark.sql.adaptive.enabled"

# Deduplication state for every payment won't fit on the heap, so use RocksDB to keep it on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a streaming DataFrame."""
    if files.is_file(spark, files.require_path(spark, path)):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    # By default, Spark ignores files more than a week older than the newest one.
    return (
        spark.readStream.schema(schema)
        .options(**limit, maxFileAge="36500d")
        .parquet(path)
    )


def start(
    stream: DataFrame,
    target: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with trigger interval `every` (e.g. "1 minute"), or `availableNow` if unset.

    The checkpoint is stored in the target table's directory so that it stays with the data.
    A restarted query resumes from that checkpoint.
    """
    spark = stream.sparkSession
    # Spark disables AQE for stateful streams; restore the setting for the write, which runs as a batch job.
    aqe_settings = {_AQE_SETTING: spark.conf.get(_AQE_SETTING)}

    def persist_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # State is updated only for computed partitions, so compute them all even if the batch is already committed.
            batch_df.count()
            with temporary_settings(batch_df.sparkSession, aqe_settings):
                write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/_stream")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(persist_and_write_batch)
    )
    defaults = {
        name: value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    with temporary_settings(spark, defaults):
        return writer.start()


def append_batch_idempotently(
    table: StoredTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch unless it is already committed, as can happen on replay after a restart."""
    last_batch_id = table.version().marks.get(STREAM_BATCH, -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its stream, whose progress must have been lost"
        )
    if last_batch_id < batch_id:
        table.append(batch_df, {STREAM_BATCH: batch_id})

"""Helpers for reading tables as streams, deduplicating streams and starting queries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cellargrade.frames import register_pickle_by_value
from cellargrade.sources.documents import exists
from cellargrade.sources.tables import SCHEMAS, table_path
from cellargrade.workspace import is_local, preferred_settings

register_pickle_by_value(__name__)

# A backlog is processed in micro-batches of about this size, each committed separately.
BYTES_PER_BATCH = 64 << 30

# Deduplication state grows with the feed, so store it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that accepts files regardless of age.

    By default, Spark skips files that are more than a week older than the newest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing files, then newly added ones, using its declared schema."""
    path = table_path(tables_dir, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    # A file stream requires a folder or a glob. Using a glob also supports single-file tables.
    glob_pattern = f"{path[:-1]}[{path[-1]}]"
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(glob_pattern)
    )


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ID across batches and restarts. Rows with the same ID must be identical.

    Spark shuffles all duplicates of an ID to one task without partial aggregation, so each Arrow
    batch is deduplicated first. A hot key then shuffles only one row in ten thousand.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``trigger_interval``, such as "1 minute".

    If the interval is None, process all available data and then stop.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    settings = dict(_ROCKSDB_STATE_STORE_CONF)
    if is_local(spark):
        # Each shuffle partition opens a state store, so the default 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with preferred_settings(spark, settings):
        return writer.start()

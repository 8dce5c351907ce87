"""Parquet tables with atomic commits, so a job can be interrupted at any point and resumed.

A small manifest lists the table's data folders. New rows are written to unlisted folders and become
visible when the manifest is replaced. The manifest also stores the writer's progress, so data and
progress are committed together. Each table assumes a single writer at a time. A DataFrame read
from a table stays valid through the next write, but not through the one after.

Data files are never overwritten. A table instance deletes only the superseded folders it wrote.
Folders from earlier runs are retained, and can be expired once the manifest no longer lists them.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellargrade.frames import cached, create_small_df
from cellargrade.sources.documents import (
    FolderAllocator,
    exists,
    read_document,
    write_document,
)

_MANIFEST = "_manifest.json"


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._versions = FolderAllocator(spark, path, "version")

    def _manifest(self) -> dict:
        return read_document(self.spark, f"{self.path}/{_MANIFEST}") or {}

    def _commit(self, **manifest) -> None:
        write_document(self.spark, f"{self.path}/{_MANIFEST}", manifest)

    def _write_version(self, df: DataFrame, *partition_columns: str) -> str:
        version = self._versions.new()
        df.write.partitionBy(*partition_columns).parquet(f"{self.path}/{version}")
        return version

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.columns)

    def progress(self):
        """Return the progress recorded by the last write, or None."""
        return self._manifest().get("progress")

    def lacks_batch(self, batch_id: int) -> bool:
        """Return True for the next batch, or False for a replay of the last committed batch.

        Requires that the table's progress is a batch count. Any other batch ID raises an error,
        because it means the stream is using a different checkpoint.
        """
        num_committed = self.progress() or 0
        if batch_id not in (num_committed - 1, num_committed):
            raise RuntimeError(
                f"{self.path} has {num_committed} batches and cannot take no. {batch_id}"
            )
        return batch_id == num_committed


class SnapshotTable(_Table):
    """A table that is fully replaced on each write."""

    def read(self) -> DataFrame:
        version = self._manifest().get("version")
        return self._read([version] if version else [])

    def replace(self, df: DataFrame, progress=None) -> None:
        """Replace the table's contents with ``df``, which may derive from the current snapshot."""
        previous_version = self._manifest().get("version")
        version = self._write_version(df.select(*self.columns))
        self._commit(version=version, progress=progress)
        self._versions.keep_only(previous_version, version)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot at ``path`` with ``df`` and return the new snapshot.

    Earlier or interrupted writes are never visible, so a job ending in this call is safe to rerun.
    """
    table = SnapshotTable(df.sparkSession, path, df.schema.toDDL())
    table.replace(df)
    return table.read()


def get_snapshot_folder(spark: SparkSession, path: str) -> str:
    """Return the Parquet data folder of the snapshot at ``path``. Raise if none is committed."""
    manifest = read_document(spark, f"{path}/{_MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(f"No finished table in {path}")
    return f"{path}/{manifest['version']}"


class BatchLog(_Table):
    """An append-only table of a streaming query's micro-batches, indexed by batch ID."""

    def read(self, start: int = 0, end: int | None = None) -> DataFrame:
        """Read the committed batches from ``start`` (inclusive) to ``end`` (exclusive)."""
        num_committed = self.progress() or 0
        end = num_committed if end is None else min(end, num_committed)
        retry_folders = self._manifest().get("retried", {})
        return self._read(
            retry_folders.get(str(n), f"batch={n}") for n in range(start, end)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping the write if it is already committed."""
        df = df.select(*self.columns)
        if not self.lacks_batch(batch_id):
            # Force evaluation: stateful operators commit their state only if the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        folder = f"{self.path}/batch={batch_id}"
        retry_folders = self._manifest().get("retried", {})
        if exists(self.spark, folder):
            retry_folders[str(batch_id)] = self._write_version(df)
        else:
            df.write.parquet(folder)
        self._commit(progress=batch_id + 1, retried=retry_folders)


class PartitionedLog(_Table):
    """A log of micro-batches, partitioned by a column so readers list only the partitions needed.

    Each write also gets an attempt ID, and the manifest lists the attempts that did not finish.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str):
        super().__init__(spark, path, schema)
        self._column = column

    def read(self, partition_values: Iterable[int], batches: Column) -> DataFrame:
        """Read the given partitions, filtered by ``batches``, a predicate on column ``batch``."""
        folders = [f"{self.path}/{self._column}={value}" for value in partition_values]
        folders = [folder for folder in folders if exists(self.spark, folder)]
        if not folders:
            return self._read([])
        reader = self.spark.read.schema(f"{self.schema}, batch bigint, attempt bigint")
        is_committed = ~F.col("attempt").isin(self._manifest().get("unfinished", []))
        df = reader.option("basePath", self.path).parquet(*folders)
        return df.filter(batches & is_committed).select(*self.columns)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping the write if it is already committed."""
        if not self.lacks_batch(batch_id):
            return
        unfinished_attempts = self._manifest().get("unfinished", [])
        attempt_id = batch_id + len(unfinished_attempts)
        self._commit(progress=batch_id, unfinished=[*unfinished_attempts, attempt_id])
        batch_columns = {"batch": F.lit(batch_id), "attempt": F.lit(attempt_id)}
        output_df = (
            df.select(*self.columns)
            .hint("rebalance", self._column)
            .withColumns(batch_columns)
        )
        output_df.write.mode("append").partitionBy(
            self._column, *batch_columns
        ).parquet(self.path)
        self._commit(progress=batch_id + 1, unfinished=unfinished_attempts)


class BucketedTable(_Table):
    """A table bucketed by key. A merge rewrites only the affected buckets.

    ``bucket`` must be an integer expression of the key with bounded cardinality, and must not
    change for the lifetime of the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket: Column):
        super().__init__(spark, path, schema)
        self._bucket = bucket.cast("int").alias("bucket")

    def _current(self) -> dict[int, str]:
        return {
            int(b): version
            for b, version in self._manifest().get("versions", {}).items()
        }

    def _read_buckets(self, versions: dict[int, str]) -> DataFrame:
        return self._read(
            f"{version}/bucket={bucket}" for bucket, version in versions.items()
        )

    def read(self) -> DataFrame:
        return self._read_buckets(self._current())

    def merge(
        self,
        df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        progress=None,
    ):
        """Upsert ``df``. ``deduplicate`` reduces the union of old and new rows to one per key."""
        previous_versions = self._current()
        new_versions = {}
        with cached(df.select(*self.columns)) as df:
            affected_buckets = [
                row.bucket for row in df.select(self._bucket).distinct().collect()
            ]
            if affected_buckets:
                existing_df = self._read_buckets(
                    {
                        b: previous_versions[b]
                        for b in affected_buckets
                        if b in previous_versions
                    }
                )
                merged_df = deduplicate(existing_df.union(df)).select(
                    *self.columns, self._bucket
                )
                version = self._write_version(
                    merged_df.hint("rebalance", "bucket"), "bucket"
                )
                new_versions = dict.fromkeys(affected_buckets, version)
        self._commit(versions=previous_versions | new_versions, progress=progress)
        self._versions.keep_only(*previous_versions.values(), *new_versions.values())

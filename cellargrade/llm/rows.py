"""DataFrame helpers shared by the text operators."""

import bisect
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellargrade.frames import BROADCAST_ROWS
from cellargrade.sources.documents import FolderAllocator
from cellargrade.workspace import resolve_job_folder, preferred_settings

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers hold several copies of a batch and do not release that memory afterwards.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_RANGES_PER_PARTITION = 16
# Keys per 64-bit Bloom filter word: the target load, and the maximum at which filtering helps.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32

T = TypeVar("T")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new table in the shared folder and return a DataFrame that reads it.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    return materialize_at(df, resolve_job_folder(df.sparkSession, "llm"))


class Scratch:
    """Context manager for temporary materialized tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._parent = resolve_job_folder(spark, "llm")
        self._folders = FolderAllocator(spark, self._parent, "table")

    def stored(self, df: DataFrame) -> DataFrame:
        return materialize_at(df, f"{self._parent}/{self._folders.new()}")

    def superseding(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete all earlier scratch tables."""
        folder = self._folders.new()
        table = materialize_at(df, f"{self._parent}/{folder}")
        self._folders.keep_only(folder)
        return table

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folders.keep_only()


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` like ``stored``, at a ``path`` that must not already exist."""
    spark = df.sparkSession
    with preferred_settings(spark, _MATERIALIZE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate to ``df`` on a potentially skewed ``key``.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle,
    so the aggregate is rebalanced first to discard its partitioning.
    """
    return df.join(agg_df.hint("rebalance"), key, how)


def broadcast(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size value with its class, and return a getter for tasks to call."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(pickled.value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_col`` per key.

    Only the keys are shuffled unless there are duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    rank_col = temp_column_name()
    window = Window.partitionBy(key).orderBy(
        F.desc(order_col), F.to_json(F.struct("*"))
    )
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct is unpacked through a generator so that a downstream filter does not recompute it.
    """
    temp_col = temp_column_name()
    df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_as_struct(
    df: DataFrame, found: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, str]:
    """Left-join ``found`` as a single struct column, and return the result and that column's name.

    ``found`` grows with the corpus and can be many times its on-disk size, so it is not broadcast.
    """
    struct_name = temp_column_name()
    matches = found.select(key, F.struct(*found.drop(key).columns).alias(struct_name))
    return df.join(matches.hint("merge"), key, "left"), struct_name


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Prefilter a wide ``df`` before it is shuffled for a join to the materialized ``keys_df``.

    A bounded-size Bloom filter keeps every row whose ``key`` is in ``keys_df``, plus some false
    positives. If there are too many keys for the filter, ``df`` is returned unchanged.
    """
    n_keys = keys_df.count()
    if n_keys > _MOST_KEYS_PER_WORD * BROADCAST_ROWS:
        return df
    n_words = min(n_keys // _KEYS_PER_WORD + 1, BROADCAST_ROWS)
    word_index = F.expr(f"pmod(xxhash64(bigint({key})), {n_words})")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, hash(bigint({key}), {n}))" for n in range(3))
    )
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bloom_filter = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    might_contain = (F.col(index_col) == word_index) & (
        (F.bitwise_not(bits_col)).bitwiseAND(mask) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, list[slice]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passed as a table and one slice per group.

    Keys must be integers. For small groups, this is much cheaper than one UDF call per group.
    """

    def apply_to_groups(table: pa.Table, boundaries: list[int]) -> list[pa.RecordBatch]:
        results = list(func(table, list(map(slice, boundaries, boundaries[1:]))))
        return (
            pa.concat_tables(results).combine_chunks().to_batches() if results else []
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch]).combine_chunks()
            key_values = np.stack([table[key].to_numpy() for key in keys])
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(key_values).any(axis=0)) + 1).tolist(),
            ]
            yield from apply_to_groups(table, boundaries)
            pending = table[boundaries[-1] :].to_batches()
        if pending:
            yield from apply_to_groups(
                pa.Table.from_batches(pending), [0, sum(map(len, pending))]
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.select(F.sum(F.octet_length("text"))).first()[0] or 0


def most_frequent(counts: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Return the rows whose positive count exceeds a threshold that keeps at most ``limit`` rows.

    The threshold comes from a histogram with eight buckets per doubling, which avoids sorting rows.
    """
    bucket = F.floor(8 * F.log2(count_col))
    cumulative_rows, min_bucket = 0, None
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            break
        min_bucket = bucket_id
    return counts.filter(bucket >= F.lit(min_bucket).cast("long")).toArrow()


def with_next_row(df: DataFrame, key: str) -> DataFrame:
    """Add a ``next`` struct with the following row in ``key`` order, wrapping around at the end.

    Keys must be distinct longs or binaries. Rows are range-partitioned on sampled keys, and each
    range also receives a copy of the next range's first row. This takes a single shuffle and avoids
    sending all rows to one task.
    """
    bounds = _sample_range_bounds(df, key)

    @F.arrow_udf("array<struct<range: int, borrowed: boolean>>")
    def assign_ranges(values: pa.Array) -> pa.Array:
        assignments = []
        for value in values.to_pylist():
            range_id = bisect.bisect_right(bounds.value, value) - 1
            overlap = (
                [((range_id - 1) % len(bounds.value), True)]
                if bounds.value[range_id] == value
                else []
            )
            assignments.append([(range_id, False), *overlap])
        return pa.array(
            assignments,
            pa.list_(pa.struct({"range": pa.int32(), "borrowed": pa.bool_()})),
        )

    # Evaluate the UDF as a plain column so it shares a Python worker with other UDFs in ``df``.
    assigned = df.withColumn("places", assign_ranges(key)).select(
        *df.columns, F.inline_outer("places")
    )
    window = Window.partitionBy("range").orderBy("borrowed", key)
    # Build the struct after the window to avoid shuffling it alongside its own fields.
    lead_cols = [F.lead(name).over(window).alias(name) for name in df.columns]
    paired = assigned.withColumn("next", F.struct(*lead_cols))
    return paired.filter(~F.col("borrowed")).drop("range", "borrowed")


def with_range_id(df: DataFrame, key: str, rows_per_range: int) -> DataFrame:
    """Add a ``range`` id that splits rows in ``key`` order into ranges of about ``rows_per_range``.

    Key requirements are the same as for ``with_next_row``. About four keys per range are collected
    to the driver, and one per range is broadcast.
    """
    is_sampled = F.pmod(F.xxhash64(key), F.lit(max(rows_per_range // 4, 1))) == 0
    sample = sorted(row[0] for row in df.select(key).filter(is_sampled).collect())
    bounds = df.sparkSession.sparkContext.broadcast(sample[3::4])

    @F.arrow_udf("int")
    def assign_range(values: pa.Array) -> pa.Array:
        range_ids = [
            bisect.bisect_right(bounds.value, value) for value in values.to_pylist()
        ]
        return pa.array(range_ids, pa.int32())

    return df.withColumn("range", assign_range(key))


def _sample_range_bounds(df: DataFrame, key: str) -> Broadcast:
    """Broadcast the sorted lower bounds of the ranges: the minimum key plus a sample of keys."""
    spark, keys = df.sparkSession, df.select(key)
    n_rows, min_key = keys.select(F.count("*"), F.min(key)).first()
    rows_per_range = (
        n_rows // (_RANGES_PER_PARTITION * get_shuffle_partitions(spark)) + 1
    )
    sample = keys.filter(F.pmod(F.xxhash64(key), F.lit(rows_per_range)) == 0).collect()
    return spark.sparkContext.broadcast(sorted({min_key, *(row[0] for row in sample)}))

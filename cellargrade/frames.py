"""Shared DataFrame helpers for operators."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellargrade.workspace import checkpoint

# Maximum number of rows to broadcast. Above this, every operator falls back to a shuffle.
BROADCAST_ROWS = 500_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def evaluate_once(*columns: Column) -> Column:
    """Wrap expensive named columns so that a select evaluates each only once per row.

    Spark inlines a projected expression into every downstream filter predicate that uses it.
    Generator output is not inlined, and a one-element array generates exactly one row.
    """
    return F.inline(F.array(F.struct(*columns)))


def materialize_lookup(lookup_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a lookup table for a skewed join and return ``(df, has_rows)``.

    A table within ``BROADCAST_ROWS`` is broadcast. A larger one is checkpointed so that both sides
    of the join are plain shuffles, the plan shape Spark needs to split skewed partitions.
    """
    head = lookup_df.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS:
        return checkpoint(lookup_df), True
    return (
        F.broadcast(lookup_df.sparkSession.createDataFrame(head, lookup_df.schema)),
        head.num_rows > 0,
    )


def join_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a lookup table with unique keys."""
    return rows.join(materialize_lookup(lookup_df)[0], key)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Latest-record and bottom-N selection per key, designed for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order a sample's readings by the lab's timestamp, breaking ties by id.
READING_ORDER = ("measured_at", "reading_id")


def get_latest_records(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest record per key according to ``order_cols``. Nulls sort as earliest.

    Uses an aggregation, so each task sends only one row per key to the shuffle.
    """
    struct_cols = [
        *order_cols,
        *(column for column in df.columns if column not in (key, *order_cols)),
    ]
    latest_df = df.groupBy(key).agg(F.max(F.struct(*struct_cols)).alias("_best"))
    return latest_df.select(key, "_best.*").select(*df.columns)


def get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading for each sample."""
    return get_latest_records(readings_df, "sample_id", READING_ORDER)


def get_latest_labels(tastings_df: DataFrame) -> DataFrame:
    """Return ``sample_id`` and ``label`` from each sample's latest tasting."""
    valid_df = tastings_df.filter(F.col("sample_id").isNotNull())
    labels_df = valid_df.select("sample_id", "tasted_at", "tasting_id", "label")
    return get_latest_records(
        labels_df, "sample_id", ["tasted_at", "tasting_id"]
    ).select("sample_id", "label")


def bottom_n_per_group(
    df: DataFrame, group_col: str, value: Column, id_col: str, n: int
) -> DataFrame:
    """Return the ``n`` lowest rows per group by ``value``, then id, with their rank in ``place``.

    Rows that share an id are treated as duplicates and count once. Each input partition is first
    limited to its own bottom ``n`` ids. Spark applies that limit before the shuffle, so only
    candidate rows are shuffled.
    """
    order_cols = ("_value", id_col)
    partition_window = Window.partitionBy(group_col, "_partition").orderBy(*order_cols)
    candidates_df = (
        df.withColumns({"_value": value, "_partition": F.spark_partition_id()})
        .withColumn("place", F.dense_rank().over(partition_window))
        .filter(F.col("place") <= n)
        .drop("_partition", "place")
        .dropDuplicates([id_col])
    )
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return (
        candidates_df.withColumn("place", rank)
        .filter(F.col("place") <= n)
        .drop("_value")
    )

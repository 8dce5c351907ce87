"""Approximate (KLL sketch) and exact quantiles of each feature's finite values."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellargrade.functions.validity import finite_or_null
from cellargrade.operators.profiling import feature_name, unpivot_features
from cellargrade.workspace import checkpoint

# A KLL sketch of this size has a rank error below 0.0004 with 99% confidence, and takes 200 kB.
SKETCH_SIZE = 8192

# Maximum number of input partitions whose sketches are merged by a single task.
SKETCHES_PER_MERGE = 1024


def estimate_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return an approximate percentile per feature and ``pct``.

    Each estimate is a value from the input, and the ``n_values`` count is exact.
    """
    sketches = [
        F.kll_sketch_agg_double(finite_or_null(feature), SKETCH_SIZE)
        for feature in features
    ]
    n_merge_groups = -(-df.rdd.getNumPartitions() // SKETCHES_PER_MERGE)
    if n_merge_groups > 1:
        sketch_cols = [f"sketch_{idx}" for idx in range(len(features))]
        partial_aggs = [
            sketch.alias(name) for sketch, name in zip(sketches, sketch_cols)
        ]
        df = df.groupBy(F.spark_partition_id() % n_merge_groups).agg(*partial_aggs)
        sketches = [F.kll_merge_agg_double(name, SKETCH_SIZE) for name in sketch_cols]

    n_values = F.kll_sketch_get_n_double("sketch")
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.posexplode("sketches").alias("feature_no", "sketch"))
        .withColumns({"n_values": n_values, "found": F.when(n_values > 0, estimates)})
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .withColumn("estimate", F.get("found", F.col("place")))
        .select(feature_name(features), "pct", "n_values", "estimate")
    )


class QuantileBoundary(NamedTuple):
    value: float
    n_at_or_below: int


def compute_exact_quantiles(
    df: DataFrame, features: Sequence[str], n_quantiles: int
) -> dict[str, list[QuantileBoundary]]:
    """Return ``n_quantiles`` exact quantile boundaries for each feature that has finite values.

    Boundary j (1-based) is the smallest value with at least ``j / n_quantiles`` of all values at
    or below it. The last boundary is the maximum, and its count is the total number of values.

    Values are counted and the distinct values range-partitioned. The partition totals identify
    which partition contains each boundary, and only those partitions are then scanned in order.
    """
    value_counts_df = (
        unpivot_features(df, features).groupBy("feature_no", "value").count()
    )
    partitioned_df = value_counts_df.repartitionByRange("feature_no", "value")
    partitioned_df = checkpoint(
        partitioned_df.withColumn("range_no", F.spark_partition_id())
    )

    def contains_boundary_sql(count_before: str, count_after: str) -> str:
        return f"({count_after}) * {n_quantiles} div n_values > ({count_before}) * {n_quantiles} div n_values"

    feature_window = Window.partitionBy("feature_no")
    boundary_ranges_df = (
        partitioned_df.groupBy("feature_no", "range_no")
        .agg(F.sum("count").alias("size"))
        .withColumn("n_values", F.sum("size").over(feature_window))
        .withColumn(
            "before",
            F.sum("size").over(feature_window.orderBy("range_no")) - F.col("size"),
        )
        .filter(contains_boundary_sql("before", "before + size"))
    )
    range_window = Window.partitionBy("feature_no", "range_no").orderBy("value")
    # Safe to broadcast and collect: at most n_quantiles ranges and values match per feature.
    boundary_rows = (
        partitioned_df.join(F.broadcast(boundary_ranges_df), ["feature_no", "range_no"])
        .withColumn("through", F.col("before") + F.sum("count").over(range_window))
        .filter(contains_boundary_sql("through - count", "through"))
        .collect()
    )
    boundaries_by_feature = defaultdict(list)
    for row in sorted(boundary_rows, key=lambda row: row.through):
        boundaries = boundaries_by_feature[features[row.feature_no]]
        n_reached = row.through * n_quantiles // row.n_values
        boundaries += [QuantileBoundary(row.value, row.through)] * (
            n_reached - len(boundaries)
        )
    return dict(boundaries_by_feature)

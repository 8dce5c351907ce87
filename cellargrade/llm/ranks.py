"""Ordered row numbering within groups that scales to any group size and number of groups."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellargrade.llm.rows import stored


def with_rank(df: DataFrame, *order_cols: str) -> tuple[DataFrame, int]:
    """Add ``rank``, a zero-based row number per ``group``, and also return the largest group size.

    ``group`` is a string column, and nulls form their own group. Rows are range-partitioned and
    numbered within each partition. Only a partition's first group can start in an earlier one, so
    one offset per partition gives the global numbering. The result is read from a materialized
    table and no longer depends on ``df``.
    """
    partitioned = df.repartitionByRange("group", *order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    window = Window.partitionBy("range")
    row_number = F.row_number().over(window.orderBy("group", *order_cols))
    group_start = F.rank().over(window.orderBy("group"))
    ranked = stored(
        partitioned.withColumns(
            {"rank": row_number - group_start, "opens": group_start == 1}
        )
    )

    partition_stats = ranked.groupBy("range").agg(
        F.min(F.struct("group")).group.alias("first_group"),
        F.count_if("opens").alias("first_size"),
        F.max(F.struct("group", "rank", "opens")).alias("last"),
        F.max("rank").alias("top"),
    )
    offsets = {}
    max_group_size = 0
    prev_group = None
    prev_size = 0
    for range_id, first_group, first_size, last_row, max_rank in sorted(
        partition_stats.collect()
    ):
        offset = offsets[range_id] = prev_size if first_group == prev_group else 0
        max_group_size = max(max_group_size, offset + first_size, max_rank + 1)
        prev_group = last_row.group
        prev_size = last_row.rank + 1 + (offset if last_row.opens else 0)

    offsets_json = json.dumps(
        [offsets.get(n, 0) for n in range(max(offsets, default=0) + 1)]
    )
    offset = F.from_json(F.lit(offsets_json), "array<long>")[F.col("range")]
    rank = F.col("rank") + F.when(F.col("opens"), offset).otherwise(0)
    return ranked.withColumn("rank", rank).drop("range", "opens"), max_group_size

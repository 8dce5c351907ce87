"""Separate headers from data in a table of file lines: ``(file_id, line_no, line_text)``.

A file's header is its first non-blank line, regardless of content. Headers are found by aggregation
rather than a window over a file's lines to avoid skew, as one file may hold a large share of them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellargrade import frames
from cellargrade.functions import text

# Salting for the shuffle join: consecutive lines per slice, and maximum salt values per file.
LINES_PER_SLICE = 100_000
MAX_SLICES = 65_536


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~text.is_blank(F.col("line_text")))


def extract_file_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's ``header`` text to ``files``, or null if the file is empty."""
    header = F.min_by("line_text", "line_no").alias("header")
    return files.join(
        _drop_blank_lines(lines).groupBy("file_id").agg(header), "file_id", "left"
    )


def extract_data_lines(
    files: DataFrame,
    lines: DataFrame,
    parse_header: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the non-blank lines after each listed file's header, with that file's columns.

    ``parse_header`` receives rows containing a file's ``header`` text. It may filter out the
    file, or add columns that are then joined to each of the file's lines.

    With few enough files, one row per file is broadcast to avoid shuffling the lines. Otherwise
    the join key is salted by slice, so that no task receives the whole of a large file.
    """
    n_partitions = lines.rdd.getNumPartitions()
    lines = _drop_blank_lines(lines)
    use_broadcast = files.count() <= frames.BROADCAST_ROWS
    join_keys = ["file_id"] if use_broadcast else ["file_id", "slice"]
    if not use_broadcast:
        slice_index = F.expr(f"line_no div {LINES_PER_SLICE}")
        lines = lines.withColumn("slice", F.pmod(slice_index, F.lit(MAX_SLICES)))

    headers = lines.groupBy(*join_keys).agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header"),
    )
    if not use_broadcast:
        file_window = Window.partitionBy("file_id")
        headers = headers.select(
            *join_keys,
            F.min("header_no").over(file_window).alias("header_no"),
            F.min_by("header", "header_no").over(file_window).alias("header"),
        )
    headers = headers.join(files, "file_id")
    headers = (parse_header(headers) if parse_header else headers).drop("header")

    joined_df = lines.join(
        F.broadcast(headers) if use_broadcast else headers, join_keys
    )
    data_lines = joined_df.filter(F.col("line_no") > F.col("header_no")).drop(
        "header_no", "slice"
    )

    # Parsing costs more than shuffling, so repartition first if there are very few partitions.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    needs_repartition = use_broadcast and 2 * n_partitions <= parallelism
    return (
        data_lines.repartition(parallelism, "file_id", "line_no")
        if needs_repartition
        else data_lines
    )

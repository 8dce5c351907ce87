"""Ingest delivered files into the archive, where each line is keyed by file ID and line number.

Line-level reports, such as the quarantine report, read the archive's two tables. Lines are split on
LF only. All other content is preserved, including carriage returns and any byte order mark (BOM).

Lines are written before their files are registered, and readers ignore lines of unregistered files.
Ingestion is idempotent: a rerun after a failure appends only the missing lines and files.
"""

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellargrade import frames
from cellargrade.functions.dates import to_utc_ntz
from cellargrade.sources.documents import existing, exists, list_folder
from cellargrade.sources.tables import SCHEMAS, read_table, table_path
from cellargrade.workspace import checkpoint

# Files up to this size are read and numbered in a single task. Larger files are read in splits.
WHOLE_FILE_BYTES = 16 << 20
# Maximum number of empty-file names buffered on the driver at a time.
NAMES_PER_PAGE = 100_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def archive_files(spark: SparkSession, path: str, dataset: str, tables_dir: str) -> int:
    """Ingest the files under ``path`` that are not yet archived, and return their count."""
    return _append_new_files(*read_deliveries(spark, path, dataset), tables_dir)


def archive_landing(spark: SparkSession, landing: str, tables_dir: str) -> int:
    """Ingest new files from every batch in a landing directory, and return their count.

    A batch directory contains a Parquet manifest, ``notes``, with the ``sample_files`` schema, and
    stores each listed file as ``files/<file_id>.csv``. This preserves the sender's file ID and
    arbitrary file name, and allows empty files. Entries are deduplicated by file ID. Late-arriving
    files are left for a later run. Fully archived batches skip the file listing, so the cost of a
    run depends mostly on its new files.
    """
    n_files = 0
    for batch_name in sorted(list_folder(spark, landing)):
        manifest_path = f"{landing}/{batch_name}/notes"
        folder = f"{landing}/{batch_name}/files"
        if not (exists(spark, manifest_path) and exists(spark, folder)):
            continue
        pending_files = _filter_new_files(
            spark.read.schema(SCHEMAS["sample_files"]).parquet(manifest_path),
            tables_dir,
        )
        if pending_files.isEmpty():
            continue
        files = _filter_existing_files(
            pending_files.dropDuplicates(["file_id"]), folder
        )
        if not files.isEmpty():
            lines = read_lines(
                spark, folder, _extract_file_id(F.col("_metadata.file_name"))
            )
            n_files += _append_new_files(files, lines, tables_dir)
    return n_files


def read_archived_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join archived lines to their file metadata. An empty file yields one row with a null line."""
    files, lines = (
        (
            read_table(spark, tables_dir, name)
            if exists(spark, table_path(tables_dir, name))
            else frames.create_small_df(spark, [], SCHEMAS[name])
        )
        for name in ("sample_files", "sample_lines")
    )
    files = files.drop("delivered_at")
    joined_lines = frames.join_lookup(lines, files, "file_id").select(
        *files.columns, *lines.columns[1:]
    )
    empty_files = files.join(lines.select("file_id").distinct(), "file_id", "left_anti")
    return joined_lines.unionByName(empty_files, allowMissingColumns=True)


def read_deliveries(
    spark: SparkSession, path: str, dataset: str
) -> tuple[DataFrame, DataFrame]:
    """Read the files under ``path`` into DataFrames for ``sample_files`` and ``sample_lines``.

    ``file_id`` is a hash of the full path, and ``delivered_at`` is the modification time.
    Spark skips zero-byte files and files whose names start with an underscore or a dot.
    """
    file_id = F.xxhash64("_metadata.file_path")
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    files = _read_binary_files(spark, path).select(
        file_id.alias("file_id"),
        F.lit(dataset).alias("dataset"),
        file_name.alias("file_name"),
        F.lit(None).cast("bigint").alias("lab_id"),
        to_utc_ntz("modificationTime").alias("delivered_at"),
    )
    return files, read_lines(spark, path, file_id)


def read_lines(spark: SparkSession, path: str, file_id: Column) -> DataFrame:
    """Read the files under ``path`` as numbered lines. ``file_id`` derives from ``_metadata``."""
    files = _read_binary_files(spark, path)
    text = F.col("content").cast("string")
    trimmed_text = F.when(
        text.endswith("\n"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    lines = files.filter(F.col("length").between(1, WHOLE_FILE_BYTES)).select(
        file_id.alias("file_id"),
        F.posexplode(F.split(trimmed_text, "\n")).alias("index", "line_text"),
    )
    line_no = (F.col("index") + 1).cast("bigint").alias("line_no")
    lines = lines.select("file_id", line_no, "line_text")
    if files.filter(F.col("length") > WHOLE_FILE_BYTES).select("length").isEmpty():
        return lines
    return lines.union(_read_large_file_lines(spark, path, file_id))


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path, recursiveFileLookup=True)


def _extract_file_id(path: Column) -> Column:
    return F.regexp_extract(path, r"(?:^|/)(-?\d+)\.csv$", 1).try_cast("bigint")


def _filter_existing_files(expected_files: DataFrame, folder: str) -> DataFrame:
    """Filter ``expected_files`` to those that exist in ``folder``.

    A scan finds the non-empty files. Spark skips zero-byte files, so the few unmatched entries are
    checked individually to distinguish empty files from late-arriving ones.
    """
    spark = expected_files.sparkSession
    file_id = _extract_file_id(F.col("path")).alias("file_id")
    existing_ids = spark.read.format("binaryFile").load(folder).select(file_id)
    unmatched_rows = (
        expected_files.select("file_id")
        .join(existing_ids, "file_id", "left_anti")
        .toLocalIterator()
    )
    empty_file_names = existing(
        spark, folder, (f"{row.file_id}.csv" for row in unmatched_rows)
    )
    while page := list(islice(empty_file_names, NAMES_PER_PAGE)):
        names_df = frames.create_small_df(spark, zip(page), "path string")
        existing_ids = existing_ids.union(
            checkpoint(names_df.select(file_id).coalesce(1))
        )
    return expected_files.join(existing_ids, "file_id", "left_semi")


def _read_large_file_lines(
    spark: SparkSession, path: str, file_id: Column
) -> DataFrame:
    """Read large files in splits, deriving line numbers from cumulative per-split line counts."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = text_df.filter(F.col("_metadata.file_size") > WHOLE_FILE_BYTES).select(
        file_id.alias("file_id"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_no"),
        F.col("value").alias("line_text"),
    )
    # Checkpoint because a second scan could produce different splits if the cluster is resized.
    lines = checkpoint(lines)
    split_stats = checkpoint(
        lines.groupBy("file_id", "split_start", "size").agg(
            F.count("*").alias("n_lines"),
            F.min("row_no").alias("first_row"),
            F.sum(F.octet_length("line_text") + 1).alias("n_bytes"),
        )
    )

    file_window = Window.partitionBy("file_id")
    cumulative_lines = F.sum("n_lines").over(file_window.orderBy("split_start"))
    line_offset = cumulative_lines - F.col("n_lines") - F.col("first_row") + 1
    # The text reader strips the BOM, so detect it by comparing file size with total line bytes.
    has_bom = F.col("size") > F.sum("n_bytes").over(file_window)
    offsets_df = split_stats.select(
        "file_id", "split_start", line_offset.alias("shift"), has_bom.alias("marked")
    )
    if split_stats.count() <= frames.BROADCAST_ROWS:
        offsets_df = F.broadcast(offsets_df)
    line_no = F.col("row_no") + F.col("shift")
    bom_prefix = F.when(F.col("marked") & (line_no == 1), _BYTE_ORDER_MARK).otherwise(
        ""
    )
    return lines.join(offsets_df, ["file_id", "split_start"]).select(
        "file_id",
        line_no.alias("line_no"),
        F.concat(bom_prefix, "line_text").alias("line_text"),
    )


def _filter_new_files(files: DataFrame, tables_dir: str) -> DataFrame:
    spark = files.sparkSession
    if not exists(spark, table_path(tables_dir, "sample_files")):
        return files
    return files.join(
        read_table(spark, tables_dir, "sample_files"), "file_id", "left_anti"
    )


def _append_new_files(files: DataFrame, lines: DataFrame, tables_dir: str) -> int:
    """Append unregistered ``files`` and their lines, and return the number of files added."""
    spark = files.sparkSession
    files_path, lines_path = (
        table_path(tables_dir, n) for n in ("sample_files", "sample_lines")
    )
    files = checkpoint(_filter_new_files(files, tables_dir))
    new_ids, _ = frames.materialize_lookup(files.select("file_id"))
    lines = lines.join(new_ids, "file_id")
    if exists(spark, lines_path):
        existing_keys = read_table(spark, tables_dir, "sample_lines").select(
            "file_id", "line_no"
        )
        uncommitted_keys = existing_keys.join(new_ids, "file_id")
        if not uncommitted_keys.isEmpty():
            lines = lines.join(uncommitted_keys, ["file_id", "line_no"], "left_anti")
    lines.write.mode("append").parquet(lines_path)
    files.write.mode("append").parquet(files_path)
    return files.count()

"""Ingestion and export of delimited files, with quality checks that track every rejected line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.frames import cached
from cellargrade.layout import DELIMITER, LABEL, WINE
from cellargrade.operators import parsing, profiling
from cellargrade.plans.inputs import read_labelled
from cellargrade.sources.export import get_current_export, export_datasets
from cellargrade.sources.samples import ArchivedFiles, read_inputs
from cellargrade.sources.stored import replace_table
from cellargrade.workspace import resolve_job_folder

_LINEAGE_COLUMNS = ("file_id", "line_no", "dataset")


def csv_scan(
    spark: SparkSession, tables_dir: str, delimiter: str = DELIMITER
) -> DataFrame:
    """Parse every data line by position into twelve doubles plus lineage, without cleaning."""
    samples_df = ArchivedFiles(tables_dir, delimiter=delimiter).read(spark)
    return samples_df.select(*_LINEAGE_COLUMNS, *WINE.columns)


def csv_scan_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each file using its own delimiter and header.

    This recovers files that positional parsing would misread.
    """
    archive = ArchivedFiles(tables_dir)
    return parsing.parse_by_header(
        archive.files(spark).select("file_id"), archive.lines(spark)
    )


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each file's header against the declared layout to catch schema mismatches early."""
    archive = ArchivedFiles(tables_dir)
    return parsing.check_headers(
        archive.files(spark).select("file_id"), archive.lines(spark)
    )


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each dataset's declared columns with their missing and infinite value counts."""
    archive = ArchivedFiles(tables_dir)
    return profiling.schema_report(archive.read(spark), archive.files(spark))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each dataset's data lines and the complete rows remaining after cleaning."""
    archive = ArchivedFiles(tables_dir)
    datasets_df = archive.files(spark).select("dataset").distinct()
    return profiling.count_rows(archive.read(spark), datasets_df, "dataset")


def nonempty_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each dataset is non-empty after cleaning, so that jobs can run on it."""
    passed = F.col("complete_rows") > 0
    return row_count(spark, tables_dir).select("dataset", passed.alias("passed"))


def row_count_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count complete rows per file and per dataset, and flag files with no complete rows."""
    archive = ArchivedFiles(tables_dir)
    return profiling.check_file_completeness(archive.read(spark), archive.files(spark))


def load_with_quarantine(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load complete lines into a clean table and quarantine the rest with a rejection reason.

    Writes ``<work_dir>/clean`` and ``<work_dir>/quarantine``, and returns the quarantine table.
    A rerun overwrites both.
    """
    output_dir = resolve_job_folder(spark, "load", work_dir)
    samples_df = ArchivedFiles(tables_dir).read(spark)
    is_rejected = F.col("field_no").isNotNull()
    validated_df = parsing.with_rejection_reason(samples_df).withColumn(
        "line_text", F.when(is_rejected, F.col("line_text"))
    )
    with cached(validated_df) as lines_df:
        clean_df = lines_df.filter(~is_rejected).select(
            *_LINEAGE_COLUMNS, *WINE.columns
        )
        quarantine_df = lines_df.filter(is_rejected).select(
            *_LINEAGE_COLUMNS, "line_text", "field_no", "reason"
        )
        replace_table(clean_df, f"{output_dir}/clean")
        return replace_table(quarantine_df, f"{output_dir}/quarantine")


def export_sample_files(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the labelled sample tables as delimited files and return the files' contents.

    Values are not cleaned or rounded. Use ``get_current_export`` to find the files in ``work_dir``.
    """
    output_dir = resolve_job_folder(spark, "export", work_dir)
    dataset_names = ("training", "validation")
    export_datasets(
        spark,
        {
            name: read_labelled(spark, tables_dir, f"{name}_samples")
            for name in dataset_names
        },
        output_dir,
    )
    exported_df = read_inputs(spark, get_current_export(spark, output_dir))
    return exported_df.withColumnsRenamed({"input": "dataset", LABEL: "quality"})

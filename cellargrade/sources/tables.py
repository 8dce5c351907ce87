"""Schemas and readers for a deployment's Parquet tables.

Each table is stored at ``<folder>/<name>.parquet``, as a single file or a folder of files.
Timestamps are UTC values stored without a time zone, so results do not depend on the session's.
"""

from pyspark.sql import DataFrame, SparkSession

from cellargrade.layout import WINE

MEASUREMENTS_SCHEMA = ", ".join(f"{feature} double" for feature in WINE.features)
_LABELLED_SCHEMA = f"sample_id bigint, lab_id bigint, measured_at timestamp_ntz, {MEASUREMENTS_SCHEMA}, quality double"

SCHEMAS = {
    "sample_files": (
        "file_id bigint, dataset string, file_name string, lab_id bigint, "
        "delivered_at timestamp_ntz"
    ),
    "sample_lines": "file_id bigint, line_no bigint, line_text string",
    "training_samples": _LABELLED_SCHEMA,
    "validation_samples": _LABELLED_SCHEMA,
    "incoming_samples": (
        "reading_id bigint, sample_id bigint, lab_id bigint, measured_at timestamp_ntz, "
        f"received_at timestamp_ntz, {MEASUREMENTS_SCHEMA}"
    ),
    "tastings": (
        "tasting_id bigint, sample_id bigint, tasted_at timestamp_ntz, "
        "received_at timestamp_ntz, quality double"
    ),
    "saved_models": (
        "model_id bigint, saved_at timestamp_ntz, feature_names array<string>, "
        "intercepts array<double>, weights array<array<double>>"
    ),
    "labs": "lab_id bigint, lab_name string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table by name with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))

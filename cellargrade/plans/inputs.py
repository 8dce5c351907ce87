"""Cleaned input DataFrames shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from cellargrade.functions.validity import is_valid_label
from cellargrade.layout import LABEL, WINE
from cellargrade.operators.cleaning import keep_finite, keep_fittable, rename_label
from cellargrade.operators.selection import get_latest_labels, get_latest_readings
from cellargrade.sources.tables import read_table
from cellargrade.workspace import checkpoint


def read_labelled(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table and rename its grade column to ``label``, without filtering."""
    return rename_label(read_table(spark, tables_dir, table_name))


def read_fittable_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read training samples with finite features and an integer label in the valid range."""
    return keep_fittable(read_labelled(spark, tables_dir, "training_samples"))


def read_finite_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read validation samples with finite features and any finite label."""
    return keep_finite(read_labelled(spark, tables_dir, "validation_samples"))


def read_scorable(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table's rows with finite features, labelled or not. Does not deduplicate."""
    return keep_finite(read_table(spark, tables_dir, table_name), WINE.features)


def build_training_samples(readings: DataFrame, tastings: DataFrame) -> DataFrame:
    """Build training rows by joining each sample's latest scorable reading and latest valid label.

    The result is checkpointed so that a fit does not recompute the join if cached rows are lost.
    """
    measurements = readings.select(
        "sample_id", "measured_at", "reading_id", *WINE.features
    )
    labels = get_latest_labels(tastings.filter(is_valid_label(LABEL, WINE.n_classes)))
    return checkpoint(
        get_latest_readings(measurements)
        .join(labels, "sample_id")
        .select(*WINE.columns)
    )

"""Jobs that preprocess and profile the training samples before fitting."""

from pyspark.sql import DataFrame, SparkSession

from cellargrade.layout import LABEL, WINE
from cellargrade.operators import cleaning, profiling
from cellargrade.operators.fitting import feature_array
from cellargrade.plans.inputs import read_fittable_training, read_labelled


def label_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every training sample's twelve values, with the grade column renamed to ``label``."""
    return read_labelled(spark, tables_dir, "training_samples").select(
        "sample_id", *WINE.columns
    )


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop training samples with missing values. Infinite and out-of-range values are kept."""
    return cleaning.drop_incomplete(label_rename(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble each complete training sample's features into an array, in declared order."""
    return drop_incomplete(spark, tables_dir).select(
        "sample_id", feature_array(), LABEL
    )


def label_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count complete training samples per label, flagging empty classes and invalid labels."""
    return profiling.label_histogram(drop_incomplete(spark, tables_dir))


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each feature's summary statistics and label correlation over the fittable rows."""
    return profiling.feature_summary(read_fittable_training(spark, tables_dir))

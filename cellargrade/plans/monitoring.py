"""Reports that monitor incoming data for signs that the model needs retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.functions.dates import truncate_to_month
from cellargrade.layout import LABEL, WINE
from cellargrade.operators.cleaning import keep_finite
from cellargrade.operators.drift import population_stability_index
from cellargrade.operators.metrics import class_counts, summarise_metrics
from cellargrade.operators.quantiles import estimate_quantiles
from cellargrade.operators.scoring import predict
from cellargrade.operators.selection import get_latest_labels, get_latest_readings
from cellargrade.plans.inputs import read_labelled, read_scorable
from cellargrade.sources.registry import load_current_model
from cellargrade.sources.tables import read_table

PERCENTILES = (1, 25, 50, 75, 99)


def feature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each feature's quantiles in training and incoming data, to compare their ranges."""

    def estimate_table_quantiles(table_name: str) -> DataFrame:
        estimates = estimate_quantiles(
            read_table(spark, tables_dir, table_name), WINE.features, PERCENTILES
        )
        return estimates.select(F.lit(table_name).alias("table_name"), "*")

    return estimate_table_quantiles("training_samples").union(
        estimate_table_quantiles("incoming_samples")
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each incoming feature's monthly population stability index against training data."""
    drift = population_stability_index(
        base=read_table(spark, tables_dir, "training_samples"),
        observed=read_table(spark, tables_dir, "incoming_samples"),
        features=WINE.features,
        period=truncate_to_month("measured_at"),
        row_id="reading_id",
    )
    return drift.withColumnRenamed("period", "month_start")


def late_label_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the current model's F1 by arrival month, using late-arriving labels from tastings.

    Each sample is counted once, using its latest scorable reading and its latest finite label.
    """
    readings = read_scorable(spark, tables_dir, "incoming_samples")
    predictions = predict(readings, load_current_model(spark, tables_dir)).select(
        "sample_id",
        "measured_at",
        "reading_id",
        "prediction",
        truncate_to_month("received_at").alias("month_start"),
    )
    labels = get_latest_labels(
        keep_finite(read_labelled(spark, tables_dir, "tastings"), [LABEL])
    )
    samples = get_latest_readings(predictions).join(labels, "sample_id", "left")

    # Unlabelled samples are counted under a null class and excluded from the metrics.
    has_label = F.col(LABEL).isNotNull()
    samples = samples.withColumn("prediction", F.when(has_label, F.col("prediction")))
    counts = class_counts(samples, ["month_start"]).withColumns(
        {
            "n_samples": F.col("n_labelled"),
            "n_labelled": F.when(has_label, F.col("n_labelled")),
        }
    )
    monthly_metrics = summarise_metrics(
        counts, ["month_start"], [F.sum("n_samples").alias("n_samples")]
    )
    return monthly_metrics.select(
        "month_start",
        "n_samples",
        F.col("n_rows").alias("n_tasted"),
        F.when(F.col("n_rows") > 0, F.col("f1")).alias("f1"),
    )

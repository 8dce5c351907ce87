"""Audits of F1 reliability and of how much error comes from label and measurement noise."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.layout import LABEL, WINE
from cellargrade.operators.cleaning import keep_finite
from cellargrade.operators.metrics import evaluate
from cellargrade.operators.scoring import predict
from cellargrade.operators.selection import READING_ORDER
from cellargrade.plans.inputs import (
    read_finite_validation,
    read_labelled,
    read_scorable,
)
from cellargrade.sources.registry import load_current_model


def f1_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how duplicate rows and training data leakage affect validation F1.

    ``basis`` names the evaluated subset: ``all`` rows, ``distinct`` rows, or distinct rows whose
    features are ``unseen`` in the training samples. Empty subsets are omitted.
    """
    validation_df = read_finite_validation(spark, tables_dir).select(*WINE.columns)
    training_df = (
        read_scorable(spark, tables_dir, "training_samples")
        .select(*WINE.features)
        .distinct()
    )
    subsets = {
        "all": validation_df,
        "distinct": validation_df.distinct(),
        "unseen": validation_df.distinct().join(
            training_df, list(WINE.features), "left_anti"
        ),
    }
    combined_df = reduce(
        DataFrame.union,
        (df.withColumn("basis", F.lit(basis)) for basis, df in subsets.items()),
    )
    metrics_df = evaluate(
        predict(combined_df, load_current_model(spark, tables_dir)), ["basis"]
    )
    return metrics_df.select("basis", "n_rows", "accuracy", "f1")


def taster_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each sample's first tasting against its latest, as a human baseline for model F1.

    Only samples with at least two distinct tastings with a finite grade are included. Returns a
    single row, which is all zeros if no sample qualifies.
    """
    tastings_df = keep_finite(read_labelled(spark, tables_dir, "tastings"), [LABEL])
    tasting = F.struct("tasted_at", "tasting_id", LABEL)
    per_sample = tastings_df.dropna(subset="sample_id").groupBy("sample_id")
    per_sample = per_sample.agg(
        F.min(tasting).alias("first"), F.max(tasting).alias("latest")
    )
    pairs_df = per_sample.filter("first.tasting_id != latest.tasting_id").select(
        F.col("latest")[LABEL].alias(LABEL), F.col("first")[LABEL].alias("prediction")
    )
    return evaluate(pairs_df).select(
        F.col("n_rows").alias("n_samples"), "accuracy", "f1"
    )


def retest_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count retested samples per lab, and those whose predicted grade varies between readings.

    A sample is retested if it has at least two distinct scorable readings. It is attributed to
    the lab of the latest one.
    """
    readings_df = read_scorable(spark, tables_dir, "incoming_samples")
    samples_df = (
        predict(readings_df, load_current_model(spark, tables_dir))
        .groupBy("sample_id")
        .agg(
            F.max(F.struct(*READING_ORDER, "lab_id")).lab_id.alias("lab_id"),
            (F.min("reading_id") < F.max("reading_id")).alias("retested"),
            (F.max("prediction") - F.min("prediction")).alias("spread"),
        )
    )
    return (
        samples_df.filter("retested")
        .groupBy("lab_id")
        .agg(
            F.count("*").alias("n_retested"),
            F.count_if(F.col("spread") > 0).alias("n_changed"),
            F.max("spread").alias("widest_spread"),
        )
    )

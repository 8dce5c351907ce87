"""Bootstrap confidence intervals and permutation importance for F1. Both are deterministic."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellargrade.functions import sql
from cellargrade.functions.validity import is_valid_label
from cellargrade.layout import LABEL
from cellargrade.model import Model
from cellargrade.operators.blocks import weighted_f1_from_confusion
from cellargrade.operators.cleaning import require_min_rows
from cellargrade.operators.metrics import evaluate
from cellargrade.operators.profiling import feature_name
from cellargrade.operators.scoring import predict

SEED = 1

# Approximate number of rows per ring: a hash bucket within which values are cyclically shifted.
ROWS_PER_RING = 2000

_UNSHUFFLED = -1


class Interval(NamedTuple):
    n_rows: int
    f1: float
    f1_low: float
    f1_high: float


def bootstrap_f1(
    predictions_df: DataFrame,
    n_classes: int,
    confidence_level: float = 0.95,
    n_resamples: int = 20_000,
) -> Interval:
    """Compute weighted F1 and its percentile bootstrap interval. Raises if the input is empty.

    F1 depends only on the confusion matrix, and resampling all rows with replacement is equivalent
    to one multinomial draw over its cells. Spark therefore counts the rows once, and only the
    counts are resampled. Invalid labels all affect the score in the same way, so they share one
    matrix row, which bounds the matrix size.
    """
    label = F.when(is_valid_label(LABEL, n_classes), F.col(LABEL)).otherwise(n_classes)
    counts_df = predictions_df.groupBy(
        label.cast("int"), F.col("prediction").cast("int")
    ).count()
    matrix = np.zeros((n_classes + 1, n_classes + 1), dtype=np.int64)
    for true_class, predicted_class, count in counts_df.collect():
        matrix[true_class, predicted_class] = count
    n_rows = int(matrix.sum())
    require_min_rows({"rows to evaluate": n_rows})

    nonzero_mask = matrix > 0
    draws = np.zeros((n_resamples, *matrix.shape), dtype=np.int64)
    rng = np.random.default_rng(SEED)
    draws[:, nonzero_mask] = rng.multinomial(
        n_rows, matrix[nonzero_mask] / n_rows, n_resamples
    )
    low, high = np.quantile(
        weighted_f1_from_confusion(draws),
        [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
    )
    return Interval(
        n_rows, float(weighted_f1_from_confusion(matrix)), float(low), float(high)
    )


def with_permuted_columns(
    df: DataFrame, columns: list[str], id_col: str, n_rows: int
) -> DataFrame:
    """Add a ``donor`` struct with the ``columns`` of another random row, using each row once.

    Rows are split into small buckets by a hash of ``id_col``, which must be unique. Each row takes
    the values of the next row in its bucket, wrapping around at the end. This permutes the whole
    table deterministically in a single balanced shuffle.
    """
    row_hash = F.xxhash64(id_col, F.lit(SEED))
    n_buckets = max(n_rows // ROWS_PER_RING, 1)
    bucket_window = Window.partitionBy(F.pmod(row_hash, F.lit(n_buckets))).orderBy(
        row_hash, id_col
    )
    values = F.struct(*columns)
    first_values = F.first(values).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(
        "donor", F.coalesce(F.lead(values).over(bucket_window), first_values)
    )


def permutation_importance(df: DataFrame, model: Model, id_col: str) -> DataFrame:
    """Compute F1 before and after permuting each feature. Raises if the input is empty.

    Features and labels must be finite. The same permutation of all rows is used for every feature.
    """
    n_rows = df.count()
    require_min_rows({"rows to evaluate": n_rows})
    features = [sql.name(feature) for feature in model.features]
    permuted_df = with_permuted_columns(
        df.select(id_col, LABEL, *features), features, id_col, n_rows
    )

    feature_no = F.explode(F.lit([_UNSHUFFLED, *range(len(features))])).alias(
        "feature_no"
    )
    feature_exprs = [
        f"if(feature_no = {idx}, coalesce(donor.{name}, {name}), {name}) AS {name}"
        for idx, name in enumerate(features)
    ]
    variants_df = permuted_df.select("*", feature_no).selectExpr(
        "feature_no", LABEL, *feature_exprs
    )
    metrics_df = evaluate(predict(variants_df, model), ["feature_no"])

    # The window spans the whole result: one row per feature, plus the unpermuted baseline.
    is_baseline = F.col("feature_no") == _UNSHUFFLED
    baseline_f1 = F.max(F.when(is_baseline, F.col("f1"))).over(
        Window.partitionBy("n_rows")
    )
    comparison_df = metrics_df.withColumn("original", baseline_f1).filter(~is_baseline)
    return comparison_df.select(
        feature_name(model.features),
        "n_rows",
        F.col("original").alias("f1"),
        F.col("f1").alias("shuffled_f1"),
        (F.col("original") - F.col("f1")).alias("f1_drop"),
    )

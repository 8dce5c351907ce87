"""Classification metrics for rows with a ``label`` and a ``prediction``.

All metrics derive from per-class counts. Counts are partially aggregated before each shuffle, so
skewed groups add no cost, and counts from different batches can be summed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellargrade.layout import LABEL

COUNT_COLUMNS = ("n_labelled", "n_predicted", "n_correct")


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


_CLASS_F1 = _safe_divide_sql("2 * n_correct", "n_labelled + n_predicted")

# Per-class F1 times support, cast to decimal so that sums do not depend on row order.
_WEIGHTED_CLASS_F1 = f"CAST(n_labelled * {_CLASS_F1} AS decimal(36, 18))"


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows per (label, prediction) pair, with each pair's share of that label's rows."""
    pair_counts = predictions.groupBy(LABEL, "prediction").agg(
        F.count("*").alias("n_rows")
    )
    label_total = F.sum("n_rows").over(Window.partitionBy(LABEL))
    return pair_counts.withColumn("label_share", F.col("n_rows") / label_total)


def class_counts(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the labelled, predicted and correctly predicted rows per group and class."""
    label_row_sql = "label, 1L, 0L, bigint(label = prediction)"
    prediction_row_sql = "prediction, 0L, 1L, 0L"
    stacked = F.expr(
        f"stack(2, {label_row_sql}, {prediction_row_sql}) AS ({LABEL}, {', '.join(COUNT_COLUMNS)})"
    )
    return sum_class_counts(predictions.select(*group_cols, stacked), group_cols)


def sum_class_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum each group's class counts across batches or partitions."""
    return counts.groupBy(*group_cols, LABEL).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def class_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to class counts. Division by zero yields 0."""
    return counts.selectExpr(
        "*",
        f"{_safe_divide_sql('n_correct', 'n_predicted')} AS class_precision",
        f"{_safe_divide_sql('n_correct', 'n_labelled')} AS class_recall",
        f"{_CLASS_F1} AS f1",
    )


def summarise_metrics(
    counts: DataFrame, group_cols: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, ``f1``, ``baseline_f1`` and any ``extra_aggs`` per group.

    ``f1`` is the support-weighted mean of per-class F1. ``baseline_f1`` is the score for always
    predicting the majority class. All four metrics are 0 when there are no rows.
    """
    total = "sum(n_labelled)"
    majority = "double(max(n_labelled))"
    metrics = {
        "n_rows": f"coalesce({total}, 0)",
        "accuracy": _safe_divide_sql("sum(n_correct)", total),
        "f1": _safe_divide_sql(f"sum({_WEIGHTED_CLASS_F1})", total),
        "baseline_f1": _safe_divide_sql(
            f"2 * {majority} * {majority}", f"({majority} + {total}) * {total}"
        ),
    }
    metric_cols = [F.expr(f"{formula} AS {name}") for name, formula in metrics.items()]
    return counts.groupBy(*group_cols).agg(*metric_cols, *extra_aggs)


def evaluate(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the ``summarise_metrics`` output directly from predictions."""
    return summarise_metrics(class_counts(predictions, group_cols), group_cols)


def running_f1(counts: DataFrame, day_col: str) -> DataFrame:
    """Compute daily row counts and F1, plus cumulative values up to and including each day.

    A class's contribution to the running F1 changes only on days when it has counts, so summing
    those deltas avoids a dense day-by-class grid. The final window sees one row per calendar day.
    """
    class_window = Window.partitionBy(LABEL).orderBy(day_col)
    running_window = Window.orderBy(day_col)
    weighted_f1 = F.expr(_WEIGHTED_CLASS_F1)
    return (
        counts.withColumns({"day_rows": F.col("n_labelled"), "day_mass": weighted_f1})
        .withColumns({name: F.sum(name).over(class_window) for name in COUNT_COLUMNS})
        .withColumn("change", weighted_f1 - F.lag(weighted_f1, 1, 0).over(class_window))
        .groupBy(day_col)
        .agg(*[F.sum(name).alias(name) for name in ("day_rows", "day_mass", "change")])
        .withColumn("running_rows", F.sum("day_rows").over(running_window))
        .withColumn("running_mass", F.sum("change").over(running_window))
        .select(
            day_col,
            F.col("day_rows").alias("n_rows"),
            F.expr(_safe_divide_sql("day_mass", "day_rows")).alias("f1"),
            "running_rows",
            F.expr(_safe_divide_sql("running_mass", "running_rows")).alias(
                "running_f1"
            ),
        )
    )


def calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the row count, mean confidence and accuracy per confidence bin."""
    bin_index = F.least(F.floor(F.col("confidence") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return predictions.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("n_rows"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col(LABEL) == F.col("prediction")).cast("double")).alias("accuracy"),
    )

"""Evaluation reports for registered models on labelled samples."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellargrade.frames import create_small_df
from cellargrade.operators import metrics, resampling
from cellargrade.operators.cleaning import keep_finite, require_non_empty
from cellargrade.operators.model_sets import evaluate_models, model_id_at
from cellargrade.operators.scoring import predict, score
from cellargrade.plans.inputs import read_finite_validation
from cellargrade.sources import registry
from cellargrade.sources.registry import load_current_model
from cellargrade.sources.samples import ArchivedFiles
from cellargrade.sources.tables import read_table


def _predict_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict(
        read_finite_validation(spark, tables_dir), load_current_model(spark, tables_dir)
    )


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weighted F1 for the current model and for a majority-class baseline."""
    metrics_df = metrics.evaluate(_predict_validation(spark, tables_dir))
    return metrics_df.select("n_rows", "f1", "baseline_f1")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count validation samples by their true grade and the current model's prediction."""
    return metrics.confusion_matrix(_predict_validation(spark, tables_dir))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per grade, to reveal rare grades the model misses."""
    return metrics.class_metrics(
        metrics.class_counts(_predict_validation(spark, tables_dir))
    )


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the current model's confidence with its accuracy across ten confidence bins."""
    scored_df = score(
        read_finite_validation(spark, tables_dir), load_current_model(spark, tables_dir)
    )
    return metrics.calibration(scored_df)


def f1_by_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the current model per lab, to identify labs where it underperforms."""
    lab_metrics_df = metrics.evaluate(
        _predict_validation(spark, tables_dir), ["lab_id"]
    )
    report_df = lab_metrics_df.join(
        read_table(spark, tables_dir, "labs"), "lab_id", "left"
    )
    return report_df.select("lab_id", "lab_name", "n_rows", "accuracy", "f1")


def f1_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the current model on each scoring file. F1 is null for files with no valid rows."""
    archive = ArchivedFiles(tables_dir, "scoring")
    predictions_df = predict(
        keep_finite(archive.read(spark)), load_current_model(spark, tables_dir)
    )
    file_metrics_df = metrics.evaluate(predictions_df, ["file_id"])
    report_df = archive.files(spark).join(file_metrics_df, "file_id", "left")
    return report_df.select("file_id", "file_name", "n_rows", "f1").fillna(
        0, ["n_rows"]
    )


def compare_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all registered models by validation F1 to nine decimals, newest first on ties."""
    validation_df = read_finite_validation(spark, tables_dir)
    require_non_empty(validation_df, "rows to evaluate")

    def evaluate_page(page) -> DataFrame:
        models = [registry.model_from_row(row) for row in page]
        metrics_df = evaluate_models(validation_df, models)
        model_id = model_id_at(models, F.col("model_no")).alias("model_id")
        return metrics_df.select(model_id, "n_rows", "accuracy", "f1", "log_loss")

    empty_df = create_small_df(
        spark,
        [],
        "model_id bigint, n_rows bigint, accuracy double, f1 double, log_loss double",
    )
    pages = registry.paginate_registry(registry.read_registry(spark, tables_dir))
    metrics_df = reduce(DataFrame.union, map(evaluate_page, pages), empty_df)
    rank_window = Window.orderBy(F.round("f1", 9).desc(), F.desc("model_id"))
    return metrics_df.withColumn("place", F.row_number().over(rank_window))


def f1_bootstrap_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the current model's F1, to quantify sampling noise."""
    model = load_current_model(spark, tables_dir)
    predictions_df = predict(read_finite_validation(spark, tables_dir), model)
    interval = resampling.bootstrap_f1(predictions_df, model.n_classes)
    return create_small_df(
        spark, [interval], "n_rows bigint, f1 double, f1_low double, f1_high double"
    )


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the drop in the current model's F1 when each feature is permuted across samples."""
    validation_df = read_finite_validation(spark, tables_dir)
    model = load_current_model(spark, tables_dir)
    return resampling.permutation_importance(validation_df, model, "sample_id")

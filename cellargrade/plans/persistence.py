"""Jobs that save and reload models, to show that a model folder is self-contained."""

from collections.abc import Iterable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.frames import create_small_df
from cellargrade.layout import WINE
from cellargrade.model import Model
from cellargrade.operators.scoring import predict
from cellargrade.plans.inputs import read_finite_validation, read_scorable
from cellargrade.plans.recovery import restore_best_version
from cellargrade.plans.training import fit_default_pipeline
from cellargrade.sources import pipeline_folder, registry
from cellargrade.sources.model_folder import (
    export_model,
    load_model,
    roll_back,
    save_model,
    save_pipeline,
)
from cellargrade.workspace import resolve_job_folder


def _flatten_parameters(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    """Flatten model parameters to one row per model, class and feature."""
    rows = [
        (
            model.model_id,
            class_index,
            feature,
            feature_index,
            model.weights[class_index][feature_index],
            intercept,
        )
        for model in models
        for class_index, intercept in enumerate(model.intercepts)
        for feature_index, feature in enumerate(model.features)
    ]
    return create_small_df(
        spark,
        rows,
        "model_id bigint, class_index int, feature string, feature_no int, weight double, "
        "intercept double",
    )


def model_overwrite_reload(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save each registered model to ``<work_dir>/model`` and return its reloaded parameters."""
    path = f"{resolve_job_folder(spark, 'overwrite', work_dir)}/model"

    def save_and_reload(row) -> Model:
        save_model(spark, registry.model_from_row(row), path)
        return load_model(spark, path)

    pages = registry.paginate_registry(registry.read_registry(spark, tables_dir))
    parameter_dfs = [
        _flatten_parameters(spark, map(save_and_reload, page)) for page in pages
    ]
    return (
        reduce(DataFrame.union, parameter_dfs)
        if parameter_dfs
        else _flatten_parameters(spark, [])
    )


def model_save(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save an MLlib pipeline to ``<work_dir>/pipeline``, and list the stored parameters."""
    path = f"{resolve_job_folder(spark, 'export', work_dir)}/pipeline"
    save_pipeline(spark, fit_default_pipeline(spark, tables_dir), path)
    return _flatten_parameters(spark, [load_model(spark, path)]).drop("model_id")


def model_load(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deploy the current model to a folder, then reload it to score the validation samples."""
    path = f"{resolve_job_folder(spark, 'deploy', work_dir)}/model"
    save_model(spark, registry.load_current_model(spark, tables_dir), path)
    samples = read_scorable(spark, tables_dir, "validation_samples")
    return predict(samples, load_model(spark, path)).select("sample_id", "prediction")


def model_rollback(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate a release and its rollback, as seen by an MLlib-only consumer.

    The previous model is exported to ``<work_dir>/pipeline``, overwritten by the current one, and
    then restored. Every scorable validation sample is scored with the pipeline MLlib loads after
    the release and after the rollback. If the registry has one model, it is used for both versions.
    """
    path = f"{resolve_job_folder(spark, 'rollback', work_dir)}/pipeline"
    current_model = registry.load_current_model(spark, tables_dir)
    previous_model = registry.load_latest_models(spark, tables_dir, 2)[-1]

    def add_predictions(samples: DataFrame, prefix: str) -> DataFrame:
        model_id = F.lit(pipeline_folder.saves(spark, path)[0].model_id).cast("bigint")
        scored = PipelineModel.load(path).transform(samples)
        new_columns = {
            f"{prefix}_model_id": model_id,
            f"{prefix}_prediction": F.col("prediction"),
        }
        return scored.withColumns(new_columns).select(*samples.columns, *new_columns)

    samples = read_scorable(spark, tables_dir, "validation_samples").select(
        "sample_id", *WINE.features
    )
    export_model(spark, previous_model, path)
    export_model(spark, current_model, path)
    release_predictions = add_predictions(
        samples.toDF("sample_id", *WINE.feature_headers), "released"
    )
    roll_back(spark, path)
    return add_predictions(release_predictions, "restored").drop(*WINE.feature_headers)


def restore_best_save(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, releases: int = 3
) -> DataFrame:
    """Rank a pipeline's saved versions by validation F1 and restore the best one.

    If ``<work_dir>/pipeline`` has no versions yet, the registry's latest ``releases`` models are
    exported to it, oldest first. Each version is evaluated as loaded by MLlib, and ``steps`` is
    its offset from the version that was current before the restore.
    """
    path = f"{resolve_job_folder(spark, 'restore', work_dir)}/pipeline"
    if not pipeline_folder.saves(spark, path):
        for model in reversed(registry.load_latest_models(spark, tables_dir, releases)):
            export_model(spark, model, path)
    evaluations, _ = restore_best_version(
        read_finite_validation(spark, tables_dir), path
    )
    current_version = pipeline_folder.saves(spark, path)[0]
    rows = [
        (
            result.steps,
            result.save.model_id,
            result.n_rows,
            result.accuracy,
            result.f1,
            result.save == current_version,
        )
        for result in evaluations
    ]
    return create_small_df(
        spark,
        rows,
        "steps int, model_id bigint, n_rows bigint, accuracy double, f1 double, in_service boolean",
    )

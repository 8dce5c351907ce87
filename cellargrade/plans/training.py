"""Training jobs that fit a single model to the training samples."""

from dataclasses import asdict

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.frames import create_small_df
from cellargrade.functions.validity import all_finite, is_valid_label
from cellargrade.layout import LABEL, WINE
from cellargrade.model import Model
from cellargrade.operators.cleaning import (
    keep_fittable,
    require_non_empty,
    require_min_rows,
)
from cellargrade.operators.fitting import (
    fit_pipeline,
    pipeline_to_model,
    objective_history,
)
from cellargrade.operators.joint_fit import FitSpec, fit_newton, training_set
from cellargrade.operators.metrics import evaluate
from cellargrade.operators.model_sets import evaluate_models
from cellargrade.operators.newton import FULL_PRECISION_TOLERANCE
from cellargrade.operators.scoring import predict, score
from cellargrade.plans import inputs
from cellargrade.sources.documents import read_document, write_document
from cellargrade.sources.model_folder import find_model, save_model
from cellargrade.sources.registry import load_current_model
from cellargrade.workspace import resolve_job_folder

# Minimum grade for the binary classifier's positive ("good") class.
GOOD_GRADE = 7


def _count_rows_per_class(df: DataFrame) -> dict[int, int]:
    return {int(label): count for label, count in df.groupBy(LABEL).count().collect()}


def fit_default_pipeline(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """Fit the default pipeline to the training samples. Raise if there are no valid rows."""
    train_df = inputs.read_fittable_training(spark, tables_dir)
    require_non_empty(train_df, "rows to fit")
    return fit_pipeline(train_df)


def logreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit with default settings and return the row count, intercept and weights per class."""
    model = pipeline_to_model(fit_default_pipeline(spark, tables_dir))
    class_counts = _count_rows_per_class(
        inputs.read_fittable_training(spark, tables_dir)
    )
    class_params = enumerate(zip(model.intercepts, model.weights))
    return create_small_df(
        spark,
        [
            (k, class_counts.get(k, 0), intercept, weights)
            for k, (intercept, weights) in class_params
        ],
        "class_index int, n_rows bigint, intercept double, weights array<double>",
    )


def fit_loss_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the objective per iteration, to check convergence within the default limit."""
    history = objective_history(fit_default_pipeline(spark, tables_dir))
    n_rows = inputs.read_fittable_training(spark, tables_dir).count()
    curve = [
        (iteration, n_rows, objective) for iteration, objective in enumerate(history)
    ]
    return create_small_df(
        spark, curve, "iteration int, fitted_rows bigint, objective double"
    )


def fit_and_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the MLlib pipeline and predict on the raw columns of the validation samples."""
    pipeline = fit_default_pipeline(spark, tables_dir)
    predictions = pipeline.transform(inputs.read_finite_validation(spark, tables_dir))
    return predictions.select("sample_id", LABEL, "prediction")


def fit_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training samples and return class probabilities for each validation sample."""
    model = pipeline_to_model(fit_default_pipeline(spark, tables_dir))
    scored_df = score(inputs.read_finite_validation(spark, tables_dir), model)
    return scored_df.select("sample_id", LABEL, "probabilities", "prediction")


def binary_logreg_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and evaluate a binary classifier for whether a grade is at least ``GOOD_GRADE``."""

    def read_binarized(table_name: str) -> DataFrame:
        valid_df = keep_fittable(inputs.read_labelled(spark, tables_dir, table_name))
        return valid_df.withColumn(LABEL, (F.col(LABEL) >= GOOD_GRADE).cast("double"))

    train_df = read_binarized("training_samples")
    class_counts = _count_rows_per_class(train_df)
    require_min_rows(
        {
            "good samples": class_counts.get(1, 0),
            "other samples": class_counts.get(0, 0),
        }
    )
    model = pipeline_to_model(fit_pipeline(train_df, family="binomial"))
    metrics = evaluate(predict(read_binarized("validation_samples"), model)).first()
    coefficients = model.intercepts[1], model.weights[1]
    return create_small_df(
        spark,
        [
            (
                sum(class_counts.values()),
                class_counts[1],
                metrics.n_rows,
                *coefficients,
                metrics.f1,
            )
        ],
        "fitted_rows bigint, positive_rows bigint, scored_rows bigint, intercept double, "
        "weights array<double>, f1 double",
    )


def fit_to_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit to full convergence and report each feature's effect on each observed grade.

    ``odds_factor`` is the odds multiplier for an increase of one standard deviation.
    ``base_probability`` is the grade's probability with every feature at its mean.
    """
    with training_set(inputs.read_fittable_training(spark, tables_dir)) as train_set:
        require_min_rows({"rows to fit": train_set.n_rows()}, at_least=2)
        fit = train_set.fit(
            {"all": FitSpec()}, max_iter=None, tolerance=FULL_PRECISION_TOLERANCE
        )["all"]

    margins = fit.intercepts + fit.weights @ fit.moments.mean
    base_probabilities = np.exp(margins - np.logaddexp.reduce(margins))
    odds_factors = np.exp(fit.weights * fit.moments.std_dev)
    effects = [
        (
            float(label),
            feature,
            fit.weights[k, j],
            odds_factors[k, j],
            base_probabilities[k],
        )
        for k, label in enumerate(fit.classes)
        for j, feature in enumerate(WINE.features)
    ]
    return create_small_df(
        spark,
        effects,
        "label double, feature string, weight double, odds_factor double, base_probability double",
    )


def warm_start_refit(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Warm-start from the current model on the latest training samples, keeping its classes.

    The best parameters are checkpointed after every pass, and a rerun with the same ``work_dir``
    resumes from that checkpoint. The result is saved to ``<work_dir>/model``.
    """
    job_dir = resolve_job_folder(spark, "warm-start", work_dir)
    checkpoint_path = f"{job_dir}/progress.json"
    current_model = load_current_model(spark, tables_dir).in_order(WINE.features)
    checkpoint = read_document(spark, checkpoint_path)
    initial_model = (
        Model(**checkpoint["best"])
        if checkpoint and Model(**checkpoint["from"]) == current_model
        else current_model
    )

    samples = inputs.read_labelled(spark, tables_dir, "training_samples")
    train_df = samples.filter(
        all_finite(WINE.features) & is_valid_label(LABEL, current_model.n_classes)
    )
    with training_set(train_df, n_classes=current_model.n_classes) as train_set:
        require_min_rows({"rows to fit": train_set.n_rows()}, at_least=2)

        def save_checkpoint(solver_states) -> None:
            best_model = train_set.model(solver_states["all"], current_model.n_classes)
            write_document(
                spark,
                checkpoint_path,
                {"from": asdict(current_model), "best": asdict(best_model)},
            )

        start_objective = train_set.objective(current_model)
        fit = train_set.fit(
            {"all": FitSpec(start=initial_model)},
            max_iter=None,
            after_pass=save_checkpoint,
        )["all"]

    model = (
        train_set.model(fit, current_model.n_classes)
        if fit.objective < start_objective
        else current_model
    )
    save_model(spark, model, f"{job_dir}/model")
    objectives = start_objective, min(fit.objective, start_objective)
    return create_small_df(
        spark,
        [
            (
                current_model.model_id,
                train_set.n_rows(),
                *objectives,
                model.intercepts,
                model.weights,
            )
        ],
        "model_id bigint, fitted_rows bigint, start_objective double, end_objective double, "
        "intercepts array<double>, weights array<array<double>>",
    )


def retrain_promote_if_better(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain with newly labelled samples added, and promote the candidate only if F1 improves.

    The baseline is the model in ``<work_dir>/deployed``, or the registry's current model if none
    has been deployed yet. From then on, the directory always contains one complete model.
    """
    deployed_path = f"{resolve_job_folder(spark, 'promote', work_dir)}/deployed"
    deployed_model = find_model(spark, deployed_path)
    if deployed_model is None:
        deployed_model = load_current_model(spark, tables_dir)
        save_model(spark, deployed_model, deployed_path)

    validation_df = inputs.read_finite_validation(spark, tables_dir)
    require_non_empty(validation_df, "rows to evaluate")
    newly_labelled_df = inputs.build_training_samples(
        inputs.read_scorable(spark, tables_dir, "incoming_samples"),
        inputs.read_labelled(spark, tables_dir, "tastings"),
    )
    train_df = inputs.read_fittable_training(spark, tables_dir).select(*WINE.columns)
    candidate_model, n_fitted = fit_newton(train_df.union(newly_labelled_df))

    old_metrics, new_metrics = sorted(
        evaluate_models(validation_df, [deployed_model, candidate_model]).collect()
    )
    if new_metrics.f1 > old_metrics.f1:
        save_model(spark, candidate_model, deployed_path)
    return create_small_df(
        spark,
        [
            (
                n_fitted,
                new_metrics.n_rows,
                old_metrics.f1,
                new_metrics.f1,
                new_metrics.f1 > old_metrics.f1,
            )
        ],
        "fitted_rows bigint, scored_rows bigint, current_f1 double, candidate_f1 double, "
        "promoted boolean",
    )

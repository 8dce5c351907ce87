"""Core jobs: train and save a model, then use it to evaluate or score input files.

The jobs share only the model folder. Training and evaluation print a short report as they run.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.frames import cached, create_small_df
from cellargrade.functions.validity import all_finite
from cellargrade.layout import LABEL, WINE, Layout
from cellargrade.model import MAX_ITER, REG_PARAM
from cellargrade.operators import scoring
from cellargrade.operators.cleaning import (
    drop_incomplete,
    is_fittable,
    keep_finite,
    keep_fittable,
    require_min_rows,
)
from cellargrade.operators.fitting import (
    feature_array,
    fit_pipeline,
    pipeline_to_model,
    model_to_pipeline,
)
from cellargrade.operators.joint_fit import fit_newton
from cellargrade.operators.metrics import evaluate
from cellargrade.sources.model_folder import (
    check_destination,
    contains_pipeline,
    load_model,
    save_model,
    save_pipeline,
)
from cellargrade.sources.registry import load_current_model
from cellargrade.sources.samples import (
    ArchivedFiles,
    SampleSource,
    as_source,
    read_inputs,
)
from cellargrade.sources.stored import replace_table
from cellargrade.workspace import resolve_job_folder

_EMPTY_INPUT_HINT = (
    "Check the path, the delimiter, and that the files carry every declared column."
)


class TrainingResult(NamedTuple):
    train_rows: int
    validation_rows: int
    fitted_rows: int
    scored_rows: int
    n_classes: int
    f1: float


class EvaluationResult(NamedTuple):
    model_id: int | None
    input_rows: int
    scored_rows: int
    f1: float


def _report_and_validate_inputs(inputs: Mapping[str, tuple[DataFrame, int]]) -> None:
    """Print each cleaned input's schema and row count, and fail if one is empty."""
    for name, (df, count) in inputs.items():
        print(f"{name}: {count} complete rows")
        df.printSchema()
    counts = {f"complete rows in {name}": count for name, (_, count) in inputs.items()}
    require_min_rows(counts, hint=_EMPTY_INPUT_HINT)


def train(
    spark: SparkSession,
    training: str | SampleSource,
    validation: str | SampleSource,
    model_path: str,
    *,
    layout: Layout = WINE,
    reg_param: float = REG_PARAM,
    max_iter: int = MAX_ITER,
    multinomial: bool = False,
    newton: bool = False,
    overwrite: bool = True,
    as_pipeline: bool = False,
) -> TrainingResult:
    """Fit on the training files, compute weighted F1 on the validation files, and save the model.

    Incomplete rows are dropped. If either input is then empty, the job fails before fitting and
    saves nothing. Complete rows that are invalid for fitting or scoring are counted but excluded.
    The model is saved as an MLlib pipeline if ``as_pipeline`` is set or the folder contains one.
    If the maximum label is at most 1, the model is binomial unless ``multinomial`` is set.

    MLlib fits the model by default. With ``newton``, the same objective is minimised in about a
    quarter of the passes, but the model differs slightly from MLlib's.
    """
    check_destination(spark, model_path, overwrite)
    as_pipeline = as_pipeline or contains_pipeline(spark, model_path)
    sources = {
        "training": as_source(training, layout),
        "validation": as_source(validation, layout),
    }

    with cached(
        drop_incomplete(read_inputs(spark, sources, layout), layout.columns)
    ) as df:
        is_training = F.col("input") == "training"
        train_df, validation_df = (
            df.filter(condition).drop("input")
            for condition in (is_training, ~is_training)
        )
        fittable_label = F.when(is_training & is_fittable(layout), F.col(LABEL))
        n_train, n_validation, n_fitted, max_label = df.agg(
            F.count_if(is_training),
            F.count_if(~is_training),
            F.count(fittable_label),
            F.max(fittable_label),
        ).first()
        _report_and_validate_inputs(
            {
                "training": (train_df, n_train),
                "validation": (validation_df, n_validation),
            }
        )
        require_min_rows(
            {"training rows with finite features and a whole grade": n_fitted}
        )

        fittable_df = keep_fittable(train_df, layout)
        binomial = max_label <= 1 and not multinomial
        if newton:
            # The binomial weights are split evenly across two classes, which halves the penalty.
            model, _ = fit_newton(
                fittable_df, layout, reg_param * (2 if binomial else 1), max_iter
            )
        else:
            family = "binomial" if binomial else "multinomial"
            fit_params = {
                "reg_param": reg_param,
                "max_iter": max_iter,
                "family": family,
            }
            pipeline = fit_pipeline(fittable_df, layout.features, **fit_params)
            model = pipeline_to_model(pipeline)

        predictions = scoring.predict(keep_finite(validation_df, layout.columns), model)
        predictions.select(feature_array(layout.features), LABEL, "prediction").show(
            10, False
        )
        metrics = evaluate(predictions).first()

    print(f"Weighted F1 on {metrics.n_rows} validation rows: {metrics.f1}")
    result = TrainingResult(
        n_train, n_validation, n_fitted, metrics.n_rows, model.n_classes, metrics.f1
    )
    if as_pipeline:
        metadata = result._asdict() | {
            "reg_param": reg_param,
            "max_iter": max_iter,
            "newton": newton,
        }
        pipeline = model_to_pipeline(model) if newton else pipeline
        save_pipeline(spark, pipeline, model_path, layout, notes=metadata)
    else:
        save_model(spark, model, model_path)
    return result


def predict(
    spark: SparkSession,
    model_path: str,
    samples: str | SampleSource,
    *,
    layout: Layout = WINE,
) -> EvaluationResult:
    """Score labelled files with a saved model and compute its weighted F1.

    Incomplete rows, including unlabelled ones, are dropped. The job fails if no rows remain or the
    folder contains no model. Rows with an infinite value are counted but not scored.
    """
    model = load_model(spark, model_path)
    df = as_source(samples, layout).read(spark).select(*layout.columns)
    df = drop_incomplete(df, layout.columns)
    flagged_df = df.withColumn("finite", all_finite(layout.columns))
    # Cache only three narrow columns, so the files are parsed once for all the actions below.
    with cached(
        scoring.predict(flagged_df, model).select("finite", LABEL, "prediction")
    ) as predictions:
        metrics = {
            row.finite: row for row in evaluate(predictions, ["finite"]).collect()
        }
        n_input = sum(row.n_rows for row in metrics.values())
        _report_and_validate_inputs({"input": (df, n_input)})
        predictions.filter("finite").drop("finite").show(20)

    n_scored, f1 = (
        (metrics[True].n_rows, metrics[True].f1) if True in metrics else (0, 0.0)
    )
    print(f"Weighted F1 on {n_scored} rows: {f1}")
    return EvaluationResult(model.model_id, n_input, n_scored, f1)


def score_to_table(
    spark: SparkSession,
    model_path: str,
    samples: str | SampleSource,
    work_dir: str,
    *,
    layout: Layout = WINE,
) -> DataFrame:
    """Score every line with finite features, labelled or not, into ``<work_dir>/predictions``.

    The table has the source's columns, ``model_id``, ``prediction`` and ``confidence``. A rerun
    replaces it.
    """
    df = as_source(samples, layout).read(spark)
    predictions = scoring.prediction_log(
        df, load_model(spark, model_path), keep=df.columns
    )
    return replace_table(predictions, f"{work_dir}/predictions")


def _train_from_archive(
    spark: SparkSession, tables_dir: str, model_path: str, multinomial: bool = False
) -> TrainingResult:
    inputs = ArchivedFiles(tables_dir, "training"), ArchivedFiles(
        tables_dir, "validation"
    )
    return train(spark, *inputs, model_path, multinomial=multinomial)


def train_validate_save(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the training job on the archived files, saving the model to ``<work_dir>/model``."""
    model_path = f"{resolve_job_folder(spark, 'train', work_dir)}/model"
    return create_small_df(
        spark,
        [_train_from_archive(spark, tables_dir, model_path)],
        "train_rows bigint, validation_rows bigint, fitted_rows bigint, scored_rows bigint, "
        "n_classes int, f1 double",
    )


def load_score_evaluate(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deploy the registry's current model, and run the prediction job on the scoring files."""
    model_path = f"{resolve_job_folder(spark, 'predict', work_dir)}/model"
    save_model(spark, load_current_model(spark, tables_dir), model_path)
    result = predict(spark, model_path, ArchivedFiles(tables_dir, "scoring"))
    return create_small_df(
        spark,
        [result],
        "model_id bigint, input_rows bigint, scored_rows bigint, f1 double",
    )


def train_then_predict(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run training and then prediction, to show that the reloaded model gives the same metrics."""
    model_path = f"{resolve_job_folder(spark, 'train-then-predict', work_dir)}/model"
    training_result = _train_from_archive(
        spark, tables_dir, model_path, multinomial=True
    )
    runs = {("trainer", "validation"): training_result}
    for dataset in ("validation", "scoring"):
        runs["predictor", dataset] = predict(
            spark, model_path, ArchivedFiles(tables_dir, dataset)
        )
    require_min_rows(
        {f"finite rows in {name}": run.scored_rows for (_, name), run in runs.items()}
    )
    results = [(*key, run.scored_rows, run.f1) for key, run in runs.items()]
    return create_small_df(
        spark, results, "job string, dataset string, n_rows bigint, f1 double"
    )

"""Jobs that fit multiple models. All models in a job share the same few passes over the data."""

from datetime import timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.frames import create_small_df
from cellargrade.functions.dates import EPOCH, truncate_to_quarter
from cellargrade.operators.cleaning import require_non_empty, require_min_rows
from cellargrade.operators.group_fit import fit_per_group
from cellargrade.operators.joint_fit import FitSpec, training_set
from cellargrade.operators.model_sets import evaluate_models
from cellargrade.plans.inputs import read_finite_validation, read_fittable_training
from cellargrade.sources.model_folder import save_model
from cellargrade.workspace import resolve_job_folder

REG_PARAMS = (0.001, 0.01, 0.05, 0.1, 0.5)
N_FOLDS = 5

# Deliberate overestimate, used only to choose the number of stages for merging partial sums.
_EXPECTED_QUARTER_COUNT = 100


def reg_param_sweep(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid search the regularisation parameter and save the best model to ``<work_dir>/model``.

    Ties in validation F1 are broken in favour of the strongest regularisation.
    """
    validation_df = read_finite_validation(spark, tables_dir)
    require_non_empty(validation_df, "rows to evaluate")
    with training_set(read_fittable_training(spark, tables_dir)) as data:
        n_training_rows = data.n_rows()
        require_min_rows({"rows to fit": n_training_rows})
        fits = data.fit(
            {reg_param: FitSpec(reg_param=reg_param) for reg_param in REG_PARAMS}
        )
    models = {reg_param: data.model(fit) for reg_param, fit in fits.items()}

    results = dict(
        zip(
            models, sorted(evaluate_models(validation_df, [*models.values()]).collect())
        )
    )
    best_param = max(results, key=lambda reg_param: (results[reg_param].f1, reg_param))
    save_model(
        spark,
        models[best_param],
        f"{resolve_job_folder(spark, 'sweep', work_dir)}/model",
    )
    return create_small_df(
        spark,
        [
            (reg_param, n_training_rows, row.n_rows, row.f1, reg_param == best_param)
            for reg_param, row in results.items()
        ],
        "reg_param double, fitted_rows bigint, scored_rows bigint, f1 double, chosen boolean",
    )


def cross_validated_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run five-fold cross-validation to measure the stability of F1."""
    training_df = read_fittable_training(spark, tables_dir)
    fold = F.pmod("sample_id", F.lit(N_FOLDS))
    training_folds = {k: set(range(N_FOLDS)) - {k} for k in range(N_FOLDS)}
    with training_set(training_df, segment=fold, n_segments=N_FOLDS) as data:
        fits = data.fit({k: FitSpec(training_folds[k]) for k in data.moments})
        f1_by_fold = data.f1_per_segment(
            {k: data.model(fit) for k, fit in fits.items()}
        )

    mean_f1 = fmean(f1_by_fold.values()) if f1_by_fold else None
    return create_small_df(
        spark,
        [
            (
                k,
                data.n_rows(training_folds[k]),
                data.n_rows([k]),
                f1_by_fold.get(k),
                mean_f1,
            )
            for k in training_folds
        ],
        "fold int, fitted_rows bigint, scored_rows bigint, f1 double, mean_f1 double",
    )


def rolling_retrain_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest quarterly retraining: evaluate each quarter with a model fitted on all prior ones."""
    training_df = read_fittable_training(spark, tables_dir).filter(
        F.col("measured_at").isNotNull()
    )
    quarter = F.unix_date(truncate_to_quarter("measured_at"))
    with training_set(
        training_df, segment=quarter, n_segments=_EXPECTED_QUARTER_COUNT
    ) as data:
        quarters = sorted(data.moments)
        fits = data.fit({q: FitSpec(quarters[:idx]) for idx, q in enumerate(quarters)})
        f1_by_quarter = data.f1_per_segment(
            {q: data.model(fit) for q, fit in fits.items()}
        )

    results = [
        (
            EPOCH.date() + timedelta(days=q),
            fit.moments.n_rows,
            data.n_rows([q]),
            f1_by_quarter[q],
        )
        for q, fit in fits.items()
    ]
    return create_small_df(
        spark,
        results,
        "quarter_start date, fitted_rows bigint, scored_rows bigint, f1 double",
    )


def fit_per_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a classifier for each lab on its own samples, since instruments differ between labs."""
    return fit_per_group(read_fittable_training(spark, tables_dir), "lab_id")

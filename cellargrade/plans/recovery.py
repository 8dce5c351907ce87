"""Find the saved pipeline version that performs best on current samples, and roll back to it.

The training job replaces the active model regardless of its F1, and each run computes F1 on
different files. Versions can therefore only be ranked by evaluating them all on the same samples.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cellargrade.errors import ModelNotFoundError
from cellargrade.layout import WINE, Layout
from cellargrade.operators.cleaning import keep_finite, require_min_rows
from cellargrade.operators.fitting import pipeline_to_model
from cellargrade.operators.model_sets import evaluate_models
from cellargrade.sources import pipeline_folder
from cellargrade.sources.model_folder import roll_back


class VersionEvaluation(NamedTuple):
    """Evaluation result for the pipeline saved ``steps`` versions before the current one.

    ``problem`` is ``damaged`` or ``other features`` if the version could not be evaluated. In that
    case, or if there were no samples, ``n_rows`` is 0 and the metrics are ``None``.
    """

    steps: int
    save: pipeline_folder.PipelineVersion
    problem: str | None = None
    n_rows: int = 0
    accuracy: float | None = None
    f1: float | None = None


def evaluate_versions(
    samples: DataFrame, path: str, layout: Layout = WINE
) -> list[VersionEvaluation]:
    """Evaluate every retained version on the finite ``samples`` in one pass, listed newest first."""
    versions = pipeline_folder.load_versions(samples.sparkSession, path)
    models = {
        steps: pipeline_to_model(pipeline)
        for steps, (_, pipeline) in enumerate(versions)
        if pipeline
    }
    compatible_models = {
        steps: m
        for steps, m in models.items()
        if sorted(m.features) == sorted(layout.features)
    }
    if not compatible_models:
        raise ModelNotFoundError(
            f"{path} holds no whole pipeline with the samples' features"
        )
    results = evaluate_models(
        keep_finite(samples, layout.columns), list(compatible_models.values())
    )
    metrics = {
        list(compatible_models)[r.model_no]: (r.n_rows, r.accuracy, r.f1)
        for r in results.collect()
    }
    skip_reasons = dict.fromkeys(models, "other features") | dict.fromkeys(
        compatible_models
    )
    return [
        VersionEvaluation(
            steps, version, skip_reasons.get(steps, "damaged"), *metrics.get(steps, ())
        )
        for steps, (version, _) in enumerate(versions)
    ]


def select_best_version(
    evaluations: list[VersionEvaluation], min_gain: float = 0.0
) -> VersionEvaluation:
    """Select the newest version whose F1, to nine decimals, is within ``min_gain`` of the highest."""
    if not min_gain >= 0:
        raise ValueError("min_gain must not be negative")
    require_min_rows(
        {
            "finite rows to compare the saves on": max(
                result.n_rows for result in evaluations
            )
        }
    )
    candidates = [
        (round(result.f1, 9), result) for result in evaluations if result.n_rows
    ]
    f1_threshold = max(f1 for f1, _ in candidates) - min_gain
    return next(result for f1, result in candidates if f1 >= f1_threshold)


def restore_best_version(
    samples: DataFrame, path: str, layout: Layout = WINE, min_gain: float = 0.0
) -> tuple[list[VersionEvaluation], VersionEvaluation]:
    """Restore the version chosen by ``select_best_version``; return all evaluations and the best.

    Newer versions are dropped from the history, as in any rollback. If there are no finite samples,
    or another job saves during the comparison, the job fails and leaves the folder unchanged.
    """
    evaluations = evaluate_versions(samples, path, layout)
    best = select_best_version(evaluations, min_gain)
    if best.steps:
        roll_back(samples.sparkSession, path, best.steps, current=evaluations[0].save)
    return evaluations, best

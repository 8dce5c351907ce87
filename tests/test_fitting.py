"""Test the fitting jobs against the exact optimum from an independent, much slower reference solver."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from functools import cache

import numpy as np
import pytest

from cellargrade import WINE, EmptyInputError, Model
from cellargrade.operators import group_fit, joint_fit
from cellargrade.operators.joint_fit import FitSpec, training_set
from cellargrade.plans import experiments, persistence, training
from cellargrade.plans.inputs import read_fittable_training
from cellargrade.sources.model_folder import load_model
from cellargrade.sources.registry import load_current_model
from tests import brute_force, builders
from tests.brute_force import (
    Optimum,
    to_arrays,
    filter_evaluable,
    filter_fittable,
    model_f1,
    objective,
    read_rows,
)
from tests.builders import make_labelled_samples, make_registry_row, write_tables


@pytest.fixture(params=["small", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@cache
def fitted_rows(tables):
    return filter_fittable(read_rows(tables, "training_samples"))


@cache
def optimum(tables, reg_param=0.05):
    return Optimum(fitted_rows(tables), reg_param)


def read_validation_rows(tables):
    return filter_evaluable(read_rows(tables, "validation_samples"))


def approx_strict(values):
    return pytest.approx(values, rel=1e-6, abs=1e-9)


def approx_converged_f1(reference: Optimum, rows):
    return pytest.approx(reference.f1(rows), abs=0.01)


def approx_reference_f1(reference: Optimum, rows):
    return pytest.approx(reference.f1(rows), abs=0.005 + 10 / len(rows))


@pytest.mark.parametrize("tables", ["medium", "awkward"], indirect=True)
def test_logreg_fit_objective_is_near_optimum(spark, tables):
    rows = fitted_rows(tables)
    min_objective = optimum(tables).objective
    classes, counts, intercepts, weights = zip(
        *training.logreg_fit(spark, tables).collect()
    )
    label_counts = Counter(row["quality"] for row in rows)
    assert classes == tuple(range(int(max(label_counts)) + 1))
    assert counts == tuple(label_counts[k] for k in classes)
    final_objective = objective(rows, intercepts, weights)
    assert min_objective <= final_objective <= min_objective + 0.003 + 3 / len(rows)

    iterations, n_rows, curve = zip(*training.fit_loss_curve(spark, tables).collect())
    assert iterations == tuple(range(len(curve))) and len(curve) <= 21
    assert set(n_rows) == {len(rows)}
    assert list(curve) == sorted(curve, reverse=True) and curve[-1] == pytest.approx(
        final_objective
    )
    assert curve[0] >= -sum(
        n / len(rows) * np.log(n / len(rows)) for n in label_counts.values()
    )


def test_logreg_scores_are_close_to_reference(spark, medium):
    rows = read_validation_rows(medium)
    reference = optimum(medium)
    scored = {
        row.sample_id: row for row in training.fit_and_score(spark, medium).collect()
    }
    assert {key: row.label for key, row in scored.items()} == {
        row["sample_id"]: row["quality"] for row in rows
    }
    actual = np.array([scored[row["sample_id"]].probabilities for row in rows])
    expected = np.zeros_like(actual)
    expected[:, reference.classes.astype(int)] = reference.probabilities(
        to_arrays(rows)[0]
    )
    np.testing.assert_allclose(actual.sum(axis=1), 1)
    assert (np.abs(actual - expected).max(axis=1) <= 0.01).mean() >= 0.98
    assert [scored[row["sample_id"]].prediction for row in rows] == actual.argmax(
        axis=1
    ).tolist()

    mllib_predictions = training.fit_and_predict(spark, medium).collect()
    assert {row.sample_id: row.prediction for row in mllib_predictions} == {
        key: row.prediction for key, row in scored.items()
    }


def test_exported_pipeline_contains_fitted_parameters(spark, small):
    fitted = training.logreg_fit(spark, small).collect()
    assert {tuple(row) for row in persistence.model_save(spark, small).collect()} == {
        (
            row.class_index,
            feature,
            feature_index,
            row.weights[feature_index],
            row.intercept,
        )
        for row in fitted
        for feature_index, feature in enumerate(WINE.features)
    }


@pytest.mark.parametrize("grades", [[0.0], [6.0], [0.0, 1.0], [0.0, 10.0]], ids=str)
@pytest.mark.parametrize("n_rows", [2, 60])
def test_logreg_fit_handles_few_labels_and_constant_feature(
    spark, tmp_path, grades, n_rows
):
    rows = make_labelled_samples(n_rows, ph=0.1)
    rows = [{**row, "quality": grades[i % len(grades)]} for i, row in enumerate(rows)]
    result = training.logreg_fit(
        spark, write_tables(tmp_path, training_samples=rows)
    ).collect()
    _, _, intercepts, weights = zip(*result)
    assert len(result) == max(grades) + 1
    assert {row[WINE.features.index("ph")] for row in weights} == {0}
    assert (
        objective(rows, intercepts, weights)
        <= Optimum(rows).objective + 0.003 + 3 / n_rows
    )


@pytest.mark.parametrize(
    "grades", [[6.0], [5.0, 5.0, 6.0]], ids=["one row", "equal rows"]
)
def test_logreg_fit_learns_class_priors_when_all_features_are_constant(
    spark, tmp_path, grades
):
    rows = [
        {**make_labelled_samples(1)[0], "sample_id": i, "quality": grade}
        for i, grade in enumerate(grades)
    ]
    tables = write_tables(tmp_path, training_samples=rows)
    _, _, intercepts, weights = zip(*training.logreg_fit(spark, tables).collect())
    assert not np.any(weights)
    priors = np.exp(intercepts - np.logaddexp.reduce(intercepts))
    np.testing.assert_allclose(
        priors, [grades.count(k) / len(grades) for k in range(7)], atol=0.01
    )

    curve = [row.objective for row in training.fit_loss_curve(spark, tables).collect()]
    assert curve[-1] == pytest.approx(
        -np.mean(np.log(priors[np.array(grades, int)])), abs=1e-9
    )


def test_binary_logreg_fit_matches_reference(spark, tables):
    def read_binarized_rows(table_name):
        rows = filter_fittable(read_rows(tables, table_name))
        return [{**row, "quality": float(row["quality"] >= 7)} for row in rows]

    rows = read_binarized_rows("training_samples")
    validation_rows = read_binarized_rows("validation_samples")
    result = training.binary_logreg_fit(spark, tables).first()
    assert result[:3] == (
        len(rows),
        sum(row["quality"] for row in rows),
        len(validation_rows),
    )

    # Splitting one weight between two classes halves its penalty.
    model = Model(WINE.features, [0, result.intercept], [[0] * 11, result.weights])
    min_objective = Optimum(rows, reg_param=0.1).objective
    assert objective(rows, model.intercepts, model.weights) == pytest.approx(
        min_objective, abs=0.001
    )
    assert result.f1 == pytest.approx(model_f1(model, validation_rows))


def test_converged_fit_matches_reference(spark, tables):
    reference = optimum(tables)
    baseline_probs = reference.probabilities(reference.mean[None])[0]
    actual = {
        row[:2]: row[2:] for row in training.fit_to_convergence(spark, tables).collect()
    }
    assert actual == {
        (label, feature): approx_strict(
            (w, np.exp(w * reference.std_dev[j]), baseline_probs[k])
        )
        for k, label in enumerate(reference.classes)
        for j, (feature, w) in enumerate(zip(WINE.features, reference.weights[k]))
    }


@pytest.mark.parametrize(
    "job",
    [
        training.logreg_fit,
        training.fit_loss_curve,
        training.fit_and_score,
        training.binary_logreg_fit,
        training.fit_to_convergence,
        training.warm_start_refit,
        training.retrain_promote_if_better,
        experiments.reg_param_sweep,
    ],
    ids=lambda job: job.__name__,
)
def test_fit_fails_without_fittable_rows(spark, tmp_path, job):
    tables = write_tables(
        tmp_path,
        training_samples=make_labelled_samples(5, quality=5.5),
        validation_samples=make_labelled_samples(5),
        saved_models=[make_registry_row(builders.model())],
    )
    with pytest.raises(EmptyInputError):
        job(spark, tables)


def check_refit(result, saved_model, rows):
    saved_model = saved_model.in_order(WINE.features)
    assert (result.model_id, result.fitted_rows) == (saved_model.model_id, len(rows))
    assert len(result.intercepts) == len(result.weights) == saved_model.n_classes
    assert result.start_objective == pytest.approx(
        objective(rows, saved_model.intercepts, saved_model.weights)
    )
    assert result.end_objective == pytest.approx(
        objective(rows, result.intercepts, result.weights)
    )
    assert result.end_objective == pytest.approx(Optimum(rows).objective, abs=1e-5)
    assert result.end_objective <= result.start_objective


def test_warm_start_reaches_optimum_and_saves_model(spark, tables, tmp_path):
    saved_model = load_current_model(spark, tables)
    result = training.warm_start_refit(spark, tables, str(tmp_path)).first()
    check_refit(
        result, saved_model, filter_fittable(fitted_rows(tables), saved_model.n_classes)
    )
    assert load_model(spark, f"{tmp_path}/model") == Model(WINE.features, *result[-2:])


def test_warm_start_converges_from_poor_initial_model(spark, tmp_path):
    base_model = builders.model()
    poor_model = replace(
        base_model,
        intercepts=np.arange(9) * 300,
        weights=np.array(base_model.weights) * -40,
    )
    rows = make_labelled_samples(200, chlorides=0.08)
    tables = write_tables(
        tmp_path, training_samples=rows, saved_models=[make_registry_row(poor_model)]
    )
    check_refit(training.warm_start_refit(spark, tables).first(), poor_model, rows)


def test_interrupted_warm_start_resumes_from_checkpoint(
    spark, small, tmp_path, monkeypatch
):
    objectives, advance = [], joint_fit.Search.advance

    def advance_and_interrupt_once(solver, sums):
        advance(solver, sums)
        objectives.append(solver.objective)
        if len(objectives) == 3:
            raise KeyboardInterrupt

    monkeypatch.setattr(joint_fit.Search, "advance", advance_and_interrupt_once)
    with pytest.raises(KeyboardInterrupt):
        training.warm_start_refit(spark, small, str(tmp_path))
    result = training.warm_start_refit(spark, small, str(tmp_path)).first()

    assert (
        objectives[3] == pytest.approx(objectives[1]) and objectives[1] < objectives[0]
    )
    saved_model = load_current_model(spark, small)
    check_refit(
        result, saved_model, filter_fittable(fitted_rows(small), saved_model.n_classes)
    )


def test_reg_param_sweep_saves_best_model(spark, tables, tmp_path):
    rows = fitted_rows(tables)
    validation_rows = read_validation_rows(tables)
    results = experiments.reg_param_sweep(spark, tables, str(tmp_path)).collect()
    assert [row[:4] for row in results] == [
        (
            reg_param,
            len(rows),
            len(validation_rows),
            approx_converged_f1(optimum(tables, reg_param), validation_rows),
        )
        for reg_param in (0.001, 0.01, 0.05, 0.1, 0.5)
    ]
    best = max(results, key=lambda row: (row.f1, row.reg_param))
    assert [row for row in results if row.chosen] == [best]
    assert model_f1(
        load_model(spark, f"{tmp_path}/model"), validation_rows
    ) == pytest.approx(best.f1)


def test_cross_validation(spark, tables):
    results = experiments.cross_validated_f1(spark, tables).collect()
    assert [row.fold for row in results] == [0, 1, 2, 3, 4]
    for result in results:
        test_rows = [
            row for row in fitted_rows(tables) if row["sample_id"] % 5 == result.fold
        ]
        train_rows = [
            row for row in fitted_rows(tables) if row["sample_id"] % 5 != result.fold
        ]
        assert result[1:4] == (
            len(train_rows),
            len(test_rows),
            approx_converged_f1(Optimum(train_rows), test_rows),
        )
        assert result.mean_f1 == pytest.approx(np.mean([row.f1 for row in results]))


def test_cross_validation_with_rows_in_a_single_fold(spark, tmp_path):
    tables = write_tables(tmp_path, training_samples=make_labelled_samples(30)[2::5])
    assert experiments.cross_validated_f1(spark, tables).collect() == [
        (fold, 0, 6, None, None) if fold == 2 else (fold, 6, 0, None, None)
        for fold in range(5)
    ]


def test_backtest_fits_only_on_earlier_quarters(spark, tables):
    def get_quarter_start(row):
        return date(
            row["measured_at"].year, (row["measured_at"].month - 1) // 3 * 3 + 1, 1
        )

    rows = [row for row in fitted_rows(tables) if row["measured_at"]]
    expected = []
    for start in sorted(set(map(get_quarter_start, rows)))[1:]:
        test_rows = [row for row in rows if get_quarter_start(row) == start]
        train_rows = [row for row in rows if get_quarter_start(row) < start]
        expected.append(
            (
                start,
                len(train_rows),
                len(test_rows),
                approx_converged_f1(Optimum(train_rows), test_rows),
            )
        )
    assert experiments.rolling_retrain_backtest(spark, tables).collect() == expected


def test_backtest_handles_single_training_row(spark, tmp_path):
    rows = make_labelled_samples(1, measured_at=datetime(1969, 12, 31, 23), quality=6.0)
    rows += make_labelled_samples(4, measured_at=datetime(2025, 4, 1), quality=6.0)
    tables = write_tables(tmp_path, training_samples=rows)
    result = experiments.rolling_retrain_backtest(spark, tables)
    assert result.collect() == [(date(2025, 4, 1), 1, 4, 1.0)]


@pytest.mark.parametrize("rows_in_one_task", [100_000, 30, 0])
def test_per_lab_fits_match_reference(spark, tmp_path, rows_in_one_task, monkeypatch):
    monkeypatch.setattr(group_fit, "ROWS_IN_ONE_TASK", rows_in_one_task)
    monkeypatch.setattr(group_fit, "GROUPS_PER_PASS", 3)
    labs = {
        2**40: make_labelled_samples(300, 1),
        -1: make_labelled_samples(40, 2, ph=0.1),
        3: [
            *make_labelled_samples(1, 3, quality=0.0),
            *make_labelled_samples(1, 4, quality=10.0),
        ],
        4: make_labelled_samples(1, 5, quality=5.0) * 3
        + make_labelled_samples(1, 5, quality=6.0),
        5: [*make_labelled_samples(20, 6), *make_labelled_samples(1, 7, density=997.0)],
    }
    skipped_labs = {
        None: make_labelled_samples(50, 8),
        6: make_labelled_samples(50, 9, quality=6.0),
        7: make_labelled_samples(5, quality=None),
    }
    rows = [
        {**row, "lab_id": lab}
        for lab, lab_rows in (labs | skipped_labs).items()
        for row in lab_rows
    ]

    tables = write_tables(tmp_path, training_samples=rows)
    results = experiments.fit_per_lab(spark, tables).collect()
    assert sorted(row.lab_id for row in results) == sorted(labs)
    for result in results:
        lab_rows = labs[result.lab_id]
        reference = Optimum(lab_rows)
        assert (result.fitted_rows, result.classes) == (
            len(lab_rows),
            reference.classes.tolist(),
        )
        final_objective = objective(
            lab_rows, result.intercepts, result.weights, result.classes
        )
        assert result.objective == pytest.approx(final_objective)
        assert result.objective == pytest.approx(reference.objective, abs=1e-5)
        np.testing.assert_array_equal(
            np.array(result.weights) == 0, reference.weights == 0
        )


def test_partial_sums_can_be_merged_in_stages(spark, small, monkeypatch):
    monkeypatch.setattr(joint_fit, "COLLECTED_SUMS", 1)
    monkeypatch.setattr(joint_fit, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(joint_fit, "ROWS_PER_BUFFER", 1)
    with training_set(read_fittable_training(spark, small).repartition(7)) as data:
        fit = data.fit({"all": FitSpec()})["all"]
    np.testing.assert_allclose(fit.moments.std_dev, optimum(small).std_dev)
    assert fit.objective == pytest.approx(optimum(small).objective, abs=1e-6)


def test_fit_recovers_from_cache_eviction(spark, small):
    def unpersist_all_rdds(_):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    with training_set(read_fittable_training(spark, small).repartition(3)) as data:
        fit = data.fit({"all": FitSpec()}, after_pass=unpersist_all_rdds)["all"]
    assert fit.objective == pytest.approx(optimum(small).objective, abs=1e-6)


def reference_training_samples(tables):
    def get_latest_per_sample(rows, timestamp_col, id_col):
        ordered = sorted(
            rows, key=lambda row: (row[timestamp_col] or datetime.min, row[id_col])
        )
        return {row["sample_id"]: row for row in ordered}

    readings = filter(brute_force.finite, read_rows(tables, "incoming_samples"))
    tastings = (
        row for row in read_rows(tables, "tastings") if row["quality"] in range(11)
    )
    latest_tastings = get_latest_per_sample(tastings, "tasted_at", "tasting_id")
    return [
        {**row, "quality": latest_tastings[sample_id]["quality"]}
        for sample_id, row in get_latest_per_sample(
            readings, "measured_at", "reading_id"
        ).items()
        if sample_id in latest_tastings
    ]


def test_retraining_includes_tasted_samples(spark, tables, tmp_path):
    rows = fitted_rows(tables) + reference_training_samples(tables)
    validation_rows = read_validation_rows(tables)
    result = training.retrain_promote_if_better(spark, tables, str(tmp_path)).first()
    current_f1 = pytest.approx(
        model_f1(load_current_model(spark, tables), validation_rows)
    )
    assert result[:4] == (
        len(rows),
        len(validation_rows),
        current_f1,
        approx_reference_f1(Optimum(rows), validation_rows),
    )
    assert result.promoted == (result.candidate_f1 > result.current_f1)
    deployed_f1 = model_f1(load_model(spark, f"{tmp_path}/deployed"), validation_rows)
    assert deployed_f1 == pytest.approx(max(result.current_f1, result.candidate_f1))


def test_only_a_better_model_is_promoted(spark, tmp_path):
    constant_model = Model(WINE.features, [0, 1, 0], [[0] * 11] * 3, model_id=1)
    tables = write_tables(
        tmp_path / "tables",
        training_samples=make_labelled_samples(200, 1),
        validation_samples=make_labelled_samples(80, 2),
        saved_models=[make_registry_row(constant_model)],
    )
    first = training.retrain_promote_if_better(spark, tables, str(tmp_path)).first()
    first_mtime_ns = (tmp_path / "deployed" / "model.json").stat().st_mtime_ns
    second = training.retrain_promote_if_better(spark, tables, str(tmp_path)).first()

    assert first.promoted and not second.promoted
    assert second.current_f1 == first.candidate_f1
    assert (tmp_path / "deployed" / "model.json").stat().st_mtime_ns == first_mtime_ns

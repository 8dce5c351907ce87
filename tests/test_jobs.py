"""Test training, prediction and scoring on real files through the Python API and the CLI."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler

from cellargrade import WINE, EmptyInputError, Layout, ModelNotFoundError
from cellargrade.catalog import JOBS
from cellargrade.cli import main
from cellargrade.plans import jobs
from cellargrade.sources.model_folder import load_model, save_model
from cellargrade.sources.samples import ArchivedFiles, DelimitedFiles, read_inputs
from cellargrade.sources.stored import get_snapshot_folder
from tests import brute_force, builders
from tests.builders import make_measurements, write_file
from tests.compare import assert_same_rows


@pytest.fixture
def files(tmp_path):
    training = make_measurements(400, seed=1)
    validation = make_measurements(150, seed=2)
    return write_file(tmp_path / "t.csv", training), write_file(
        tmp_path / "v.csv", validation
    )


def read_with_stock_spark(spark, path):
    schema = ", ".join(f"`{header}` double" for header in WINE.headers)
    df = spark.read.csv(path, schema, sep=";", header=True)
    return df.withColumnRenamed("quality", "label").na.drop()


def test_jobs_match_mllib_pipeline(spark, files, tmp_path):
    training_df, validation_df = (read_with_stock_spark(spark, path) for path in files)
    assembler = VectorAssembler(
        inputCols=list(WINE.feature_headers), outputCol="features"
    )
    classifier = LogisticRegression(maxIter=20, regParam=0.05)
    mllib_model = Pipeline(stages=[assembler, classifier]).fit(training_df)
    evaluator = MulticlassClassificationEvaluator(metricName="f1")
    mllib_f1 = pytest.approx(
        evaluator.evaluate(mllib_model.transform(validation_df)), abs=1e-12
    )

    export_path = str(tmp_path / "exported")
    result = jobs.train(spark, *files, export_path, as_pipeline=True)
    assert result == (400, 150, 400, 150, 9, mllib_f1)
    weights = load_model(spark, export_path).weights
    np.testing.assert_allclose(
        weights, mllib_model.stages[1].coefficientMatrix.toArray(), atol=1e-9
    )

    assert (
        evaluator.evaluate(PipelineModel.load(export_path).transform(validation_df))
        == mllib_f1
    )
    mllib_model.save(str(tmp_path / "stock"))
    assert jobs.predict(spark, str(tmp_path / "stock"), files[1]).f1 == mllib_f1

    jobs.train(spark, *files, str(tmp_path / "stock"), max_iter=2)
    assert PipelineModel.load(str(tmp_path / "stock")).stages[1].getMaxIter() == 2


def test_pipeline_overwrites_plain_model_for_both_loaders(spark, files, tmp_path):
    path = str(tmp_path / "model")
    jobs.train(spark, *files, path, max_iter=1)
    jobs.train(spark, *files, path, max_iter=4, as_pipeline=True)
    mllib_weights = PipelineModel.load(path).stages[1].coefficientMatrix.toArray()
    np.testing.assert_allclose(load_model(spark, path).weights, mllib_weights)
    assert not list((tmp_path / "model").glob(".draft*"))


def test_train_and_predict_print_reports_and_return_same_f1(
    spark, files, tmp_path, capsys
):
    train_result = jobs.train(spark, *files, str(tmp_path / "model"))
    report = capsys.readouterr().out
    assert (
        "training: 400 complete rows" in report
        and "validation: 150 complete rows" in report
    )
    assert report.count("label: double (nullable = true)") == 2
    assert report.count("\n|[") == 10

    assert jobs.predict(spark, str(tmp_path / "model"), files[1]) == (
        None,
        150,
        150,
        train_result.f1,
    )
    report = capsys.readouterr().out
    assert "input: 150 complete rows" in report and "only showing top 20 rows" in report


def test_newton_fit_reaches_optimum(spark, files, tmp_path):
    result = jobs.train(spark, *files, str(tmp_path / "model"), newton=True)
    rows = make_measurements(400, seed=1)
    model = load_model(spark, str(tmp_path / "model"))
    final_objective = brute_force.objective(rows, model.intercepts, model.weights)
    assert final_objective == pytest.approx(
        brute_force.Optimum(rows).objective, abs=1e-6
    )
    assert result.n_classes == 9

    jobs.train(spark, *files, str(tmp_path / "model"), newton=True, as_pipeline=True)
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        read_with_stock_spark(spark, files[1])
    )
    assert MulticlassClassificationEvaluator().evaluate(scored_df) == pytest.approx(
        result.f1
    )


@pytest.mark.parametrize("newton", [False, True])
def test_binary_labels_produce_binomial_model(spark, tmp_path, newton):
    rows = [
        {**row, "quality": float(row["quality"] > 5)}
        for row in make_measurements(400, seed=1)
    ]
    path = write_file(tmp_path / "t.csv", rows)
    assembler = VectorAssembler(
        inputCols=list(WINE.feature_headers), outputCol="features"
    )
    mllib_model = LogisticRegression(regParam=0.05, tol=1e-10).fit(
        assembler.transform(read_with_stock_spark(spark, path))
    )
    assert (
        jobs.train(spark, path, path, str(tmp_path / "model"), newton=newton).n_classes
        == 2
    )
    class0_weights, class1_weights = np.array(
        load_model(spark, str(tmp_path / "model")).weights
    )
    np.testing.assert_allclose(
        (class1_weights - class0_weights) * builders.STD_DEVS,
        mllib_model.coefficients.toArray() * builders.STD_DEVS,
        atol=2e-3,
    )


@pytest.mark.parametrize("label", [0, 1, 4])
def test_single_label_model_always_predicts_that_label(spark, tmp_path, label):
    path = write_file(
        tmp_path / "t.csv", builders.make_labelled_samples(20, quality=label)
    )
    assert jobs.train(spark, path, path, str(tmp_path / "model"))[-2:] == (
        label + 1,
        1.0,
    )


def test_wrong_delimiter_fails_before_model_is_saved(spark, files, tmp_path):
    comma_csv_path = write_file(
        tmp_path / "commas.csv", make_measurements(30), delimiter=","
    )
    with pytest.raises(EmptyInputError, match="validation: 0.*delimiter"):
        jobs.train(spark, files[0], comma_csv_path, str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()

    save_model(spark, builders.model(), str(tmp_path / "model"))
    with pytest.raises(EmptyInputError):
        jobs.predict(spark, str(tmp_path / "model"), comma_csv_path)
    comma_source = DelimitedFiles(comma_csv_path, delimiter=",")
    assert jobs.predict(spark, str(tmp_path / "model"), comma_source).input_rows == 30


@pytest.mark.parametrize("as_pipeline", [False, True])
def test_train_does_not_overwrite_folder_with_unrelated_files(
    spark, files, tmp_path, as_pipeline
):
    with pytest.raises(FileExistsError, match="t.csv"):
        jobs.train(spark, *files, str(tmp_path), as_pipeline=as_pipeline)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["t.csv", "v.csv"]


def test_prediction_fails_without_a_model(spark, files, tmp_path):
    with pytest.raises(ModelNotFoundError):
        jobs.predict(spark, str(tmp_path / "nothing"), files[1])


def test_rows_with_infinite_values_are_counted_but_not_scored(spark, tmp_path):
    save_model(spark, builders.model(7), str(tmp_path / "model"))
    path = write_file(tmp_path / "a.csv", [{**make_measurements(1)[0], "ph": "Inf"}])
    assert jobs.predict(spark, str(tmp_path / "model"), path) == (7, 1, 0, 0.0)


def test_train_and_predict_support_custom_layout(spark, tmp_path):
    layout = Layout(("Leaf length", "leaf.width"), "kind", max_grade=2)
    lines = [f"{n % 3 * 10 + n % 7};{n % 5};{n % 3}" for n in range(90)]
    (tmp_path / "a.csv").write_text("\n".join(["header", *lines]))
    path = str(tmp_path / "a.csv")
    model_path = str(tmp_path / "model")
    assert (
        jobs.train(spark, path, path, model_path, layout=layout, reg_param=0.001).f1
        == 1
    )
    assert jobs.predict(spark, model_path, path, layout=layout).f1 == 1


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_training_on_archive_is_close_to_reference_fit(
    spark, tables, request, tmp_path
):
    tables = request.getfixturevalue(tables)
    rows = {
        d: brute_force.read_archived_rows(tables, d)
        for d in ("training", "validation", "scoring")
    }
    train_rows = brute_force.filter_fittable(rows["training"])
    reference = brute_force.Optimum(train_rows)

    def count_complete_rows(dataset):
        values = [row.values() for row in rows[dataset]]
        return sum(
            all(x is not None and not math.isnan(x) for x in row) for row in values
        )

    def get_expected_metrics(dataset):
        scored = brute_force.filter_evaluable(rows[dataset])
        return len(scored), pytest.approx(
            reference.f1(scored), abs=0.005 + 10 / len(scored)
        )

    n_scored, f1 = get_expected_metrics("validation")
    n_classes = max(row["quality"] for row in train_rows) + 1
    counts = (
        count_complete_rows("training"),
        count_complete_rows("validation"),
        len(train_rows),
        n_scored,
        n_classes,
    )
    assert tuple(jobs.train_validate_save(spark, tables).first()) == (*counts, f1)

    train_result, validation_result, scoring_result = jobs.train_then_predict(
        spark, tables, str(tmp_path)
    ).collect()
    assert tuple(train_result) == ("trainer", "validation", n_scored, f1)
    assert tuple(validation_result) == (
        "predictor",
        "validation",
        n_scored,
        train_result.f1,
    )
    assert tuple(scoring_result) == (
        "predictor",
        "scoring",
        *get_expected_metrics("scoring"),
    )


def test_inputs_from_one_archive_are_read_together(spark, awkward, files):
    training = ArchivedFiles(awkward, "training")
    scoring = ArchivedFiles(awkward, "scoring")
    for second_source, n_parses in [
        (scoring, 1),
        (training, 2),
        (DelimitedFiles(files[0]), 1),
    ]:
        inputs = {"first": training, "second": second_source}
        combined_df = read_inputs(spark, inputs)
        assert (
            combined_df._jdf.queryExecution().optimizedPlan().toString().count("split(")
            == n_parses
        )
        for name, source in inputs.items():
            expected = source.read(spark).select(*WINE.columns).collect()
            assert_same_rows(
                [row[1:] for row in combined_df.collect() if row.input == name],
                expected,
            )


def test_cli_commands_run_end_to_end(spark, files, tmp_path, capsys):
    model_path, scored_path, tables = (
        str(tmp_path / name) for name in ("model", "scored", "tables")
    )
    assert main(["train", *files, model_path, "--max-iter", "3", "--check-header"]) == 0
    assert main(["predict", model_path, files[1]]) == 0

    unlabelled_path = write_file(
        tmp_path / "new.csv",
        builders.make_labelled_samples(9, quality=""),
        delimiter=",",
    )
    for _ in range(2):
        assert (
            main(
                ["score", model_path, unlabelled_path, scored_path, "--delimiter", ","]
            )
            == 0
        )
    predictions = spark.read.parquet(
        get_snapshot_folder(spark, f"{scored_path}/predictions")
    )
    assert predictions.filter("prediction >= 0").count() == 9

    assert main(["archive", files[0], "training", tables]) == 0
    assert main(["run", "row_count", tables, "--output", str(tmp_path / "counts")]) == 0
    assert spark.read.parquet(str(tmp_path / "counts")).collect() == [
        ("training", 400, 400)
    ]

    capsys.readouterr()
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)


def test_cli_reports_errors_for_invalid_inputs(spark, files, tmp_path, capsys):
    model_path = str(tmp_path / "model")
    assert main(["predict", model_path, files[1]]) == 1
    assert "No saved model" in capsys.readouterr().err

    save_model(spark, builders.model(), model_path)
    assert main(["predict", model_path, str(tmp_path / "absent.csv")]) == 1
    assert main(["predict", model_path, files[1], "--delimiter", ","]) == 1
    assert (
        main(["train", *files, model_path, "--keep-existing", "--max-iter", "1"]) == 1
    )
    assert load_model(spark, model_path) == builders.model()

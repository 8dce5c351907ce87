"""Tests for model validation, persistence and scoring."""

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from cellargrade import WINE, Model, ModelNotFoundError
from cellargrade.frames import create_small_df
from cellargrade.operators.fitting import fit_pipeline, pipeline_to_model
from cellargrade.operators.model_sets import score_by_model_index
from cellargrade.operators.scoring import predict, score, predict_or_null
from cellargrade.plans import persistence
from cellargrade.plans.inputs import read_finite_validation, read_fittable_training
from cellargrade.sources import documents
from cellargrade.sources.model_folder import load_model, save_model, save_pipeline
from cellargrade.sources.registry import load_current_model
from tests import builders
from tests.builders import INF, NAN


@pytest.mark.parametrize(
    "intercepts, weights",
    [([], []), ([0, 0], [[1]]), ([0], [[1, 2]]), ([NAN], [[1]]), ([0], [[INF]])],
)
def test_rejects_malformed_model(intercepts, weights):
    with pytest.raises(ValueError):
        Model(["x"], intercepts, weights)


def test_reorders_weights_by_feature_name():
    model = Model(["a", "b"], [0, 1], [[1, 2], [3, 4]])
    assert model.in_order(["b", "a"]).weights == ((2, 1), (4, 3))
    with pytest.raises(ValueError):
        model.in_order(["a", "c"])


def test_save_overwrites_model_and_round_trips_exactly(spark, tmp_path):
    path = str(tmp_path / "with space" / "model")
    edge_case = Model(
        ["pH é"], [0.1 + 0.2, -0.0], [[5e-324], [1.7976931348623157e308]], 2**62
    )
    for model in (builders.model(n_classes=11), edge_case):
        save_model(spark, model, path)
        assert load_model(spark, f"file://{path}/") == model
    assert os.listdir(path) == ["model.json"]


def test_interrupted_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    original_write = documents._write

    def partial_write(file_system, location, content):
        original_write(file_system, location, content[: len(content) // 2])
        raise KeyboardInterrupt

    save_model(spark, builders.model(1), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(documents, "_write", partial_write)
        save_model(spark, builders.model(2), str(tmp_path))
    assert load_model(spark, str(tmp_path)) == builders.model(1)

    save_model(spark, builders.model(3), str(tmp_path))
    assert os.listdir(tmp_path) == ["model.json"]


@pytest.mark.parametrize(
    "publishes_on_close", [False, True], ids=["like HDFS", "like S3"]
)
def test_save_works_when_rename_cannot_overwrite(
    spark, tmp_path, monkeypatch, publishes_on_close
):
    original_locate = documents._locate

    def fake_locate(spark, path):
        local_fs, location = original_locate(spark, path)
        delegated = ("create", "exists", "getConf", "getUri", "listStatus", "open")
        fake_fs = SimpleNamespace(
            **{method: getattr(local_fs, method) for method in delegated}
        )
        fake_fs.rename = lambda src, dst: not local_fs.exists(dst) and local_fs.rename(
            src, dst
        )
        fake_fs.hasPathCapability = lambda *_: publishes_on_close
        return fake_fs, location

    monkeypatch.setattr(documents, "_locate", fake_locate)
    for model in (builders.model(1), builders.model(2, n_classes=3)):
        save_model(spark, model, str(tmp_path))
        assert load_model(spark, str(tmp_path)) == model
    assert os.listdir(tmp_path) == ["model.json"]


def test_overwrite_reload_persists_latest_registered_model(spark, awkward, tmp_path):
    persistence.model_overwrite_reload(spark, awkward, str(tmp_path))
    assert load_model(spark, f"{tmp_path}/model") == load_current_model(spark, awkward)


def test_empty_registry_raises_model_not_found(spark, tmp_path):
    with pytest.raises(ModelNotFoundError):
        load_current_model(spark, builders.write_tables(tmp_path))


def test_loaded_binomial_pipeline_matches_mllib_predictions(spark, small, tmp_path):
    df = read_fittable_training(spark, small).withColumn(
        "label", F.expr("double(label > 5)")
    )
    pipeline = fit_pipeline(df, family="binomial", max_iter=5)
    save_pipeline(spark, pipeline, str(tmp_path))
    predictions_df = predict(df, load_model(spark, str(tmp_path)), "ours")
    assert pipeline.transform(predictions_df).filter("ours != prediction").isEmpty()

    with pytest.raises(FileExistsError):
        save_model(spark, builders.model(), str(tmp_path))
    pipeline.stages[1].setThreshold(0.9)
    with pytest.raises(ValueError, match="thresholds"):
        pipeline_to_model(pipeline)


def test_rejects_pipeline_with_unsupported_stages(spark, small):
    stages = [
        VectorAssembler(inputCols=list(WINE.features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=1),
    ]
    with pytest.raises(ValueError, match="Expected a pipeline"):
        pipeline_to_model(
            Pipeline(stages=stages).fit(read_fittable_training(spark, small))
        )


def test_scoring_handles_large_margins_and_ties(spark):
    model = Model(["x y"], [0, 0, 0], [[-1], [1], [1]])
    df = create_small_df(spark, [(-1e5,), (0.0,), (1e5,)], "`x y` double")
    direct_df = score(df, model)
    by_index_df = score_by_model_index(df, [model], F.lit(0))
    for scored in (direct_df, by_index_df):
        assert scored.select("prediction", "confidence").collect() == [
            (0, 1),
            (0, 1 / 3),
            (1, 0.5),
        ]
    assert direct_df.collect()[2].probabilities == [0, 0.5, 0.5]


def test_predict_or_null_returns_nulls_for_unscorable_rows(spark):
    df = create_small_df(spark, enumerate([None, NAN, -INF, 2.0]), "id int, x double")
    scored = predict_or_null(
        df, Model(["x"], [0, 0], [[0], [1000]]), keep=["id"]
    ).collect()
    assert scored == [(0, None, None), (1, None, None), (2, None, None), (3, 1, 1)]


def test_score_by_model_index_matches_direct_scoring(spark, medium):
    df = read_finite_validation(spark, medium)
    models = [builders.model(seed=n) for n in range(2)]
    actual = (
        score_by_model_index(df, models, F.lit(1))
        .select("prediction", "confidence")
        .collect()
    )
    expected = score(df, models[1]).select("prediction", "confidence").collect()
    np.testing.assert_allclose(actual, expected, rtol=1e-14)

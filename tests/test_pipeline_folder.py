"""Tests for overwrites, interrupted saves and rollbacks of MLlib pipeline folders."""

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import MLWritable

from cellargrade import WINE, ModelNotFoundError
from cellargrade.cli import main
from cellargrade.operators.fitting import pipeline_to_model, model_to_pipeline
from cellargrade.plans.inputs import read_fittable_training
from cellargrade.sources import documents, pipeline_folder
from cellargrade.sources.model_folder import (
    export_model,
    find_model,
    load_model,
    roll_back,
    save_model,
    save_pipeline,
)
from tests import builders

OLD, NEW, NEWER = (builders.model(n, n_classes=n + 2, seed=n) for n in (1, 2, 3))


def without_model_id(model):
    return model and replace(model, model_id=None)


def load_with_mllib(path):
    return pipeline_to_model(PipelineModel.load(path))


def load_with_jvm(spark, path):
    java_model = spark._jvm.org.apache.spark.ml.PipelineModel.load(path)
    return pipeline_to_model(PipelineModel._from_java(java_model))


@pytest.mark.parametrize(
    "names", [WINE.features, WINE.feature_headers], ids=["table", "file"]
)
def test_save_overwrites_previous_fit_of_same_pipeline(spark, small, tmp_path, names):
    train_df = (
        read_fittable_training(spark, small).select(*WINE.columns).toDF(*names, "label")
    )
    assembler = VectorAssembler(inputCols=list(names), outputCol="features")
    pipeline = Pipeline(stages=[assembler, LogisticRegression(maxIter=2)])
    first, second = (
        pipeline.fit(df) for df in (train_df, train_df.filter("label < 7"))
    )
    assert first.stages[1].uid == second.stages[1].uid and pipeline_to_model(
        first
    ) != pipeline_to_model(second)

    path = str(tmp_path / "with space")
    for fitted in (first, second, first):
        save_pipeline(spark, fitted, path)
        assert load_with_mllib(path) == pipeline_to_model(fitted)
    assert (
        load_with_jvm(spark, path)
        == load_model(spark, f"file://{path}/")
        == pipeline_to_model(first)
    )


def interrupt_save_after(patch, n_steps):
    """Allow `n_steps` stage or file writes, then interrupt after the next stage or mid-file."""
    step_counter = itertools.count()
    original_write = documents._write
    original_save = MLWritable.save

    def write_file(file_system, location, content):
        if next(step_counter) == n_steps:
            original_write(file_system, location, content[: len(content) // 2])
            raise KeyboardInterrupt
        original_write(file_system, location, content)

    def save_stage(stage, folder):
        original_save(stage, folder)
        if next(step_counter) == n_steps:
            raise KeyboardInterrupt

    patch.setattr(documents, "_write", write_file)
    patch.setattr(MLWritable, "save", save_stage)


PREVIOUS_SAVES = {
    "none": lambda spark, path: None,
    "plain": lambda spark, path: save_model(spark, OLD, path),
    "exported": lambda spark, path: export_model(spark, OLD, path),
    "by MLlib": lambda spark, path: model_to_pipeline(OLD).save(path),
}


@pytest.mark.parametrize("earlier", PREVIOUS_SAVES)
def test_export_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch, earlier
):
    path = str(tmp_path / "model")
    PREVIOUS_SAVES[earlier](spark, path)
    observed = []
    for n_steps in itertools.count():
        try:
            with monkeypatch.context() as patch:
                interrupt_save_after(patch, n_steps)
                export_model(spark, NEW, path)
            break
        except KeyboardInterrupt:
            observed.append(without_model_id(find_model(spark, path)))
            if pipeline_folder.saves(spark, path):
                assert load_with_mllib(path) == observed[-1]
    previous = None if earlier == "none" else without_model_id(OLD)
    assert observed[:3] == [previous] * 3 and set(observed) <= {
        previous,
        without_model_id(NEW),
    }
    assert load_model(spark, path) == NEW and load_with_mllib(path) == without_model_id(
        NEW
    )


def test_concurrent_reader_always_loads_complete_model(spark, tmp_path):
    path = str(tmp_path)
    export_model(spark, OLD, path)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: [export_model(spark, m, path) for m in (NEW, OLD, NEWER)]
        )
        while not future.done():
            assert load_model(spark, path) in (OLD, NEW, NEWER)
        future.result()
    assert load_model(spark, path) == NEWER


def test_rollback_reverts_one_version_at_a_time_to_native_mllib_save(spark, tmp_path):
    path = str(tmp_path / "model")
    model_to_pipeline(OLD).save(path)
    for model in (NEW, NEWER):
        export_model(spark, model, path)
    assert [save.model_id for save in pipeline_folder.saves(spark, path)] == [
        3,
        2,
        None,
    ]
    assert roll_back(spark, path) == NEW
    assert roll_back(spark, path) == load_with_mllib(path) == without_model_id(OLD)
    with pytest.raises(ModelNotFoundError, match="no earlier"):
        roll_back(spark, path)
    assert all(
        file.stat().st_size for file in (tmp_path / "model/metadata").glob(".part*.crc")
    )


def test_history_is_bounded_and_rollback_rejects_expired_save(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pipeline_folder, "REMEMBERED_SAVES", 1)
    path = str(tmp_path)
    for model in (OLD, NEW, NEWER):
        export_model(spark, model, path)
    assert [save.model_id for save in pipeline_folder.saves(spark, path)] == [3, 2]

    metadata = documents.read_document(spark, f"{path}/metadata/part-00000")
    metadata["earlierSaves"][0]["paramMap"]["stageUids"][1] = "expired"
    documents.write_document(spark, f"{path}/metadata/part-00000", metadata)
    with pytest.raises(ModelNotFoundError, match="is gone"):
        roll_back(spark, path)
    assert load_model(spark, path) == NEWER


# Simulated corruptions, as (stage subfolder, function applied to each of its part files).
CORRUPTIONS = {
    "settings lost": ("metadata", Path.unlink),
    "weights lost": ("data", Path.unlink),
    "weights cut off": ("data", lambda file: file.write_bytes(file.read_bytes()[:100])),
}


def corrupt_stage(stage_folder, corruption):
    subfolder, corrupt_file = CORRUPTIONS[corruption]
    for file in list(Path(stage_folder, subfolder).glob("part-*")):
        corrupt_file(file)


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_save_and_rollback_reject_corrupt_stages(spark, tmp_path, monkeypatch, damage):
    path = str(tmp_path)
    original_save = MLWritable.save
    for model in (OLD, NEW):
        export_model(spark, model, path)
    history = pipeline_folder.saves(spark, path)

    corrupt_stage(history[1].stage_folders[1], damage)
    with pytest.raises(ModelNotFoundError, match="stays as it was"):
        roll_back(spark, path)

    def save_and_corrupt(stage, folder):
        original_save(stage, folder)
        corrupt_stage(folder, damage)

    monkeypatch.setattr(MLWritable, "save", save_and_corrupt)
    with pytest.raises(ModelNotFoundError, match="stays as it was"):
        export_model(spark, NEWER, path)
    assert pipeline_folder.saves(spark, path) == history
    assert load_with_mllib(path) == without_model_id(NEW)


def test_multi_step_rollback_skips_corrupt_save(spark, tmp_path):
    path = str(tmp_path)
    for model in (OLD, NEW, NEWER):
        export_model(spark, model, path)
    corrupt_stage(
        pipeline_folder.saves(spark, path)[1].stage_folders[1], "weights lost"
    )
    with pytest.raises(ValueError, match="at least one"):
        roll_back(spark, path, -1)
    assert [main(["roll-back", path, "--steps", steps]) for steps in "132"] == [1, 1, 0]
    assert (
        load_model(spark, path) == OLD and len(pipeline_folder.saves(spark, path)) == 1
    )


def test_save_rejects_pipeline_that_cannot_be_reloaded(spark, tmp_path):
    pipeline = model_to_pipeline(OLD)
    pipeline.stages[1].setThresholds([0.1, 0.2, 0.7])
    with pytest.raises(ValueError, match="thresholds"):
        save_pipeline(spark, pipeline, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_cli_export_and_rollback(spark, tmp_path, capsys):
    model_path = str(tmp_path / "plain")
    export_path = str(tmp_path / "exported")
    for model in (OLD, NEW):
        save_model(spark, model, model_path)
        assert main(["export", model_path, export_path]) == 0
    assert main(["saves", export_path]) == 0
    assert [line[:7] for line in capsys.readouterr().out.splitlines()] == [
        "current",
        "earlier",
    ]
    assert [main(["roll-back", export_path]) for _ in range(2)] == [0, 1]
    assert load_model(spark, export_path) == OLD

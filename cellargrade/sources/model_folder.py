"""Save and load models in a model directory.

The directory contains a single file, ``model.json``, which each save replaces atomically. A scoring
job can therefore load it at any time, even while a training job is saving or after one has failed.
Directories written by MLlib's ``PipelineModel.save`` can also be loaded. ``save_pipeline`` and
``export_model`` write that format with the same guarantee, and ``roll_back`` reverts either.
"""

from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cellargrade.errors import ModelNotFoundError
from cellargrade.layout import WINE, Layout
from cellargrade.model import Model
from cellargrade.operators.fitting import pipeline_to_model, model_to_pipeline
from cellargrade.sources import pipeline_folder
from cellargrade.sources.documents import list_folder, read_document, write_document

MODEL_FILE = "model.json"
_PIPELINE_SUBFOLDERS = {"metadata", "stages"}


def contains_pipeline(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a complete or partially written MLlib pipeline."""
    return not list_folder(spark, path).isdisjoint(_PIPELINE_SUBFOLDERS)


def check_destination(spark: SparkSession, path: str, overwrite: bool = True) -> None:
    """Raise unless the directory is missing, empty or, with ``overwrite``, has only model files."""
    replaceable = {MODEL_FILE, *_PIPELINE_SUBFOLDERS} if overwrite else set()
    if conflicts := list_folder(spark, path) - replaceable:
        raise FileExistsError(
            f"Will not save a model to {path}, which holds {min(conflicts)}"
        )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model and its feature list, atomically replacing any existing ``model.json``."""
    if contains_pipeline(spark, path):
        raise FileExistsError(
            f"{path} holds an MLlib pipeline, whose readers would go stale"
        )
    write_document(spark, f"{path}/{MODEL_FILE}", asdict(model))


def save_pipeline(
    spark: SparkSession,
    pipeline: PipelineModel,
    path: str,
    layout: Layout = WINE,
    model_id: int | None = None,
    notes: Mapping | None = None,
) -> None:
    """Save a fitted pipeline for MLlib-only consumers, replacing any existing model.

    The assembler's input columns are renamed to match the file headers, since those are the column
    names such consumers get when reading the files. A pipeline that this module could not load back
    is rejected before anything is written. ``notes`` are stored as the version's provenance.
    """
    check_destination(spark, path)
    model = replace(pipeline_to_model(pipeline), model_id=model_id)
    assembler, classifier = pipeline.stages
    header_by_feature = dict(zip(layout.features, layout.feature_headers))
    input_cols = [
        header_by_feature.get(name, name) for name in assembler.getInputCols()
    ]
    renamed_pipeline = PipelineModel(
        [assembler.copy().setInputCols(input_cols), classifier]
    )
    pipeline_folder.publish(spark, renamed_pipeline, path, model_id, notes)
    _refresh_model_json(spark, model, path)


def export_model(
    spark: SparkSession, model: Model, path: str, layout: Layout = WINE
) -> None:
    """Save any model, such as one from the registry, as an MLlib pipeline."""
    save_pipeline(spark, model_to_pipeline(model), path, layout, model.model_id)


def roll_back(
    spark: SparkSession,
    path: str,
    steps: int = 1,
    current: pipeline_folder.PipelineVersion | None = None,
) -> Model:
    """Roll the pipeline back by ``steps`` versions and return the restored model.

    Intermediate versions are never activated, so they may be corrupt. If ``current`` is given and
    is no longer the active version, the call raises without changing anything.
    """
    pipeline_folder.restore_version(spark, path, steps, current)
    model = load_model(spark, path)
    _refresh_model_json(spark, model, path)
    return model


def _refresh_model_json(spark: SparkSession, model: Model, path: str) -> None:
    """Sync any ``model.json`` that predates the pipeline, for consumers that read it directly."""
    if MODEL_FILE in list_folder(spark, path):
        write_document(spark, f"{path}/{MODEL_FILE}", asdict(model))


def find_model(spark: SparkSession, path: str) -> Model | None:
    """Load the model at ``path``, or return None if absent. An MLlib pipeline takes precedence."""
    if loaded := pipeline_folder.load(spark, path):
        pipeline, model_id = loaded
        return replace(pipeline_to_model(pipeline), model_id=model_id)
    document = read_document(spark, f"{path}/{MODEL_FILE}")
    return None if document is None else Model(**document)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model at ``path``. Raise ``ModelNotFoundError`` if there is none."""
    model = find_model(spark, path)
    if model is None:
        raise ModelNotFoundError(f"No saved model in {path}")
    return model

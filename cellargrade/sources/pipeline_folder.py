"""A versioned MLlib pipeline directory supporting overwrite and rollback with concurrent readers.

MLlib locates a pipeline's stages by the UIDs in its single metadata file. Each save writes its
stages under unique UIDs, then commits by atomically replacing that file. Readers therefore always
see a complete pipeline, even if a save fails partway. Previous stages stay on disk and are tracked
in the metadata's version history, so a rollback is the same atomic commit. Both operations verify
that the stages load before committing.

Jobs may run concurrently. Each reads the latest metadata just before committing, so a save keeps
any concurrently committed version in its history, and a rollback fails on a concurrent change.
There is no lock: if two commits race within a few milliseconds, one wins intact and the other is
lost.
"""

import time
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from cellargrade.errors import ModelNotFoundError, ConcurrentModificationError
from cellargrade.sources.documents import list_folder, read_document, write_document

# Maximum number of previous versions retained in the metadata.
REMEMBERED_SAVES = 100

# Custom metadata keys that MLlib ignores.
_MODEL_ID = "modelId"
_NOTES = "notes"
_EARLIER = "earlierSaves"


class PipelineVersion(NamedTuple):
    """A saved pipeline version. Its ``stage_folders`` must be kept while it is in the history."""

    model_id: int | None
    saved_at: datetime
    stage_folders: list[str]
    notes: dict


def publish(
    spark: SparkSession,
    pipeline: PipelineModel,
    path: str,
    model_id: int | None = None,
    notes: Mapping | None = None,
) -> None:
    """Publish ``pipeline`` as the current version. ``notes`` must be JSON-serializable.

    Executors write the stages. If they cannot be loaded back, for example because ``path`` is not
    on shared storage, the save fails and the previous version stays active.
    """
    stage_uids = [
        f"{type(stage).__name__}_{uuid.uuid4().hex}" for stage in pipeline.stages
    ]
    for stage, stage_dir in zip(
        pipeline.stages, _stage_folders(path, stage_uids), strict=True
    ):
        stage.save(stage_dir)
    metadata = {
        "class": "org.apache.spark.ml.PipelineModel",
        "timestamp": round(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": pipeline.uid,
        "paramMap": {"stageUids": stage_uids},
        "defaultParamMap": {},
        _MODEL_ID: model_id,
        _NOTES: dict(notes or {}),
    }
    _load_pipeline_or_raise(spark, path, metadata)
    _commit_history(
        spark, path, [metadata, *_read_history(spark, path)[:REMEMBERED_SAVES]]
    )


def restore_version(
    spark: SparkSession,
    path: str,
    steps: int = 1,
    current: PipelineVersion | None = None,
) -> None:
    """Roll back by ``steps`` versions. Raise if the target version is missing or corrupt.

    If ``steps`` was computed from a version listing, pass that listing's ``current`` version to
    detect concurrent changes.
    """
    if steps < 1:
        raise ValueError("A rollback undoes at least one save")
    history = _read_history(spark, path)
    if len(history) <= steps:
        raise ModelNotFoundError(f"{path} holds no earlier pipeline to go back to")
    _load_pipeline_or_raise(spark, path, history[steps])
    base_version = _parse_version(path, history[0])
    if current not in (None, base_version) or saves(spark, path)[0] != base_version:
        raise ConcurrentModificationError(
            f"{path} is not rolled back, because another job has just changed it"
        )
    _commit_history(spark, path, history[steps:])


def saves(spark: SparkSession, path: str) -> list[PipelineVersion]:
    """List the current and retained versions, newest first. Empty if none has been committed."""
    return [_parse_version(path, metadata) for metadata in _read_history(spark, path)]


def load_versions(
    spark: SparkSession, path: str
) -> list[tuple[PipelineVersion, PipelineModel | None]]:
    """Return each version with its pipeline, or with None if a stage is missing or corrupt."""

    def try_load_pipeline(metadata: dict) -> PipelineModel | None:
        try:
            return _load_pipeline_or_raise(spark, path, metadata)
        except ModelNotFoundError:
            return None

    return [
        (_parse_version(path, metadata), try_load_pipeline(metadata))
        for metadata in _read_history(spark, path)
    ]


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, int | None] | None:
    """Load the current pipeline and its model ID, or return None if none has been committed."""
    if _find_metadata_file(spark, path) is None:
        return None
    metadata = DefaultParamsReader.loadMetadata(path, spark)
    return _load_pipeline(spark, path, metadata), metadata.get(_MODEL_ID)


def _parse_version(path: str, metadata: dict) -> PipelineVersion:
    return PipelineVersion(
        metadata.get(_MODEL_ID),
        datetime.fromtimestamp(metadata["timestamp"] / 1000, timezone.utc),
        _stage_folders(path, metadata["paramMap"]["stageUids"]),
        metadata.get(_NOTES, {}),
    )


def _load_pipeline(spark: SparkSession, path: str, metadata: dict) -> PipelineModel:
    _, stages = PipelineSharedReadWrite.load(metadata, spark, path)
    return PipelineModel(stages)


def _load_pipeline_or_raise(
    spark: SparkSession, path: str, metadata: dict
) -> PipelineModel:
    for stage_dir in _stage_folders(path, metadata["paramMap"]["stageUids"]):
        if _find_metadata_file(spark, stage_dir) is None:
            raise ModelNotFoundError(
                f"{path} stays as it was, because the stage {stage_dir} is gone"
            )
    try:
        return _load_pipeline(spark, path, metadata)
    except (PySparkException, Py4JJavaError) as error:
        raise ModelNotFoundError(
            f"{path} stays as it was, because a stage is damaged"
        ) from error


def _stage_folders(path: str, stage_uids: list[str]) -> list[str]:
    get_stage_path = PipelineSharedReadWrite.getStagePath
    return [
        get_stage_path(uid, index, len(stage_uids), f"{path}/stages")
        for index, uid in enumerate(stage_uids)
    ]


def _find_metadata_file(spark: SparkSession, path: str) -> str | None:
    part_files = [
        name
        for name in list_folder(spark, f"{path}/metadata")
        if name.startswith("part-")
    ]
    return f"{path}/metadata/{max(part_files)}" if part_files else None


def _read_history(spark: SparkSession, path: str) -> list[dict]:
    """Return the metadata of the current and previous versions, newest first."""
    metadata_file = _find_metadata_file(spark, path)
    if metadata_file is None:
        return []
    current = read_document(spark, metadata_file)
    previous_versions = current.pop(_EARLIER, [])
    return [current, *previous_versions]


def _commit_history(spark: SparkSession, path: str, history: list[dict]) -> None:
    metadata_file = _find_metadata_file(spark, path) or f"{path}/metadata/part-00000"
    write_document(spark, metadata_file, history[0] | {_EARLIER: history[1:]})

"""Read and write small JSON documents on any file system available to the Spark session.

Models and table manifests are stored this way because a single file can be replaced atomically:
even if a job fails, readers see either the complete old document or the complete new one.
Concurrent writes are last-writer-wins, and there is no locking between a read and a write.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress

from pyspark.sql import SparkSession

# On object stores with this capability, a write is not visible until its stream is closed.
_ABORTABLE_STREAM_CAPABILITY = "fs.capability.outputstream.abortable"


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _locate(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = location.getFileSystem(_get_hadoop_conf(spark))
    if file_system.getUri().getScheme() == "file":
        # Bypass checksums: a file and its .crc sidecar cannot be replaced together atomically.
        file_system = file_system.getRawFileSystem()
    return file_system, location


def exists(spark: SparkSession, path: str) -> bool:
    file_system, location = _locate(spark, path)
    return file_system.exists(location)


def existing(spark: SparkSession, path: str, names: Iterable[str]) -> Iterator[str]:
    """Yield the ``names`` that exist in a directory. Avoids listing it, as it may be very large."""
    file_system, location = _locate(spark, path)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return (name for name in names if file_system.exists(path_class(location, name)))


def list_folder(spark: SparkSession, path: str) -> set[str]:
    """Return the non-hidden entry names in a small directory, or an empty set if it is missing."""
    file_system, location = _locate(spark, path)
    entries = file_system.listStatus(location) if file_system.exists(location) else []
    return {
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith(".")
    }


class FolderAllocator:
    """Allocates unique directory names under ``parent``. Cleanup deletes only those directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._parent = parent
        self._prefix = prefix
        self._names: set[str] = set()

    def new(self) -> str:
        name = f"{self._prefix}-{uuid.uuid4().hex}"
        self._names.add(name)
        return name

    def keep_only(self, *names: str | None) -> None:
        for name in self._names.difference(names):
            file_system, location = _locate(self._spark, f"{self._parent}/{name}")
            file_system.delete(location, True)
            self._names.remove(name)


def read_document(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON document at ``path``, or return None if it does not exist."""
    file_system, location = _locate(spark, path)
    if not file_system.exists(location):
        return None
    stream = file_system.open(location)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically create or replace the JSON document at ``path``."""
    content = json.dumps(document, allow_nan=False).encode()
    file_system, location = _locate(spark, path)
    if file_system.hasPathCapability(location, _ABORTABLE_STREAM_CAPABILITY):
        _write(file_system, location, content)
        return
    temp_name = f".{location.getName()}.{uuid.uuid4().hex}.draft"
    draft = spark._jvm.org.apache.hadoop.fs.Path(location.getParent(), temp_name)
    try:
        if file_system.exists(_checksum_path(spark, location)):
            _replace_with_checksum(spark, draft, location, content)
        else:
            _replace_file(spark, file_system, draft, location, content)
    except BaseException:
        with suppress(Exception):
            for temp_path in (draft, _checksum_path(spark, draft)):
                file_system.delete(temp_path, False)
        raise


def _replace_file(
    spark: SparkSession, file_system, draft, location, content: bytes
) -> None:
    _write(file_system, draft, content)
    if not file_system.rename(draft, location):
        # On HDFS, renaming over an existing file requires FileContext.rename with OVERWRITE.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(draft, location, options)


def _checksum_path(spark: SparkSession, location):
    return spark._jvm.org.apache.hadoop.fs.Path(
        location.getParent(), f".{location.getName()}.crc"
    )


def _replace_with_checksum(
    spark: SparkSession, draft, location, content: bytes
) -> None:
    """Replace a Spark-written local file, truncating its checksum so readers ignore it mid-swap."""
    checksum_fs = location.getFileSystem(_get_hadoop_conf(spark))
    file_system = checksum_fs.getRawFileSystem()
    checksum_path = _checksum_path(spark, location)
    _write(checksum_fs, draft, content)
    _write(file_system, checksum_path, b"")
    if not file_system.rename(draft, location):
        raise OSError(f"Could not replace {location}")
    file_system.rename(_checksum_path(spark, draft), checksum_path)


def _write(file_system, location, content: bytes) -> None:
    stream = file_system.create(location, True)
    try:
        stream.write(content)
    finally:
        stream.close()

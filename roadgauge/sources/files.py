"""Lightweight metadata operations on any file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    children = file_system.listStatus(path)
    return sorted(children[index].getPath().getName() for index in range(len(children)))


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and its parents if needed, and return its fully qualified path."""
    file_system, path = resolve_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staged file or folder to ``target``, which must not already exist."""
    file_system, target_path = resolve_path(spark, target)
    _, staging_path = resolve_path(spark, draft)
    if file_system.exists(target_path) or not file_system.rename(
        staging_path, target_path
    ):
        raise FileExistsError(f"another writer has made {target}")


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for a folder, database or view."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class Journal:
    """A durable, single-writer, append-only log of small records, stored as numbered JSON files.

    Each record is committed by a rename, so a crash never exposes a partial record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        # Records are immutable, so cache the latest one seen to avoid rereading it.
        self._newest: tuple[int, dict] | None = None

    def __len__(self) -> int:
        if self._newest:
            size = self._newest[0] + 1
            while exists(self._spark, self._file(size)):
                size += 1
            return size
        file_system, pattern = resolve_path(self._spark, f"{self._folder}/*.json")
        return len(file_system.globStatus(pattern) or ())

    def records(self, newest: int | None = None) -> list[dict]:
        """Return all records, or only the last ``newest`` records, oldest first."""
        return [self._read(index) for index in range(len(self))[-(newest or 0) :]]

    def last(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        size = len(self)
        if not size:
            return None
        if not self._newest or self._newest[0] != size - 1:
            self._newest = size - 1, self._read(size - 1)
        return self._newest[1]

    def add(self, **record: Any) -> None:
        """Append a record."""
        target = self._file(len(self))
        staging_path = f"{self._folder}/{unique_name('_draft')}"
        file_system, path = resolve_path(self._spark, staging_path)
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        publish(self._spark, staging_path, target)

    def _file(self, index: int) -> str:
        return f"{self._folder}/{index:08d}.json"

    def _read(self, index: int) -> dict:
        file_system, path = resolve_path(self._spark, self._file(index))
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

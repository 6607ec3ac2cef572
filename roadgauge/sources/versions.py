"""Track a table's version folders and delete those that are no longer referenced."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession

from roadgauge.sources import files


class VersionFolderManager:
    """Allocates and tracks version folder paths under ``root``.

    An instance only deletes folders that it allocated. Folders from earlier runs, and anything
    else under the root, are never touched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._made: set[str] = set()

    def new(self, parent: str = "") -> str:
        """Allocate a path for a new version, relative to the root."""
        version = f"{parent}/{files.unique_name('version')}".lstrip("/")
        self._made.add(version)
        return version

    def expire(
        self, in_use: Collection[str], parents: Collection[str] = ("",)
    ) -> list[str]:
        """Delete this instance's versions with no path ``in_use``; return other unused versions."""
        existing = [
            f"{parent}/{name}".lstrip("/")
            for parent in parents
            for name in files.list_child_names(self._spark, f"{self._root}/{parent}")
            if name.startswith("version_")
        ]
        referenced = {*in_use, *(path.rpartition("/")[0] for path in in_use)}
        orphaned = [
            f"{self._root}/{v}"
            for v in existing
            if v not in referenced and v not in self._made
        ]
        for version in self._made - referenced:
            file_system, path = files.resolve_path(
                self._spark, f"{self._root}/{version}"
            )
            file_system.delete(path, True)
            self._made.remove(version)
        return orphaned

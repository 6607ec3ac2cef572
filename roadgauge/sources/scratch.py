"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

What is kept here survives the loss of any executor. Each use gets a new subfolder, and only those
subfolders are ever removed.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadgauge.sources import files

# Folders written by ``materialize`` in the innermost ``short_lived_steps`` block, if any.
_scoped_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadgauge-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = files.make_folder(
        spark, f"{_get_scratch_root(spark)}/{files.unique_name(purpose)}"
    )
    file_system, path = files.resolve_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create an empty folder that is deleted when the ``with`` block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        _remove_scratch_folder(spark, folder)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete this block's ``materialize`` output on exit. Required for long-running jobs."""
    temp_folders: list[str] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            _remove_scratch_folder(spark, folder)


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by ``create_scratch_folder``."""
    file_system, path = files.resolve_path(spark, folder)
    if file_system.cancelDeleteOnExit(path):
        file_system.delete(path, True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Create and return a job's output folder: ``output_dir`` if given, else a scratch folder."""
    return (
        files.make_folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "output")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so plans that reuse it compute it only once."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append(folder)
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, preserving its partitioning and the row order within each partition."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_root(df.sparkSession))
    return df.checkpoint()

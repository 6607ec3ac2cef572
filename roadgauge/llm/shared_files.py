"""Direct file I/O from Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-qualified path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` once the write completes.

    A failed task leaves at most a hidden temporary file, and its retry writes the same final name.
    """
    file_system, path = resolve_filesystem(folder)
    temp_path = f"{path}/_draft_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, memory-mapping it if it is on a local file system."""
    file_system, resolved_path = resolve_filesystem(path)
    if isinstance(file_system, LocalFileSystem):
        return pa.memory_map(resolved_path)
    return file_system.open_input_file(resolved_path)

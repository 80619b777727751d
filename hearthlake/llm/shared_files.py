"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from hearthlake.storage import files


def resolve_new_output_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified output path. Raises if it exists, so nothing is ever overwritten or deleted."""
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists; write to a new folder")
    return files.qualify_path(spark, folder)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + path.lstrip("/")
    if not path.startswith("//"):
        return fs.LocalFileSystem(use_mmap=True), uri
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Files on a locally mounted file system are memory-mapped."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


class AtomicFileWriter:
    """Write to a hidden temporary file and rename it when complete, so a failed task leaves no visible partial file.

    The final name must be determined by the content, so that task retries are idempotent.
    """

    def __init__(self, folder: str) -> None:
        self._file_system, self._folder = _resolve_uri(folder)
        self._file_system.create_dir(self._folder)
        self._path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self.stream = self._file_system.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )

    def publish(self, filename: str) -> None:
        """Close the temporary file and rename it to `filename`."""
        self.stream.close()
        self._file_system.move(self._path, f"{self._folder}/{filename}")

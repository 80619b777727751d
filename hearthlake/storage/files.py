"""Path and metadata file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively list the path and size of each file at or under `path`, skipping those Spark treats as hidden."""
    file_system, pattern = resolve_hadoop_path(spark, path)

    def walk(statuses: Iterable[Any]) -> Iterator[tuple[str, int]]:
        for status in statuses:
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from walk(file_system.listStatus(status.getPath()))
            else:
                yield entry_path, status.getLen()

    return walk(file_system.globStatus(pattern) or ())


def fingerprint_files(spark: SparkSession, *paths: str) -> int:
    """Hash the file metadata under `paths` to detect added, deleted or modified files. No content is read."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return (
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and without a trailing slash."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def require_disjoint_paths(
    spark: SparkSession, output: str, others: Iterable[str]
) -> None:
    """Raise `ValueError` if `output` equals, contains or is inside any of `others`, as overwrites would lose data."""
    output_prefix = qualify_path(spark, output) + "/"
    for path in others:
        other_prefix = qualify_path(spark, path) + "/"
        if output_prefix.startswith(other_prefix) or other_prefix.startswith(
            output_prefix
        ):
            raise ValueError(
                f"Results need a folder of their own; {output} overlaps {path}"
            )


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Atomically create a JSON metadata file. Raise `FileExistsError` if it already exists."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON metadata file, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()

"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is kept there outlives any executor, so losing one never costs more than its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from hearthlake.session import run_concurrently
from hearthlake.storage import files

# Name of the directory that holds all of this process's staged data. Unique per process to avoid collisions.
_OWN_FOLDER = f"hearthlake-{uuid.uuid4().hex}"


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="hearthlake-")


def _get_process_scratch_dir(spark: SparkSession) -> str:
    root_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root_dir = _create_local_temp_dir()
    return f"{root_dir.rstrip('/')}/{_OWN_FOLDER}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{_get_process_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to the scratch directory as Parquet and return a DataFrame that reads the written files.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    lets joins be planned from the table's actual size instead of an estimate.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, "staged")
    rows.write.parquet(staging_path, compression=compression)
    return spark.read.schema(rows.schema).parquet(staging_path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, df) for df in tables]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions within a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cleanup_scratch_dir(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call this only after all results are saved elsewhere."""
    file_system, scratch_dir = files.resolve_hadoop_path(
        spark, _get_process_scratch_dir(spark)
    )
    file_system.delete(scratch_dir, True)

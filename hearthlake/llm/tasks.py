"""Helpers for running Arrow functions in Spark tasks over size-bounded chunks of text."""

from __future__ import annotations

import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from hearthlake.llm.words import lengths_to_offsets, run_starts

Item = TypeVar("Item")

# Intermediate arrays are tens of times larger than the input text; this size keeps them in the CPU cache.
SLICE_BYTES = 256 << 10
# Spark defaults to 10,000 rows per Arrow batch, and the JVM and each worker hold several copies of a batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors and set the Arrow batch size limit if it isn't already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, unless it was loaded from a `--py-files` archive."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        # Spark serves the archive from its own directory, including to executors added later, and deletes it on exit.
        staging_dir = Path(SparkFiles.getRootDirectory(), uuid.uuid4().hex)
        staging_dir.mkdir()
        archive_path = staging_dir / f"{package_dir.name}-{staging_dir.name}.zip"
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))
        _shipped_contexts.add(spark.sparkContext)


def slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices covering about `size` bytes of strings or `size` list elements. Values are never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    end_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[1:]
    chunk_starts = np.flatnonzero(run_starts(end_offsets // size)).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(values)])


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each batch once its total weight reaches `limit`."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
) -> Column:
    """Apply `func` to chunks of `columns` as an Arrow UDF. The first column must contain strings or lists.

    Only these columns are sent to Python; the rest of each row stays in the JVM.
    """
    prepare_session(spark)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for chunk in slices(arrays[0]):
                yield func(*(array[chunk] for array in arrays))

    args_struct = struct(
        *(column.alias(f"argument_{i}") for i, column in enumerate(columns))
    )
    return arrow_udf(apply_in_chunks, return_type)(args_struct)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Prepare the session to run this library's code, then apply `func` with `mapInArrow`."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def pack_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of list columns per shard, which is much cheaper to shuffle than individual rows."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_starts = np.flatnonzero(run_starts(shard_ids[order]))
    offsets = pa.array(np.append(shard_starts, len(order)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[shard_starts]].astype(np.int64), **list_columns}
    )


def unpack_shard_column(shard: pa.Table, column_name: str) -> np.ndarray:
    """Flatten one of a shard's packed list columns into a single array of the values from all tasks."""
    return pc.list_flatten(shard[column_name]).to_numpy()

"""Parquet tables backed by a commit log, so that a failed write leaves the previous snapshot readable.

Each write creates a new directory and then a numbered file under `_commits` that lists the active directories.
Committed data is never modified or deleted. Directories not referenced by the latest commit are needed only by
in-flight readers and can be expired once those finish. If two writers race, the second to commit fails.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, pmod
from pyspark.sql.types import StructType

from hearthlake.operators.joins import estimated_bytes, hot_keys, is_hot_key
from hearthlake.session import get_shuffle_partitions, use_utc
from hearthlake.storage import files
from hearthlake.storage.scratch import cached

Note = dict[str, Any]

# The partition name Spark uses for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TARGET_FILE_BYTES = 128 << 20
# Approximate upper bound on the ratio of in-memory size during a sort to Parquet size.
DECOMPRESSION_FACTOR = 16
# Codec for tables that are rewritten on every run and retain old versions until those are expired.
REWRITE_CODEC = "zstd"


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place.

    Spark supports bucketing only through its catalog.
    """
    name = f"spark_catalog.default.hearthlake_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class CommitLogTable:
    """A table directory whose current state is defined by its latest commit."""

    spark: SparkSession
    folder: str

    def last_commit(self) -> Note:
        """Return the latest commit, or an empty dict if there are no commits."""
        path = files.last_glob_match(self.spark, f"{self.folder}/_commits/[0-9]*.json")
        return files.read_metadata(self.spark, path) if path else {}

    def required_commit(self) -> Note:
        """Return the latest commit, or raise `FileNotFoundError` if there are no commits."""
        commit = self.last_commit()
        if not commit:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder}")
        return commit

    def commit(self, last: Note, **updates: Any) -> None:
        """Write the next commit, copying the entries of `last` and applying `updates`."""
        commit_no = last.get("number", -1) + 1
        metadata = {**last, **updates, "number": commit_no}
        files.write_note(
            self.spark, f"{self.folder}/_commits/{commit_no:012d}.json", metadata
        )


class VersionedTable(CommitLogTable):
    """A table that is fully replaced by a new version on every write."""

    def replace(self, df: DataFrame, **metadata: Any) -> DataFrame:
        """Atomically commit `df` and `metadata` as a new version, and return a DataFrame that reads it."""
        last = self.last_commit()
        version = f"version-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.folder}/{version}", compression=REWRITE_CODEC)
        self.commit(last, version=version, schema=df.schema.jsonValue(), **metadata)
        return self.read()

    def data_folder(self) -> str:
        """Return the Parquet directory of the current version, for tools that can't read the commit log."""
        return f"{self.folder}/{self.required_commit()['version']}"

    def read(self) -> DataFrame:
        """Read the current version. Later commits don't affect the returned DataFrame."""
        commit = self.required_commit()
        reader = use_utc(self.spark).read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(f"{self.folder}/{commit['version']}")


@dataclass(frozen=True)
class PartitionedTable(CommitLogTable):
    """A table partitioned by `column` that supports per-partition overwrite, append and compaction.

    Data is stored in `load=<id>/<column>=<value>/`. A commit maps each partition to its loads and their file sizes.
    """

    column: str

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the sizes of the active data files in each partition."""
        partitions = self.last_commit().get("slices", {})
        return {
            name: [size for sizes in loads.values() for size in sizes]
            for name, loads in partitions.items()
        }

    def folders(
        self, commit: Note, include: Collection[str] | None = None
    ) -> list[str]:
        """Return the active directories of all partitions, or only of those in `include`."""
        active = {
            name: loads
            for name, loads in commit.get("slices", {}).items()
            if include is None or name in include
        }
        return [
            f"{self.folder}/load={load}/{self.column}={name}"
            for name, loads in active.items()
            for load in loads
        ]

    def read(
        self,
        schema: StructType,
        include: Collection[str] | None = None,
        commit: Note | None = None,
    ) -> DataFrame:
        """Read all partitions, or only those in `include`, as a plain Parquet scan."""
        folders = self.folders(
            self.last_commit() if commit is None else commit, include
        )
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
        reader = use_utc(self.spark).read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*folders).select(*schema.names)

    def write(
        self,
        last: Note,
        df: DataFrame,
        replacing: Iterable[str] | None,
        bucket_by: tuple[int, str] | None = None,
        **metadata: Any,
    ) -> None:
        """Commit `df` on top of `last`, overwriting the partitions in `replacing` and appending to the rest.

        If `replacing` is None, overwrite every partition present in `df` (dynamic partition overwrite).
        Pass `bucket_by` as (number of buckets, key column) to write the files as a bucketed Spark table.
        """
        load_id = f"l{uuid.uuid4().hex[:12]}"
        folder = f"{self.folder}/load={load_id}"
        writer = df.write.partitionBy(self.column).option("maxRecordsPerFile", 0)
        if bucket_by:
            writer = (
                writer.bucketBy(*bucket_by)
                .sortBy(bucket_by[1])
                .option("compression", REWRITE_CODEC)
            )
            with _temporary_external_table(self.spark) as table:
                writer.saveAsTable(
                    table, "parquet", path=files.qualify_path(self.spark, folder)
                )
        else:
            writer.parquet(folder)
        new_file_sizes: dict[str, list[int]] = {}
        for path, size in files.data_files(self.spark, folder):
            new_file_sizes.setdefault(path.split("/")[-2].partition("=")[2], []).append(
                size
            )
        overwritten = set(new_file_sizes if replacing is None else replacing)
        partitions = {
            name: loads
            for name, loads in last.get("slices", {}).items()
            if name not in overwritten
        }
        partitions |= {
            name: {**partitions.get(name, {}), load_id: sizes}
            for name, sizes in new_file_sizes.items()
        }
        self.commit(last, slices=partitions, **metadata)

    def compact(
        self,
        schema: StructType,
        split_by: Column,
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Compact partitions that have more files than their size requires, assigning rows to files by `split_by`."""
        file_sizes = self.file_sizes()
        last = self.last_commit()
        n_files = {
            name: math.ceil(sum(sizes) / target_bytes)
            for name, sizes in file_sizes.items()
        }
        n_files = {
            name: count
            for name, count in n_files.items()
            if count < len(file_sizes[name])
        }
        if not n_files:
            return
        partition = coalesce(col(self.column).cast("string"), lit(NULL_PARTITION))
        file_no = pmod(
            split_by,
            map_from_arrays(lit(list(n_files)), lit(list(n_files.values())))[partition],
        )
        repartitioned_df = self.read(schema, n_files, last).repartition(
            sum(n_files.values()), self.column, file_no
        )
        self.write(last, repartitioned_df, n_files)


class BucketedTable:
    """A copy-on-write table with one row per `key`, hash-bucketed by that key, for read-heavy workloads.

    A merge rewrites only the affected buckets, so a read is a plain scan. `resolve` reduces all rows
    of a key to one and must be commutative and associative. Each task sorts one bucket, so buckets are
    sized to hold `TARGET_FILE_BYTES` uncompressed, and the table is rebucketed when a merge would grow
    them to more than twice that size.

    The table uses native Spark bucketing, so neither a merge nor a join on the key shuffles the stored rows.
    """

    FIRST_BUCKETS = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._slices = PartitionedTable(spark, folder, "bucket")
        self._key = key
        self._resolve = resolve

    def last_commit(self) -> Note:
        """Return the latest commit, with the metadata accumulated over all merges, or an empty dict if none exists."""
        return self._slices.last_commit()

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._stored(self._slices.required_commit(), None)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `keys_df`, scanning only the matching buckets."""
        last = self._slices.required_commit()
        return self._stored(last, self._touched(keys_df, last["buckets"])).join(
            keys_df, self._key, "left_semi"
        )

    def merge(self, df: DataFrame, **metadata: Any) -> None:
        """Merge `df` into the table, committing it atomically with `metadata`."""
        last = self.last_commit()
        # The size estimate can be far too high, so cap it at one target-size file per shuffle partition.
        added_bytes = min(
            estimated_bytes(df),
            get_shuffle_partitions(df.sparkSession) * TARGET_FILE_BYTES,
        )
        target_buckets = self._buckets_for(
            sum(map(sum, self._slices.file_sizes().values())) + added_bytes
        )
        if not last:
            self._write(
                last,
                self._thinned(df).repartition(target_buckets, self._key),
                target_buckets,
                (),
                metadata,
            )
            return
        buckets = last["buckets"]
        if target_buckets > 2 * buckets or not last.get("clustered"):
            full_df = self._stored(last, None).unionByName(self._thinned(df))
            self._write(
                last,
                full_df.repartition(target_buckets, self._key),
                target_buckets,
                last["slices"],
                metadata,
            )
            return
        with cached(df):
            affected_buckets = self._touched(df, buckets)
            # A union of co-partitioned inputs preserves their partitioning, so `resolve` needs no shuffle.
            # Spark 4.1 assumes this when planning but doesn't enforce it if both inputs are columnar,
            # so an always-true filter forces one input into row-based execution.
            existing_df = self._stored(last, affected_buckets).where(
                self._bucket(buckets) >= 0
            )
            updates_df = self._thinned(df).repartition(buckets, self._key)
            self._write(
                last,
                existing_df.unionByName(updates_df),
                buckets,
                affected_buckets,
                metadata,
            )

    def _thinned(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate hot keys with `resolve` to avoid bucket skew. All other rows are shuffled only once."""
        hot_key_values = hot_keys(df, [self._key])
        if not hot_key_values:
            return df
        is_hot = is_hot_key(hot_key_values, [self._key])
        return df.where(~is_hot).unionByName(self._resolve(df.where(is_hot)))

    def _buckets_for(self, size: int) -> int:
        return max(
            math.ceil(size * DECOMPRESSION_FACTOR / TARGET_FILE_BYTES),
            self.FIRST_BUCKETS,
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(F.hash(self._key), lit(buckets))

    def _touched(self, df: DataFrame, buckets: int) -> set[str]:
        return {
            str(bucket)
            for (bucket,) in df.select(self._bucket(buckets)).distinct().collect()
        }

    def _stored(self, commit: Note, bucket_ids: Collection[str] | None) -> DataFrame:
        spark = self._slices.spark
        schema = StructType.fromJson(commit["schema"])
        paths = [
            folder.removeprefix(f"{self._slices.folder}/")
            for folder in self._slices.folders(commit, bucket_ids)
        ]
        if not paths or not commit.get("clustered"):
            return self._slices.read(schema, bucket_ids, commit)
        pattern = (
            f"{files.qualify_path(spark, self._slices.folder)}/{{{','.join(paths)}}}"
        )
        escaped_pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_external_table(use_utc(spark)) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
                f"OPTIONS (path '{escaped_pattern}', recursiveFileLookup true) "
                f"CLUSTERED BY (`{self._key}`) INTO {commit['buckets']} BUCKETS"
            )
            return spark.table(table)

    def _write(
        self,
        last: Note,
        df: DataFrame,
        buckets: int,
        replacing: Iterable[str],
        metadata: Note,
    ) -> None:
        # Bucketing and `repartition` use the same hash, so input partitioned by key yields one file per bucket.
        merged_df = self._resolve(df)
        layout = {
            "buckets": buckets,
            "clustered": True,
            "schema": merged_df.schema.jsonValue(),
        }
        bucketed_df = merged_df.withColumn("bucket", self._bucket(buckets))
        self._slices.write(
            last, bucketed_df, replacing, (buckets, self._key), **layout, **metadata
        )

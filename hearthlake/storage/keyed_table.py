"""A merge-on-read Parquet table that supports upserts without a full rewrite per batch."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.types import StructType

from hearthlake.operators.joins import estimated_bytes
from hearthlake.operators.picking import latest_per_key
from hearthlake.storage import files
from hearthlake.storage.versions import TARGET_FILE_BYTES

MIN_BUCKETS = 8


def _folder_name(batch_no: int) -> str:
    return f"batch-{batch_no:012d}-{uuid.uuid4().hex[:8]}"


def _union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.withColumn("_batch", lit(index)) for index, df in enumerate(batches)),
    )


@dataclass(frozen=True)
class Commit:
    """A table snapshot after one batch: its data directories, oldest first, and the writer's progress metadata.

    `buckets` is the number of buckets in the base directory, or 0 before the first compaction.
    """

    batch_no: int
    folders: list[str]
    schema: dict[str, Any]
    progress: dict[str, Any]
    buckets: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base directory plus one delta directory per batch.

    Each batch writes a new directory and then a commit file that lists the active directories.
    Committed data is immutable, so a failed batch leaves the previous snapshot readable, and a
    replay of a committed batch is ignored. Once `max_changes` deltas have accumulated, the next
    batch compacts them into a new base. Directories not referenced by the latest commit are needed
    only by in-flight readers and can be expired once those finish.

    The compacted base, the only part that grows with history, is partitioned by a hash of the key and by
    the `sliced_by` columns, which should have low cardinality. Both key lookups and filters on those
    columns therefore benefit from partition pruning.

    For each key, the row from the latest batch wins. This suits streaming, where many small writes
    must be cheap; `BucketedTable` is optimized for reads instead.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    sliced_by: Sequence[str] = ()
    max_changes: int = 32

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or None if there are no commits."""
        path = files.last_glob_match(self.spark, f"{self.folder}/_commits/[0-9]*.json")
        return Commit(**files.read_metadata(self.spark, path)) if path else None

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits don't affect the returned DataFrame."""
        return self._merged(self._batches(self._required_commit()))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `keys_df`, which must have unique keys."""
        batches = self._batches(self._required_commit(), keys_df)
        return self._one_per_key(
            self._matching(_union_batches(batches), keys_df, "semi")
        )

    def upsert(
        self,
        df: DataFrame,
        batch_no: int | None = None,
        progress: dict[str, Any] | None = None,
    ) -> None:
        """Upsert `df`, which must have unique keys.

        Pass `batch_no` to make retries of a batch idempotent. `progress` is committed atomically
        with the data, so the two are always consistent.
        """
        last = self.last_commit()
        next_batch_no = last.batch_no + 1 if last else 0
        if batch_no is None:
            batch_no = next_batch_no
        elif batch_no < next_batch_no:
            return
        name = _folder_name(batch_no)
        df.write.parquet(f"{self.folder}/{name}")
        folders, buckets = (last.folders, last.buckets) if last else ([], 0)
        commit = Commit(
            batch_no, [*folders, name], df.schema.jsonValue(), progress or {}, buckets
        )
        if len(folders) > self.max_changes:
            commit = self._folded(commit)
        files.write_note(
            self.spark, f"{self.folder}/_commits/{batch_no:012d}.json", asdict(commit)
        )

    def _required_commit(self) -> Commit:
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"No table has been stored in {self.folder}")
        return commit

    def _bucket(self, buckets: int) -> Column:
        return pmod(F.hash(*self.keys), lit(buckets))

    def _folded(self, commit: Commit) -> Commit:
        batches = self._batches(commit)
        name = _folder_name(commit.batch_no)
        buckets = max(
            math.ceil(sum(map(estimated_bytes, batches)) / TARGET_FILE_BYTES),
            MIN_BUCKETS,
        )
        # `repartition` uses the same hash as `_bucket`, so each task writes one bucket.
        base_df = (
            self._merged(batches)
            .repartition(buckets, *self.keys)
            .withColumn("key_bucket", self._bucket(buckets))
        )
        base_df.write.partitionBy(*self.sliced_by, "key_bucket").parquet(
            f"{self.folder}/{name}"
        )
        return replace(commit, folders=[name], buckets=buckets)

    def _batches(
        self, commit: Commit, keys_df: DataFrame | None = None
    ) -> list[DataFrame]:
        """Return one DataFrame per directory. If `keys_df` is given, prune a compacted base to those keys' buckets."""
        schema = StructType.fromJson(commit.schema)
        base_df, *deltas = (
            self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
            for name in commit.folders
        )
        if keys_df is not None and "key_bucket" in base_df.columns:
            # Cast to the stored key types, since equal numbers of different types hash differently.
            typed_keys_df = keys_df.select(
                *(col(key).cast(schema[key].dataType) for key in self.keys)
            )
            bucket_rows = (
                typed_keys_df.select(self._bucket(commit.buckets)).distinct().collect()
            )
            base_df = base_df.where(
                col("key_bucket").isin([bucket for (bucket,) in bucket_rows])
            )
        return [base_df.select(*schema.names), *deltas]

    def _one_per_key(self, unioned_df: DataFrame) -> DataFrame:
        return latest_per_key(unioned_df, self.keys, ["_batch"]).drop("_batch")

    def _merged(self, batches: Sequence[DataFrame]) -> DataFrame:
        """Apply the deltas to the base. Only the deltas are deduplicated, which avoids grouping the base by key."""
        base_df, *deltas = batches
        if not deltas:
            return base_df
        latest_df = self._one_per_key(_union_batches(deltas))
        return self._matching(base_df, latest_df, "anti").unionByName(latest_df)

    def _matching(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        # Struct comparison treats null fields as equal, which makes the join null-safe.
        join_key = struct(*self.keys)
        return df.join(
            keys_df.select(join_key.alias("_key")), join_key == col("_key"), how
        )

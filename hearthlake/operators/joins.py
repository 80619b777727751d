"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
and never on the right side of a left join. Most joins here are against an aggregate or one-to-many,
so these operators detect the hot keys first and salt only those. Salting affects only which task
processes a row; the result always matches the unsalted join.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from hearthlake.session import run_concurrently, get_shuffle_partitions
from hearthlake.storage.scratch import materialize

# A table below this on-disk size is safe to broadcast and can't overload a task, regardless of skew.
SMALL_TABLE_BYTES = 4 << 20
# Minimum row count for a hot key, and the sample fraction used to estimate row counts.
HOT_KEY_ROWS = 50_000
PROBED_SHARE = 0.01
# Keys outside the top 1,000 each account for under 0.1% of rows and are shuffled without salting.
MAX_HOT_KEYS = 1000
# Salt buckets per `HOT_KEY_ROWS` rows of a hot key, and the cap on a key's buckets per shuffle task.
SALTS_PER_HOT_KEY = 32
SALTS_PER_TASK = 4


def estimated_bytes(rows: DataFrame) -> int:
    """Return the `explain("cost")` size estimate: on-disk size for a stored table, a loose upper bound after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_exploded(rows: DataFrame) -> bool:
    """Return whether the plan contains an explode, whose extra rows the size estimate ignores."""
    return (
        re.search(r"\bGenerate ", rows._jdf.queryExecution().optimizedPlan().toString())
        is not None
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame is known to fit within `SMALL_TABLE_BYTES`."""
    return estimated_bytes(rows) <= SMALL_TABLE_BYTES and not _is_exploded(rows)


def _is_under_broadcast_threshold(table: DataFrame) -> bool:
    return (
        estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _will_auto_broadcast(table: DataFrame) -> bool:
    """Return whether Spark will broadcast the table automatically, making salting unnecessary."""
    return _is_under_broadcast_threshold(table) and not _is_exploded(table)


def _prevent_unsafe_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would broadcast `df` based on its pre-explode size estimate."""
    return (
        df.hint("merge")
        if _is_under_broadcast_threshold(df) and _is_exploded(df)
        else df
    )


def _collect_hottest_keys(sample_df: DataFrame, max_keys: int) -> list[Row]:
    weight = F.count("*") / (HOT_KEY_ROWS * PROBED_SHARE)
    key_weights = sample_df.groupBy(*sample_df.columns).agg(weight.alias("_weight"))
    return (
        key_weights.where("_weight >= 1")
        .orderBy(desc("_weight"))
        .limit(max_keys)
        .collect()
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Detect hot keys, including nulls, by sampling. `_weight` is the row count in multiples of `HOT_KEY_ROWS`."""
    return (
        []
        if is_small(rows)
        else _collect_hottest_keys(
            rows.select(*keys).sample(PROBED_SHARE, seed=0), MAX_HOT_KEYS
        )
    )


def hot_keys_of_each(rows: DataFrame, keys: Sequence[str]) -> list[list[Row]]:
    """Compute `hot_keys` for each column in a single scan. The columns must have the same type."""
    if is_small(rows):
        return [[] for _ in keys]
    sample_df = (
        rows.select(*keys)
        .sample(PROBED_SHARE, seed=0)
        .unpivot([], list(keys), "column", "value")
    )
    hot = _collect_hottest_keys(sample_df, MAX_HOT_KEYS * len(keys))
    return [
        [
            Row(**{key: value}, _weight=weight)
            for column, value, weight in hot
            if column == key
        ]
        for key in keys
    ]


def is_hot_key(hot: Sequence[Row], keys: Sequence[str]) -> Column:
    """Build a hot key predicate. Columns are tested separately, so composite keys can give harmless false positives."""
    conditions = []
    for key in keys:
        values = {row[key] for row in hot}
        conditions.append(
            when(isnull(key), None in values).otherwise(
                col(key).isin(list(values - {None}))
            )
        )
    return reduce(and_, conditions)


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot: Sequence[Row],
    keys: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `skewed_df` according to weight, and replicate matching `other_df` rows to each bucket.

    The salt hashes the first few non-key columns, to spread rows within an input partition, and the partition ID,
    to spread identical rows from different partitions. Unlike a random salt, it is deterministic across task
    retries. Hashing all columns would prevent column pruning.
    """
    max_salts = SALTS_PER_TASK * get_shuffle_partitions(skewed_df.sparkSession)
    keys_by_salt_count = defaultdict(list)
    for key in hot:
        weight = key.asDict().get("_weight", max_salts)
        keys_by_salt_count[
            min(SALTS_PER_HOT_KEY << round(math.log2(weight)), max_salts)
        ].append(key)
    num_salts = coalesce(
        *(
            when(is_hot_key(group, keys), count)
            for count, group in keys_by_salt_count.items()
        ),
        lit(1),
    )
    non_key_cols = [
        f"`{name}`"
        for name, dtype in skewed_df.dtypes
        if name not in keys and "<" not in dtype
    ]
    salt = pmod(xxhash64(spark_partition_id(), *non_key_cols[:3]), num_salts).cast(
        "int"
    )
    return skewed_df.withColumn(salt_col, salt), other_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence[Row] | None = None,
) -> DataFrame:
    """Perform a left or inner join where `rows` may be skewed on the join keys.

    Detecting hot keys requires an extra scan of `rows`. If that is expensive, pass `hot` computed
    from a cheaper table with the same key distribution.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"Cannot spread a {how} join")
    if _will_auto_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    if hot is None:
        hot = hot_keys(rows, keys)
    if hot:
        rows, table = _salt_join_sides(rows, table, hot, keys, "_salt")
    rows = _prevent_unsafe_broadcast(rows) if how == "inner" else rows
    return rows.join(
        _prevent_unsafe_broadcast(table), [*keys, "_salt"] if hot else list(keys), how
    ).drop("_salt")


def two_sided_skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: Sequence[Sequence[Row]] | None = None,
) -> DataFrame:
    """Perform a left join where either or both sides may be skewed on the join key.

    Detecting hot keys requires an extra scan of both sides. If they are already known, pass them as
    `hot=(hot_left, hot_right)`. Every key in `hot_right` must exist in `right`.
    """
    right = right.where(isnotnull(key))
    if _will_auto_broadcast(right):
        return left.join(right, key, "left")
    if hot is None:
        hot = run_concurrently(
            left.sparkSession, [partial(hot_keys, df, [key]) for df in (left, right)]
        )
    hot_left = hot[0]
    hot_right = [row for row in hot[1] if row[key] is not None]
    if not hot_right:
        return skew_join(left, right, [key], hot=hot_left)
    salt_cols = ["_right_salt"]
    if hot_left:
        salt_cols.append("_left_salt")
        left, right = _salt_join_sides(left, right, hot_left, [key], "_left_salt")
    is_hot_on_right = is_hot_key(hot_right, [key])
    right, left = _salt_join_sides(
        right.withColumn("_matched", lit(True)), left, hot_right, [key], "_right_salt"
    )
    # Right-side hot keys always match in some salt bucket, so drop their unmatched left-side replicas.
    joined = left.join(
        _prevent_unsafe_broadcast(right), [key, *salt_cols], "left"
    ).where(isnotnull("_matched") | ~is_hot_on_right)
    return joined.drop("_matched", *salt_cols)


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join per-group aggregates onto `rows`, avoiding a shuffle when it is safe to broadcast.

    The summary is materialized to measure its size. A small summary is broadcast; one inflated by
    dirty keys falls back to a salted shuffle join.
    """
    summary = materialize(summary)
    if is_small(summary):
        return rows.join(broadcast(summary), list(keys), "left")
    return skew_join(rows, summary, keys)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *figures: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    rows = materialize(rows)
    return skew_join(rows, rows.groupBy(*keys).agg(*figures), keys)

"""Select the first, latest or top N rows per group without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    pmod,
    when,
    xxhash64,
)

from hearthlake.session import get_shuffle_partitions


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[Column]
) -> DataFrame:
    """Return the first row per key, using a row number filter that Spark applies before and after the shuffle.

    Each input partition therefore emits one row per key, regardless of skew. An aggregate would do
    the same, but takes about 50% longer on rows with string columns.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, assuming that rows with the same key are exact duplicates."""
    return _first_row_per_key(df, [key], [asc(key)])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, treating nulls as lowest."""
    return _first_row_per_key(df, keys, map(desc_nulls_last, order_by))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key, sorting nulls last."""
    return _first_row_per_key(df, keys, map(asc_nulls_last, order_by))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group, with their `row_no` and the group's total row count, `group_rows`.

    `order_by` must uniquely identify each row. Each group is hashed into shards, and only the top rows
    of each shard enter the final ranking, so no task has to sort an entire large group.
    """
    shard = pmod(xxhash64(*order_by), lit(get_shuffle_partitions(df.sparkSession)))
    shard_window = Window.partitionBy(*keys, "_shard")
    group_window = Window.partitionBy(*keys)
    candidates = (
        df.withColumn("_shard", shard)
        .withColumn("_shard_no", F.row_number().over(shard_window.orderBy(*order_by)))
        .withColumn("_shard_rows", count("*").over(shard_window))
        .where(col("_shard_no") <= limit)
    )
    ranked = candidates.select(
        *df.columns,
        F.row_number().over(group_window.orderBy(*order_by)).alias("row_no"),
        F.sum(when(col("_shard_no") == 1, col("_shard_rows")))
        .over(group_window)
        .alias("group_rows"),
    )
    return ranked.where(col("row_no") <= limit)

"""Exact deduplication that shuffles only candidate duplicates.

The first pass builds Bloom filters of the text hashes that may be duplicated. In the second pass, rows
that don't match the filter are guaranteed unique and skip the shuffle. The rest are grouped by the
SHA-256 of their text, so a false positive costs an extra shuffled row but never affects the result.

Two texts are equal if they match after collapsing each run of ASCII whitespace to one space. Null and
empty texts are equal. The smallest id in each duplicate group is kept, with null ids sorted last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    regexp_replace,
    replace,
    row_number,
    sha2,
    struct,
    when,
    xxhash64,
)

from hearthlake.llm.bloom import MAX_FILTER_BYTES, might_be_duplicate
from hearthlake.llm.columns import named, sanitize_text, unique_column_name
from hearthlake.operators.joins import join_group_summary
from hearthlake.storage.scratch import materialize

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the whitespace-normalized text, in lowercase hex."""
    # The regex is several times slower than these substring checks, and most texts don't need it.
    single_line = replace(text, lit("\n"), lit(" "))
    has_irregular_whitespace = greatest(
        *(
            single_line.contains(whitespace)
            for whitespace in ("  ", "\t", "\x0b", "\x0c", "\r")
        )
    )
    return sha2(
        when(
            has_irregular_whitespace,
            regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "),
        ).otherwise(single_line),
        256,
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    `keep_id` is the id retained for the row's text, `group_size` counts the rows with that text, and
    `kept` indicates whether the row has that id. Identical rows are all counted and get the same result.
    Other columns are ignored. The text is scanned once; both passes run over the materialized digests.
    """
    digests = materialize(
        docs.select(named(id_col), text_digest(sanitize_text(text_col))).toDF(
            "doc_id", "text_sha256"
        )
    )
    is_candidate = might_be_duplicate(
        digests, xxhash64("text_sha256"), max_filter_bytes
    )
    unique_docs = digests.where(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    candidates = digests.where(is_candidate)
    group_stats = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    candidates_with_stats = join_group_summary(candidates, group_stats, ["text_sha256"])
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return unique_docs.unionByName(candidates_with_stats).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return one row per distinct text, with all columns unchanged.

    Ties on id are broken by a hash of the row, and only one of several identical rows is kept. Each task
    emits only its top-ranked row per text, so a huge duplicate group is never shuffled to one partition.
    `docs` is scanned three times and should be materialized.
    """
    digest_col = unique_column_name(docs, "digest")
    rank_col = unique_column_name(docs, "rank")
    hashed = docs.withColumn(digest_col, text_digest(sanitize_text(text_col)))
    is_candidate = might_be_duplicate(hashed, xxhash64(digest_col), max_filter_bytes)
    row_hash = xxhash64(struct(*map(named, docs.columns)).cast("string"))
    dedup_window = Window.partitionBy(digest_col).orderBy(
        named(id_col).asc_nulls_last(), row_hash
    )
    deduplicated = (
        hashed.where(is_candidate)
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
    )
    return (
        hashed.where(~is_candidate)
        .unionAll(deduplicated.drop(rank_col))
        .drop(digest_col)
    )

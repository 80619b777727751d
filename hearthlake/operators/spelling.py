"""Fuzzy string matching by edit distance, with no false negatives and no all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc,
    bit_xor,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hearthlake.operators.joins import skew_join
from hearthlake.session import get_shuffle_partitions
from hearthlake.storage.scratch import materialize

# Up to this many candidates, direct comparison is cheaper than indexing.
DIRECT_CANDIDATES = 64
# The number of deletion variants is quadratic in string length. Strings over this length can only
# match other long strings, so they are compared directly.
INDEXED_LENGTH = 80


def _prefix_suffix_hashes(texts_with_id: DataFrame) -> DataFrame:
    """Return a 128-bit hash, `frame`, per text `id` and prefix/suffix pair separated by at most one character.

    Each character is hashed with its position, counted from the start in a prefix and from the end in a
    suffix. `frame` is the XOR of those hashes, so running XORs compute all of them in linear time.
    """
    # Append an empty string as an end-of-text sentinel, to cover insertions after the last character.
    chars = posexplode(array_append(split("text", ""), "")).alias("place", "letter")
    repartitioned = texts_with_id.repartition(
        get_shuffle_partitions(texts_with_id.sparkSession), "id"
    )
    chars_df = repartitioned.select("id", F.length("text").alias("length"), chars)
    prefix_window, suffix_window = (
        Window.partitionBy("id")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order_by in (asc("place"), desc("place"))
    )
    substitution_hashes, insertion_hashes = [], []
    for seed in ("first", "second"):
        prefix_char_hash = xxhash64(lit(seed), "letter", "place")
        suffix_char_hash = xxhash64(
            lit(seed), "letter", col("place") - col("length") - 1
        )
        prefix = bit_xor(prefix_char_hash).over(prefix_window)
        suffix = bit_xor(suffix_char_hash).over(suffix_window)
        combined_hash = zeroifnull(prefix).bitwiseXOR(zeroifnull(suffix))
        substitution_hashes.append(combined_hash.alias(seed))
        insertion_hashes.append(combined_hash.bitwiseXOR(suffix_char_hash).alias(seed))
    hashes = chars_df.select(
        "id",
        array(struct(*substitution_hashes), struct(*insertion_hashes)).alias("frames"),
    )
    return hashes.select("id", explode("frames").alias("frame"))


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges whose connected components are exactly the distinct texts linked by chains of single edits.

    Two texts are one edit apart when they share a prefix and a suffix separated by at most one
    character. For each prefix/suffix hash, every text is therefore linked to the one with the lowest ID.
    Only one text per character of the alphabet can share a hash, so groups stay small no matter how
    similar the texts are.
    """
    with_id = materialize(
        texts.toDF("text").withColumn("id", monotonically_increasing_id())
    )
    min_id = F.min("id").over(Window.partitionBy("frame.first", "frame.second"))
    edges = (
        _prefix_suffix_hashes(with_id)
        .select("id", min_id.alias("other_id"))
        .where("id <> other_id")
        .distinct()
    )
    other_texts = with_id.toDF("other_text", "other_id")
    return (
        edges.join(with_id, "id")
        .join(other_texts, "other_id")
        .select("text", "other_text")
    )


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    """Hash every string obtained by deleting up to `max_deletions` characters from `text`."""

    def expand_variant(variant: Column) -> Column:
        # Delete left to right to generate each variant once; the position past the end is a no-op.
        variant_text = variant["text"]
        positions = sequence(variant["place"], F.length(variant_text))
        return transform(
            positions,
            lambda pos: struct(
                concat(left(variant_text, pos), substr(variant_text, pos + 2)).alias(
                    "text"
                ),
                pos.alias("place"),
            ),
        )

    variants = array(struct(text.alias("text"), lit(0).alias("place")))
    for _ in range(max_deletions):
        variants = flatten(transform(variants, expand_variant))
    return array_distinct(
        transform(variants, lambda variant: xxhash64(variant["text"]))
    )


def _blocking_signatures(text: Column, max_edits: int) -> Column:
    """Return blocking signatures. Two texts in the same block share at least one if they are within `max_edits`."""
    is_large_block = col("_crowded")
    length = F.length(text)
    empty_array = array().cast("array<bigint>")
    indexed = when(
        is_large_block & (length <= INDEXED_LENGTH + max_edits),
        _deletion_variants(text, max_edits),
    )
    direct = when(
        ~is_large_block | (length > INDEXED_LENGTH), array(lit(0).cast("bigint"))
    )
    return concat(indexed.otherwise(empty_array), direct.otherwise(empty_array))


def fuzzy_match(
    texts: DataFrame, known_texts: DataFrame, block_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Match each `text` in `texts` to every `known_text` in the same block that is within `max_edits`.

    Both inputs must be deduplicated, and should be materialized because they are read more than once. The
    result has the columns of both plus `edit_distance`. Blocks with few known texts compare all pairs.
    Large blocks compare only texts that share a deletion variant, as all matching pairs do, so the
    cost stays linear in the block size.
    """
    blocks = known_texts.groupBy(*block_keys).agg(
        (count("*") > DIRECT_CANDIDATES).alias("_crowded")
    )

    def with_signatures(df: DataFrame, text: str) -> DataFrame:
        joined = skew_join(df, blocks, block_keys, "inner")
        return joined.select(
            *df.columns,
            explode(_blocking_signatures(col(text), max_edits)).alias("_signature"),
        )

    # Spark's size estimate ignores the explode, so force a sort-merge join to avoid broadcasting either side.
    pairs = with_signatures(texts, "text").join(
        with_signatures(known_texts, "known_text").hint("merge"),
        [*block_keys, "_signature"],
    )
    scored = pairs.drop("_signature").withColumn(
        "edit_distance", levenshtein("text", "known_text", max_edits)
    )
    return scored.where(col("edit_distance") >= 0).distinct()

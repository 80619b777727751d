"""Bloom filters over 64-bit hashes, built in parallel across tasks and probed without a shuffle.

Each hash selects one 64-bit word of the filter and one bit in each of its bytes. During the build, filters
are sharded tables of their non-zero words and grow with the data. For probing, a filter is folded to a
size that suits its entry count, capped at `max_bytes` to bound the broadcast. A saturated filter has a
higher false positive rate, so more rows need the exact check. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col

from hearthlake.llm.tasks import (
    batch_by_weight,
    map_batches,
    pack_by_shard,
    unpack_shard_column,
)
from hearthlake.llm.words import mix, run_starts
from hearthlake.storage.scratch import cached

MAX_FILTER_BYTES = 128 << 20
# Gives a false positive rate of about 1%.
ENTRIES_PER_WORD = 5
SHARD_WORDS = 1 << 20
HASHES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A folded Bloom filter backed by a broadcast array of 64-bit words."""

    words: Broadcast

    def holds(self, hashes: pa.Array) -> pa.Array:
        """Return whether each hash might be in the filter. Intended for use inside a task."""
        values = hashes.to_numpy()
        words = self.words.value
        masks = _bit_masks(values)
        return pa.array(words[values & (len(words) - 1)] & masks == masks)

    def might_hold(self, key_hash: Column) -> Column:
        """Return a boolean column indicating whether `key_hash` might be in the filter."""
        return arrow_udf(lambda hashes: self.holds(hashes), "boolean")(key_hash)


def might_be_duplicate(
    df: DataFrame, key_hash: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate matching every row whose `key_hash` is duplicated in `df`, plus a few false positives.

    Each task builds two filters: bits set at least once and bits set at least twice. These pairs can be
    merged in any order, and only the words of the second filter that could match a probe are kept.
    """
    num_words = _next_power_of_two(df.count())
    num_shards = max(num_words // SHARD_WORDS, 1)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batch_by_weight(batches, len, HASHES_PER_BLOCK):
            hashes = np.concatenate([batch[0].to_numpy() for batch in block])
            word_idx, seen_once, seen_twice = _merged(
                hashes & (num_words - 1), _bit_masks(hashes), np.zeros_like(hashes)
            )
            yield pack_by_shard(
                word_idx % num_shards, word=word_idx, once=seen_once, twice=seen_twice
            )

    def merge_shard(shard: pa.Table) -> pa.Table:
        word_idx, _, seen_twice = _merged(
            *(unpack_shard_column(shard, name) for name in ("word", "once", "twice"))
        )
        can_match = seen_twice.view(np.uint8).reshape(-1, 8).all(axis=1)
        return pa.table({"word": word_idx[can_match], "bits": seen_twice[can_match]})

    packed_schema = "shard long, word array<long>, once array<long>, twice array<long>"
    partial_filters = map_batches(
        df.select(key_hash), build_partial_filters, packed_schema
    )
    with cached(
        partial_filters.groupBy("shard").applyInArrow(
            merge_shard, "word long, bits long"
        )
    ) as duplicate_bits:
        return _folded(
            duplicate_bits,
            min(num_words, _filter_word_count(duplicate_bits.count(), max_bytes)),
        ).might_hold(key_hash)


def build_bloom_filter(
    df: DataFrame, key_hash: Column, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter from the `key_hash` values in `df`."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"word": batch[0], "bits": _bit_masks(batch[0].to_numpy())}
            )

    entries = map_batches(df.select(key_hash), build_entries, "word long, bits long")
    return _folded(entries, _filter_word_count(df.count(), max_bytes))


def _next_power_of_two(number: int) -> int:
    return 1 << max(number - 1, 0).bit_length()


def _filter_word_count(num_entries: int, max_bytes: int) -> int:
    max_words = 1 << max(max_bytes // 8, 1).bit_length() - 1
    return min(_next_power_of_two(num_entries // ENTRIES_PER_WORD + 1), max_words)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    return (
        np.uint8(1) << (mix(hashes.view(np.uint64)).view(np.uint8) & np.uint8(7))
    ).view(np.int64)


def _merged(
    word_idx: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries with the same word index, using a segmented scan whose stride doubles at each step."""
    order = np.argsort(word_idx)
    word_idx = word_idx[order]
    seen_once = seen_once[order]
    seen_twice = seen_twice[order]
    stride = 1
    while (targets := np.flatnonzero(word_idx[:-stride] == word_idx[stride:])).size:
        seen_twice[targets] |= seen_twice[targets + stride] | (
            seen_once[targets] & seen_once[targets + stride]
        )
        seen_once[targets] |= seen_once[targets + stride]
        stride *= 2
    group_starts = run_starts(word_idx)
    return word_idx[group_starts], seen_once[group_starts], seen_twice[group_starts]


def _folded(entries: DataFrame, num_words: int) -> BloomFilter:
    """Fold (word, bits) rows into a filter of `num_words` words and broadcast it."""
    folded = (
        entries.groupBy(col("word").bitwiseAND(num_words - 1))
        .agg(bit_or("bits"))
        .toArrow()
    )
    dense_words = np.zeros(num_words, np.int64)
    dense_words[folded[0].to_numpy()] = folded[1].to_numpy()
    return BloomFilter(entries.sparkSession.sparkContext.broadcast(dense_words))

"""Convert texts to the globally ordered shingle sets used by the prefix-tree join.

Most documents have no near-duplicate, and near-duplicates share long runs of shingles. Three lossless
optimizations exploit this before any sets are compared:

1. Documents with identical sets are deduplicated to one representative.
2. A set is pruned once it provably has too many shingles that occur in no other set.
3. Shingles that occur in exactly the same sets are merged into one token, weighted by their count.

Shingles are identified by a 64-bit hash, and sets by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from hearthlake.llm.bloom import build_bloom_filter
from hearthlake.llm.tasks import (
    batch_by_weight,
    map_batches,
    pack_by_shard,
    apply_arrow_udf,
    slices,
    make_struct_array,
    unpack_shard_column,
)
from hearthlake.llm.words import (
    offsets_to_group_ids,
    lengths_to_offsets,
    run_starts,
    split_on_whitespace,
    window_hashes,
)
from hearthlake.operators.joins import skew_join
from hearthlake.storage.scratch import materialize

SET_KEY = ["set_hash", "set_check"]
# Maximum number of shingles a task sorts at once, on either side of the shuffle.
SHINGLES_PER_SHARD = 1 << 20
MIN_SHARDS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of `shingle_words`-word shingles match if their Jaccard similarity is at least `percent` percent."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be absent from a matching set."""
        return floor(size * (100 - self.percent) / 100)

    def spare_as_smaller(self, size: Column) -> Column:
        """Return the tighter `spare` bound that applies when the other set is at least as large."""
        return floor(size * (100 - self.percent) / (100 + self.percent))


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    n_words = np.diff(words.first)
    hashes, shingle_starts = window_hashes(word_hashes, words.first, width)
    short_indices = np.flatnonzero((n_words > 0) & (n_words < width))
    short_hashes = [
        xxhash.xxh3_64_intdigest(word_hashes[words.first[i] : words.first[i + 1]])
        for i in short_indices
    ]
    hashes = np.insert(
        hashes,
        np.searchsorted(shingle_starts, words.first[short_indices]),
        np.array(short_hashes, np.uint64),
    )
    offsets = lengths_to_offsets(np.maximum(n_words - width + 1, n_words > 0))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = np.flatnonzero(run_starts(hashes, offsets_to_group_ids(offsets)))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def fingerprint_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return n_shingles and `SET_KEY` per doc_id from (doc_id, text) rows, using the largest set for duplicate ids."""
    schema = "n_shingles long, set_hash long, set_check long"
    fingerprint = apply_arrow_udf(
        texts.sparkSession,
        partial(_fingerprint_texts, similarity.shingle_words),
        schema,
        col("text"),
    )
    sets_df = texts.select("doc_id", fingerprint.alias("set"))
    return (
        sets_df.groupBy("doc_id")
        .agg(F.max("set").alias("set"))
        .select("doc_id", "set.*")
    )


def build_ordered_sets(
    texts: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return doc_id, n_shingles and shared tokens (rarest first) for each representative that may have a match.

    A token is (frequency, token, weight): the number of sets containing it, its smallest shingle hash, and the
    number of shingles merged into it. Shingles unique to one set are omitted but still count toward n_shingles.
    """
    candidates_df = materialize(
        _prune_isolated_sets(texts, representatives, similarity)
    )
    postings_df = _build_postings(texts, candidates_df, similarity.shingle_words)
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        count("*").alias("frequency"), bit_xor(xxhash64("doc_id")).alias("holders")
    )
    shared_df = skew_join(
        postings_df,
        shingle_stats_df.where(col("frequency") > 1).hint("shuffle_hash"),
        ["shingle"],
        "inner",
    )
    tokens_df = shared_df.groupBy("doc_id", "frequency", "holders").agg(
        F.min("shingle").alias("token"), count("*").alias("weight")
    )
    sorted_tokens = sort_array(collect_list(struct("frequency", "token", "weight")))
    return (
        tokens_df.groupBy("doc_id")
        .agg(sorted_tokens.alias("tokens"))
        .join(candidates_df.drop(*SET_KEY), "doc_id")
    )


def _hash_sets(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    digests = b"".join(
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _fingerprint_texts(width: int, texts: pa.Array) -> pa.StructArray:
    hashes, offsets = build_shingle_sets(texts, width)
    set_hash, set_check = _hash_sets(hashes, offsets)
    return make_struct_array(
        n_shingles=np.diff(offsets), set_hash=set_hash, set_check=set_check
    )


def _prune_isolated_sets(
    texts: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop sets that provably have too many unique shingles to match any other set.

    A lower bound on the count is enough, so only the low end of the hash range is sampled: about 4/3 of the
    fraction of shingles a matching set may leave unshared. Sets are kept when the bound is inconclusive.
    """
    sample_fraction = min((100 - similarity.percent) / 75 + 0.01, 1.0)
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    total_shingles = representatives.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = max(
        int(total_shingles * sample_fraction) // SHINGLES_PER_SHARD + 1, MIN_SHARDS
    )

    def sample_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for row_slice in slices(batch[0]):
                hashes, offsets = build_shingle_sets(
                    batch[0][row_slice], similarity.shingle_words
                )
                sampled = np.flatnonzero(hashes <= max_hash)
                yield hashes[sampled], np.repeat(
                    _hash_sets(hashes, offsets)[0],
                    np.diff(np.searchsorted(sampled, offsets)),
                )

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batch_by_weight(
            sample_shingles(batches), lambda sample: len(sample[0]), SHINGLES_PER_SHARD
        ):
            hashes, owners = _find_unique_owners(*map(np.concatenate, zip(*block)))
            # Sort by owner so the lists compress well. A 32-bit hash collision can only undercount unique shingles.
            owner_order = np.argsort(owners)
            quotients, shard_ids = np.divmod(hashes[owner_order], np.uint64(n_shards))
            yield pack_by_shard(
                shard_ids, rest=quotients.astype(np.int32), owner=owners[owner_order]
            )

    def count_unique_shingles(shard: pa.Table) -> pa.Table:
        _, owners = _find_unique_owners(
            unpack_shard_column(shard, "rest"), unpack_shard_column(shard, "owner")
        )
        return pa.table(
            np.unique(owners[owners != 0], return_counts=True), ["set_hash", "n_unique"]
        )

    sharded_df = map_batches(
        texts.select("text"),
        shard_shingles,
        "shard long, rest array<int>, owner array<long>",
    )
    counts_df = sharded_df.groupBy("shard").applyInArrow(
        count_unique_shingles, "set_hash long, n_unique long"
    )
    sets_df = representatives.select(
        "set_hash", struct("doc_id", "n_shingles", *SET_KEY).alias("set")
    )
    totals_df = counts_df.groupBy("set_hash").agg(F.sum("n_unique").alias("n_unique"))
    joined_df = (
        sets_df.groupBy("set_hash")
        .agg(collect_list("set").alias("sets"))
        .join(totals_df, "set_hash", "left")
    )
    # If two sets collide on the 64-bit hash, their counts are combined and neither can be safely pruned.
    is_isolated = (F.size("sets") == 1) & (
        col("n_unique") > similarity.spare(col("sets")[0]["n_shingles"])
    )
    return joined_df.where(~is_isolated.eqNullSafe(True)).select(inline("sets"))


def _find_unique_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct hash with the only set that contains it, or with 0 if several sets do."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    is_first = run_starts(hashes)
    unique_owners = owners[is_first]
    unique_owners[np.cumsum(is_first)[run_starts(owners) & ~is_first] - 1] = 0
    return hashes[is_first], unique_owners


def _build_postings(
    texts: DataFrame, candidates_df: DataFrame, width: int
) -> DataFrame:
    """Return (doc_id, shingle) rows for the candidates. A Bloom filter drops nearly all other texts before the join."""
    bloom_filter = build_bloom_filter(candidates_df, xxhash64("doc_id"))

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filtered = batch.filter(bloom_filter.holds(batch["id_hash"]))
            for row_slice in slices(filtered["text"]):
                hashes, offsets = build_shingle_sets(filtered["text"][row_slice], width)
                shingles = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), hashes.view(np.int64)
                )
                set_hash, _ = _hash_sets(hashes, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": filtered["doc_id"][row_slice],
                        "set_hash": set_hash,
                        "shingles": shingles,
                    }
                )

    hashed_df = texts.withColumn("id_hash", xxhash64("doc_id"))
    sets_df = map_batches(
        hashed_df, extract_shingles, "doc_id long, set_hash long, shingles array<long>"
    )
    matched_df = sets_df.join(
        candidates_df.hint("shuffle_hash"), ["doc_id", "set_hash"], "left_semi"
    )
    return matched_df.dropDuplicates(["doc_id", "set_hash"]).select(
        "doc_id", explode("shingles").alias("shingle")
    )

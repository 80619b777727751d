"""Score toxicity with a factorization machine over hashed terms.

Each term has a linear weight and a few latent factors, and each pair of terms in a text contributes the dot
product of their factors. This captures interactions that a linear model cannot, such as an insult that is
only toxic when a group is also mentioned. Terms are words and their byte prefixes, which approximate
stems. The text is the only model input.

Terms that are individually predictive of the label get dedicated features. All others are hashed into a fixed
number of shared features, so terms that only matter in interactions still have latent factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, log, when, xxhash64

from hearthlake.llm.columns import named, sanitize_text
from hearthlake.llm.factorization import FactorizationMachine, as_bitmaps, fit_machine
from hearthlake.llm.tasks import batch_by_weight, map_batches, apply_arrow_udf, slices
from hearthlake.llm.words import run_starts, terms

STEM_BYTES = (4, 6)
TERM_BITS = 40
# Critical value of the likelihood-ratio statistic at p = 0.001.
MIN_EVIDENCE = 10.8
SHARED_FEATURES = 1 << 14
_TERMS_PER_BLOCK = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary of term hashes. Shared features are indexed after the vocabulary."""

    vocabulary: pd.Index
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.machine.probabilities(
                *_feature_pairs(self.vocabulary, texts), len(texts)
            )
        )


def fit_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 50_000,
    max_terms: int = 2000,
    rank: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on the documents that have a binary label in `labels`.

    Up to `max_rows` ids are sampled by hash. Only the sampled ids and labels are broadcast, so no text is
    shuffled. Spark counts all terms in the sample and selects up to `max_terms` of the most predictive as
    dedicated features. The model is then fitted on the sample's distinct sets of dedicated and shared features.
    These are collected one partition at a time and stored as bitmaps. With the defaults, that takes 2.3 KB per
    example and 115 MB for a full sample, regardless of text length.

    Labels with a null id or value are ignored, and ids with multiple labels use the maximum. With no labels or
    only one class, all texts get the same score; with no labels, that score is below 0.5.
    """
    labels_df = labels.select(
        named(id_col).alias("id"),
        (named(label_col).cast("int") > 0).cast("long").alias("label"),
    )
    deduped_labels_df = (
        labels_df.dropna().groupBy("id").agg(F.max("label").alias("label"))
    )
    sampled_labels_df = deduped_labels_df.orderBy(
        xxhash64(lit(seed), "id"), "id"
    ).limit(max_rows)
    train_df = docs_df.select(
        named(id_col).alias("id"), sanitize_text(text_col).alias("text")
    ).join(broadcast(sampled_labels_df), "id")
    vocabulary = _select_discriminative_terms(train_df, max_terms)
    features = apply_arrow_udf(
        docs_df.sparkSession,
        partial(_feature_lists, vocabulary),
        "array<int>",
        col("text"),
    )
    features_df = train_df.select(features.alias("features"), "label")
    examples_df = features_df.groupBy("features").agg(
        F.sum("label").alias("positives"), F.count("*").alias("total")
    )
    train_data = _collect_examples(examples_df, len(vocabulary) + SHARED_FEATURES)
    return ToxicityModel(
        vocabulary,
        fit_machine(*train_data, len(vocabulary), SHARED_FEATURES, rank, seed),
    )


def with_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0) without a shuffle.

    Null or empty text gets the same score as any text with no words. Duplicate rows are preserved.
    """
    scored_df = docs_df.withColumn(
        "score",
        apply_arrow_udf(
            docs_df.sparkSession, model.score, "double", sanitize_text(text_col)
        ),
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term hash) pairs, sorted by row."""
    words = terms(texts)
    stems = [
        words._replace(ends=np.minimum(words.ends, words.starts + size))
        for size in STEM_BYTES
    ]
    # Salt the hashes so a short word doesn't collide with an identically spelled stem.
    hashes = np.array(
        [
            spans.hashes().view(np.int64) + salt
            for salt, spans in enumerate([words, *stems])
        ]
    )
    return _distinct_pairs(words.text_numbers(), hashes & (1 << TERM_BITS) - 1)


def _distinct_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_indices << TERM_BITS | values, axis=None)
    pairs = pairs[run_starts(pairs)]
    return pairs >> TERM_BITS, pairs & (1 << TERM_BITS) - 1


def _feature_pairs(
    vocabulary: pd.Index, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) pairs, sorted by row."""
    row_indices, hashes = _hashed_terms(texts)
    vocab_ids = vocabulary.get_indexer(hashes)
    return _distinct_pairs(
        row_indices,
        np.where(vocab_ids >= 0, vocab_ids, len(vocabulary) + hashes % SHARED_FEATURES),
    )


def _feature_lists(vocabulary: pd.Index, texts: pa.Array) -> pa.ListArray:
    row_indices, features = _feature_pairs(vocabulary, texts)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), features.astype(np.int32))


def _collect_examples(
    examples_df: DataFrame, n_features: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Collect feature bitmaps, positive counts and total counts in an order that is independent of partitioning."""
    bitmap = apply_arrow_udf(
        examples_df.sparkSession,
        partial(as_bitmaps, n_features),
        "binary",
        col("features"),
    )
    bitmaps_df = examples_df.select(
        xxhash64("features"), bitmap.alias("bitmap"), "positives", "total"
    )
    rows = sorted(bitmaps_df.toLocalIterator())
    positives, totals = (
        np.array([row[name] for row in rows], np.int64)
        for name in ("positives", "total")
    )
    return [row.bitmap for row in rows], positives, totals


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_labeled_terms() -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in slices(batch["text"]):
                row_indices, hashes = _hashed_terms(batch["text"][chunk])
                yield hashes << 1 | batch["label"][chunk].to_numpy()[row_indices]

    for block in batch_by_weight(iter_labeled_terms(), len, _TERMS_PER_BLOCK):
        labeled_terms = np.sort(np.concatenate(block))
        starts = np.flatnonzero(run_starts(labeled_terms >> 1))
        counts = {
            "toxic": np.add.reduceat(labeled_terms & 1, starts),
            "total": np.diff(starts, append=len(labeled_terms)),
        }
        yield pa.record_batch({"term": labeled_terms[starts] >> 1, **counts})


def _select_discriminative_terms(train_df: DataFrame, max_terms: int) -> pd.Index:
    """Select the terms most significantly associated with the label, using a likelihood-ratio test (G-test)."""
    n_toxic, n_texts = train_df.agg(count_if(col("label") == 1), F.count("*")).first()
    partial_counts_df = map_batches(
        train_df.select("text", "label"),
        _count_terms,
        "term long, toxic long, total long",
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    toxic, total = col("toxic"), col("total")
    split_log_likelihood = log_likelihood(toxic, total) + log_likelihood(
        n_toxic - toxic, n_texts - total
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_texts))
    )
    top_terms_df = (
        counts_df.where(g_statistic >= MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return pd.Index([row.term for row in top_terms_df.collect()], dtype=np.int64)

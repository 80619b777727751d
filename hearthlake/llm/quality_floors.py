"""Calibrate the minimum compression ratios (floors) to a specific corpus.

General-purpose bounds are wide enough to let through text padded with separators or symbols. Within a corpus,
texts of similar length have similar ratios, so padded text shows up as an outlier. No labels are needed.
Upper bounds are left unchanged, because valid prose with many names and numbers compresses poorly.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log2, when

from hearthlake.llm.columns import sanitize_text
from hearthlake.llm.quality import QualityRules
from hearthlake.llm.tasks import apply_arrow_udf, make_struct_array
from hearthlake.llm.words import mix, split_on_whitespace, window_hashes

LENGTH_BUCKETS_PER_DOUBLING = 4
RATIO_STEPS = 1000
MINHASH_SHINGLE_WORDS = 5
# The input bounds act as a prior worth this many texts per length bucket.
PRIOR_TEXTS = 5
# Minimum relative margin between a fitted floor and the median, however low the variance.
MIN_MARGIN = 0.06
SMOOTHING_WINDOW_BUCKETS = 5
# The median, and one standard deviation above it in a normal distribution.
_QUANTILES = np.array([0.5, 0.841])


def fit_floors(
    docs: DataFrame,
    text_col: str = "text",
    rules: QualityRules = QualityRules(),
    n_stddevs: float = 3.5,
) -> QualityRules:
    """Return `rules` with each length bucket's floor raised to `n_stddevs` standard deviations below its median.

    The fit uses all texts with enough words and a ratio inside the input bands. The standard deviation is
    estimated above the median, where repetitive text can't skew it. Exact duplicates and most near-duplicates
    count once per cluster, and floors are smoothed with a rolling median, so heavy duplication doesn't shift them.
    Sparse buckets stay closer to the input floor; null texts, empty texts and an empty DataFrame have no effect.

    Shuffles at most one narrow row per text and collects a histogram of bounded size. Writing systems compress
    differently, so fit a multi-script corpus one language at a time.
    """
    histogram = _build_ratio_histogram(docs, text_col, rules)
    if histogram.empty:
        return rules
    padding = SMOOTHING_WINDOW_BUCKETS // 2 + 1
    buckets = np.arange(
        histogram.length_class.min() - padding,
        histogram.length_class.max() + padding + 1,
    )
    sizes = np.rint(2 ** (buckets / LENGTH_BUCKETS_PER_DOUBLING)).astype(int)
    min_ratios, max_ratios = rules.band(sizes)
    floors = pd.Series(min_ratios, buckets, copy=True)
    for bucket, bucket_histogram in histogram.sort_values("ratio").groupby(
        "length_class"
    ):
        cum_counts = bucket_histogram.texts.cumsum().to_numpy()
        median, upper_quantile = bucket_histogram.ratio.to_numpy()[
            np.searchsorted(cum_counts, _QUANTILES * cum_counts[-1])
        ]
        floor = median - max(n_stddevs * (upper_quantile - median), MIN_MARGIN * median)
        floors[bucket] += (
            max(floor - floors[bucket], 0)
            * cum_counts[-1]
            / (cum_counts[-1] + PRIOR_TEXTS)
        )
    smoothed = min_ratios + (floors - min_ratios).rolling(
        SMOOTHING_WINDOW_BUCKETS, center=True
    ).median().fillna(0)
    fitted_bands = zip(sizes.tolist(), smoothed.tolist(), max_ratios.tolist())
    out_of_range_bands = (
        band for band in rules.bands if not sizes[0] <= band[0] <= sizes[-1]
    )
    return replace(rules, bands=tuple(sorted([*fitted_bands, *out_of_range_bands])))


def _build_ratio_histogram(
    docs: DataFrame, text_col: str, rules: QualityRules
) -> pd.DataFrame:
    """Count near-duplicate clusters by length_class and ratio. Texts in a cluster (`family`) share a MinHash."""
    schema = "n_bytes long, ratio double, family long, counts boolean"
    stats = apply_arrow_udf(
        docs.sparkSession,
        partial(_compute_text_stats, rules),
        schema,
        sanitize_text(text_col),
    )
    stats_df = docs.select(stats.alias("measured")).select("measured.*")
    length_bucket = (
        F.round(log2("n_bytes") * LENGTH_BUCKETS_PER_DOUBLING)
        .cast("int")
        .alias("length_class")
    )
    avg_ratio = (
        F.round(avg(when(col("counts"), F.round(col("ratio") * RATIO_STEPS))))
        / RATIO_STEPS
    )
    clusters_df = (
        stats_df.groupBy(length_bucket, "family").agg(avg_ratio.alias("ratio")).dropna()
    )
    return (
        clusters_df.groupBy("length_class", "ratio")
        .agg(count("*").alias("texts"))
        .toArrow()
        .to_pandas()
    )


def _compute_text_stats(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    raw_texts = texts.cast(pa.binary()).to_pylist()
    n_bytes = np.fromiter(map(len, raw_texts), np.int64)
    ratio = rules.ratios(raw_texts)
    words = split_on_whitespace(texts)
    shingles, shingle_starts = window_hashes(
        words.hashes(), words.first, MINHASH_SHINGLE_WORDS
    )
    minhash = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        minhash, words.text_numbers()[shingle_starts], mix(shingles).view(np.int64)
    )
    min_ratio, max_ratio = rules.band(n_bytes)
    is_eligible = (
        (np.diff(words.first) >= rules.min_words)
        & (min_ratio <= ratio)
        & (ratio <= max_ratio)
    )
    return make_struct_array(
        n_bytes=n_bytes, ratio=ratio, family=minhash, counts=is_eligible
    )

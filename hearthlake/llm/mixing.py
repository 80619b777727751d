"""Resample a corpus to target weights on several dimensions at once, using iterative proportional fitting (raking).

Spark sums the tokens in each cell, such as one (source, language, topic) combination. Raking scales the
cells to each dimension's target shares in turn until convergence, which preserves the corpus's associations
between dimensions. A cell's sampling rate is its fitted token count divided by its observed count.
Documents are shuffled only if the rate table is too large to broadcast, in which case skewed cells are salted.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from hearthlake.llm.columns import named, unique_column_name
from hearthlake.llm.raking import TOLERANCE, Dimension, rake
from hearthlake.llm.topics import token_count_and_topic
from hearthlake.operators.joins import join_group_summary

# Join keys are hex-encoded, so this sentinel can't collide with a real value.
_NULL_KEY = "null"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperatureWeights:
    """Target weights equal to the observed token counts raised to `exponent`: 1 keeps the shares, 0 makes them uniform.

    Every distinct value, including null, gets its own target.
    """

    exponent: float


# Weights by value. The None key covers null and all unlisted values, which otherwise have weight 0.
Target = Mapping[str | None, float] | TemperatureWeights


@dataclass(frozen=True)
class MixConfig:
    """Target weights for `mix_documents`, and the fraction of tokens to sample."""

    source: Target = TemperatureWeights(0.3)
    lang: Target = TemperatureWeights(0.8)
    topic: Target = TemperatureWeights(0.95)
    budget_share: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class FittedMix:
    """Fitted sampling rates per cell. `gap` is the maximum deviation of an expected share from its target."""

    targets: Mapping[str, Target]
    tokens_col: str
    rates: DataFrame
    budget_share: float
    gap: float


def fit_mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens_col: str,
    budget_share: float,
    max_epochs: float = 1.0,
) -> FittedMix:
    """Fit sampling rates by raking token counts to the per-column `targets`, sampling `budget_share` of all tokens.

    No document is sampled more than `max_epochs` times. A value with too few tokens to meet its target is included in
    full, and the shortfall is redistributed over the column's other values in proportion to their weights. This leaves
    a `gap` and logs a warning, as do conflicting targets, where the first column takes precedence. The budget is missed,
    also with a warning, only if there aren't enough tokens with a positive weight. Targets for values with no tokens are
    dropped and the rest are renormalized. Null and negative token counts are treated as 0.
    """
    keys = _keys(targets)
    dimensions = [
        _build_dimension(key, target) for key, target in zip(keys, targets.values())
    ]
    total_tokens = (
        F.sum(greatest(named(tokens_col), lit(0))).cast("double").alias("tokens")
    )
    cells = (
        docs.groupBy(*(value.alias(key) for key, value in keys.items()))
        .agg(total_tokens)
        .where("tokens > 0")
    )
    rates, sampled_share, gap = rake(cells, dimensions, budget_share, max_epochs)
    if sampled_share < budget_share - TOLERANCE:
        _log.warning(
            "Only %.4f of the tokens can be drawn, not %.4f",
            sampled_share,
            budget_share,
        )
    if gap > TOLERANCE:
        _log.warning(
            "Values are too scarce or targets contradict each other; shares miss them by up to %.4g",
            gap,
        )
    return FittedMix(dict(targets), tokens_col, rates, sampled_share, gap)


def with_sample_counts(
    docs: DataFrame, mix: FittedMix, id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `sample_rate` and `copies`, the expected and actual number of times each row is sampled.

    Sampling hashes the seed, id and token count, so it is deterministic across reruns and duplicate rows are
    kept or dropped together. Null ids are treated like any other id. Cells with no tokens have rate 0.
    """
    keys = _keys(mix.targets)
    rate_col = unique_column_name(docs, "rate")
    packed = docs.select(
        *(value.alias(key) for key, value in keys.items()), struct("*").alias("row")
    )
    with_rates = join_group_summary(packed, mix.rates, list(keys)).select(
        "row.*", col("rate").alias(rate_col)
    )
    uniform = (
        shiftrightunsigned(
            xxhash64(lit(seed), named(id_col), named(mix.tokens_col)), 11
        )
        / 2.0**53
    )
    sample_rate = coalesce(rate_col, lit(0.0))
    sample_cols = {
        "sample_rate": sample_rate,
        "copies": ceil(sample_rate - uniform).cast("int"),
    }
    return with_rates.withColumns(sample_cols).drop(rate_col)


def compute_sampling_plan(
    docs: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Fit the mix and add the `with_sample_counts` columns. Requires doc_id, source, lang, topic and n_tokens."""
    targets = {"source": config.source, "lang": config.lang, "topic": config.topic}
    return with_sample_counts(
        docs, fit_mix(docs, targets, "n_tokens", config.budget_share), seed=config.seed
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Sample rows without replacement according to `config`, leaving their columns unchanged.

    Token count and topic are derived from the text, even if the input already has those columns. `docs` is scanned
    twice, plus once more to detect skewed cells if the rate table is too large to broadcast.
    """
    packed = docs.select(
        "doc_id",
        "source",
        "lang",
        token_count_and_topic(docs).alias("measured"),
        struct("*").alias("row"),
    )
    return (
        compute_sampling_plan(packed.select("*", "measured.*"), config)
        .where(col("copies") > 0)
        .select("row.*")
    )


def _keys(targets: Mapping[str, Target]) -> dict[str, Column]:
    """Build the columns that identify a row's cell. They are never null, so they are safe to use as join keys."""
    keys = {}
    for i, (column, target) in enumerate(targets.items()):
        value = named(column).cast("string")
        if not isinstance(target, TemperatureWeights):
            value = when(
                value.isin([name for name in target if name is not None]), value
            )
        keys[f"dimension_{i}"] = _key(value)
    return keys


def _key(value: Column) -> Column:
    return coalesce(F.hex(value.cast("string")), lit(_NULL_KEY))


def _build_dimension(key: str, target: Target) -> Dimension:
    if isinstance(target, TemperatureWeights):
        return Dimension(key, lit(1.0), target.exponent)
    if any(weight < 0 for weight in target.values()):
        raise ValueError("A target weight can't be negative")
    pairs = [
        (_key(lit(value)), lit(float(weight)))
        for value, weight in {None: 0, **target}.items()
    ]
    return Dimension(
        key, create_map(*(expr for pair in pairs for expr in pair))[col(key)], 0
    )

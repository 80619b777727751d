"""Iterative proportional fitting (raking) of cell totals to a fixed budget, with a cap on each cell's sampling rate.

Each dimension's weights are first converted to feasible marginal targets. Each iteration then scales the cells to
those targets, one dimension at a time. Small tables are fitted in memory; larger ones run the same steps as Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, nullif, when

from hearthlake.operators.joins import join_group_summary, is_small
from hearthlake.storage.scratch import materialize

MAX_ITERATIONS = 300
TOLERANCE = 1e-5
# Conflicting targets make the rates diverge; clipping keeps them positive and finite.
_CLIP_RANGE = (1e-100, 1e100)


class Dimension(NamedTuple):
    """A non-null string column to rake on. Each value's target is proportional to `weight * tokens ** exponent`."""

    key: str
    weight: Column
    exponent: float


def rake(
    cells: DataFrame, dimensions: Sequence[Dimension], budget: float, cap: float
) -> tuple[DataFrame, float, float]:
    """Return the cell keys with their `rate`, the fraction of tokens sampled, and the max deviation from a target share.

    `cells` must have one row per key combination, with a positive `tokens` count. The first dimension takes priority.
    """
    cells = materialize(cells)
    return (_rake_in_memory if is_small(cells) else _rake_in_spark)(
        cells, dimensions, float(budget), float(cap)
    )


def _rake_in_memory(
    cells: DataFrame, dimensions: Sequence[Dimension], budget: float, cap: float
) -> tuple[DataFrame, float, float]:
    table = cells.withColumns(
        {f"{key}_weight": weight for key, weight, _ in dimensions}
    ).toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    constraints = []
    for key, _, exponent in dimensions:
        codes = table[key].combine_chunks().dictionary_encode().indices.to_numpy()
        _, first_indices = np.unique(codes, return_index=True)
        weights = (
            table[f"{key}_weight"].to_numpy()[first_indices]
            * np.bincount(codes, tokens) ** exponent
        )
        constraints.append((codes, weights / (weights.sum() or 1)))
    rates, budget, max_error = _rake(tokens / tokens.sum(), constraints, budget, cap)
    rates_table = table.select([key for key, *_ in dimensions]).append_column(
        "rate", pa.array(rates)
    )
    return cells.sparkSession.createDataFrame(rates_table), budget, max_error


def _rake(
    sizes: np.ndarray,
    constraints: list[tuple[np.ndarray, np.ndarray]],
    budget: float,
    cap: float,
) -> tuple[np.ndarray, float, float]:
    """Return (rates, feasible budget, max error). A constraint is a dimension's (category per cell, target shares)."""
    rates = np.zeros(len(sizes))
    is_eligible = np.all([shares[codes] > 0 for codes, shares in constraints], axis=0)
    sizes, constraints = sizes[is_eligible], [
        (codes[is_eligible], shares) for codes, shares in constraints
    ]
    budget = min(budget, cap * sizes.sum())
    if budget <= 0:
        return rates, 0.0, 0.0
    marginals = []
    for codes, shares in constraints:
        unique_codes, groups = np.unique(codes, return_inverse=True)
        group_sizes = np.bincount(groups, sizes)
        group_rates = _fill(
            group_sizes,
            shares[unique_codes] / group_sizes,
            np.zeros(len(group_sizes), int),
            np.array([budget]),
            cap,
        )
        marginals.append(
            (groups, group_sizes * group_rates, (group_rates >= cap)[groups])
        )
    raw_rates = np.full(len(sizes), float(budget))

    def sum_sampled(groups: np.ndarray, n_groups: int = 0) -> np.ndarray:
        return np.bincount(groups, sizes * np.minimum(raw_rates, cap), n_groups)

    for _ in range(MAX_ITERATIONS):
        for groups, targets, is_capped in reversed(marginals):
            raw_rates = np.where(
                is_capped,
                cap,
                np.clip(
                    raw_rates * (targets / sum_sampled(groups))[groups], *_CLIP_RANGE
                ),
            )
        if all(
            np.abs(sum_sampled(groups) - targets).sum() <= TOLERANCE * budget
            for groups, targets, _ in marginals
        ):
            break
    # Meet the first dimension's targets, and therefore the budget, even if the fit did not converge.
    rates[is_eligible] = raw_rates = _fill(sizes, raw_rates, *marginals[0][:2], cap)
    max_error = max(
        np.abs(sum_sampled(codes, len(shares)) / budget - shares).max()
        for codes, shares in constraints
    )
    return rates, float(budget), float(max_error)


def _fill(
    sizes: np.ndarray,
    rates: np.ndarray,
    groups: np.ndarray,
    targets: np.ndarray,
    cap: float,
) -> np.ndarray:
    """Scale each group's rates to meet its target, redistributing any excess over the cap to its uncapped cells."""
    is_capped = np.zeros(len(rates), bool)
    while True:
        capped_sum = np.bincount(groups, sizes * cap * is_capped)
        uncapped_sum = np.bincount(groups, sizes * rates * ~is_capped)
        factors = np.maximum(
            (targets - capped_sum) / np.where(uncapped_sum > 0, uncapped_sum, 1),
            capped_sum > 0,
        )
        rates = np.where(is_capped, cap, rates * factors[groups])
        if not (rates > cap).any():
            return rates
        is_capped = rates >= cap


def _rake_in_spark(
    cells: DataFrame, dimensions: Sequence[Dimension], budget: float, cap: float
) -> tuple[DataFrame, float, float]:
    """Run the `_rake` algorithm as an aggregation and a join per dimension. Only scalars are collected."""
    keys = [key for key, *_ in dimensions]
    tokens = col("tokens")
    rate = col("rate")
    total_tokens = _total(cells, tokens)
    shares = {}
    eligible_df = cells
    for key, weight, exponent in dimensions:
        weights_df = cells.groupBy(key).agg(
            (F.max(weight) * F.sum(tokens) ** exponent).alias("weight")
        )
        share = col("weight") / (_total(weights_df, col("weight")) or 1)
        shares[key] = materialize(weights_df.select(key, share.alias("share")))
        eligible_df = materialize(
            join_group_summary(eligible_df, shares[key], [key])
            .where("share > 0")
            .drop("share")
        )
    token_budget = min(budget * total_tokens, cap * _total(eligible_df, tokens))
    if token_budget <= 0:
        return eligible_df.select(*keys, lit(0.0).alias("rate")), 0.0, 0.0
    targets = {}
    for key in keys:
        marginal_df = (
            eligible_df.groupBy(key)
            .agg(F.sum(tokens).alias("tokens"))
            .join(shares[key], key)
        )
        marginal_df = marginal_df.withColumns(
            {"rate": col("share") / tokens, "corpus": lit(0), "goal": lit(token_budget)}
        )
        marginal_df = _fill_in_spark(marginal_df, "corpus", cap)
        targets[key] = marginal_df.select(
            key, (tokens * rate).alias("goal"), (rate >= cap).alias("whole")
        )
    rates_df = eligible_df.withColumn("rate", lit(token_budget / total_tokens))

    def sum_sampled(key: str) -> DataFrame:
        return rates_df.groupBy(key).agg(
            F.sum(tokens * least(rate, lit(cap))).alias("drawn")
        )

    scaled_rate = least(
        greatest(rate * col("goal") / col("drawn"), lit(_CLIP_RANGE[0])),
        lit(_CLIP_RANGE[1]),
    )
    next_rate = when(col("whole"), cap).otherwise(scaled_rate).alias("rate")
    abs_error = F.abs(col("drawn") - col("goal"))
    for _ in range(MAX_ITERATIONS):
        for key in reversed(keys):
            joined_df = join_group_summary(
                rates_df, sum_sampled(key).join(targets[key], key), [key]
            )
            rates_df = materialize(joined_df.select(*keys, tokens, next_rate))
        if all(
            _total(sum_sampled(key).join(targets[key], key), abs_error)
            <= TOLERANCE * token_budget
            for key in reversed(keys)
        ):
            break
    rates_df = _fill_in_spark(
        join_group_summary(rates_df, targets[keys[0]], keys[:1]), keys[0], cap
    )
    max_error = F.max(F.abs(coalesce("drawn", lit(0.0)) / token_budget - col("share")))
    errors = [
        shares[key].join(sum_sampled(key), key, "left").agg(max_error).first()[0]
        for key in keys
    ]
    return rates_df.select(*keys, rate), token_budget / total_tokens, max(errors)


def _fill_in_spark(df: DataFrame, key: str, cap: float) -> DataFrame:
    """Run the `_fill` algorithm on a DataFrame with `tokens`, `rate` and per-group `goal` columns."""
    tokens = col("tokens")
    rate = col("rate")
    is_capped = lit(False)
    factor = greatest(
        (col("goal") - col("taken")) / col("free"), (col("taken") > 0).cast("double")
    )
    df = materialize(df)
    while True:
        capped_sum = F.sum(when(is_capped, tokens * cap).otherwise(0.0)).alias("taken")
        uncapped_sum = nullif(F.sum(when(~is_capped, tokens * rate)), lit(0.0)).alias(
            "free"
        )
        joined_df = join_group_summary(
            df, df.groupBy(key).agg(capped_sum, uncapped_sum), [key]
        )
        df = materialize(
            joined_df.withColumn(
                "rate", when(is_capped, cap).otherwise(rate * factor)
            ).drop("taken", "free")
        )
        if df.where(rate > cap).isEmpty():
            return df
        is_capped = rate >= cap


def _total(df: DataFrame, column: Column) -> float:
    return df.agg(F.sum(column)).first()[0] or 0.0

"""Forecast one year of monthly or weekly request counts per location.

    expected requests = annual level per location and category x category seasonality x growth

The level uses the full history: a series' total requests divided by its exposure (time observed).
Seasonality and growth are pooled across locations, since few have enough data for their own estimates.
The model is fitted with aggregations only, so the number of passes is independent of the number of locations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    date_add,
    datediff,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sqrt,
    zeroifnull,
)

from hearthlake.functions.measures import month_index
from hearthlake.storage.scratch import materialize

# Pseudo-count of evenly distributed requests that shrinks seasonality and growth towards a flat prior.
SEASONAL_PRIOR_REQUESTS = 150
# Treat a series as late-starting rather than sparse if its leading zero counts are less likely than this.
LATE_START_P_VALUE = 1e-4
# The 80% prediction interval is a normal approximation combining Poisson noise and this relative model error.
INTERVAL_Z_SCORE = 1.2816
MODEL_ERROR = 0.1

_SEASONALITY_SCHEMA = pa.schema(
    {
        "complaint_category": pa.string(),
        "first_period": pa.int64(),
        "years_from": pa.list_(pa.float64()),
        "ahead": pa.list_(pa.float64()),
    }
)


def _season_shares(counts: pd.Series, periods: int, smoothing: int) -> np.ndarray:
    """Estimate each period's annual share from its median across years since the first request, to resist spikes."""
    counts = counts[counts.cumsum() > 0]
    medians = counts.groupby(counts.index % periods).median().reindex(range(periods))
    medians = (
        medians.fillna(medians.mean()).fillna(0).to_numpy()
        + SEASONAL_PRIOR_REQUESTS / periods
    )
    smoothed = sum(
        np.roll(medians, shift) for shift in range(-smoothing, smoothing + 1)
    )
    return smoothed / smoothed.sum()


def _estimate_seasonality(
    totals: pd.DataFrame, periods: int, smoothing: int
) -> pa.Table:
    """Estimate each category's exposure in years, adjusted for seasonality and growth.

    `ahead` holds the exposure of each forecast period, and `years_from` the total from each past period onward.
    `totals` has one count per category and period, so its size is bounded by the date range. A year with no
    requests is treated as a data gap, and exposure before the gap is inferred from the request rate after it.
    """
    if totals.empty:
        return _SEASONALITY_SCHEMA.empty_table()
    pivoted = totals.pivot(
        index="period", columns="complaint_category", values="count"
    ).fillna(0)
    start_period = pivoted.index[np.diff(pivoted.index, prepend=-np.inf) > periods][-1]
    contiguous = pivoted.reindex(
        range(start_period, pivoted.index[-1] + 1), fill_value=0
    )
    period_totals = contiguous.sum(axis=1).to_numpy() + SEASONAL_PRIOR_REQUESTS
    growth = (
        np.median(period_totals[periods:] / period_totals[:-periods])
        if len(period_totals) > periods
        else 1.0
    )
    rows = []
    for category, counts in contiguous.items():
        shares = _season_shares(counts, periods, smoothing)
        period_ranges = counts.index.to_numpy(), np.arange(periods)
        past_exposure, future_exposure = (
            shares[idx % periods] * growth ** (idx / periods) for idx in period_ranges
        )
        remaining_exposure = past_exposure[::-1].cumsum()[::-1]
        total_exposure = (
            remaining_exposure[0] * pivoted.values.sum() / contiguous.values.sum()
        )
        rows.append(
            (
                category,
                start_period - 1,
                [total_exposure, *remaining_exposure],
                future_exposure,
            )
        )
    return pa.table(list(zip(*rows)), schema=_SEASONALITY_SCHEMA)


def _forecast(
    requests: DataFrame,
    location_col: str,
    group_cols: Sequence[str],
    period: Column,
    periods: int,
    smoothing: int,
) -> DataFrame:
    """Fit on all negative periods and return `actual` and `forecast` for periods 0 to `periods` - 1."""
    counts = materialize(
        requests.dropna(subset=[location_col, "created_at"])
        .groupBy(location_col, "complaint_category", period.alias("period"))
        .count()
    )
    history = counts.where(col("period") < 0)
    totals = history.groupBy("complaint_category", "period").agg(
        F.sum("count").alias("count")
    )
    seasonality = counts.sparkSession.createDataFrame(
        _estimate_seasonality(totals.toArrow().to_pandas(), periods, smoothing)
    )
    total_exposure = col("years_from")[0]
    active_exposure = get(
        "years_from", greatest(col("start") - col("first_period"), lit(0)).cast("int")
    )
    pre_start_weight = least(
        F.pow(active_exposure / total_exposure, "total") / LATE_START_P_VALUE, lit(1.0)
    )
    level = col("total") / (
        active_exposure + pre_start_weight * (total_exposure - active_exposure)
    )
    forecasts = (
        history.groupBy(location_col, "complaint_category")
        .agg(F.sum("count").alias("total"), F.min("period").alias("start"))
        # Safe to broadcast: one row for each of the 18 categories.
        .join(broadcast(seasonality), "complaint_category")
        .select(
            location_col,
            "complaint_category",
            level.alias("level"),
            posexplode("ahead").alias("period", "share"),
        )
        .withColumn("forecast", col("level") * col("share"))
    )
    return (
        forecasts.unionByName(
            counts.where(col("period") >= 0), allowMissingColumns=True
        )
        .groupBy(*group_cols, "period")
        .agg(
            zeroifnull(F.sum("count")).alias("actual"),
            F.sum("forecast").alias("forecast"),
        )
        .where(isnotnull("forecast"))
    )


def forecast_monthly_by_borough(requests: DataFrame, first_month: date) -> DataFrame:
    """Forecast 12 months from the month of `first_month` for each borough and category with prior requests."""
    group_cols = ["borough", "complaint_category"]
    start = lit(first_month.replace(day=1))
    month_offset = month_index("created_at") - month_index(start)
    forecasts = _forecast(
        requests, "borough", group_cols, month_offset, periods=12, smoothing=0
    )
    return forecasts.select(
        *group_cols,
        add_months(start, "period").alias("month_start"),
        "actual",
        "forecast",
    )


def forecast_weekly_by_zip(requests: DataFrame, first_week: date) -> DataFrame:
    """Forecast 52 weeks starting on `first_week`, with 80% prediction intervals, per ZIP code with prior requests."""
    start = lit(first_week)
    forecast = col("forecast")
    week_offset = floor(datediff("created_at", start) / 7).cast("int")
    margin = INTERVAL_Z_SCORE * sqrt(forecast + F.pow(MODEL_ERROR * forecast, 2))
    return _forecast(
        requests, "zip", ["zip"], week_offset, periods=52, smoothing=2
    ).select(
        "zip",
        date_add(start, 7 * col("period")).alias("week_start"),
        "actual",
        forecast,
        greatest(forecast - margin, lit(0.0)).alias("lower_bound"),
        (forecast + margin).alias("upper_bound"),
    )

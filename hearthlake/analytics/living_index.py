"""Livability and affordability scores from 0 to 100 for buildings and neighbourhoods.

Each metric is normalized to [0, 1] on a fixed scale, and the score is the weighted mean of the non-null
values. Unlike percentiles, fixed scales keep scores comparable across refreshes and ensure that
improving any metric always raises the score.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from hearthlake.functions.measures import building_age
from hearthlake.functions.parsing import lot_key, whole_number, zip_code
from hearthlake.operators.ordered import with_rank

WEIGHTS = {
    "requests_per_unit": 40,
    "mean_resolution_time": 25,
    "building_age": 10,
    "affordable_share": 25,
}
# For lower-is-better metrics, the value that normalizes to 0.5: one request per unit, 14 days, 75 years.
HALF_SCORE_VALUES = {
    "requests_per_unit": 1.0,
    "mean_resolution_time": 14.0,
    "building_age": 75.0,
}


def _score_metric(metric: str) -> Column:
    if metric in HALF_SCORE_VALUES:
        return HALF_SCORE_VALUES[metric] / (HALF_SCORE_VALUES[metric] + col(metric))
    return col(metric)


def with_score(df: DataFrame) -> DataFrame:
    """Add a `score` column computed from the `WEIGHTS` metrics present in `df`."""
    weights = {
        metric: weight for metric, weight in WEIGHTS.items() if metric in df.columns
    }
    weighted_sum = sum(
        zeroifnull(weight * _score_metric(metric)) for metric, weight in weights.items()
    )
    total_weight = sum(
        when(isnull(metric), 0).otherwise(weight) for metric, weight in weights.items()
    )
    return df.withColumn("score", 100 * (weighted_sum / total_weight))


def _with_metrics(
    df: DataFrame,
    requests: DataFrame,
    affordable: DataFrame,
    key_col: str,
    key_expr: Column,
) -> DataFrame:
    """Return rows of `df` with `units` > 0, with metrics added. `key_expr` derives the join key from `affordable`."""
    request_stats = requests.groupBy(key_col).agg(
        count("*").alias("requests"),
        avg("resolution_time").alias("mean_resolution_time"),
    )
    subsidised_units = (
        affordable.distinct()
        .groupBy(key_expr.alias(key_col))
        .agg(F.sum(whole_number("total_units")).alias("subsidised"))
    )
    units = col("units")
    affordable_share = zeroifnull("subsidised") / units
    return (
        df.where(units > 0)
        .join(request_stats, key_col, "left")
        .join(subsidised_units, key_col, "left")
        .withColumn("requests_per_unit", zeroifnull("requests") / units)
        .withColumn(
            "affordable_share", least(greatest(affordable_share, lit(0.0)), lit(1.0))
        )
    )


def score_lots(
    facts: DataFrame, lots: DataFrame, affordable: DataFrame, as_of: date
) -> DataFrame:
    """Score every lot with residential units."""
    lot_units = lots.select(
        "lot_key", "units", building_age("yearbuilt", as_of).alias("building_age")
    )
    return with_score(
        _with_metrics(lot_units, facts, affordable, "lot_key", lot_key("bbl")).select(
            "lot_key", *WEIGHTS
        )
    )


def score_zips(
    requests: DataFrame, lots: DataFrame, affordable: DataFrame
) -> DataFrame:
    """Score and rank every zip code with residential units. Includes unvalidated requests and ignores building age."""
    zip_units = (
        lots.where(isnotnull("zip")).groupBy("zip").agg(F.sum("units").alias("units"))
    )
    metrics = _with_metrics(
        zip_units, requests, affordable, "zip", zip_code("postcode")
    )
    scored = with_score(
        metrics.select(
            "zip",
            "units",
            "requests_per_unit",
            "mean_resolution_time",
            "affordable_share",
        )
    )
    return with_rank(scored, "score", "zip_rank").withColumn(
        "zip_rank", col("zip_rank").cast("int")
    )

"""Percentiles and survival curves for request resolution time.

Resolution times in days are small integers, so the exact reports are computed from a histogram and
never sort individual requests.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    percentile_approx,
    product,
    unix_micros,
    when,
)

from hearthlake.functions.measures import start_of_day

PERCENTILES = (50, 90, 99)


def compute_exact_percentiles(requests: DataFrame) -> DataFrame:
    """Compute the `PERCENTILES` and maximum of resolution days per borough and category, without interpolation."""
    window = Window.partitionBy("borough", "complaint_category")
    days = col("resolution_time")
    cumulative_count = col("reached")
    resolved_count = col("resolved")
    histogram = (
        requests.where(days.isNotNull())
        .groupBy("borough", "complaint_category", days)
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(window.orderBy(days)),
                "resolved": F.sum("count").over(window),
            }
        )
    )
    return histogram.groupBy("borough", "complaint_category", "resolved").agg(
        *(
            F.min(when(100 * cumulative_count >= p * resolved_count, days)).alias(
                f"p{p}_days"
            )
            for p in PERCENTILES
        ),
        F.max(days).alias("max_days"),
    )


def compute_approx_percentiles(
    requests: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the `PERCENTILES` of resolution hours per zip code to within `rank_error`, using mergeable sketches."""
    resolution_hours = (unix_micros("closed_at") - unix_micros("created_at")) / 3.6e9
    quantiles = percentile_approx(
        resolution_hours, [p / 100 for p in PERCENTILES], round(1 / rank_error)
    )
    resolved_by_zip = requests.where(isnotnull("resolution_time")).groupBy("zip")
    return resolved_by_zip.agg(
        count("*").alias("resolved"), quantiles.alias("hours")
    ).select(
        "zip",
        "resolved",
        *(col("hours")[i].alias(f"p{p}_hours") for i, p in enumerate(PERCENTILES)),
    )


def compute_survival_curve(requests: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier probability that a request is still open after a given number of days, per category.

    Requests still open at the start of `as_of` are right-censored at their observed duration.
    """
    created_at = col("created_at")
    closed_at = col("closed_at")
    observed = requests.where(
        (created_at < start_of_day(as_of))
        & (closed_at.isNull() | (closed_at >= created_at))
    )
    is_closed = closed_at < start_of_day(as_of)
    days_observed = datediff(lit(as_of - timedelta(days=1)), created_at)
    histogram = observed.groupBy(
        "complaint_category",
        when(is_closed, col("resolution_time"))
        .otherwise(days_observed)
        .alias("days_open"),
    ).agg(count("*").alias("ended"), count_if(is_closed).alias("closed"))

    category_window = Window.partitionBy("complaint_category")
    survival_probability = product(1 - col("closed") / col("at_risk")).over(
        category_window.orderBy("days_open")
    )
    return (
        histogram.withColumn(
            "at_risk", F.sum("ended").over(category_window.orderBy(desc("days_open")))
        )
        .where(col("closed") > 0)
        .select(
            "complaint_category",
            "days_open",
            "at_risk",
            "closed",
            survival_probability.alias("share_open"),
        )
    )

"""Complaint volume over time.

Each report pre-aggregates by day or month, so window partitions hold at most one row per calendar day
regardless of a borough's or zip code's request volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from hearthlake.functions.measures import month_index
from hearthlake.storage.scratch import materialize


def count_monthly_requests(requests: DataFrame) -> DataFrame:
    """Count requests per borough, category and `month_start`. Months with no requests are omitted."""
    month = trunc("created_at", "month").alias("month_start")
    dated_requests = requests.where(isnotnull("created_at"))
    return dated_requests.groupBy("borough", "complaint_category", month).agg(
        count("*").alias("requests")
    )


def compute_monthly_trend(requests: DataFrame) -> DataFrame:
    """Extend `count_monthly_requests` with year-over-year change and a trailing total over 12 calendar months."""
    month_window = Window.partitionBy("borough", "complaint_category").orderBy(
        month_index("month_start")
    )
    prior_year = col("prior_year_requests")
    return (
        count_monthly_requests(requests)
        .withColumn(
            "prior_year_requests",
            zeroifnull(F.sum("requests").over(month_window.rangeBetween(-12, -12))),
        )
        .withColumn("yoy_change", try_divide(col("requests") - prior_year, prior_year))
        .withColumn(
            "trailing_year_requests",
            F.sum("requests").over(month_window.rangeBetween(-11, 0)),
        )
    )


def detect_daily_spikes(
    requests: DataFrame, baseline_days: int = 28, factor: int = 3, min_requests: int = 5
) -> DataFrame:
    """Find days when a zip code's request count exceeds `factor` times its daily mean over the prior `baseline_days`."""
    baseline_window = (
        Window.partitionBy("zip")
        .orderBy(unix_date("created_day"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_count = col("requests")
    baseline_total = col("earlier")
    return (
        requests.dropna(subset=["zip", "created_at"])
        .groupBy("zip", to_date("created_at").alias("created_day"))
        .agg(count("*").alias("requests"))
        .withColumn("earlier", zeroifnull(F.sum(daily_count).over(baseline_window)))
        .where(
            (daily_count >= min_requests)
            & (daily_count * baseline_days > baseline_total * factor)
        )
        .withColumn("baseline", baseline_total / baseline_days)
        .withColumn("spike_ratio", try_divide(daily_count, col("baseline")))
        .drop("earlier")
    )


def compute_open_backlog(requests: DataFrame, end_date: date) -> DataFrame:
    """Count requests opened, closed and still open per borough and day, from the first request through `end_date`."""
    created_at = col("created_at")
    closed_at = col("closed_at")
    valid_requests = requests.where(
        created_at.isNotNull() & (closed_at.isNull() | (closed_at >= created_at))
    )
    event_counts = materialize(
        valid_requests.select(
            "borough",
            to_date(created_at).alias("opened"),
            to_date(closed_at).alias("closed"),
        )
        .unpivot("borough", ["opened", "closed"], "movement", "report_day")
        .groupBy("borough", "report_day")
        .agg(
            *(
                count_if(col("movement") == event_type).alias(event_type)
                for event_type in ("opened", "closed")
            )
        )
    )
    start_date = col("first_day")
    date_range = when(start_date <= end_date, sequence(start_date, lit(end_date)))
    date_spine = (
        event_counts.select("borough")
        .distinct()
        .withColumn("first_day", event_counts.agg(F.min("report_day")).scalar())
        .select("borough", explode(date_range).alias("report_day"))
    )
    daily_counts = (
        date_spine.unionByName(
            event_counts.where(col("report_day") <= end_date), allowMissingColumns=True
        )
        .groupBy("borough", "report_day")
        .agg(
            *(
                zeroifnull(F.sum(event_type)).alias(event_type)
                for event_type in ("opened", "closed")
            )
        )
    )
    cumulative_window = Window.partitionBy("borough").orderBy("report_day")
    return daily_counts.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )

"""Reports per tax lot.

A single housing complex can account for a large share of all requests, so requests are aggregated
per lot before any join to avoid skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring,
    to_date,
    trunc,
    try_divide,
    unix_seconds,
    upper,
    when,
    zeroifnull,
)

from hearthlake.functions.codes import is_emergency
from hearthlake.functions.measures import start_of_day
from hearthlake.functions.parsing import export_date, export_time, lot_key
from hearthlake.operators.ordered import OrderedGroups, last_before, with_row_number
from hearthlake.storage.scratch import materialize


def with_request_stats(lots: DataFrame, facts: DataFrame) -> DataFrame:
    """Add each lot's `requests` and `resolved` counts and total resolution `days`, all 0 for lots with no requests."""
    request_stats = facts.groupBy("lot_key").agg(
        count("*").alias("requests"),
        count("resolution_time").alias("resolved"),
        F.sum("resolution_time").alias("days"),
    )
    return lots.join(request_stats, "lot_key", "left").fillna(
        0, ["requests", "resolved", "days"]
    )


def compute_landuse_age_rates(facts: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute requests per 100 residential units by land use and decade built, including lots with no requests."""
    decade = (col("yearbuilt") - col("yearbuilt") % 10).alias("decade_built")
    totals = (
        with_request_stats(lots, facts)
        .groupBy("landuse_category", decade)
        .agg(
            count("*").alias("lot_count"),
            count_if(col("requests") > 0).alias("lots_with_requests"),
            F.sum(zeroifnull("units")).alias("units"),
            F.sum("requests").alias("requests"),
        )
    )
    return totals.withColumn(
        "requests_per_100_units", try_divide(100 * col("requests"), col("units"))
    )


def worst_lots(facts: DataFrame, lots: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each borough's `top_n` lots by request count, with their open request count and most frequent category."""
    lot_stats = (
        facts.groupBy("lot_key", "complaint_category")
        .agg(
            count("*").alias("requests"),
            count_if(isnull("closed_at")).alias("open_requests"),
        )
        .groupBy("lot_key")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("open_requests").alias("open_requests"),
            min_by(
                "complaint_category", struct(-col("requests"), "complaint_category")
            ).alias("top_category"),
        )
    )
    # Spark also applies the row_number limit before the shuffle, so each task emits only its top rows per borough.
    rank = row_number().over(
        Window.partitionBy("borough").orderBy(desc("requests"), "lot_key")
    )
    ranked = (
        lots.join(lot_stats, "lot_key")
        .withColumn("lot_rank", rank)
        .where(col("lot_rank") <= top_n)
    )
    return ranked.select(
        "lot_key",
        "borough",
        "lot_rank",
        "address",
        "units",
        "requests",
        "open_requests",
        "top_category",
    )


def compute_category_cooccurrence(facts: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for pairs of categories reported at the same lot in the same month.

    A lot-month has at most 18 categories. Lot-months are aggregated by category set first,
    so pairs are generated once per distinct set rather than once per building.
    """
    category_sets = materialize(
        facts.dropna(subset=["lot_key", "created_at"])
        .groupBy("lot_key", trunc("created_at", "month"))
        .agg(sort_array(collect_set("complaint_category")).alias("mix"))
        .groupBy("mix")
        .agg(count("*").alias("months"))
    )
    category_a = col("category_a")
    category_b = col("category_b")
    # Self-pairs give each category's marginal count.
    marginal_count = when(category_a == category_b, col("both_count"))
    pairs = (
        category_sets.withColumn("category_a", explode("mix"))
        .withColumn("category_b", explode("mix"))
        .groupBy(category_a, category_b)
        .agg(F.sum("months").alias("both_count"))
        .withColumn(
            "a_count", F.max(marginal_count).over(Window.partitionBy(category_a))
        )
        .withColumn(
            "b_count", F.max(marginal_count).over(Window.partitionBy(category_b))
        )
        .where(category_a < category_b)
    )
    total_lot_months = category_sets.agg(F.sum("months")).scalar()
    return pairs.withColumn(
        "lift", col("both_count") / col("a_count") * total_lot_months / col("b_count")
    )


def find_repeat_complaints(facts: DataFrame, within_hours: int = 720) -> DataFrame:
    """Return requests opened at most `within_hours` after the most recent closure for the same lot and category.

    Open and close events are combined into one timeline, and each open event looks up the preceding close
    event. This needs one sort and no self-join, and a skewed lot's timeline is split across tasks.
    """
    group_cols = ["lot_key", "complaint_category"]
    event_times = array(
        "created_at", when(isnotnull("resolution_time"), col("closed_at"))
    )
    events = (
        facts.where(isnotnull("lot_key"))
        .select(
            *group_cols, "unique_key", posexplode(event_times).alias("is_closing", "at")
        )
        .withColumn("is_closing", col("is_closing").cast("boolean"))
        .where(isnotnull("at"))
    )
    # On timestamp ties, opens sort first so only strictly earlier closes match. The smallest key sorts last and wins.
    timeline = OrderedGroups.of(
        events, group_cols, ["at", "is_closing", desc("unique_key")]
    )
    close_event = when(col("is_closing"), struct("at", "unique_key"))
    gap = unix_seconds("at") - unix_seconds("previous.at")
    return (
        timeline.with_running(previous=last_before(close_event))
        .rows()
        .where(~col("is_closing") & (gap <= 3600 * within_hours))
        .select(
            "unique_key",
            *group_cols,
            col("previous.unique_key").alias("previous_key"),
            gap.alias("gap_seconds"),
        )
    )


def compare_before_after_completion(
    facts: DataFrame, affordable: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count each lot's requests in the 365 days before and after its first subsidised building was completed.

    The completion date belongs to the after period. `fully_observed` is true when both periods fall within
    `start_date` to `end_date`, the date range covered by `facts`.
    """
    completions = (
        affordable.groupBy(lot_key("bbl").alias("lot_key"))
        .agg(F.min(export_date("building_completion_date")).alias("completed_on"))
        .dropna()
    )
    daily_counts = facts.groupBy("lot_key", to_date("created_at").alias("day")).count()
    day_offset = datediff("day", "completed_on")
    counts = (
        completions.join(daily_counts, "lot_key", "left")
        .groupBy("lot_key", "completed_on")
        .agg(
            F.sum(when(day_offset.between(-365, -1), col("count")).otherwise(0)).alias(
                "requests_before"
            ),
            F.sum(when(day_offset.between(0, 364), col("count")).otherwise(0)).alias(
                "requests_after"
            ),
        )
    )
    is_observed = (date_sub("completed_on", 365) >= start_date) & (
        date_add("completed_on", 364) <= end_date
    )
    return counts.withColumn("fully_observed", is_observed)


def rank_priority_zones(
    inspections: DataFrame, known_lots: DataFrame, as_of: date
) -> DataFrame:
    """Rank each borough's tax blocks by open emergencies, then by total open problems, on the `as_of` date."""
    open_problems = (
        inspections.where(upper("problem_status") == "OPEN")
        .select(
            "problem_id",
            lot_key("bbl").alias("lot_key"),
            is_emergency("problem_type").alias("emergency"),
            export_time("received_date").alias("received_at"),
        )
        .dropDuplicates(["problem_id"])
        .where(col("received_at") < start_of_day(as_of))
    )
    lot_stats = open_problems.groupBy("lot_key").agg(
        count("*").alias("problems"),
        count_if("emergency").alias("emergencies"),
        F.min("received_at").alias("oldest"),
    )
    zones = (
        lot_stats.join(known_lots, "lot_key", "left_semi")
        .groupBy(
            substring("lot_key", 1, 6).alias("zone"),
            substring("lot_key", 1, 1).alias("borough_digit"),
        )
        .agg(
            F.sum("problems").alias("open_problems"),
            F.sum("emergencies").alias("open_emergencies"),
            count("*").alias("lots_affected"),
            datediff(lit(as_of), F.min("oldest")).alias("oldest_days"),
        )
    )
    priority_order = [desc("open_emergencies"), desc("open_problems"), "zone"]
    ranked = with_row_number(zones, ["borough_digit"], priority_order, "priority")
    return ranked.withColumn("priority", col("priority").cast("int"))

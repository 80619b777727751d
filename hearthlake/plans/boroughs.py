"""Borough statistics over master rows, as standalone reports and as a combined profile joined onto Silver.

The statistics are computed from partial aggregates (totals), each covering master rows of one `borough` and
`complaint_category`. `rows` and `validated` count all rows and validated rows, `days` and `resolved` are the
sum and count of resolution times, and `years` and `aged` are the sum and count of building ages. Volume is
grouped by the raw borough value; all other metrics by the upper-cased borough.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    desc,
    isnotnull,
    lit,
    try_divide,
    upper,
    when,
)

from hearthlake.functions.measures import building_age, resolution_days
from hearthlake.functions.parsing import whole_number
from hearthlake.operators.joins import join_group_summary
from hearthlake.operators.ordered import with_row_number

TOP_CATEGORIES = 5


def with_measures(master: DataFrame, as_of: date) -> DataFrame:
    """Parse `yearbuilt` as an integer and add `resolution_time` and `building_age`."""
    return master.withColumn("yearbuilt", whole_number("yearbuilt")).withColumns(
        {
            "resolution_time": resolution_days(
                "created_date_stand", "closed_date_stand"
            ),
            "building_age": building_age("yearbuilt", as_of),
        }
    )


def row_totals(measures_df: DataFrame) -> DataFrame:
    """Convert each row returned by `with_measures` to a single-row partial aggregate."""
    return measures_df.select(
        "borough",
        "complaint_category",
        lit(1).alias("rows"),
        col("validation").alias("validated"),
        col("resolution_time").alias("days"),
        isnotnull("resolution_time").cast("int").alias("resolved"),
        col("building_age").alias("years"),
        isnotnull("building_age").cast("int").alias("aged"),
    )


def _upper_borough() -> Column:
    return upper("borough").alias("borough")


def _mean(sum_col: str, count_col: str) -> Column:
    return try_divide(F.sum(sum_col), F.sum(count_col))


def borough_volume(totals: DataFrame) -> DataFrame:
    """Count all rows and inspection-validated rows per raw borough value."""
    return totals.groupBy("borough").agg(
        F.sum("rows").alias("total_complaints"),
        F.sum("validated").alias("validated_complaints"),
        _mean("validated", "rows").alias("validation_rate"),
    )


def avg_resolution(totals: DataFrame) -> DataFrame:
    """Compute the mean resolution time in days for each borough with at least one resolved complaint."""
    averages = totals.groupBy(_upper_borough()).agg(
        F.sum("resolved").alias("resolved_rows"),
        _mean("days", "resolved").alias("avg_resolution_time"),
    )
    return averages.where(col("resolved_rows") > 0)


def avg_building_age(totals: DataFrame) -> DataFrame:
    """Compute the mean building age per borough, weighted by each building's number of complaint rows."""
    return totals.groupBy(_upper_borough()).agg(
        F.sum("aged").alias("rows_with_age"),
        _mean("years", "aged").alias("avg_building_age"),
    )


def _category_rank(borough_window: WindowSpec, count_col: str) -> Column:
    """Rank categories by descending count, breaking ties by name so the result is deterministic."""
    return dense_rank().over(
        borough_window.orderBy(desc(count_col), "complaint_category")
    )


def top_categories(totals: DataFrame, top_n: int = TOP_CATEGORIES) -> DataFrame:
    """Return each borough's `top_n` categories by row count."""
    counts = totals.groupBy(_upper_borough(), "complaint_category").agg(
        F.sum("rows").alias("row_count")
    )
    ranked = counts.withColumn(
        "category_rank", _category_rank(Window.partitionBy("borough"), "row_count")
    )
    return ranked.where(col("category_rank") <= top_n)


def affordable_supply(affordable_df: DataFrame) -> DataFrame:
    """Count affordable housing projects and units per raw borough value. The mean skips unparseable unit counts."""
    return (
        affordable_df.withColumn("units", whole_number("total_units"))
        .groupBy("borough")
        .agg(
            count("*").alias("total_projects"),
            F.sum("units").alias("total_affordable_units"),
            avg("units").alias("avg_units_per_project"),
        )
    )


def sorted_affordable_supply(affordable_df: DataFrame) -> DataFrame:
    """Return `affordable_supply` with a `sort_no` row number, ordered alphabetically by borough with nulls first."""
    numbered = with_row_number(
        affordable_supply(affordable_df), [], ["borough"], "sort_no"
    )
    return numbered.withColumn("sort_no", col("sort_no").cast("int"))


def borough_profile(totals: DataFrame) -> DataFrame:
    """Compute all complaint metrics per raw borough value and category, excluding null boroughs.

    The totals are aggregated once, by borough and category. Each metric is then a window function over
    that small result, and each mean is a sum divided by a count, never a mean of means.
    """
    aggregated = (
        totals.groupBy("borough", "complaint_category")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "validated", "days", "resolved", "years", "aged")
            )
        )
        .where(isnotnull("borough"))
        .withColumn("upper_borough", upper("borough"))
        # Repartition up front so that all three windows reuse one shuffle.
        .repartition("upper_borough")
    )
    borough_window = Window.partitionBy("upper_borough")
    raw_borough_window = Window.partitionBy("upper_borough", "borough")
    category_window = Window.partitionBy("upper_borough", "complaint_category")

    def mean_over(sum_col: str, count_col: str, window: WindowSpec) -> Column:
        return try_divide(F.sum(sum_col).over(window), F.sum(count_col).over(window))

    is_top_category = _category_rank(borough_window, "category_rows") <= TOP_CATEGORIES
    return aggregated.withColumn(
        "category_rows", F.sum("rows").over(category_window)
    ).select(
        "borough",
        "complaint_category",
        "upper_borough",
        F.sum("rows").over(raw_borough_window).alias("total_complaints"),
        F.sum("validated").over(raw_borough_window).alias("validated_complaints"),
        mean_over("validated", "rows", raw_borough_window).alias("validation_rate"),
        mean_over("days", "resolved", borough_window).alias("avg_resolution_time"),
        mean_over("years", "aged", borough_window).alias("avg_building_age"),
        when(is_top_category, "Yes").otherwise("No").alias("top5_complaint_in_borough"),
    )


def with_borough_metrics(
    measures_df: DataFrame, totals: DataFrame, affordable_df: DataFrame
) -> DataFrame:
    """Join the borough profile of `totals` and the affordable supply onto every row, and upper-case its borough.

    If a borough appears in `affordable_df` with two different casings, its rows are duplicated, once with
    each variant's supply. Null boroughs never match.
    """
    supply = (
        affordable_supply(affordable_df)
        .withColumn("upper_borough", upper("borough"))
        .drop("borough")
    )
    metrics = borough_profile(totals).join(supply, "upper_borough", "left")
    enriched = join_group_summary(
        measures_df, metrics, ["borough", "complaint_category"]
    )
    enriched = enriched.drop("borough").withColumnRenamed("upper_borough", "borough")
    return enriched.fillna({"top5_complaint_in_borough": "No"})

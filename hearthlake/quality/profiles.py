"""Data profiling for the raw exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    upper,
    when,
)

from hearthlake.functions import names
from hearthlake.functions.codes import clean_borough, expand_borough
from hearthlake.plans.inputs import HEADER_RULES, LOT_SUFFIX, SHARED_LOT_COLUMNS
from hearthlake.sources.dropped_files import header_names
from hearthlake.sources.exports import Exports


def column_profile(exports: Exports) -> DataFrame:
    """Compute each column's null count, exact distinct count, max length and mode, in one scan per export."""

    def unpivot_export(source: str, export: DataFrame) -> DataFrame:
        values = export.unpivot([], export.columns, "column_name", "value").withColumn(
            "rows", lit(1)
        )
        # Add a zero-count placeholder per column so that an empty export's columns still appear in the profile.
        placeholders = export.sparkSession.range(0, 1, 1, 1).select(
            explode(lit(export.columns)), lit(None).cast("string"), lit(0)
        )
        return values.union(placeholders).withColumn("source", lit(source))

    value_counts = (
        reduce(DataFrame.union, map(unpivot_export, exports._fields, exports))
        .groupBy("source", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    row_count = col("rows")
    has_value = isnotnull("value")
    profile = value_counts.groupBy("source", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(~has_value, row_count)).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        F.min(
            when(has_value, struct((-row_count).alias("negated_rows"), "value"))
        ).alias("top"),
    )
    return profile.withColumns(
        {"top_value": col("top.value"), "top_count": -col("top.negated_rows")}
    ).drop("top")


def borough_spellings(exports: Exports) -> DataFrame:
    """Count each raw borough spelling per export and show its result under the three normalization rules."""
    spellings = (
        export.select(lit(source).alias("source"), col("borough").alias("raw_borough"))
        for source, export in exports._asdict().items()
    )
    counts = (
        reduce(DataFrame.union, spellings)
        .groupBy("source", "raw_borough")
        .agg(count("*").alias("row_count"))
    )
    return counts.select(
        "source",
        "raw_borough",
        expand_borough("raw_borough").alias("aliased"),
        upper(expand_borough("raw_borough")).alias("join_key"),
        clean_borough("raw_borough").alias("cleaned"),
        "row_count",
    )


def _final_name(dataset: Column, raw_name: Column) -> Column:
    candidates = (
        when(dataset == name, rule(raw_name)) for name, rule in HEADER_RULES.items()
    )
    name = coalesce(*candidates, names.lower_case(raw_name))
    has_collision = (dataset == "lots") & name.isin(*SHARED_LOT_COLUMNS)
    return when(has_collision, concat(name, lit(LOT_SUFFIX))).otherwise(name)


def header_mappings(file_drops: DataFrame) -> DataFrame:
    """Map each file drop's header fields to their names under each naming rule and their dataset's own rule."""
    raw_name = col("raw_name")
    return file_drops.select(
        "file_id", "dataset", posexplode(header_names()).alias("position", "raw_name")
    ).select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        raw_name,
        names.sanitize(raw_name).alias("sanitized"),
        names.sanitize_slashes(raw_name).alias("sanitized_slashes"),
        names.snake_case(raw_name).alias("snake_name"),
        _final_name(col("dataset"), raw_name).alias("final_name"),
    )

"""Feed quality checks: response validation, schema drift and late-arriving records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    map_keys,
    min_by,
    nullif,
    schema_of_variant,
    sha2,
    sort_array,
    struct,
    substring,
    to_date,
    when,
)

from hearthlake.functions.codes import decode
from hearthlake.functions.parsing import parse_feed_date
from hearthlake.operators.joins import skew_join
from hearthlake.operators.picking import first_per_key
from hearthlake.sources.feeds import BAD_VERDICTS, Feed, bad_pages, validate_pages
from hearthlake.storage.parquet import replace_table
from hearthlake.storage.scratch import materialize

# Maps the first four letters of a variant type name to its JSON type. All other types are numeric.
_JSON_KINDS = {
    "ARRA": "array",
    "BOOL": "boolean",
    "VOID": "null",
    "OBJE": "object",
    "STRI": "string",
}


def audit_pages(pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each page's verdict, record count and, for duplicates, original page ID. Quarantine invalid pages.

    Bodies are parsed once, and only their SHA-256 digests are shuffled.
    """
    verdict = col("verdict")
    summary_columns = {
        "records": array_size("records").cast("bigint"),
        "digest": when(verdict == "ok", sha2("body", 256)),
        "body": when(verdict.isin(*BAD_VERDICTS), col("body")),
    }
    validated = materialize(validate_pages(pages).withColumns(summary_columns))
    replace_table(bad_pages(validated).drop("digest"), quarantine_path)

    originals = (
        validated.groupBy("feed", "digest")
        .agg(
            min_by("page_id", struct("fetched_at", "page_id")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return skew_join(validated.drop("body"), originals, ["feed", "digest"]).select(
        "page_id",
        "feed",
        "verdict",
        "records",
        nullif(col("original"), col("page_id")).alias("repeat_of"),
    )


def _json_kind(value: Column) -> Column:
    return decode(substring(schema_of_variant(value), 1, 4), _JSON_KINDS, lit("number"))


def schema_drift(pages: DataFrame) -> DataFrame:
    """Return the fields and JSON types observed per feed and fetch date, flagging new fields."""
    records = validate_pages(pages, value_type="variant").select(
        "feed",
        to_date("fetched_at").alias("fetch_date"),
        explode("records").alias("record"),
    )
    # JSON keys are never null, so a null sentinel key on every record gives the record count in the same pass.
    keys = array_append(array_distinct(map_keys("record")), lit(None).cast("string"))
    field_stats = (
        records.withColumn("field_name", explode(keys))
        .groupBy(
            "feed",
            "fetch_date",
            "field_name",
            _json_kind(col("record")[col("field_name")]).alias("kind"),
        )
        .count()
        .groupBy("feed", "fetch_date", "field_name")
        .agg(
            F.sum("count").alias("present_records"),
            sort_array(collect_list("kind")).alias("kinds"),
        )
    )
    first_seen = F.min("fetch_date").over(Window.partitionBy("feed", "field_name"))
    return field_stats.select(
        "feed",
        "fetch_date",
        "field_name",
        F.max("present_records")
        .over(Window.partitionBy("feed", "fetch_date"))
        .alias("records"),
        "present_records",
        array_join("kinds", ",").alias("json_types"),
        (col("fetch_date") == first_seen).alias("is_new"),
    ).where(isnotnull("field_name"))


def lag_coverage(deliveries: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count records by days from record date to first arrival, with the cumulative share covered at each lag."""

    def compute_lags(feed: Feed, df: DataFrame) -> DataFrame:
        arrival_order = ["fetched_at", "delivery_id"]
        lags = df.select(
            feed.key_field,
            *arrival_order,
            datediff("fetched_at", parse_feed_date(feed.date_field)).alias("lag_days"),
        )
        return (
            first_per_key(lags, [feed.key_field], arrival_order)
            .where(isnotnull("lag_days"))
            .select(
                lit(feed.name).alias("feed"),
                "lag_days",
                (col("lag_days") <= feed.lag_days).alias("within_lag"),
            )
        )

    counts = (
        reduce(
            DataFrame.union, (compute_lags(feed, df) for feed, df in deliveries.items())
        )
        .groupBy("feed", "lag_days", "within_lag")
        .agg(count("*").alias("records"))
    )
    feed_window = Window.partitionBy("feed")
    coverage = F.sum("records").over(feed_window.orderBy("lag_days")) / F.sum(
        "records"
    ).over(feed_window)
    return counts.select(
        "feed", "lag_days", "records", coverage.alias("covered_share"), "within_lag"
    )

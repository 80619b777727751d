"""Quarantine complaints with invalid dates, borough or coordinates that the main job would silently drop or misuse."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from hearthlake.domain import BOROUGHS
from hearthlake.functions.codes import clean_borough
from hearthlake.functions.parsing import decimal_number, export_time, in_region
from hearthlake.operators.picking import deduplicate_by_key
from hearthlake.storage import files


class ScreeningResult(NamedTuple):
    """The clean and quarantine tables. Each request appears in exactly one, with its raw values."""

    clean: DataFrame
    quarantine: DataFrame


def with_quarantine_reasons(complaints: DataFrame) -> DataFrame:
    """Add a `reasons` array listing each row's failed validation checks; it is empty for valid rows."""
    created_at = col("_created_at")
    closed_at = col("_closed_at")
    violations = {
        "bad_created": created_at.isNull(),
        "bad_closed": (col("closed_date") != "") & closed_at.isNull(),
        "closed_before_created": closed_at < created_at,
        "unknown_borough": ~clean_borough("borough").isin(*BOROUGHS).eqNullSafe(True),
        "no_point": ~in_region(
            decimal_number("latitude"), decimal_number("longitude")
        ).eqNullSafe(True),
    }
    reasons = array_compact(
        array(*(when(condition, reason) for reason, condition in violations.items()))
    )
    with_timestamps = complaints.withColumns(
        {
            "_created_at": export_time("created_date"),
            "_closed_at": export_time("closed_date"),
        }
    )
    return with_timestamps.select(*complaints.columns, reasons.alias("reasons"))


def screen_complaints(complaints: DataFrame, output_dir: str) -> ScreeningResult:
    """Replace the tables `<folder>/table=clean` and `<folder>/table=quarantine`, and read them back.

    They are partitions of one write, so the export is read once and they always come from the same run.
    """
    spark = complaints.sparkSession
    validated = with_quarantine_reasons(deduplicate_by_key(complaints, "unique_key"))
    target_table = when(size("reasons") == 0, "clean").otherwise("quarantine")
    writer = validated.withColumn("table", target_table).write.partitionBy("table")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        output_dir
    )

    def read_or_create_partition(name: str) -> DataFrame:
        path = f"{output_dir}/table={name}"
        if not files.exists(spark, path):
            validated.where("false").write.parquet(path)
        return spark.read.schema(validated.schema).parquet(path)

    return ScreeningResult(
        read_or_create_partition("clean").drop("reasons"),
        read_or_create_partition("quarantine"),
    )

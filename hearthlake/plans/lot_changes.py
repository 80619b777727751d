"""Preview the changes that incoming tax-lot files would make to the lot register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from hearthlake.operators.picking import first_per_key
from hearthlake.plans.drops import validate_files
from hearthlake.plans.facts import LOT_ATTRIBUTES, clean_lots
from hearthlake.sources.dropped_files import read_records
from hearthlake.sources.schemas import EXPORT_COLUMNS


def lot_changes(
    incoming_files: DataFrame, lots: DataFrame, facts: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per lot that accepted files add or change, with `old` and `new` values and its request count.

    If a lot appears in several files, the highest `file_id` takes precedence. Cleaned values are compared with
    null-safe equality. Files are partial extracts, so omitted lots are treated as unchanged.
    """
    accepted_files = validate_files(
        incoming_files.where(col("dataset") == "lots")
    ).where("accepted")
    records = read_records(accepted_files, EXPORT_COLUMNS["lots"]).where(
        isnotnull("bbl")
    )
    cleaned_lots = clean_lots(records, as_of, "file_id").withColumn(
        "age", bitwise_not("file_id")
    )
    attributes = struct(*LOT_ATTRIBUTES)
    latest_lots = first_per_key(
        cleaned_lots, ["lot_key"], ["age", *LOT_ATTRIBUTES]
    ).withColumn("new", attributes)
    changed_cols = (
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in sorted(LOT_ATTRIBUTES)
    )
    return (
        latest_lots.join(
            lots.select("lot_key", attributes.alias("old")), "lot_key", "left"
        )
        .where(~col("old").eqNullSafe(col("new")))
        .join(facts.groupBy("lot_key").count(), "lot_key", "left")
        .select(
            "lot_key",
            when(isnull("old"), "added").otherwise("changed").alias("change_kind"),
            "file_id",
            when(isnotnull("old"), concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            zeroifnull("count").alias("requests"),
            "old",
            "new",
        )
    )

"""Restartable Silver and Gold refreshes, from the exports alone or merged with the daily feeds."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from hearthlake.plans.corrections import NO_CORRECTIONS, Corrections
from hearthlake.plans.current import CurrentComplaints, CurrentInspections, CurrentTable
from hearthlake.plans.gold import build_gold
from hearthlake.plans.inputs import load_exports, load_inputs
from hearthlake.plans.lake import Lake
from hearthlake.plans.silver import build_silver
from hearthlake.session import run_concurrently, temporary_settings
from hearthlake.sources.exports import ExportPaths, Exports
from hearthlake.storage import files


def refresh_lake(
    spark: SparkSession,
    paths: ExportPaths,
    lake_folder: str,
    as_of: date,
    corrections: Corrections = NO_CORRECTIONS,
    csv_options: Mapping[str, str] | None = None,
    stop_after_silver: bool = False,
) -> Lake:
    """Rebuild Silver from the four CSV or Parquet exports, then rebuild Gold from the committed Silver table.

    If a run with the same arguments and unchanged input files stopped after Silver, due to a failure or
    `stop_after_silver`, only Gold is written. Otherwise, both layers are rebuilt.
    """
    lake = Lake(spark, lake_folder)
    files.require_disjoint_paths(spark, lake.silver_folder, paths)
    arguments = {
        "inputs": paths._asdict(),
        "files": files.fingerprint_files(spark, *paths),
        "as_of": as_of.isoformat(),
        "corrections": asdict(corrections),
        "csv_options": dict(csv_options or {}),
    }
    last_run = lake.silver_table.last_commit().get("run", {})
    if last_run.get("arguments") != arguments or lake.is_finished():
        exports = corrections.apply(load_exports(spark, paths, csv_options), as_of)
        _write_silver(lake, build_silver(exports, as_of), arguments)
    if not stop_after_silver:
        _write_gold(lake)
    return lake


def refresh_daily(
    spark: SparkSession,
    paths: ExportPaths,
    complaint_feed: DataFrame,
    inspection_feed: DataFrame,
    lake_folder: str,
    as_of: date,
    corrections: Corrections = NO_CORRECTIONS,
) -> Lake:
    """Upsert deliveries from both feeds into the lake's current-state tables, and rebuild Silver and Gold from them.

    The complaint and inspection exports are merged on the first run and whenever their files change.
    Merges are idempotent, so batches may overlap or arrive out of order, and an interrupted run is
    safe to retry. Borough metrics depend on every row, so both layers are fully rewritten.
    Stored complaints keep their bucketing throughout; deliveries and inspections are shuffled to match it.
    """
    lake = Lake(spark, lake_folder)

    def update_current_table(
        table_type: type[CurrentTable], deliveries: DataFrame
    ) -> CurrentTable:
        name = table_type.feed.name
        table = table_type(spark, f"{lake.current_folder}/{name}")
        path = getattr(paths, name)
        fingerprint = files.fingerprint_files(spark, path)
        if table.export_stamp() != fingerprint:
            table.merge_export(
                *load_inputs(spark, {name: path}, required={name: table.feed.fields}),
                fingerprint,
            )
        if not deliveries.isEmpty():
            table.merge(deliveries)
        return table

    complaints, inspections, (lots, affordable) = run_concurrently(
        spark,
        [
            partial(update_current_table, CurrentComplaints, complaint_feed),
            partial(update_current_table, CurrentInspections, inspection_feed),
            partial(
                load_inputs, spark, {"lots": paths.lots, "affordable": paths.affordable}
            ),
        ],
    )
    exports = Exports(
        complaints.as_export(keep_key=True), inspections.as_export(), lots, affordable
    )
    # Match the bucket count: per-request aggregates with more partitions would force a shuffle of the complaints.
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(complaints.buckets())}
    ):
        silver = build_silver(corrections.apply(exports, as_of), as_of)
    # Empty keys matched nothing in the join, because inspections represent them as null.
    silver = silver.withColumn("unique_key", nullif("unique_key", lit("")))
    # Sorting clusters rows with the same borough and lot values, which greatly improves compression in both layers.
    _write_silver(
        lake,
        silver.sortWithinPartitions("borough", "bbl", "incident_zip", "unique_key"),
        None,
    )
    _write_gold(lake)
    return lake


def _write_silver(lake: Lake, df: DataFrame, arguments: dict | None) -> None:
    lake.silver_table.replace(
        df, run={"run_id": uuid.uuid4().hex, "arguments": arguments}
    )


def _write_gold(lake: Lake) -> None:
    lake.gold_table.replace(
        build_gold(lake.silver()), run=lake.silver_table.last_commit()["run"]
    )

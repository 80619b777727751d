"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hearthlake.analytics import queries as analytics
from hearthlake.functions import queries as functions
from hearthlake.geo.queries import complaints_in_footprints
from hearthlake.plans.views import read_facts, read_lots
from hearthlake.session import temporary_settings
from hearthlake.sources import queries as sources
from hearthlake.storage.parquet import replace_with_single_file


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that captures a query's physical plan, with auto-broadcast off to simulate large tables."""

    def explain(query):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with temporary_settings(spark, settings):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan)


def test_read_facts_shuffles_once_per_export(plan_of):
    assert extract_shuffle_keys(plan_of(read_facts)) == ["unique_key", "unique_key"]


@pytest.mark.parametrize(
    "query",
    [read_facts, read_lots, analytics.zip_daily_spikes, analytics.heat_outage_episodes],
)
def test_rows_are_partially_deduplicated_before_shuffle(plan_of, query):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* 1, Partial", plan_of(query)
    )


def test_report_reads_and_parses_only_required_columns(plan_of):
    plan = plan_of(analytics.monthly_trend)
    assert (
        "ReadSchema: struct<unique_key:string,created_date:string,complaint_type:string,borough:string>"
        in plan
    )
    assert plan.count("gettimestamp(") == 1


def test_worst_lots_applies_partial_limit_before_borough_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_of(analytics.worst_lots))


@pytest.mark.parametrize(
    "query",
    [sources.scan_csv_complaints, sources.scan_json_feed, functions.resolution_days],
)
def test_scans_avoid_shuffles_python_udfs_and_repeated_json_parsing(plan_of, query):
    plan = plan_of(query)
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("from_json(") <= 1
    )


def test_single_file_write_only_scans_materialized_rows(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet
    output_dir = str(tmp_path / "export")

    def explain_and_write(writer, path, **options):
        if path == output_dir:
            writer._df.explain()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    written_df = replace_with_single_file(
        spark.range(0, 99, 1, 5).groupBy("id").count(), output_dir
    )
    plan = capsys.readouterr().out
    assert (
        "FileScan parquet" in plan
        and "Exchange" not in plan
        and "Aggregate" not in plan
    )
    assert (len(written_df.inputFiles()), sorted(written_df.collect())) == (
        1,
        [(row_id, 1) for row_id in range(99)],
    )


def test_footprints_are_not_broadcast_based_on_pre_explode_size(
    spark, sample_dir, capsys
):
    complaints_in_footprints(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and "BroadcastExchange" not in plan

"""End-to-end CLI tests, from input files to output files."""

import pyarrow.parquet as pq
import pytest

from hearthlake import cli
from hearthlake.analytics.duckdb_sql import WORST_LOTS
from hearthlake.operators.columns import MissingColumnsError
from hearthlake.plans.duckdb_sql import CURRENT_COMPLAINTS
from hearthlake.sources.tables import table_path
from hearthlake.storage import files, scratch
from tests.comparing import query_duckdb, collect_sorted_rows
from tests.made_up import write_source_parquet
from tests.test_lake import write_exports
from tests.test_streaming import timestamp_at_hour


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Return a CLI runner that shares the Spark session but isolates the scratch directory, which commands delete."""
    monkeypatch.setattr(
        scratch, "_OWN_FOLDER", f"{scratch._OWN_FOLDER}/{tmp_path.name}"
    )

    def run_command(*args, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.run(spark, cli.build_parser().parse_args([*args, *flags]))
        assert not files.exists(spark, scratch._get_process_scratch_dir(spark))

    return run_command


def test_refresh_and_downstream_commands_end_to_end(run, tmp_path):
    lake_dir = tmp_path / "lake"
    run(
        "refresh",
        **write_exports(tmp_path / "in")._asdict(),
        lake=lake_dir,
        correct="one_match_per_key",
    )
    run("export-gold", lake=lake_dir, output=tmp_path / "gold")
    run("dashboards", lake=lake_dir, output=tmp_path / "dashboards")
    database_options = {
        "database": "by_command",
        "database_folder": tmp_path / "catalog",
    }
    run("crawl", lake=lake_dir, catalog=tmp_path / "crawled")
    statement = "SELECT count(*) AS n FROM {silver} JOIN gold USING (unique_key)"
    run(
        "sql",
        lake=lake_dir,
        **database_options,
        catalog=tmp_path / "crawled",
        statement=statement,
        output=tmp_path / "answer",
    )
    with pytest.raises(ValueError, match="catalog ends with it"):
        run("publish", lake=lake_dir, **database_options)
    assert pq.read_table(tmp_path / "gold").num_rows == 3
    assert (
        sum(
            pq.read_table(tmp_path / "dashboards" / "building_conditions")[
                "row_count"
            ].to_pylist()
        )
        == 3
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [{"n": 3}]


def test_bronze_load_commands(run, sample_dir, tmp_path):
    path_options = {"pages": table_path(sample_dir, "feed_pages"), "bronze": tmp_path}
    run("load-day", **path_options, run_date="2025-11-12")
    run("backfill", **path_options, first_run="2025-11-11", last_run="2025-11-12")
    partitions = sorted(
        partition_dir.name
        for partition_dir in (tmp_path / "inspections").glob("*/data_date=*")
    )
    assert partitions == ["data_date=2025-11-09", "data_date=2025-11-10"]

    write_exports(tmp_path / "drops")
    run("load-drops", folder=tmp_path / "drops", dataset="affordable", bronze=tmp_path)
    assert pq.read_table(tmp_path / "exports" / "affordable")[
        "total_units"
    ].to_pylist() == ["10", "20", "x"]


def test_update_current_applies_incremental_updates(run, spark, awkward_dir, tmp_path):
    for cutoff_date in ("2025-08-15", "2025-12-31"):
        run(
            "update-current", data_dir=awkward_dir, folder=tmp_path, through=cutoff_date
        )
    current_df = cli.CurrentComplaints(spark, str(tmp_path / "complaints")).read()
    expected = query_duckdb(CURRENT_COMPLAINTS, awkward_dir)
    assert collect_sorted_rows(
        current_df, *expected.column_names
    ) == collect_sorted_rows(expected)


def test_stream_stops_after_processing_available_files(run, spark, tmp_path):
    delivery = {"delivery_id": 1, "fetched_at": timestamp_at_hour(0), "unique_key": "1"}
    write_source_parquet(
        tmp_path / "complaint_feed" / "1.parquet", "complaint_feed", [delivery]
    )
    run("stream", "current-status", landing=tmp_path, folder=tmp_path / "status")
    assert cli.CurrentStatus(spark, str(tmp_path / "status")).read().count() == 1


def test_query_writes_output_but_refuses_to_overwrite_input(run, awkward_dir, tmp_path):
    run(
        "query",
        "decode_lots",
        data_dir=awkward_dir,
        output=tmp_path,
        set="as_of=2040-01-01",
    )
    output_pdf = pq.read_table(tmp_path).to_pandas()
    assert len(output_pdf) == pq.read_table(table_path(awkward_dir, "lots")).num_rows
    assert set((output_pdf.yearbuilt + output_pdf.building_age).dropna()) == {2040}
    with pytest.raises(ValueError, match="folder of their own"):
        run("query", "decode_lots", data_dir=awkward_dir, output=awkward_dir)


def test_query_rejects_table_with_missing_columns(run, spark, tmp_path):
    spark.sql("SELECT '1' AS footprint_id, '2' AS base_bbl").write.parquet(
        table_path(tmp_path / "in", "footprints")
    )
    with pytest.raises(
        MissingColumnsError, match="construction_year, height_roof, the_geom"
    ):
        run(
            "query",
            "footprint_map_layer",
            data_dir=tmp_path / "in",
            output=tmp_path / "out",
        )


def test_query_side_outputs_persist_after_command(run, awkward_dir, tmp_path):
    run(
        "query",
        "complaints_quarantine",
        data_dir=awkward_dir,
        output=tmp_path / "faults",
    )
    assert pq.read_table(tmp_path / "faults_tables" / "table=quarantine").num_rows > 0


def test_reports_require_only_stored_lake_tables(run, awkward_dir, tmp_path):
    run("store-core", data_dir=awkward_dir, lake=tmp_path / "lake", as_of="2025-08-01")
    run("query", "worst_lots", data_dir=tmp_path / "lake", output=tmp_path / "report")
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "report")
    ) == collect_sorted_rows(query_duckdb(WORST_LOTS, awkward_dir))

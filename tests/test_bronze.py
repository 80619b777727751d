"""Tests for ingesting feeds and file drops into Bronze. Records and malformed responses are synthetic."""

import json
import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from hearthlake.plans import bronze
from hearthlake.plans.drops import load_drops
from hearthlake.plans.duckdb_sql import BRONZE_RECORDS
from hearthlake.plans.master import write_master_from_bronze
from hearthlake.plans.queries import bronze_compaction, bronze_export_load
from hearthlake.sources.feeds import COMPLAINTS, INSPECTIONS, BadPageError, read_pages
from hearthlake.sources.schemas import REQUIRED_COLUMNS
from hearthlake.sources.tables import read_table, table_path
from hearthlake.storage import files
from tests import brute_force
from tests.comparing import query_duckdb, assert_same_rows, collect_sorted_rows
from tests.made_up import write_dataset, write_source_parquet


def make_complaint(key, created_suffix, **overrides):
    return {
        "unique_key": key,
        "created_date": f"2025-11-{created_suffix}",
        "agency": "HPD",
        **overrides,
    }


def page(page_id, *records, feed="complaints", status=200):
    fetched_at = datetime(2025, 11, 20)
    return {
        "page_id": page_id,
        "feed": feed,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": json.dumps(records),
    }


def landed(landing_dir, *pages):
    return write_source_parquet(landing_dir / "pages.parquet", "feed_pages", pages)


def read_stored_keys(spark, bronze_dir):
    return [
        key
        for (key,) in collect_sorted_rows(
            bronze.read_bronze(spark, str(bronze_dir), COMPLAINTS), "unique_key"
        )
    ]


def data_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_daily_load_uses_half_open_interval_keeps_extra_fields_and_reports_bad_pages(
    spark, tmp_path, caplog
):
    records = (
        make_complaint("first", "11T00:00:00", caller_notes="ring twice"),
        make_complaint("last", "11T23:59:59.5"),
        make_complaint("next day", "12T00:00:00"),
        make_complaint("other agency", "11T10:00:00", agency="hpd"),
    )
    pages_path = landed(
        tmp_path,
        page(1, *records),
        page(2, make_complaint("failed", "11T10:00:00"), status=500),
    )
    daily_df = bronze.load_daily(
        spark, COMPLAINTS, date(2025, 11, 12), pages_path, str(tmp_path / "bronze")
    )
    assert collect_sorted_rows(daily_df, "unique_key", "other_keys") == [
        ("first", [("caller_notes", "ring twice")]),
        ("last", []),
    ]
    bad_pages_df = spark.read.parquet(
        str(tmp_path / "bronze" / "bad_pages" / "complaints")
    )
    assert collect_sorted_rows(bad_pages_df, "page_id", "verdict") == [
        (2, "http_error")
    ]
    assert "1 bad pages" in caplog.text


def test_rerun_overwrites_only_its_partition_even_with_empty_input(spark, tmp_path):
    bronze_dir = tmp_path / "bronze"
    pages_path = landed(
        tmp_path / "a",
        page(
            1,
            make_complaint("ten", "10T09:00:00"),
            make_complaint("eleven", "11T09:00:00"),
        ),
    )
    for run_day in (11, 12, 11):
        bronze.load_daily(
            spark, COMPLAINTS, date(2025, 11, run_day), pages_path, str(bronze_dir)
        )
    assert read_stored_keys(spark, bronze_dir) == ["eleven", "ten"]
    bronze.load_daily(
        spark,
        COMPLAINTS,
        date(2025, 11, 11),
        landed(tmp_path / "b", page(1)),
        str(bronze_dir),
    )
    assert read_stored_keys(spark, bronze_dir) == ["eleven"]


def test_strict_load_fails_before_writing(spark, tmp_path):
    pages_path = landed(
        tmp_path, page(1, make_complaint("1", "11T09:00:00")), page(2, status=503)
    )
    with pytest.raises(BadPageError, match="Page 2"):
        bronze.load_daily(
            spark,
            COMPLAINTS,
            date(2025, 11, 12),
            pages_path,
            str(tmp_path / "bronze"),
            strict=True,
        )
    assert not (tmp_path / "bronze").exists()


def test_backfill_loads_late_arriving_pages_into_partial_and_empty_partitions(
    spark, tmp_path
):
    backfill_args = (
        spark,
        date(2025, 11, 11),
        date(2025, 11, 13),
        str(tmp_path / "pages"),
        str(tmp_path / "bronze"),
    )
    initial_page = page(
        1, make_complaint("ten", "10T09:00:00"), make_complaint("twelve", "12T09:00:00")
    )
    write_source_parquet(tmp_path / "pages" / "1.parquet", "feed_pages", [initial_page])
    bronze.backfill(*backfill_args)
    late_page = page(
        2,
        make_complaint("ten too", "10T10:00:00"),
        make_complaint("eleven", "11T09:00:00"),
    )
    write_source_parquet(
        tmp_path / "pages" / "2.parquet",
        "feed_pages",
        [late_page | {"fetched_at": datetime(2025, 12, 24)}],
    )
    (report,) = bronze.backfill(*backfill_args)
    assert report.records_per_day == {date(2025, 11, 10): 2, date(2025, 11, 11): 1}
    assert read_stored_keys(spark, tmp_path / "bronze") == [
        "eleven",
        "ten",
        "ten too",
        "twelve",
    ]


def test_incremental_load_reads_only_new_files_and_files_with_target_date(
    spark, tmp_path
):
    pages_dir = tmp_path / "pages"
    bronze_dir = str(tmp_path / "bronze")
    for day in (10, 11):
        write_source_parquet(
            pages_dir / f"{day}.parquet",
            "feed_pages",
            [page(day, make_complaint(str(day), f"{day}T09:00:00"))],
        )
    bronze.load_daily(spark, COMPLAINTS, date(2025, 11, 11), str(pages_dir), bronze_dir)
    # Corrupt the other day's file, preserving its size and mtime, so that any attempt to read it fails.
    original_stat = (pages_dir / "10.parquet").stat()
    (pages_dir / "10.parquet").write_bytes(b"?" * original_stat.st_size)
    os.utime(
        pages_dir / "10.parquet",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    write_source_parquet(
        pages_dir / "late.parquet",
        "feed_pages",
        [page(30, make_complaint("late", "11T10:00:00"))],
    )
    day = bronze.load_daily(
        spark, COMPLAINTS, date(2025, 11, 12), str(pages_dir), bronze_dir
    )
    assert collect_sorted_rows(day, "unique_key") == [("11",), ("late",)]


def test_interleaved_appends_daily_loads_and_compaction_preserve_records(
    spark, tmp_path, monkeypatch
):
    bronze_dir = str(tmp_path / "bronze")
    days_by_page = {
        1: ("10", "11", "no day"),
        2: ("11", "12", "no day"),
        3: ("11", "12"),
    }
    pages_path = landed(
        tmp_path,
        *(
            page(
                n,
                *(make_complaint(f"{n} {d}", f"{d}T09:00:00") for d in days_by_page[n]),
            )
            for n in days_by_page
        ),
    )

    def append_page(page_id):
        bronze.append_pages(
            read_pages(spark, pages_path).where(f"page_id = {page_id}"),
            bronze_dir,
            page_id,
        )

    append_page(1)
    bronze.load_daily(spark, COMPLAINTS, date(2025, 11, 12), pages_path, bronze_dir)
    for page_id in (2, 3, 3):
        append_page(page_id)
    assert read_stored_keys(spark, bronze_dir) == [
        f"{n} {day}" for n in days_by_page for day in days_by_page[n]
    ]
    expected_records = collect_sorted_rows(
        bronze.read_bronze(spark, bronze_dir, COMPLAINTS)
    )
    nov_10_files = set(
        (tmp_path / "bronze" / "complaints").glob("*/data_date=2025-11-10/*")
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_note", lambda *_: 1 / 0)
        bronze.compact(spark, bronze_dir)
    assert (
        collect_sorted_rows(bronze.read_bronze(spark, bronze_dir, COMPLAINTS))
        == expected_records
    )
    report = collect_sorted_rows(
        bronze.compact(spark, bronze_dir), "data_date", "files_before", "files_after"
    )
    assert [(day and day.day, *counts) for day, *counts in report] == [
        (None, 2, 1),
        (10, 1, 1),
        (11, 1, 1),
        (12, 2, 1),
    ]
    assert (
        set((tmp_path / "bronze" / "complaints").glob("*/data_date=2025-11-10/*"))
        == nov_10_files
    )
    bronze.load_daily(spark, COMPLAINTS, date(2025, 11, 13), pages_path, bronze_dir)
    assert (
        collect_sorted_rows(bronze.read_bronze(spark, bronze_dir, COMPLAINTS))
        == expected_records
    )


def test_compaction_preserves_sample_records(spark, sample_dir):
    report = bronze_compaction(spark, sample_dir).toArrow()
    count_exprs = (
        "count(*), count(DISTINCT page_id), count(DISTINCT record ->> 'unique_key')"
    )
    expected = query_duckdb(
        f"SELECT feed, data_date, {count_exprs} FROM ({BRONZE_RECORDS}) GROUP BY ALL",
        sample_dir,
    )
    assert collect_sorted_rows(report, *report.column_names[:5]) == collect_sorted_rows(
        expected
    )
    assert (
        set(report["files_after"].to_pylist())
        == {1}
        < set(report["files_before"].to_pylist())
    )


def test_failed_backfill_resumes_without_rewriting_completed_or_out_of_range_partitions(
    spark, tmp_path, monkeypatch
):
    bronze_dir = tmp_path / "bronze"
    first_run = date(2025, 11, 11)
    last_run = date(2025, 11, 14)
    pages_path = landed(
        tmp_path,
        page(
            1,
            *(
                make_complaint(day, f"{day}T09:00:00")
                for day in ("01", "10", "12", "13", "14")
            ),
        ),
    )
    bronze.load_daily(spark, COMPLAINTS, date(2025, 11, 2), pages_path, str(bronze_dir))
    bronze.backfill(
        spark,
        first_run,
        last_run,
        pages_path,
        str(bronze_dir),
        stop_after=date(2025, 11, 12),
    )
    committed_files = data_files(bronze_dir / "complaints")

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(files, "write_note", raise_storage_error)
        bronze.backfill(spark, first_run, last_run, pages_path, str(bronze_dir))
    reports = bronze.backfill(spark, first_run, last_run, pages_path, str(bronze_dir))
    assert reports[0].records_per_day == {date(2025, 11, 12): 1, date(2025, 11, 13): 1}
    assert read_stored_keys(spark, bronze_dir) == ["01", "10", "12", "13"]
    assert set(committed_files) < set(data_files(bronze_dir / "complaints"))
    assert (
        bronze.backfill(spark, first_run, last_run, pages_path, str(bronze_dir)) == []
    )


def test_master_table_is_built_from_daily_loads(spark, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    versions = (
        make_complaint("1", "11T09:00:00", complaint_type=complaint_type, borough="BX")
        for complaint_type in ("boiler", "mold")
    )
    problem = {
        "problem_id": "9",
        "unique_key": "1",
        "bbl": "42",
        "received_date": "2025-11-10T09:00:00",
    }
    pages_path = landed(
        tmp_path, page(1, *versions), page(2, problem, feed="inspections")
    )
    for feed in (COMPLAINTS, INSPECTIONS):
        bronze.load_daily(spark, feed, date(2025, 11, 12), pages_path, bronze_dir)
    lots_df = spark.sql(
        "SELECT '0000000042.00' AS bbl, '11' AS landuse, '1931.0' AS yearbuilt"
    )
    master_df = write_master_from_bronze(
        spark, bronze_dir, lots_df, str(tmp_path / "master")
    )
    created_at = datetime(2025, 11, 11, 9)
    assert collect_sorted_rows(master_df) == [
        (
            "1",
            "9",
            created_at,
            None,
            "MOLD",
            "BRONX",
            1,
            "0000000042",
            "Vacant Land",
            1931,
        )
    ]


def test_export_load_report_on_sample_file_drops(spark, sample_dir):
    expected = []
    for export_file in pq.read_table(
        table_path(sample_dir, "export_files")
    ).to_pylist():
        header, records = brute_force.parse_csv(export_file["content"])
        missing_columns = sorted(
            set(REQUIRED_COLUMNS[export_file["dataset"]])
            - {name.lower().replace(" ", "_") for name in header}
        )
        loaded_count = 0 if missing_columns else len(records)
        expected.append(
            (
                export_file["file_id"],
                export_file["dataset"],
                not missing_columns,
                ",".join(missing_columns) or None,
                len(records),
                loaded_count,
            )
        )
    assert_same_rows(
        collect_sorted_rows(bronze_export_load(spark, sample_dir)), expected
    )


def test_load_drops_is_idempotent_and_stores_rejected_files_with_reason(
    spark, tmp_path
):
    contents = [
        ("affordable", "Total Units,BOROUGH\n5,Bronx\n5,Bronx\n"),
        ("inspections", "Borough\nBronx\n"),
        ("Lots", "a\n1\n"),
        ("affordable", "Borough,Total Units\nQueens\n"),
    ]
    export_files = [
        {"file_id": file_id, "dataset": dataset, "content": text}
        for file_id, (dataset, text) in enumerate(contents)
    ]
    for file_count in (3, 4):
        export_files_df = read_table(
            spark,
            write_dataset(
                tmp_path / str(file_count), export_files=export_files[:file_count]
            ),
            "export_files",
        )
        report_df = load_drops(export_files_df, str(tmp_path))
    assert collect_sorted_rows(report_df) == [
        (0, "affordable", True, None, 2, 2),
        (1, "inspections", False, "bbl,unique_key", 1, 0),
        (2, "Lots", False, None, 1, 0),
        (3, "affordable", True, None, 1, 1),
    ]
    loaded_df, rejected_df = (
        spark.read.parquet(str(tmp_path / "exports" / name))
        for name in ("affordable", "rejected")
    )
    assert collect_sorted_rows(loaded_df, "borough", "total_units") == [
        ("Bronx", "5"),
        ("Bronx", "5"),
        ("Queens", None),
    ]
    assert collect_sorted_rows(rejected_df, "reason", "content") == [
        ("missing columns: bbl,unique_key", "Borough\nBronx\n"),
        ("unknown dataset", "a\n1\n"),
    ]

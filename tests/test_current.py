"""Tests that current-state tables are unaffected by batch boundaries, ordering, replays and failures."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, pmod

from hearthlake.functions.measures import start_of_day
from hearthlake.plans import duckdb_sql
from hearthlake.plans.current import BoroughProfile, CurrentComplaints
from hearthlake.plans.history import status_at, status_history
from hearthlake.quality.quarantine import screen_complaints
from hearthlake.sources.tables import read_table, read_tables
from hearthlake.storage import files
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import write_dataset


def test_merge_handles_split_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    complaints_df, feed_df = read_tables(
        spark, awkward_dir, "complaints", "complaint_feed"
    )
    table = CurrentComplaints(spark, str(tmp_path))
    for batch_id in (1, 0, 1):
        table.start_from(complaints_df)
        table.merge(feed_df.where(pmod("delivery_id", lit(2)) == batch_id))
    timestamp_columns = ("created_at", "closed_at", "updated_at")
    current_df = table.read().select(
        "unique_key",
        *timestamp_columns,
        "status",
        "complaint_type",
        "borough",
        "outcome",
    )
    assert_matches_sql(current_df, duckdb_sql.CURRENT_COMPLAINTS, awkward_dir)


def test_profile_handles_split_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    feed_dfs = read_tables(spark, awkward_dir, "complaint_feed", "inspection_feed")
    profile = BoroughProfile(spark, str(tmp_path))
    profile.start_from(*read_tables(spark, awkward_dir, "complaints", "inspections"))
    for batch_id in (1, 0, 1):
        profile.advance(
            *(
                feed_df.where(pmod("delivery_id", lit(2)) == batch_id)
                for feed_df in feed_dfs
            ),
            date(2025, 12, 31),
        )
    assert_matches_sql(profile.read(), duckdb_sql.CURRENT_BOROUGH_PROFILE, awkward_dir)


def test_profile_resumes_from_last_committed_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    export_dfs = read_tables(spark, awkward_dir, "complaints", "inspections")
    feed_dfs = read_tables(spark, awkward_dir, "complaint_feed", "inspection_feed")
    profile = BoroughProfile(spark, str(tmp_path))
    profile.start_from(*export_dfs)
    profile.advance(*feed_dfs, through=date(2025, 8, 20))
    committed_rows = collect_sorted_rows(profile.read())

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(files, "write_note", raise_storage_error)
        profile.advance(*feed_dfs, through=date(2025, 8, 30))

    restarted_profile = BoroughProfile(spark, str(tmp_path))
    assert (
        restarted_profile.applied_through(),
        collect_sorted_rows(restarted_profile.read()),
    ) == (date(2025, 8, 20), committed_rows)
    restarted_profile.start_from(*export_dfs)
    for cutoff_date in (date(2025, 8, 20), date(2025, 12, 31)):
        restarted_profile.advance(*feed_dfs, through=cutoff_date)
    assert_matches_sql(
        restarted_profile.read(), duckdb_sql.CURRENT_BOROUGH_PROFILE, awkward_dir
    )


def test_status_history_supports_point_in_time_lookup(spark, tmp_path):
    versions = [
        {
            "delivery_id": -day,
            "fetched_at": datetime(2025, 9, 1),
            "unique_key": "1",
            "status": status,
            "resolution_action_updated_date": f"2025-08-0{day}T00:00:00",
        }
        for day, status in ((2, "Open"), (3, "OPEN"), (4, "Closed"), (6, "Open"))
    ]
    history_df = status_history(
        read_table(
            spark, write_dataset(tmp_path, complaint_feed=versions), "complaint_feed"
        )
    )
    actual = [
        collect_sorted_rows(
            status_at(history_df, start_of_day(date(2025, 8, day))),
            "version_no",
            "status",
        )
        for day in (1, 3, 4, 9)
    ]
    assert actual == [[], [(1, "OPEN")], [(2, "CLOSED")], [(3, "OPEN")]]


def test_each_complaint_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    complaints_df = read_table(spark, awkward_dir, "complaints")
    clean_df, quarantine_df = screen_complaints(complaints_df, str(tmp_path))
    assert collect_sorted_rows(
        clean_df.union(quarantine_df.drop("reasons"))
    ) == collect_sorted_rows(complaints_df.distinct())
    assert screen_complaints(
        complaints_df.where("borough IS NULL"), str(tmp_path)
    ).clean.isEmpty()

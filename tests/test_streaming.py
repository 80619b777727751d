"""Micro-batch tests for the streaming jobs. All input records are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hearthlake.models.intake import train_and_save_days_model
from hearthlake.plans.views import read_requests
from hearthlake.sources.tables import read_table
from hearthlake.streaming.alerts import BuildingAlerts, OverdueAlerts
from hearthlake.streaming.ingest import BronzeIngest, LotEnrichment
from hearthlake.streaming.job import Pace
from hearthlake.streaming.requests import CurrentStatus, DailyCounts, Validation
from hearthlake.streaming.scoring import IntakeScoring
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    format_export_timestamp,
    format_feed_timestamp,
    write_dataset,
    write_source_parquet,
)

with_and_without_compaction = pytest.mark.parametrize("max_changes", [1, 32])


def timestamp_at_hour(hour_offset):
    return datetime(2025, 9, 1) + timedelta(hours=hour_offset)


def at(hour_offset):
    return format_feed_timestamp(timestamp_at_hour(hour_offset))


class StreamingJobHarness:
    """Writes landing files one at a time and runs a new job instance over them, one micro-batch per file."""

    def __init__(self, spark, folder, job_class, tables, *extra_args, **batch_options):
        self.job = lambda: job_class(
            spark,
            str(folder / "job"),
            Pace(files_per_batch=1, state_partitions=2, **batch_options),
        )
        self.landings = {table: folder / table for table in tables}
        self.arguments = [*map(str, self.landings.values()), *extra_args]
        self.landed = 0
        for landing_dir in self.landings.values():
            landing_dir.mkdir()

    def land(self, *rows, table=None):
        table = table or next(iter(self.landings))
        deliveries = [
            {"delivery_id": self.landed + n, "fetched_at": timestamp_at_hour(0), **row}
            for n, row in enumerate(rows, start=1)
        ]
        self.landed += len(rows)
        write_source_parquet(
            self.landings[table] / f"{self.landed}.parquet", table, deliveries
        )

    def run(self, *columns):
        job = self.job()
        job.start(*self.arguments).awaitTermination()
        return collect_sorted_rows(job.read(), *columns)

    def crash_after_writing(self):
        """Fail between the batch write and the checkpoint commit, so the next run replays the batch."""
        job = self.job()
        write_batch = job.write_batch

        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("machine went away")

        job.write_batch = write_and_fail
        with pytest.raises(StreamingQueryException, match="machine went away"):
            job.start(*self.arguments).awaitTermination()


def test_bronze_ingest_writes_late_records_to_event_date_partition_exactly_once(
    spark, tmp_path
):
    def make_page(page_id, *days, status=200):
        records = [
            {"agency": "HPD", "created_date": day and f"{day}T10:00:00"} for day in days
        ]
        return {
            "page_id": page_id,
            "feed": "complaints",
            "http_status": status,
            "body": json.dumps([*records, {}]),
        }

    harness = StreamingJobHarness(spark, tmp_path, BronzeIngest, ["feed_pages"])
    harness.land(
        make_page(1, "2025-09-01", "2025-09-01", None),
        make_page(2, "2025-09-01", status=500),
    )
    harness.crash_after_writing()
    harness.land(make_page(3, "2025-09-01", "2019-01-01"))
    assert harness.run("data_date", "records", "source_pages") == [
        (None, 1, 1),
        (date(2019, 1, 1), 1, 1),
        (date(2025, 9, 1), 3, 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "job" / "bad_pages" / "complaints")),
        "page_id",
    ) == [(2,)]


def test_current_status_keeps_latest_version_and_counts_each_delivery_once(
    spark, tmp_path
):
    def make_version(updated_at, status, closed_at=None):
        return {
            "unique_key": "1",
            "resolution_action_updated_date": updated_at,
            "status": status,
            "closed_date": closed_at,
        }

    harness = StreamingJobHarness(spark, tmp_path, CurrentStatus, ["complaint_feed"])
    harness.land(make_version(at(1), "Closed", at(1)), make_version(at(2), "Reopened"))
    harness.crash_after_writing()
    harness.land(
        make_version(at(1), "Closed", at(1)), make_version("unreadable", "Pending")
    )
    assert harness.run() == [("1", 2, "Reopened", timestamp_at_hour(2), None, 4)]


def test_daily_counts_retract_late_flag_when_earlier_delivery_arrives(spark, tmp_path):
    def make_delivery(key, fetched_hour):
        return {
            "unique_key": key,
            "created_date": at(5),
            "complaint_type": " MOLD",
            "fetched_at": timestamp_at_hour(fetched_hour),
        }

    harness = StreamingJobHarness(spark, tmp_path, DailyCounts, ["complaint_feed"])
    harness.land(
        make_delivery("1", 48), make_delivery("2", 48), make_delivery("2", 900)
    )
    assert harness.run() == [(date(2025, 9, 1), None, "MOLD", 2, 2)]
    harness.land(make_delivery("1", 47))
    harness.crash_after_writing()
    assert harness.run("requests", "late_requests") == [(2, 1)]


@with_and_without_compaction
def test_validation_is_recomputed_when_first_seen_time_moves_earlier(
    spark, tmp_path, max_changes
):
    def make_problem(problem_id, fetched_hour):
        return {
            "problem_id": problem_id,
            "unique_key": "1",
            "bbl": problem_id,
            "fetched_at": timestamp_at_hour(fetched_hour),
        }

    harness = StreamingJobHarness(
        spark,
        tmp_path,
        Validation,
        ["complaint_feed", "inspection_feed"],
        max_changes=max_changes,
    )
    harness.land(
        make_problem("7", -168),
        make_problem("7", 0),
        make_problem("6", -169),
        table="inspection_feed",
    )
    assert harness.run() == []
    harness.land(
        {"unique_key": "1", "fetched_at": timestamp_at_hour(900)}, {"unique_key": "2"}
    )
    harness.land(make_problem("5", 900 + 168), table="inspection_feed")
    assert harness.run() == [
        ("1", timestamp_at_hour(900), 1, 1, "0000000005"),
        ("2", timestamp_at_hour(0), 0, 0, None),
    ]
    harness.land({"unique_key": "1"})
    harness.crash_after_writing()
    assert harness.run()[0] == ("1", timestamp_at_hour(0), 1, 1, "0000000007")


def test_lot_enrichment_deduplicates_across_restarts(spark, tmp_path):
    lots = [{"bbl": "42", "ownername": "Oak, L.L.C.", "yearbuilt": "1925"}] * 2
    lots_df = read_table(spark, write_dataset(tmp_path / "exports", lots=lots), "lots")
    harness = StreamingJobHarness(
        spark, tmp_path, LotEnrichment, ["inspection_feed"], lots_df, date(2025, 8, 1)
    )
    harness.land({"problem_id": "1", "bbl": "042"}, {"problem_id": "2"})
    harness.crash_after_writing()
    harness.land(
        {"problem_id": "1", "bbl": "42"},
        {"problem_id": "2"},
        {"problem_id": "2", "problem_status": "CLOSE"},
    )
    assert harness.run(
        "problem_id", "problem_status", "owner_name", "building_age"
    ) == [
        ("1", None, "OAK LLC", 100),
        ("2", None, None, None),
        ("2", "CLOSE", None, None),
    ]


def test_building_alert_requires_three_distinct_requests_in_one_window(spark, tmp_path):
    def make_request(key, created_hour):
        return {
            "unique_key": key,
            "created_date": at(created_hour),
            "incident_zip": "10001",
            "incident_address": "1 oak  st",
        }

    harness = StreamingJobHarness(spark, tmp_path, BuildingAlerts, ["complaint_feed"])
    harness.land(
        make_request("1", 6),
        make_request("1", 7),
        make_request("2", 29),
        make_request("9", 30),
    )
    assert harness.run() == []
    harness.land(make_request("3", 11), make_request("2", 29))
    harness.crash_after_writing()
    assert harness.run() == [("10001", "1 OAK ST", "OTHER", timestamp_at_hour(6), 3)]


@with_and_without_compaction
def test_overdue_alert_fires_at_deadline_and_is_retracted_by_late_arriving_closure(
    spark, tmp_path, max_changes
):
    def make_closure(problem_id, closed_hour):
        return {
            "problem_id": problem_id,
            "problem_status": "close",
            "problem_status_date": at(closed_hour),
        }

    harness = StreamingJobHarness(
        spark, tmp_path, OverdueAlerts, ["inspection_feed"], max_changes=max_changes
    )
    harness.land(
        *(
            {"problem_id": key, "problem_type": "Emergency", "received_date": at(0)}
            for key in "12"
        )
    )
    assert harness.run() == []
    harness.land({"problem_id": "unrelated", "fetched_at": timestamp_at_hour(72)})
    harness.crash_after_writing()
    assert harness.run() == [
        ("1", timestamp_at_hour(0), timestamp_at_hour(72), None),
        ("2", timestamp_at_hour(0), timestamp_at_hour(72), None),
    ]
    harness.land(make_closure("1", 72), make_closure("2", 73))
    assert harness.run() == [
        ("2", timestamp_at_hour(0), timestamp_at_hour(72), timestamp_at_hour(73))
    ]


def test_new_requests_are_scored_on_first_delivery_and_evaluated_on_latest_version(
    spark, tmp_path
):
    def make_closed_request(key, complaint_type, days_to_close):
        timestamps = {
            "created_date": format_export_timestamp(timestamp_at_hour(-2000)),
            "closed_date": format_export_timestamp(
                timestamp_at_hour(24 * days_to_close - 2000)
            ),
        }
        return {"unique_key": key, "complaint_type": complaint_type, **timestamps}

    def make_version(complaint_type, fetched_hour, updated_hour, closed_at=None):
        timestamps = {
            "created_date": at(0),
            "closed_date": closed_at,
            "resolution_action_updated_date": at(updated_hour),
        }
        return {
            "unique_key": "new",
            "complaint_type": complaint_type,
            "fetched_at": timestamp_at_hour(fetched_hour),
            **timestamps,
        }

    data_dir = write_dataset(
        tmp_path / "in",
        complaints=[
            make_closed_request("1", "mold", 30),
            make_closed_request("2", "heating", 2),
        ],
    )
    train_and_save_days_model(
        read_requests(spark, data_dir, "agency", "descriptor"),
        date(2025, 8, 1),
        str(tmp_path / "model"),
    )
    known_requests_df = read_table(spark, data_dir, "complaints")
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        IntakeScoring,
        ["complaint_feed"],
        str(tmp_path / "model"),
        known_requests_df,
    )
    harness.land(
        make_version("mold", fetched_hour=80, updated_hour=72, closed_at=at(72)),
        {"unique_key": "1"},
    )
    assert harness.run() == [("new", 1, pytest.approx(30, rel=0.05), 3)]
    harness.land(
        make_version("heating", fetched_hour=1, updated_hour=0),
        make_version("mold", fetched_hour=99, updated_hour=90),
    )
    harness.crash_after_writing()
    assert harness.run() == [("new", 3, pytest.approx(2, rel=0.05), None)]

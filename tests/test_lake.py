"""End-to-end tests of the lake refresh job, from synthetic CSV exports to published tables."""

import csv
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from hearthlake.operators.columns import MissingColumnsError
from hearthlake.plans import refresh
from hearthlake.plans.lake import Lake
from hearthlake.plans.refresh import refresh_daily, refresh_lake
from hearthlake.sources.exports import ExportPaths
from hearthlake.sources.schemas import REQUIRED_COLUMNS
from hearthlake.sources.tables import export_paths, read_tables
from tests.comparing import collect_sorted_rows
from tests.made_up import write_dataset

AS_OF = date(2025, 8, 1)

EXPORTS = {
    "complaints": [
        {
            "unique_key": "1",
            "created_date": "01/01/2024 11:59:00 PM",
            "closed_date": "01/02/2024 12:01:00 AM",
            "complaint_type": "boiler",
            "descriptor": 'said "cold",\nvery cold\\',
            "borough": "BX",
            "city": " Oakton ",
            "bbl": "a column of the same name as the inspection's",
        },
        {"unique_key": "2", "complaint_type": "BOILER", "borough": "Bronx"},
        {"unique_key": "3"},
    ],
    "inspections": [{"unique_key": "1", "bbl": "42"}, {"unique_key": "1", "bbl": "43"}],
    "lots": [
        {"bbl": "0000000042.00", "landuse": "2", "yearbuilt": "0", "lotarea": "12.5"}
    ],
    "affordable": [
        {"borough": "Bronx", "total_units": units} for units in ("10", "20", "x")
    ],
}


def write_exports(folder, exports=EXPORTS, without=()):
    """Write each export as a CSV file with a byte-order mark and title-case headers such as `Unique Key`."""
    folder.mkdir(exist_ok=True)
    for dataset, rows in exports.items():
        columns = [
            name
            for name in dict.fromkeys([*REQUIRED_COLUMNS[dataset], *rows[0]])
            if name not in without
        ]
        with open(
            folder / f"{dataset}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            header = [name.replace("_", " ").title() for name in columns]
            csv.writer(file).writerows(
                [header, *([row.get(name) for name in columns] for row in rows)]
            )
    return ExportPaths(
        *(str(folder / f"{dataset}.csv") for dataset in ExportPaths._fields)
    )


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lake")
    return refresh_lake(
        spark, write_exports(folder / "in"), str(folder / "lake"), AS_OF
    )


def test_silver_has_one_row_per_inspection_and_preserves_text(lake):
    assert collect_sorted_rows(
        lake.silver(),
        "unique_key",
        "validation",
        "bbl",
        "landuse_category",
        "building_age",
        "city",
    ) == [
        ("1", 1, "0000000042", "Multi-Family Walk-Up Buildings", 2025, " Oakton "),
        ("1", 1, "0000000043", None, None, " Oakton "),
        ("2", 0, None, None, None, None),
        ("3", 0, None, None, None, None),
    ]


def test_counts_group_by_raw_borough_and_means_by_uppercase_excluding_nulls(lake):
    metrics = (
        "total_complaints",
        "avg_resolution_time",
        "total_projects",
        "avg_units_per_project",
    )
    assert collect_sorted_rows(
        lake.silver()
        .select("unique_key", "borough", *metrics, "top5_complaint_in_borough")
        .distinct()
    ) == [
        ("1", "BRONX", 2, 1.0, 3, 15.0, "Yes"),
        ("2", "BRONX", 1, 1.0, 3, 15.0, "Yes"),
        ("3", None, None, None, None, None, "No"),
    ]


def test_gold_fills_null_labels_and_counts_but_not_rates_or_string_measures(lake):
    columns = (
        "borough",
        "resolution_time",
        "total_complaints",
        "validation_rate",
        "lotarea",
        "validation_category",
    )
    assert collect_sorted_rows(lake.gold().where("unique_key = '3'"), *columns) == [
        ("Unknown", 0, 0, None, None, "Non-Legal Violation")
    ]


def test_reports_all_missing_columns_before_writing(spark, tmp_path):
    with pytest.raises(
        MissingColumnsError, match="lots lacks required columns: landuse, yearbuilt"
    ):
        refresh_lake(
            spark,
            write_exports(tmp_path, without=("yearbuilt", "landuse")),
            str(tmp_path / "lake"),
            AS_OF,
        )
    assert not (tmp_path / "lake").exists()


def test_refresh_resumes_from_silver_after_gold_build_fails(
    spark, tmp_path, monkeypatch
):
    paths = write_exports(tmp_path)
    lake_dir = str(tmp_path / "lake")
    refresh_lake(spark, paths, lake_dir, date(2024, 8, 1))

    def failing_build_gold(_):
        raise OSError("cluster went away")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="cluster went away"
    ):
        patch.setattr(refresh, "build_gold", failing_build_gold)
        refresh_lake(spark, paths, lake_dir, AS_OF)
    assert not Lake(spark, lake_dir).is_finished()
    assert collect_sorted_rows(Lake(spark, lake_dir).gold(), "building_age") == [
        (0,),
        (0,),
        (0,),
        (2024,),
    ]

    silver_files = sorted((tmp_path / "lake" / "silver").rglob("*.parquet"))
    lake = refresh_lake(spark, paths, lake_dir, AS_OF)
    assert sorted((tmp_path / "lake" / "silver").rglob("*.parquet")) == silver_files
    assert collect_sorted_rows(lake.gold(), "building_age") == [
        (0,),
        (0,),
        (0,),
        (2025,),
    ]

    refresh_lake(spark, paths, lake_dir, AS_OF, stop_after_silver=True)
    write_exports(tmp_path, {**EXPORTS, "complaints": EXPORTS["complaints"][1:]})
    assert refresh_lake(spark, paths, lake_dir, AS_OF).gold().count() == 2


def test_failed_daily_refresh_preserves_previous_gold_and_succeeds_on_retry(
    spark, tmp_path, monkeypatch
):
    base_delivery = {
        "delivery_id": 1,
        "fetched_at": datetime(2025, 8, 3),
        "unique_key": "2",
    }
    data_dir = write_dataset(
        tmp_path / "in",
        complaints=[{"unique_key": "1", "borough": "BX"}] * 2,
        complaint_feed=[
            base_delivery
            | {"borough": "BX", "created_date": "2025-08-02T10:00:00.25", "status": ""}
        ],
        inspection_feed=[base_delivery | {"problem_id": "9"}],
    )
    complaint_feed_df, inspection_feed_df = read_tables(
        spark, data_dir, "complaint_feed", "inspection_feed"
    )

    def run_refresh(deliveries_df):
        lake = refresh_daily(
            spark,
            export_paths(data_dir),
            deliveries_df,
            inspection_feed_df,
            str(tmp_path / "lake"),
            AS_OF,
        )
        return collect_sorted_rows(
            lake.gold(),
            "unique_key",
            "created_date",
            "status",
            "validation",
            "total_complaints",
        )

    assert run_refresh(complaint_feed_df.limit(0)) == [("1", None, "Unknown", 0, 1)]
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="task lost"
    ):
        patch.setattr(
            refresh,
            "build_gold",
            lambda df: df.selectExpr("*", "int(raise_error('task lost')) AS x"),
        )
        run_refresh(complaint_feed_df)
    assert Lake(spark, str(tmp_path / "lake")).gold().count() == 1
    created_at = datetime(2025, 8, 2, 10, 0, 0, 250000)
    assert run_refresh(complaint_feed_df) == [
        ("1", None, "Unknown", 0, 2),
        ("2", created_at, "Unknown", 1, 2),
    ]


def test_empty_key_is_null_in_daily_gold_and_matches_no_inspection(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "in",
        complaints=[{"unique_key": ""}],
        inspections=[{"problem_id": "9", "unique_key": ""}],
    )
    feeds = read_tables(spark, data_dir, "complaint_feed", "inspection_feed")
    lake = refresh_daily(
        spark, export_paths(data_dir), *feeds, str(tmp_path / "lake"), AS_OF
    )
    assert collect_sorted_rows(lake.gold(), "unique_key", "validation") == [(None, 0)]

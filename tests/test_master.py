"""Test that master join totals match the joined rows, using synthetic data with hot keys on both sides."""

import pytest
from pyspark.sql import functions as F

from hearthlake.domain import EXPORT_DATE
from hearthlake.operators import joins
from hearthlake.plans.boroughs import row_totals, with_measures
from hearthlake.plans.inputs import standardize_exports
from hearthlake.plans.master import join_exports
from hearthlake.sources.tables import export_tables
from tests.comparing import collect_sorted_rows
from tests.made_up import write_dataset


@pytest.fixture
def exports(spark, tmp_path):
    date_fields = {
        "created_date": "01/01/2024 11:00:00 PM",
        "closed_date": "01/03/2024 01:00:00 AM",
    }
    complaints = [{"unique_key": "1", **date_fields}] * 3 + [
        {"unique_key": "2"},
        {"unique_key": "3", **date_fields},
    ]
    inspections = (
        [{"unique_key": "1", "bbl": "42"}] * 4
        + [{"unique_key": "2"}] * 3
        + [{"bbl": "42"}] * 3
    )
    lots = [{"bbl": "042", "yearbuilt": year} for year in ("2015", "2005", "n/a")]
    data_dir = write_dataset(
        tmp_path, complaints=complaints, inspections=inspections, lots=lots
    )
    return standardize_exports(export_tables(spark, data_dir))


def sum_totals(totals_df):
    return collect_sorted_rows(
        totals_df.agg(
            *map(F.sum, ("rows", "validated", "days", "resolved", "years", "aged"))
        )
    )


def test_totals_match_joined_rows_without_complaint_fan_out(exports, as_if_large):
    master = join_exports(exports.complaints, exports.inspections, exports.lots)
    totals_df = master.totals(EXPORT_DATE)
    assert totals_df.count() == 5
    assert sum_totals(totals_df) == [(40, 39, 74, 37, 360, 24)]
    assert sum_totals(row_totals(with_measures(master.rows(), EXPORT_DATE))) == [
        (40, 39, 74, 37, 360, 24)
    ]


def test_detects_hot_keys_for_multiple_columns_in_one_call(exports, as_if_large):
    hot_request_keys, hot_lot_keys = joins.hot_keys_of_each(
        exports.inspections, ["unique_key", "bbl"]
    )
    assert {row.unique_key for row in hot_request_keys} == {"1", "2", None}
    assert [tuple(row) for row in hot_lot_keys] == [
        ("42", pytest.approx(7 / 3)),
        (None, 1),
    ]

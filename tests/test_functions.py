"""Tests for scalar parsing and normalization functions. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode, lit

from hearthlake import domain
from hearthlake.functions import codes, measures, names, parsing
from hearthlake.session import temporary_settings
from tests.comparing import collect_sorted_rows

PARSING_CASES = {
    parsing.export_time: {
        "01/02/2024 12:05:00 AM": datetime(2024, 1, 2, 0, 5),
        "01/02/2024 12:05:00 pm": datetime(2024, 1, 2, 12, 5),
        "03/10/2024 02:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "01/01/1900 12:00:00 AM": datetime(1900, 1, 1),
        "02/29/2023 01:00:00 AM": None,
        "01/02/2024 00:05:00 AM": None,
        "01/02/2024 13:05:00 PM": None,
        "01/02/0000 01:05:00 PM": None,
        "01/02/-2024 01:05:00 PM": None,
        "1/2/2024 1:05:00 PM": None,
        "01/02/2024 01:05:00 PM\n": None,
        "01/02/2024": None,
    },
    parsing.export_date: {
        "02/29/2024": date(2024, 2, 29),
        "02/30/2024": None,
        "2/9/2024": None,
        "TBD": None,
    },
    parsing.feed_time: {
        "2025-11-11T23:59:59.5": datetime(2025, 11, 11, 23, 59, 59, 500000),
        "2025-11-11T23:59:59": datetime(2025, 11, 11, 23, 59, 59),
        "2025-11-11T24:00:00": None,
        "2025-11-11T23:59:60": None,
        "2025-11-11 10:00:00": None,
        "2025-11-11T10:00:00Z": None,
        "2025-11-11T10:00:00.": None,
        "2025-11-11T10:00:00.1234567": None,
    },
    parsing.standard_time: {
        "2024-07-04 13:05:00": datetime(2024, 7, 4, 13, 5),
        "07/04/2024": None,
    },
    parsing.whole_number: {
        "12.9": 12,
        "-3.7": -3,
        ".5": 0,
        "-.5": 0,
        "+7.": 7,
        "\t 8\n": 8,
        "000000000000012": 12,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1,200": None,
        "1e3": None,
        "1.2.3": None,
        ".": None,
        "-": None,
        "١٢": None,
    },
    parsing.decimal_number: {
        "-73.5": -73.5,
        "40": 40.0,
        "40.": None,
        "+40": None,
        "4e1": None,
        "NaN": None,
        "4d": None,
    },
    parsing.zip_code: {
        "10041-0417": "10041",
        "10041.0": "10041",
        "100411": None,
        "1004": None,
        " 10041": None,
    },
    parsing.lot_key: {
        "123": "0000000123",
        "1000010010.00000000": "1000010010",
        "123.0": "00000123.0",
        None: None,
    },
    parsing.tidy_text: {
        "  rue   é  a ": "RUE É A",
        "a\t\tb": "A\t\tB",
        "   ": None,
        "": None,
    },
    codes.complaint_category: {
        "boiler": "PLUMBING_ISSUE",
        "BOILER": "OTHER",
        None: "OTHER",
    },
    codes.normalized_category: {
        " BOILER ": "PLUMBING_ISSUE",
        "boiler\t": "OTHER",
        None: "OTHER",
    },
    codes.expand_borough: {
        "BKLYN": "BROOKLYN",
        "SI": "STATEN ISLAND",
        "bk": "bk",
        None: None,
    },
    codes.clean_borough: {
        " bk ": "BROOKLYN",
        "\tbk": "\tBK",
        "Queens": "QUEENS",
        "": "",
        None: None,
    },
    codes.landuse_category: {
        "11": "Vacant Land",
        "01": "Unknown",
        "1.0": "Unknown",
        None: "Unknown",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parsing_with_and_without_ansi_mode(spark, read, ansi):
    input_df = spark.range(1).select(
        explode(lit(list(PARSING_CASES[read]))).alias("text")
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(collect_sorted_rows(input_df.select("text", read("text"))))
            == PARSING_CASES[read]
        )


def test_category_mapping_has_53_types_in_17_categories():
    complaint_types = [
        name
        for category_types in domain.CATEGORY_TYPES.values()
        for name in category_types
    ]
    assert (
        len(complaint_types),
        len(set(complaint_types)),
        len(domain.CATEGORY_TYPES),
    ) == (53, 53, 17)


def test_resolution_days_counts_calendar_days_and_validates_timestamp_order(spark):
    intervals = [
        ("01 23:59", "02 00:01"),
        ("01 00:01", "01 23:59"),
        ("01 10:00:01", "01 10:00:00"),
        ("01 10:00", "open"),
    ]
    timestamp_pairs = (
        [lit(f"2024-01-{text}").try_cast("timestamp") for text in interval]
        for interval in intervals
    )
    assert spark.range(1).select(
        *(measures.resolution_days(*pair) for pair in timestamp_pairs)
    ).first() == (1, 0, None, None)


def test_building_age_does_not_validate_year_built(spark):
    years = (1931, 0, 2030, None, -(2**31))
    ages = (
        measures.building_age(lit(year).cast("int"), date(2025, 8, 1)) for year in years
    )
    assert spark.range(1).select(*ages).first() == (94, 2025, -5, None, None)


def test_validation_labels(spark):
    labels = (codes.validation_category(lit(flag)) for flag in (1, 0, None))
    assert spark.range(1).select(*labels).first() == (
        "Legal Violation",
        "Non-Legal Violation",
        "Unknown",
    )


@pytest.mark.parametrize(
    ("rule", "header", "name"),
    [
        (names.sanitize, "Unit (A/B)", "Unit__A/B_"),
        (names.sanitize, "a,b;c{d}\n\t=\r", "a_b_c_d____\r"),
        (names.sanitize_slashes, "Unit (A/B)\\", "Unit__A_B__"),
        (names.snake_case, "Unit (A/B)", "unit_(a/b)"),
        (names.snake_case, "\u00a0Étage \u2003\tDesk\n", "étage_desk"),
        (names.lower_case, "Étage No", "étage no"),
    ],
)
def test_naming_rules_agree_on_strings_and_columns(spark, rule, header, name):
    assert rule(header) == name
    assert spark.range(1).select(rule(lit(header))).first()[0] == name

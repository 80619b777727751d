"""Test ingestion of CSV file drops and feed responses. The corrupted files and response bodies are synthetic."""

import csv
import io
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from hearthlake.functions import names
from hearthlake.quality.queries import clean_header_names
from hearthlake.session import temporary_settings
from hearthlake.sources import dropped_files, exports, feeds
from hearthlake.sources.dropped_files import read_drop_folder, read_records
from hearthlake.sources.queries import scan_csv_complaints, scan_json_feed
from hearthlake.sources.tables import read_table, table_path
from tests import brute_force
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import write_dataset


def random_csv(rng):
    headers = [
        "Unique Key",
        "unique_key",
        "DESCRIPTOR",
        "City",
        " City",
        "Unit (A/B)",
        'a,"b"\nc',
        "",
        "Latitude",
    ]
    rows = [rng.sample(headers, rng.randint(1, len(headers)))]
    for _ in range(rng.randrange(6)):
        rows.append(
            [
                "".join(rng.choices('a ,"\n\\é\ufeff#', k=rng.randrange(5)))
                for _ in range(rng.randrange(11))
            ]
        )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows(rows)
    return rng.choice(["", "\ufeff", "\ufeff\r\n", "\n\n"]) + buffer.getvalue().rstrip(
        rng.choice(["", "\r\n"])
    )


@pytest.fixture(scope="module")
def drops(sample_dir):
    """Return the sample file drops plus synthetic files that cover edge cases."""
    rng = random.Random(5)
    long_csv = 'Descriptor,City\n"' + 'say ""x"",\n' * 30_000 + '",' + "y" * 300_000
    contents = [
        *(random_csv(rng) for _ in range(300)),
        "",
        "\ufeff",
        "\r\n",
        "City",
        long_csv,
        'City\n5" pipe\n""\n',
    ]
    synthetic_files = [
        {"file_id": -number, "dataset": "complaints", "content": text}
        for number, text in enumerate(contents, 1)
    ]
    return (
        pq.read_table(table_path(sample_dir, "export_files")).to_pylist()
        + synthetic_files
    )


def test_csv_records_match_python_csv_reader(spark, tmp_path, drops):
    result_df = scan_csv_complaints(spark, write_dataset(tmp_path, export_files=drops))
    expected = []
    for drop in (drop for drop in drops if drop["dataset"] == "complaints"):
        header, records = brute_force.parse_csv(drop["content"])
        columns = [name.lower().replace(" ", "_") for name in header]
        column_indices = [
            columns.index(name) if name in columns else None
            for name in result_df.columns[1:]
        ]
        expected += [
            (
                drop["file_id"],
                *(
                    dict(enumerate(record)).get(index) or None
                    for index in column_indices
                ),
            )
            for record in records
        ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_header_mappings_match_python_reference(spark, tmp_path, drops):
    expected = []
    for drop in drops:
        for position, raw in enumerate(
            brute_force.parse_csv(drop["content"])[0], start=1
        ):
            sanitized = names.sanitize(raw)
            slash_sanitized = names.sanitize_slashes(raw)
            snake_cased = "_".join(raw.lower().split())
            is_shared = snake_cased in (
                "bbl",
                "latitude",
                "longitude",
                "community_board",
                "borough",
                "landmark",
            )
            final_names = {
                "complaints": sanitized.lower(),
                "inspections": slash_sanitized.lower(),
                "lots": snake_cased + "_pluto" * is_shared,
            }
            expected.append(
                (
                    drop["file_id"],
                    position,
                    raw,
                    sanitized,
                    slash_sanitized,
                    snake_cased,
                    final_names.get(drop["dataset"], raw.lower()),
                )
            )
    assert_same_rows(
        collect_sorted_rows(
            clean_header_names(spark, write_dataset(tmp_path, export_files=drops))
        ),
        expected,
    )


def test_reads_csv_folder_with_differing_headers(spark, tmp_path):
    (tmp_path / "monday").mkdir()
    (tmp_path / "monday" / "a.csv").write_bytes(
        '\ufeffCity,Unique Key\r\n"Oak,\r\nton",1\r\n'.encode()
    )
    (tmp_path / "b.CSV").write_bytes(b"UNIQUE KEY\n2\n\n3")
    (tmp_path / "notes.txt").write_bytes(b"Unique Key\n4\n")
    records_df = read_records(
        read_drop_folder(spark, str(tmp_path), "complaints"), ["unique_key", "city"]
    )
    assert collect_sorted_rows(records_df, "unique_key", "record_no", "city") == [
        ("1", 1, "Oak,\r\nton"),
        ("2", 1, None),
        ("3", 2, None),
    ]


def make_pages(*bodies):
    base_page = {
        "feed": "complaints",
        "fetched_at": datetime(2025, 11, 1),
        "http_status": 200,
    }
    return [
        {**base_page, "page_id": page_id, "body": body}
        for page_id, body in enumerate(bodies)
    ]


def test_page_is_valid_only_if_body_is_single_json_array_of_objects(spark, tmp_path):
    wrong_structure = [
        '{"a": 1}',
        "null",
        "1",
        '"[]"',
        "[1]",
        "[{}, null]",
        "[[{}]]",
        '[{}, ""]',
    ]
    trailing_content = ["[{}] x", "[{}][{}]", "[{}],[{}]", "[{}]]", "[{}],[{}]]"]
    invalid_json = [
        '[{"a": 1}',
        '[{"a": 1},]',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": "\t"}]',
        "\f",
    ]
    bodies_by_verdict = {
        "ok": ['\n[{"a": 1}\n,{}]\n', '[{"a": {"b": 1, "b": 2}}]', '[{"a": "]"}]'],
        "empty": ["[]", " [\n] "],
        "no_body": [None, "", " \t\r\n"],
        "malformed": [*wrong_structure, *trailing_content, *invalid_json],
    }
    expected = {
        body: verdict
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    }
    pages_df = read_table(
        spark, write_dataset(tmp_path, feed_pages=make_pages(*expected)), "feed_pages"
    )
    assert (
        dict(
            collect_sorted_rows(
                feeds.validate_pages(pages_df).select("body", "verdict")
            )
        )
        == expected
    )


def test_json_values_are_read_as_strings_and_keys_are_case_sensitive(spark, tmp_path):
    body = r"""[{"unique_key": 12345678901234567890, "agency": true, "descriptor": " \u00e9\n",
                 "BBL": "1", "borough": null}]"""
    result_df = scan_json_feed(
        spark, write_dataset(tmp_path, feed_pages=make_pages(body))
    )
    values = collect_sorted_rows(
        result_df, "unique_key", "agency", "descriptor", "bbl", "borough"
    )
    assert values == [("12345678901234567890", "true", " é\n", None, None)]


def test_strict_scan_raises_on_malformed_page(spark, tmp_path):
    with pytest.raises(feeds.BadPageError, match="Page 1 .* malformed"):
        scan_json_feed(
            spark,
            write_dataset(tmp_path, feed_pages=make_pages("[{}]", "[{")),
            strict=True,
        )


def test_reads_feed_responses_from_json_files(spark, tmp_path):
    (tmp_path / "inspections").mkdir()
    (tmp_path / "inspections" / "1.json").write_text(
        '[{"problem_id": "9",\n"received_date": "2025-11-10T08:00:00"}]'
    )
    records_df = feeds.scan_records(
        feeds.read_pages(spark, str(tmp_path)), ["problem_id"], strict=True
    )
    assert collect_sorted_rows(records_df, "feed", "record_at", "problem_id") == [
        ("inspections", datetime(2025, 11, 10, 8), "9")
    ]


@pytest.mark.parametrize("split_bytes", [211, 1500, 1 << 20])
def test_read_csv_returns_same_rows_for_any_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    buffer = io.StringIO()
    rows = [
        (
            str(n),
            *("".join(rng.choices('a ,"\n\ré', k=rng.randint(1, 9))) for _ in "ab"),
        )
        for n in range(150)
    ]
    rows.append(("long", "no quote in these lines\n\n" * 40, "x"))
    csv.writer(buffer).writerows([("Key", "Two\nLines", "Note"), *rows])
    malformed_records = {
        '5" pipe,"line one\nline two",6" gap\n': (
            '5" pipe',
            "line one\nline two",
            '6" gap',
        ),
        "\n\r\n1,x\ry\n": ("1", "x\ry", None),
        "   \n": ("   ", None, None),
        'last,"",,surplus': ("last", None, None),
    }
    (tmp_path / "export.csv").write_bytes(
        (buffer.getvalue() + "".join(malformed_records)).encode("utf-8-sig")
    )
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        export_df = exports.read_csv(spark, str(tmp_path))
        assert export_df.columns == ["Key", "Two\nLines", "Note"]
        assert_same_rows(
            collect_sorted_rows(export_df), [*rows, *malformed_records.values()]
        )


def test_multiline_csv_is_split_across_partitions(spark, tmp_path, as_if_large):
    (tmp_path / "export.csv").write_text(
        "Key,Note\n" + "".join(f'{n},"two\nlines"\n{n},plain\n' for n in range(300))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows_per_partition = collect_sorted_rows(
            exports.read_csv(spark, str(tmp_path))
            .groupBy(spark_partition_id())
            .count(),
            "count",
        )
    assert sum(count for (count,) in rows_per_partition) == 600 and max(
        rows_per_partition
    ) < (300,)


def test_read_csv_allows_blank_and_duplicate_columns_but_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(",Note,Borough,note\n0,x,Bronx,y\n")
    assert collect_sorted_rows(
        exports.read_csv(spark, str(tmp_path)), "Note", "Borough"
    ) == [("x", "Bronx")]
    (tmp_path / "b.csv").write_text(",Borough,Note,note\n0,Bronx,x,y\n")
    with pytest.raises(PySparkException, match="header differs"):
        exports.read_csv(spark, str(tmp_path)).collect()


def test_read_export_detects_partitioned_parquet(spark, tmp_path):
    spark.sql("SELECT 'Bronx' AS borough, 2024 AS y, 1 AS m").write.partitionBy(
        "y", "m"
    ).parquet(str(tmp_path / "in"))
    assert collect_sorted_rows(exports.read_export(spark, str(tmp_path / "in"))) == [
        ("Bronx", 2024, 1)
    ]


def test_large_file_drop_is_split_into_chunks_with_repeated_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dropped_files, "DROP_RECORDS", 4)
    (tmp_path / "a.csv").write_text(
        "City,Unique Key\n" + "".join(f'"Oak\nton",{n}\n' for n in range(10))
    )
    chunks_df = read_drop_folder(spark, str(tmp_path), "complaints")
    records = collect_sorted_rows(
        read_records(chunks_df, ["unique_key", "city"]), "unique_key", "city", "file_id"
    )
    assert [record[:2] for record in records] == [
        (str(n), "Oak\nton") for n in range(10)
    ]
    assert len({file_id for _, _, file_id in records}) == 3

"""WARC read and write tests. All pages and URLs are synthetic."""

from __future__ import annotations

import hashlib
import re
import struct
from collections import Counter
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException

from hearthlake.llm.warc import read_record, read_warc, write_warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 2, tzinfo=timezone.utc)


def page(seed):
    return f"<html><nav>{generate_text(0, 120)}</nav><p>{generate_text(seed, 20)}</p><footer>{generate_text(1, 60)}</footer></html>"


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_id = max(
            (
                other_id
                for other_id, _, body in rows
                if body == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id != max_id
        record_fields = (
            ("revisit", max_id, None) if is_revisit else ("response", None, payload)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields


def test_pages_round_trip_with_large_duplicates_as_revisit_records(
    spark, tmp_path, as_if_large
):
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "a" * 999,
        "\r\n\r\nWARC/1.1\r\n",
        generate_text(1, 200_000),
    ] * 2 + [page(1)] * 200
    rows = [
        (n, f"https://example.org/{n}", html)
        for n, html in enumerate(bodies + [page(2)])
    ]
    rows += [
        (None, None, page(1)),
        (-1, "https://example.org/é \r\nPage-ID: 5", "x"),
        rows[-2],
        rows[-3],
    ]
    output_dir = str(tmp_path / "web archives")
    write_warc(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "payload", "digest"),
        output_dir,
        CAPTURE_TIME,
    )
    records = read_warc(spark, output_dir).collect()
    assert Counter((row.page_id, *row[2:]) for row in records) == Counter(
        expected_records(rows)
    )
    urls = {row.page_id: row.url for row in records}
    assert (urls[None], urls[-1]) == (
        "about:blank",
        "https://example.org/%C3%A9%20%0D%0APage-ID:%205",
    )


def test_each_record_is_a_zstd_frame_compressed_with_header_dictionary(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", page(n // 2 if n < 2 else n))
        for n in range(400)
    ]
    output_dir = tmp_path / "archives"
    index = (
        write_warc(
            table(spark, rows, PAGES_SCHEMA).coalesce(1), str(output_dir), CAPTURE_TIME
        )
        .orderBy("page_id")
        .collect()
    )

    def decompress_record(entry):
        data = (output_dir / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        assert (magic, zstandard.get_frame_parameters(frame).dict_id) == (
            0x184D2A5D,
            dictionary.dict_id(),
        )
        return zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )

    revisit, response, last_record = map(
        decompress_record, (index[0], index[1], index[-1])
    )
    assert (
        re.search(rb"WARC-Refers-To: (\S+)", revisit)[1]
        == re.search(rb"WARC-Record-ID: (\S+)", response)[1]
    )
    assert (
        last_record.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2025-01-02T00:00:00Z\r\n" in last_record
    )
    assert index[-1].length < len(zstandard.compress(last_record)) / 2
    assert (
        read_record(str(output_dir / index[77].file), index[77].offset)["payload"]
        == page(77).encode()
    )

    # Deliberately truncate the archive.
    archive = output_dir / index[-1].file
    archive.write_bytes(archive.read_bytes()[: index[-1].offset])
    with pytest.raises(PythonException, match="of its"):
        read_warc(spark, str(output_dir)).collect()


def test_empty_pages_table_round_trips_and_is_not_overwritten(spark, tmp_path):
    args = table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"), CAPTURE_TIME
    write_warc(*args)
    assert read_warc(spark, args[1]).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(*args)

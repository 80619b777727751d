"""Archive web pages as dictionary-compressed WARC files with payload deduplication.

Each task writes one archive and trains its compression dictionary on the first records. The `_index` table
stores each record's file, offset and length. It is written last, so a directory without it is incomplete.
Page ids are stored in the extension fields `Page-ID` and `Refers-To-Page-ID`.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hearthlake.llm import warc_format
from hearthlake.llm.bloom import might_be_duplicate
from hearthlake.llm.columns import named, sanitize_text
from hearthlake.llm.shared_files import (
    AtomicFileWriter,
    resolve_new_output_path,
    open_file,
)
from hearthlake.llm.tasks import batch_by_weight, map_batches, slices
from hearthlake.operators.joins import skew_join
from hearthlake.session import get_shuffle_partitions
from hearthlake.storage import files
from hearthlake.storage.scratch import materialize

NO_URL = "about:blank"
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_READ_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveFormat:
    """Deduplication and compression settings. Each dictionary is trained on its archive's first `sample_bytes`."""

    min_revisit_bytes: int = 1000
    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_bytes: int = 4 << 20


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    layout: ArchiveFormat = ArchiveFormat(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new directory and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes a
    response record and the rest become revisit records. Smaller payloads are always written as responses.
    Only pages that a Bloom filter flags as duplicate candidates are shuffled.

    Null HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and invalid URI characters
    are percent-encoded. Ids are integers, and nulls rank lowest. All rows tied for the highest id, including
    duplicate rows, are written as responses. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    folder = resolve_new_output_path(spark, folder)
    captures_df = pages_df.select(
        named(id_col).cast("long").alias("page_id"),
        sanitize_text(url_col).alias("url"),
        sanitize_text(html_col).cast("binary").alias("payload"),
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(_write_archive, folder, date, layout)
    index_df = map_batches(
        _with_originals(captures_df, layout.min_revisit_bytes),
        write_fn,
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index_df.write.parquet(f"{folder}/_index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record, with its page_id and the offset, length and file of its frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/_index/part-*"
    )


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read `write_warc` output as page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload.

    The size and SHA-1 digest describe the full payload, even for revisit records, whose `payload` is null. The job
    fails on a corrupt frame, a digest mismatch or a file whose record count doesn't match the index.
    """
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    files_df = (
        read_index(spark, folder)
        .groupBy("file")
        .count()
        .repartition(get_shuffle_partitions(spark))
    )
    read_fn = partial(_read_archives, files.qualify_path(spark, folder), schema)
    return map_batches(files_df, read_fn, from_arrow_schema(schema))


def read_record(path: str, offset: int) -> dict[str, Any]:
    """Read a single record at an offset from the index, returning the same fields as `read_warc`."""
    with open_file(path) as source:
        return _parse_record(*next(warc_format.read_records(source, offset)))


def _with_originals(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original`: the page_id and url of the response that a revisit refers to, or null for responses."""
    is_candidate = might_be_duplicate(captures_df, xxhash64("payload")) & (
        length("payload") >= min_bytes
    )
    candidates_df = materialize(
        captures_df.where(is_candidate).withColumn("digest", sha2("payload", 256))
    )
    originals_df = candidates_df.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original")
    )
    revisit_target = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    resolved_df = skew_join(
        candidates_df, originals_df, ["digest"], "inner"
    ).withColumn("original", revisit_target)
    # Sort so that a retried task writes an identical archive.
    resolved_df = resolved_df.sortWithinPartitions("digest", "page_id", "url").drop(
        "digest"
    )
    return captures_df.where(~is_candidate).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _encode_uri(url: str) -> str:
    return quote(url, safe=string.punctuation) or NO_URL


def _record_id(page: dict[str, Any], digest: str) -> str:
    name = f"{page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(capture: dict[str, Any], date: str) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, date + digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, date + digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return warc_format.record(
        headers,
        warc_format.message(
            "HTTP/1.1 200 OK", http_headers, b"" if original else payload
        ),
    )


def _write_archive(
    folder: str, date: str, layout: ArchiveFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    captures = (
        row
        for batch in batches
        for chunk in slices(batch["payload"])
        for row in batch[chunk].to_pylist()
    )
    records = (
        (capture["page_id"], _serialize_record(capture, date)) for capture in captures
    )
    sample = next(
        batch_by_weight(records, lambda entry: len(entry[1]), layout.sample_bytes), None
    )
    if sample is None:
        return
    dictionary = warc_format.train_dictionary(
        [record for _, record in sample], layout.dictionary_bytes, layout.level
    )
    compressor = zstandard.ZstdCompressor(
        level=layout.level, dict_data=dictionary, write_checksum=True
    )
    output_file = AtomicFileWriter(folder)
    content_hash = xxhash.xxh3_64()
    offset = output_file.stream.write(warc_format.dictionary_frame(dictionary))
    index_entries = []
    for page_id, record in chain(sample, records):
        frame = compressor.compress(record)
        index_entries.append((page_id, offset, len(frame)))
        offset += output_file.stream.write(frame)
        content_hash.update(frame)
    file_name = f"part-{TaskContext.get().partitionId():08d}-{content_hash.hexdigest()}.warc.zst"
    output_file.publish(file_name)
    yield pa.record_batch(
        [*zip(*index_entries), [file_name] * len(index_entries)], schema=_INDEX_SCHEMA
    )


def _parse_record(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    response = io.BytesIO(block)
    response.readline()
    size = int(warc_format.read_fields(response)["Content-Length"])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = response.read() if headers["WARC-Type"] == "response" else None
    if payload is not None and (len(payload), hashlib.sha1(payload).digest()) != (
        size,
        digest,
    ):
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    values = (
        page_id,
        headers["WARC-Target-URI"],
        size,
        digest.hex(),
        headers["WARC-Type"],
        refers_to,
        payload,
    )
    return dict(zip(_RECORD_SCHEMA.names, values))


def _read_archives(
    folder: str, schema: pa.Schema, listed: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in listed):
        n_records = 0
        with open_file(f"{folder}/{entry['file']}") as source:
            for records in batch_by_weight(
                warc_format.read_records(source),
                lambda record: len(record[1]),
                _READ_BATCH_BYTES,
            ):
                n_records += len(records)
                yield pa.RecordBatch.from_pylist(
                    [_parse_record(*record) for record in records], schema
                )
        if n_records != entry["count"]:
            raise ValueError(
                f"{entry['file']} holds {n_records} of its {entry['count']} records"
            )

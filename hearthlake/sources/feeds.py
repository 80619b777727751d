"""Read and validate landed responses from the two JSON feeds.

A page is one response: `page_id`, `feed`, `fetched_at`, `http_status` and `body`. It is valid if
the status is 200 and the body is a single well-formed JSON array of objects. An invalid page yields
no records, because a partially parsed body could be mistaken for a complete response.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    posexplode,
    regexp_extract,
    size,
    unix_millis,
    when,
    xxhash64,
)

from hearthlake.domain import HOUSING_AGENCY
from hearthlake.functions.parsing import feed_time
from hearthlake.session import use_utc
from hearthlake.sources import schemas
from hearthlake.storage import files

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BAD_VERDICTS = ("http_error", "no_body", "malformed")

_END_SENTINEL = "hearthlake:end-of-body"


@dataclass(frozen=True)
class Feed:
    """Feed configuration: declared fields, the key, date and version fields, and the daily load's filters."""

    name: str
    fields: tuple[str, ...]
    key_field: str
    date_field: str
    version_field: str
    lag_days: int
    agency: str | None = None

    def day_to_load(self, run_date: date) -> date:
        """Return the latest date for which the publisher's data is expected to be complete by `run_date`."""
        return run_date - timedelta(days=self.lag_days)


COMPLAINTS = Feed(
    "complaints",
    schemas.COMPLAINT_FEED_FIELDS,
    key_field="unique_key",
    date_field="created_date",
    version_field="resolution_action_updated_date",
    lag_days=1,
    agency=HOUSING_AGENCY,
)
INSPECTIONS = Feed(
    "inspections",
    schemas.INSPECTION_FEED_FIELDS,
    key_field="problem_id",
    date_field="received_date",
    version_field="problem_status_date",
    lag_days=2,
)
FEEDS = (COMPLAINTS, INSPECTIONS)


class BadPageError(ValueError):
    """Raised when a strict load encounters a failed or unparseable response."""


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from a Parquet response log, or from response bodies saved as `<path>/<feed>/*.json`.

    `source` identifies the current version of each page's file. Filtering on it prunes the other files.
    """
    json_glob = _saved_bodies_glob(spark, path)
    if json_glob is None:
        return (
            use_utc(spark)
            .read.schema(schemas.FEED_PAGES)
            .parquet(path)
            .select("*", _source_id())
        )
    # A fetcher saves a body as a file only when the request succeeded.
    return (
        use_utc(spark)
        .read.text(json_glob, wholetext=True)
        .select(
            xxhash64("_metadata.file_path").alias("page_id"),
            regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1).alias("feed"),
            col("_metadata.file_modification_time").alias("fetched_at"),
            lit(200).alias("http_status"),
            col("value").alias("body"),
            _source_id(),
        )
    )


def list_page_sources(spark: SparkSession, path: str) -> set[str]:
    """Return the `source` ID of every page file under a path, without reading file contents."""
    listing = spark.read.format("binaryFile").load(
        _saved_bodies_glob(spark, path) or path
    )
    return {row.source for row in listing.select(_source_id()).collect()}


def _saved_bodies_glob(spark: SparkSession, path: str) -> str | None:
    pattern = f"{path}/*/*.json"
    return pattern if files.last_glob_match(spark, pattern) else None


def _source_id() -> Column:
    modified_at = unix_millis("_metadata.file_modification_time")
    return concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_at
    ).alias("source")


def validate_pages(pages: DataFrame, value_type: str = "string") -> DataFrame:
    """Add each page's validation `verdict` and, for valid pages, the parsed `records` as an array of maps.

    Values are strings by default; `value_type="variant"` preserves their JSON types.
    """
    # The JSON parser stops after the first value and ignores trailing content. Wrap the body in an
    # outer array with a sentinel: the body is complete only if the sentinel parses as the next element.
    wrapped_body = concat(lit("["), "body", lit(f',[{{"{_END_SENTINEL}":""}}]]'))
    success_body = when(col("http_status") == 200, wrapped_body)
    parsed = from_json(
        success_body, f"array<array<map<string,{value_type}>>>", STRICT_JSON
    )
    wrapper = col("_frame")
    records = get(wrapper, 0)
    is_complete = (size(wrapper) == 2) & map_contains_key(
        get(get(wrapper, 1), 0), _END_SENTINEL
    )
    is_valid = is_complete & forall(records, lambda record: record.isNotNull())
    verdict = (
        when(col("http_status") != 200, "http_error")
        .when(size("records") > 0, "ok")
        .when(size("records") == 0, "empty")
        .when(col("body").rlike(r"[^ \t\r\n]"), "malformed")
        .otherwise("no_body")
    )
    # Using a generator (explode) stops the optimizer from inlining from_json into every downstream filter.
    parsed_pages = pages.withColumn("_frame", explode(array(parsed)))
    return (
        parsed_pages.withColumn("records", when(is_valid, records))
        .withColumn("verdict", verdict)
        .drop("_frame")
    )


def bad_pages(validated: DataFrame) -> DataFrame:
    """Return the failed, blank and malformed pages, with their bodies."""
    return validated.where(col("verdict").isin(*BAD_VERDICTS)).drop("records")


def fail_on_bad_page(validated: DataFrame) -> None:
    """Raise `BadPageError` if any pages are invalid, identifying one of them."""
    page = bad_pages(validated).select("page_id", "feed", "verdict").first()
    if page is not None:
        raise BadPageError(
            f"Page {page.page_id} of feed {page.feed} is unusable: {page.verdict}"
        )


def explode_records(validated: DataFrame) -> DataFrame:
    """Explode valid pages into one row per `record`, numbered from 1 within each page."""
    records = validated.select(
        "page_id",
        "feed",
        "fetched_at",
        posexplode("records").alias("record_no", "record"),
    )
    return records.withColumn("record_no", col("record_no") + 1)


def declared_fields(names: Sequence[str]) -> list[Column]:
    """Extract the given keys of `record` as string columns, with null for missing keys."""
    return [expr(f"record['{name}'] AS `{name}`") for name in names]


def scan_records(
    pages: DataFrame, fields: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return the records from all valid pages, with the declared `fields` and each record's event time.

    In strict mode an invalid page raises `BadPageError`; otherwise it is skipped.
    """
    validated = validate_pages(pages)
    if strict:
        fail_on_bad_page(validated)
    event_time = coalesce(
        *(
            when(col("feed") == feed.name, col("record")[feed.date_field])
            for feed in FEEDS
        )
    )
    return explode_records(validated).select(
        "page_id",
        "record_no",
        "feed",
        feed_time(event_time).alias("record_at"),
        *declared_fields(fields),
    )

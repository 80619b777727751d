"""Read CSV file drops, each of which has its own header.

Spark's CSV reader applies one header to all files, but file drops differ in column spelling, order and
selection. Each drop is therefore one row (`file_id`, `content`), parsed into records and fields with
regular expressions on the executors; columns are then resolved against each file's own header. Bulk
exports, whose files are large and share a schema, use `hearthlake.sources.exports` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from hearthlake.sources.csv_records import FIELD, read_csv_records, split_fields

DROP_RECORDS = 5000

_RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r?\n|\z)"
_HEADER_PREFIX = r"\A\x{FEFF}?+(?:\r?\n)*+"


def read_drop_folder(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read the `*.csv` files under a folder as file drops. `file_id` is stable unless the path or content changes.

    Large files are split into chunks of `DROP_RECORDS` records, with the header repeated in each `part`,
    so that no task has to hold an entire file in memory.
    """
    records = read_csv_records(
        spark, folder, recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    headers = records.where("record_no = 0").select(
        "file", col("record").alias("header")
    )
    sorted_records = sort_array(collect_list(struct("record_no", "record")))["record"]
    part = floor(col("record_no") / DROP_RECORDS).alias("part")
    parts = records.groupBy("file", part).agg(sorted_records.alias("lines"))
    content = concat_ws("\r\n", when(col("part") > 0, col("header")), "lines")
    # Replicate each header per part so that the join does not reshuffle the parts.
    headers = parts.select("file", "part").join(headers, "file")
    return parts.join(headers, ["file", "part"]).select(
        xxhash64("file", "part", content).alias("file_id"),
        lit(dataset).alias("dataset"),
        content.alias("content"),
        col("file").alias("path"),
        "part",
    )


def header_names(content: str = "content") -> Column:
    """Return the raw header names from a file's first non-empty record, or an empty array for an empty file."""
    header = regexp_extract(content, _HEADER_PREFIX + _RECORD, 1)
    return flatten(transform(array_remove(array(header), ""), split_fields))


def header_columns(content: str = "content") -> Column:
    """Normalize header fields to column names: lowercase, with spaces replaced by underscores."""
    return transform(
        header_names(content), lambda name: translate(lower(name), " ", "_")
    )


def data_records(content: str = "content") -> Column:
    """Return the raw text of each record after the header, skipping empty lines."""
    after_header = regexp_replace(content, _HEADER_PREFIX + _RECORD, "")
    return array_remove(regexp_extract_all(after_header, lit(_RECORD), 1), "")


def read_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per data record, with `file_id`, `record_no` and the requested columns as raw strings.

    Empty fields, missing trailing fields and columns absent from the file are null.
    """
    with_header = files.select("file_id", "content", header_columns().alias("header"))
    indices_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in columns
    )
    records = (
        with_header.selectExpr("file_id", "content", f"array({indices_sql}) AS places")
        .select(
            "file_id", "places", posexplode(data_records()).alias("position", "record")
        )
        .select(
            "file_id", "places", "position", split_fields(col("record")).alias("fields")
        )
    )
    column_exprs = (
        f"nullif(get(fields, places[{index}]), '') AS `{name}`"
        for index, name in enumerate(columns)
    )
    return records.selectExpr("file_id", "position + 1 AS record_no", *column_exprs)

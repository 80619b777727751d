"""Parse CSV files into records in parallel across input splits, including records with multiline values.

The same dialect applies at any file size. A quote opens a quoted value only at the start of a field, is
escaped by doubling inside it and is literal elsewhere. Lines end in LF or CRLF; a lone CR is part of a value.

A task that starts mid-file can't know whether it starts inside quotes. Each line's quote state transition
is therefore computed for both start states, then composed within each split and across each file's splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

# All quantifiers are possessive, so matching never backtracks or recurses, regardless of field length.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'
# A field is an optional quoted part followed by anything up to a comma or line ending.
FIELD = rf'(?:{_OPEN_QUOTE}")?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def read_csv_records(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read each raw `record` with its `file` and per-file `record_no` (0 for the header), skipping empty lines."""
    line = col("value")
    from_outside = col("open_from_outside")
    from_inside = col("open_from_inside")
    has_quote = line.contains('"')
    lines = spark.read.text(path, lineSep="\n", **options).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        # A split is always read in the same order, so this is deterministic across task retries.
        monotonically_increasing_id().alias("position"),
        line,
        (~line.isin("", "\r")).alias("filled"),
        (has_quote & line.rlike(_ENDS_IN_QUOTES)).alias("open_from_outside"),
        (~has_quote | concat(lit('"'), line).rlike(_ENDS_IN_QUOTES)).alias(
            "open_from_inside"
        ),
    )
    split_window = Window.partitionBy("file", "split").orderBy("position")
    lines = _accumulate_quote_state(lines, split_window)
    ends_in_quotes = when(col("split_open"), from_inside).otherwise(from_outside)
    ends_record = (col("filled") & ~ends_in_quotes).cast("int")
    numbered_lines = lines.join(_split_start_states(lines), ["file", "split"]).select(
        "file",
        (
            col("records_before") + F.sum(ends_record).over(split_window) - ends_record
        ).alias("record_no"),
        "split",
        "position",
        when(~ends_in_quotes & line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("record"),
        (
            ends_in_quotes
            | coalesce(lag(ends_in_quotes).over(split_window), "split_open")
        ).alias("is_part"),
    )
    record_text = array_join(
        sort_array(collect_list(struct("split", "position", "record")))["record"], "\n"
    )
    multiline_df = (
        numbered_lines.where("is_part")
        .groupBy("file", "record_no")
        .agg(record_text.alias("record"))
    )
    return (
        numbered_lines.where("NOT is_part AND record <> ''")
        .select(*multiline_df.columns)
        .union(multiline_df)
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition up to and including that row.

    A transition preserves the state, toggles it, or resets it to a constant. The current state is therefore
    the value of the last reset (or the initial state if there was none), with all later toggles applied.
    """
    from_outside = col("open_from_outside")
    from_inside = col("open_from_inside")
    flipped = col("flipped")
    last_reset = last(
        when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(window)
    initial_states = {"open_from_outside": False, "open_from_inside": True}
    return (
        transitions.withColumn(
            "flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumn("settled", last_reset)
        .withColumns(
            {
                name: coalesce("settled", lit(state)) != flipped
                for name, state in initial_states.items()
            }
        )
        .drop("flipped", "settled")
    )


def _split_start_states(line_states: DataFrame) -> DataFrame:
    """Return, for each split, whether it starts inside quotes and how many of its file's records end before it."""
    state_columns = ("open_from_outside", "open_from_inside")
    splits = line_states.groupBy("file", "split").agg(
        *(max_by(name, "position").alias(name) for name in state_columns),
        array(*(count_if(col("filled") & ~col(name)) for name in state_columns)).alias(
            "records"
        ),
    )
    window = Window.partitionBy("file").orderBy("split")
    states = _accumulate_quote_state(splits, window).withColumn(
        "split_open", lag("open_from_outside", 1, False).over(window)
    )
    record_count = get("records", col("split_open").cast("int"))
    records_before = F.sum(record_count).over(window) - record_count
    return states.select(
        "file", "split", "split_open", records_before.alias("records_before")
    )

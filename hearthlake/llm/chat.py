"""Chat formatting with native Spark expressions: converts mixed-layout JSON records to ChatML text with a loss mask.

A record's nested field paths are hashed into a fingerprint, which selects the mapping that converts the
record to turns. Only paths used by some layout are hashed, so ids and other metadata are ignored.

Each turn is serialized as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. To prevent
marker injection, a backslash is added between `<`, any backslashes and `|`; other text is left
unchanged. Roles are percent-encoded. `parse_turns` reverses this encoding losslessly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import compress, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    map_values,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from hearthlake.llm.chat_layouts import COMMON_LAYOUTS, TURNS_SCHEMA, Layout
from hearthlake.llm.columns import named, sanitize_text, unique_column_name

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Spark locates a code point by scanning from the start of the string, so spans are looked up in blocks of this size.
_BLOCK_CHARS = 1024


def records_from_rows(
    df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate a table with one row per turn into (conv_id, record) in the `messages` layout.

    Turns are sorted by number (nulls last), with ties broken by role and text. Duplicate rows become duplicate
    turns. A null role or text is treated as empty, and rows with a null id form one conversation. This is the
    only step that shuffles. Each conversation becomes a single value, so it must fit in a task's memory.
    """
    message = struct(
        sanitize_text(role_col).alias("role"), sanitize_text(text_col).alias("content")
    )
    turn = struct(
        named(turn_col).isNull().alias("last"),
        named(turn_col).alias("turn"),
        message.alias("message"),
    )
    record = struct(sort_array(collect_list(turn))["message"].alias("messages"))
    return df.groupBy(named(id_col).alias("conv_id")).agg(
        to_json(record).alias("record")
    )


def field_paths(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return the distinct leaf paths of a variant, including null leaves. Values `depth` levels down count as leaves."""
    current_path = lit("") if prefix is None else prefix
    if depth == 0:
        return array(current_path)

    def visit_field(name: Column, field: Column) -> Column:
        escaped = regexp_replace(name, r"[.\[\n\\]", r"\\$0")
        return field_paths(
            field,
            depth - 1,
            escaped if prefix is None else concat(prefix, lit("."), escaped),
        )

    def visit_item(item: Column) -> Column:
        return field_paths(item, depth - 1, concat(current_path, lit("[]")))

    object_paths = map_values(
        transform_values(value.try_cast("map<string, variant>"), visit_field)
    )
    array_paths = (
        lit(None)
        if prefix is None
        else transform(value.try_cast("array<variant>"), visit_item)
    )
    return coalesce(
        array_distinct(flatten(coalesce(object_paths, array_paths))),
        array(current_path),
    )


def with_turns(
    records: DataFrame,
    record_col: str = "record",
    layouts: Sequence[Layout] = COMMON_LAYOUTS,
) -> DataFrame:
    """Parse JSON records and add `field_paths`, `fingerprint`, `layout` and `turns` (role, text).

    A null role or text is treated as empty. Records that are null, are invalid JSON or match no layout are kept
    with null `layout` and `turns`; group those rows by `field_paths` to see which mappings are missing.
    Rows are converted independently, so duplicates are preserved.
    """
    names_by_fingerprint = _layout_names_by_fingerprint(layouts)
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    layout_lookup = map_from_arrays(
        lit(list(names_by_fingerprint)), lit(list(names_by_fingerprint.values()))
    )
    parsed_col = unique_column_name(records, "parsed")
    turn_exprs = [
        when(col("layout") == layout.name, layout.turns(col(parsed_col)))
        for layout in layouts
    ]
    return (
        records.withColumn(parsed_col, try_parse_json(named(record_col)))
        .withColumn(
            "field_paths",
            array_remove(sort_array(field_paths(col(parsed_col), depth)), ""),
        )
        .withColumn(
            "fingerprint",
            sha2(
                array_join(array_intersect("field_paths", lit(known_paths)), "\n"), 256
            ),
        )
        .withColumn("layout", try_element_at(layout_lookup, col("fingerprint")))
        .withColumn("turns", coalesce(*turn_exprs).cast(TURNS_SCHEMA))
        .drop(parsed_col)
    )


def _layout_names_by_fingerprint(layouts: Sequence[Layout]) -> dict[str, str]:
    """Map fingerprints to layout names, covering each layout's required paths plus every subset of its optional paths."""
    names: dict[str, str] = {}
    for layout in layouts:
        paths = dict(sorted(layout.paths().items()))
        for presence_mask in product(
            *((True,) if required else (True, False) for required in paths.values())
        ):
            fingerprint = hashlib.sha256(
                "\n".join(compress(paths, presence_mask)).encode()
            ).hexdigest()
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"The layouts {names[fingerprint]} and {layout.name} can't be told apart"
                )
    return names


def escape(text: Column) -> Column:
    """Escape the text so that it never contains `<|`, the prefix of every marker."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def with_formatted(
    chats: DataFrame,
    turns_col: str = "turns",
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
) -> DataFrame:
    """Add the ChatML text as `formatted` and its loss mask as `loss_spans`.

    A span is a zero-based (start, length) in code points. The text of each turn with a role in `trained_roles`
    gets one span, even if it is empty; `train_on_end` extends it over the end marker. An empty turns array
    produces an empty string, and a null one produces nulls.
    """
    segments_col = unique_column_name(chats, "pieces")
    end_offsets_col = unique_column_name(chats, "ends")
    suffix = TURN_END + "\n"

    def build_segment(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(""))
        return struct(
            concat(lit(TURN_START), url_encode(role), lit("\n")).alias("opening"),
            escape(coalesce(turn["text"], lit(""))).alias("body"),
            role.isin(*trained_roles).alias("trained"),
        )

    def build_loss_span(segment: Column, end_offset: Column) -> Column:
        body_length = length(segment["body"])
        start = end_offset - len(suffix) - body_length
        span_length = body_length + len(TURN_END) * train_on_end
        return when(
            segment["trained"],
            struct(start.alias("start"), span_length.alias("length")),
        )

    lengths = transform(
        segments_col,
        lambda segment: length(segment["opening"])
        + length(segment["body"])
        + len(suffix),
    )
    formatted_turns = transform(
        segments_col,
        lambda segment: concat(segment["opening"], segment["body"], lit(suffix)),
    )
    output_cols = {
        "formatted": array_join(formatted_turns, ""),
        "loss_spans": array_compact(
            zip_with(segments_col, end_offsets_col, build_loss_span)
        ),
    }
    with_offsets = chats.withColumn(
        segments_col, transform(named(turns_col), build_segment)
    ).withColumn(end_offsets_col, _prefix_sums(lengths))
    return with_offsets.withColumns(output_cols).drop(segments_col, end_offsets_col)


def _prefix_sums(values: Column) -> Column:
    """Return inclusive prefix sums. The stride doubles on each pass, which avoids copying the array once per element."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    exponents = sequence(
        lit(0), length(F.bin(greatest(array_size(values) - 1, lit(0)))) - 1
    )
    return aggregate(
        transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
        values,
        scan_step,
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns (role, text)."""

    def parse_turn(formatted_turn: Column) -> Column:
        role = substring_index(formatted_turn, "\n", 1)
        text = substring_index(substr(formatted_turn, length(role) + 2), TURN_END, 1)
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by `loss_spans`, unescaped and concatenated."""

    def concat_spans(blocks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_block, last_block = (
                (offset / _BLOCK_CHARS).cast("int")
                for offset in (span["start"], span["start"] + span["length"])
            )
            block_text = array_join(
                transform(sequence(first_block, last_block), lambda i: get(blocks, i)),
                "",
            )
            return unescape(
                substr(block_text, span["start"] % _BLOCK_CHARS + 1, span["length"])
            )

        return array_join(transform(loss_spans, extract_span), "")

    # Bind the blocks to a lambda argument so the text is split once rather than once per span.
    text_blocks = regexp_extract_all(formatted, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return transform(array(text_blocks), concat_spans)[0]


def audit_formatted(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Compute sizes and digests from `formatted` and `loss_spans` alone, for reconciliation with the source."""
    parsed = chats.select(
        named(id_col).alias("conv_id"),
        parse_turns(col("formatted")).alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )

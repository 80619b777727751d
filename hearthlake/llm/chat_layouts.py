"""Declarative mappings from the JSON layouts of chat datasets to turns.

Paths use dot notation for nested fields and `[]` for array elements: `messages[].role`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    nullif,
    struct,
    transform,
    try_element_at,
    try_variant_get,
)

TURNS_SCHEMA = "array<struct<role string, text string>>"

# Maps role names used by other datasets to the canonical names.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _get_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(
        value, "$" + "".join(f"['{name}']" for name in path.split(".")), data_type
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class SingleTurn:
    """Maps the text at `path` to one turn with a fixed role. Any text at `more` is appended after a blank line."""

    role: str
    path: str
    more: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        return {self.path: not self.optional} | (
            {self.more: False} if self.more else {}
        )

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if the turn is optional and its text is null."""
        text = _get_field(record, self.path)
        full_text = (
            concat_ws("\n\n", text, nullif(_get_field(record, self.more), lit("")))
            if self.more
            else text
        )
        turns = array(_turn_struct(lit(self.role), full_text))
        return (
            F.slice(turns, 1, text.isNotNull().cast("int")) if self.optional else turns
        )


@dataclass(frozen=True)
class MessageList:
    """Maps each element of the array at `path` to a turn. If `text` points into an array, its parts are concatenated."""

    path: str
    role: str
    text: str

    def paths(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{self.text}": True}

    def turns(self, record: Column) -> Column:
        """Return the turns, with roles normalized to their canonical names."""
        aliases = create_map(
            *(lit(name) for pair in ROLE_ALIASES.items() for name in pair)
        )
        content_path, _, part_path = self.text.partition("[].")

        def parse_message(message: Column) -> Column:
            role = _get_field(message, self.role)
            text = _get_field(message, content_path)
            if part_path:
                parts = transform(
                    _get_field(message, content_path, "array<variant>"),
                    lambda item: _get_field(item, part_path),
                )
                text = coalesce(array_join(parts, ""), text)
            return _turn_struct(coalesce(try_element_at(aliases, role), role), text)

        return transform(_get_field(record, self.path, "array<variant>"), parse_message)


@dataclass(frozen=True)
class Layout:
    """A record layout whose turns come from `parts`, in order. `unused` lists other layouts' paths to allow but ignore."""

    name: str
    parts: tuple[SingleTurn | MessageList, ...]
    unused: tuple[str, ...] = ()

    def paths(self) -> dict[str, bool]:
        """Map each path allowed by this layout to whether it is required."""
        source_paths = {
            path: required
            for part in self.parts
            for path, required in part.paths().items()
        }
        return dict.fromkeys(self.unused, False) | source_paths

    def turns(self, record: Column) -> Column:
        """Extract the record's turns."""
        return concat(*(part.turns(record) for part in self.parts))


_SYSTEM_TURN = SingleTurn("system", "system", optional=True)

COMMON_LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, MessageList("messages", "role", "content")),
        unused=("prompt",),
    ),
    Layout(
        "message_parts",
        (_SYSTEM_TURN, MessageList("messages", "role", "content[].text")),
        unused=("messages[].content",),
    ),
    Layout("speakers", (_SYSTEM_TURN, MessageList("conversations", "from", "value"))),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            SingleTurn("user", "instruction", more="input"),
            SingleTurn("assistant", "output"),
        ),
    ),
    Layout(
        "with_context",
        (
            _SYSTEM_TURN,
            SingleTurn("user", "instruction", more="context"),
            SingleTurn("assistant", "response"),
        ),
    ),
    Layout(
        "prompt_completion",
        (
            _SYSTEM_TURN,
            SingleTurn("user", "prompt"),
            SingleTurn("assistant", "completion"),
        ),
    ),
    Layout(
        "prompt_response",
        (
            _SYSTEM_TURN,
            SingleTurn("user", "prompt"),
            SingleTurn("assistant", "response"),
        ),
    ),
    Layout(
        "question_answer",
        (
            _SYSTEM_TURN,
            SingleTurn("user", "question"),
            SingleTurn("assistant", "answer"),
        ),
    ),
)

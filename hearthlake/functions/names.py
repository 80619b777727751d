"""Functions that normalize CSV headers into valid column names.

Each function accepts either a Python string, to rename a DataFrame's columns, or a Column, to audit
headers stored as data, and returns the same type as its input.
"""

from __future__ import annotations

import re
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

Name = TypeVar("Name", str, Column)

# Characters that Parquet readers and catalogs reject in a column name.
_INVALID_NAME_CHARS = r" ,;{}()\n\t="
# Unicode whitespace, listed explicitly because `\s` matches different characters in Python and Java.
_WHITESPACE_PATTERN = (
    r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)


def _replace(name: Name, pattern: str, replacement: str) -> Name:
    if isinstance(name, str):
        return re.sub(pattern, replacement, name)
    return regexp_replace(name, pattern, replacement)


def lower_case(name: Name) -> Name:
    """Lowercase a name: `Unit (A/B)` becomes `unit (a/b)`."""
    return name.lower() if isinstance(name, str) else lower(name)


def sanitize(name: Name) -> Name:
    """Replace each invalid character with an underscore: `Unit (A/B)` becomes `Unit__A/B_`."""
    return _replace(name, f"[{_INVALID_NAME_CHARS}]", "_")


def sanitize_slashes(name: Name) -> Name:
    """Like `sanitize`, but also replace slashes and backslashes: `Unit (A/B)` becomes `Unit__A_B_`."""
    return _replace(name, rf"[{_INVALID_NAME_CHARS}/\\]", "_")


def snake_case(name: Name) -> Name:
    """Trim, lowercase and join words with single underscores: `Unit (A/B)` becomes `unit_(a/b)`."""
    stripped = _replace(name, f"^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$", "")
    return lower_case(_replace(stripped, f"{_WHITESPACE_PATTERN}+", "_"))

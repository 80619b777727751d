"""Helpers for building small test corpora. All words and rows are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SYLLABLES = (
    "ka lo mi ren tus vel or an the is po dre sha gu ny bé ßo ül wex qui zo fa".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "a\x0bb\x0cc\x1cd\x85e f g",
    "東京 \U0001f9ea é İ ẞ \x00 nul",
    "x" * 5000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random nonsense text with a large vocabulary."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique out-of-vocabulary tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, spread across three partitions unless empty."""
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], schema)
    arrow_table = pa.table(
        [pa.array(values) for values in zip(*rows)], StructType.fromDDL(schema).names
    )
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that hold their own name, to test for collisions with an operator's columns."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*names, "odd.name"))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

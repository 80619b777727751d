from __future__ import annotations

import base64
import random
import re
from collections import Counter

import zstandard

from hearthlake.llm.quality import drop_low_quality, with_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)


def noise(n_words):
    """Generate words of Base64-encoded random bytes to simulate encoded data."""
    rng = random.Random(0)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
    )


def generate_padding(n_words):
    return " ".join(f"row-{i}-" + "=" * 30 for i in range(n_words))


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_brute_force(spark):
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a a a a",
        "a b c",
        "x\nx\n\n\n \n \nx\r\nx\r\n#*$%&|<>@",
        *(" ".join(unique_words[:count]) for count in (49, 50)),
        *(" ".join(unique_words[:count] + unique_words[:25]) for count in (74, 75)),
        generate_text(1, 200_000),
    ]
    quality_df = with_quality(
        with_conflicting_columns(table(spark, enumerate(texts)), "KEPT", "fields")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rows = quality_df.orderBy("doc_id").collect()
    assert [tuple(row[name] for name in metric_columns) for row in rows] == list(
        map(base_counts, texts)
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert (rows[0].compression_ratio, rows[0].reject_reason, rows[0].fields) == (
        None,
        "too_short",
        "fields",
    )


def test_low_quality_texts_get_expected_reject_reasons(spark):
    cases = [
        *((generate_text(size, size), None) for size in (50, 300, 3000, 100_000)),
        (generate_padding(200), "repetitive"),
        (noise(200), "incompressible"),
        (
            f"{generate_text(1, 1500)} {noise(200)} {generate_padding(200)}",
            "odd_chunks",
        ),
        (f"{generate_text(1, 5000)} {noise(60)}", None),
        ("one two three " * 40, "repeated_words"),
    ]
    rows = (
        with_quality(table(spark, enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reject_reason, row.kept) for row in rows] == [
        (reason, reason is None) for _, reason in cases
    ]
    raw = cases[1][0].encode()
    assert rows[1].compression_ratio == len(
        zstandard.ZstdCompressor(write_content_size=False).compress(raw)
    ) / len(raw)


def test_drop_low_quality_preserves_columns_and_duplicates_without_shuffle(spark):
    rows = [(None, generate_text(1, 80)), (None, generate_text(1, 80)), (2, None)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "kept"
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.collect() == docs.collect()[:2]
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert with_quality(table(spark, [])).collect() == []

"""Text quality filters based on compression ratio.

Prose compresses to a narrow band of ratios. Repeated text, padding and templates fall below it; encoded data
and noise lie above it. Longer texts compress better, so the band depends on length. A long text's overall
ratio can mask a low-quality section, so fixed-size chunks are also checked against the band for their size.
The default bands are wide; `hearthlake.llm.quality_floors` calibrates them to a specific corpus.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from hearthlake.llm.columns import sanitize_text, with_struct_fields
from hearthlake.llm.tasks import apply_arrow_udf, make_struct_array
from hearthlake.llm.words import (
    WordSpans,
    is_whitespace,
    mix,
    split_on_whitespace,
    text_bytes,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

# (text size in bytes, min compression ratio, max compression ratio) for Latin-script prose.
PROSE_BANDS = (
    (128, 0.50, 1.00),
    (256, 0.48, 0.88),
    (512, 0.46, 0.80),
    (1024, 0.44, 0.75),
    (2048, 0.41, 0.72),
    (4096, 0.38, 0.70),
    (16_384, 0.33, 0.68),
    (65_536, 0.28, 0.67),
    (1_048_576, 0.22, 0.66),
)

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, compression_ratio double, odd_chunk_share double, reject_reason string
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio bounds are interpolated between the sizes in `bands` and constant outside them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratios allowed for a text size."""
        sizes, min_ratios, max_ratios = np.array(self.bands).T
        log_size = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_size, np.log(sizes), min_ratios), np.interp(
            log_size, np.log(sizes), max_ratios
        )

    def ratios(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return each text's compressed size divided by its original size, or NaN for an empty text."""
        compress = zstandard.ZstdCompressor(
            level=self.level, write_content_size=False
        ).compress
        return np.fromiter(
            (len(compress(text)) / len(text) if text else np.nan for text in texts),
            float,
        )


def with_quality(
    docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each row, without a shuffle. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in three-word windows that occur more than once.
    - `base_failed`: too few words, or too many repeated words.
    - `compression_ratio` (null for an empty text) and `odd_chunk_share`, the fraction of chunks outside their band.
    - `kept`, and `reject_reason`: the first failed check among too_short, repeated_words, repetitive,
      incompressible and odd_chunks.

    Null and empty texts have zero counts and fail as too short. A value exactly at a threshold passes. Rows
    are evaluated independently, so duplicates are preserved, and nulls in other columns have no effect.
    """
    return with_struct_fields(docs, _quality_struct(docs, text_col, rules))


def drop_low_quality(
    docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the `with_quality` checks, with the input schema unchanged."""
    return docs.where(_quality_struct(docs, text_col, rules)["kept"])


def _quality_struct(docs: DataFrame, text_col: str, rules: QualityRules) -> Column:
    return apply_arrow_udf(
        docs.sparkSession,
        partial(_evaluate_quality, rules),
        _RESULT_SCHEMA,
        sanitize_text(text_col),
    )


def _evaluate_quality(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    data, offsets = text_bytes(texts)
    words = split_on_whitespace(texts)
    raw_texts = texts.cast(pa.binary()).to_pylist()

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    n_bytes = np.diff(offsets)
    n_words = np.diff(words.first)
    n_repeat_words = _count_repeated_words(words)
    ratio = rules.ratios(raw_texts)
    outlier_fraction = _outlier_chunk_fractions(raw_texts, rules)
    min_ratio, max_ratio = rules.band(n_bytes)
    failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": outlier_fraction > rules.max_odd_chunk_share,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    return make_struct_array(
        n_words=n_words,
        word_chars=n_bytes
        - count_matching_bytes(is_whitespace(data) | (data & 0xC0 == 0x80)),
        n_symbols=count_matching_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in raw_texts]),
        n_repeat_words=n_repeat_words,
        base_failed=failures["too_short"] | failures["repeated_words"],
        kept=reason == "",
        compression_ratio=pa.array(ratio, mask=n_bytes == 0),
        odd_chunk_share=outlier_fraction,
        reject_reason=pa.array(reason, mask=reason == ""),
    )


def _outlier_chunk_fractions(texts: list[bytes], rules: QualityRules) -> np.ndarray:
    """Return the fraction of each text's chunks outside the ratio band, or 0 if the text fits in one chunk."""
    chunk_size = rules.chunk_bytes
    # The last chunk may overlap the previous one so that every chunk is full size.
    chunks = [
        (text_idx, min(start, len(text) - chunk_size))
        for text_idx, text in enumerate(texts)
        if len(text) > chunk_size
        for start in range(0, len(text), chunk_size)
    ]
    ratios = rules.ratios(
        texts[text_idx][start : start + chunk_size] for text_idx, start in chunks
    )
    min_ratio, max_ratio = rules.band(chunk_size)
    text_indices = np.array([text_idx for text_idx, _ in chunks], np.int64)
    n_outliers = np.bincount(
        text_indices, (ratios < min_ratio) | (ratios > max_ratio), len(texts)
    )
    return n_outliers / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    text_indices = words.text_numbers()
    ngram_hashes, ngram_starts = window_hashes(
        words.hashes(), words.first, REPEAT_WINDOW_WORDS
    )
    keys = mix(ngram_hashes) + text_indices[ngram_starts].view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.first) - 1)

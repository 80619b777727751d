"""License detection: MinHash LSH over sliding windows finds candidate templates, and exact containment verifies them.

A template matches when a span of text, at most 25% longer than the template, contains enough of its
distinct word shingles. Case, punctuation and line breaks are ignored. A template shorter than one
shingle must appear in full.

Templates of similar length share a window size. Windows overlap by 50%, so every matching span falls
inside one window, whose Jaccard similarity to the template has a known lower bound. The number of
LSH bands is derived from that bound and the allowed false negative rate.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthlake.llm.columns import sanitize_text, with_struct_fields
from hearthlake.llm.license_templates import COMMON_TEMPLATES, Template
from hearthlake.llm.tasks import apply_arrow_udf, make_struct_array
from hearthlake.llm.words import mix, run_starts, terms, text_bytes, window_hashes

MAX_SPAN_RATIO = 1.25
ROWS_PER_BAND = 2
# Templates are shipped to every task, so their number is capped.
MAX_TEMPLATES = 5000
_MARK_BITS = 20

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_SCHEMA = """
    licenses array<string>, license_matches array<struct<license string, containment double, start long, end long>>
"""


class _ShingledTemplate(NamedTuple):
    license: str
    shingles: np.ndarray
    span: int


class _SharedShingles(NamedTuple):
    """The `width`-word shingles that a text shares with a template, and their starting word positions."""

    wording: _ShingledTemplate
    width: int
    needed: float
    places: list[int]
    shingles: list[int]

    def match(self, first_word: int, end_word: float = math.inf) -> _Match | None:
        """Return the best match from `first_word` that ends before `end_word`, or None if containment is too low.

        The match ends at its last previously unseen shingle, so it doesn't extend into a following repetition.
        """
        start = bisect_left(self.places, first_word)
        end = bisect_left(
            self.places, min(first_word + self.wording.span, end_word - self.width + 1)
        )
        if (
            end - start < self.needed
            or len(shared := dict.fromkeys(self.shingles[start:end])) < self.needed
        ):
            return None
        last_word = (
            self.places[self.shingles.index(next(reversed(shared)), start)]
            + self.width
            - 1
        )
        containment = len(shared) / len(self.wording.shingles)
        return _Match(
            containment, len(shared), self.wording.license, first_word, last_word, self
        )


class _Match(NamedTuple):
    containment: float
    n_shared: int
    license: str
    first_word: int
    last_word: int
    traces: _SharedShingles

    def merit(self) -> tuple:
        return (
            self.containment,
            self.n_shared,
            self.license,
            self.first_word - self.last_word,
            -self.first_word,
        )


def min_lsh_bands(min_similarity: float, miss_probability: float) -> int:
    """Return the fewest LSH bands that keep the false negative rate at `min_similarity` within `miss_probability`."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(min_similarity**ROWS_PER_BAND))
    )


def with_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[Template] = COMMON_TEMPLATES,
    shingle_words: int = 5,
    min_containment: float = 0.75,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add `licenses` (the sorted license names found in each text) and `license_matches`, without a shuffle.

    Each match has a license, a containment score and a zero-based, end-exclusive code point range. Every
    occurrence of every template is reported. Overlaps are resolved by highest containment, then most shared
    shingles, last license in sort order, shortest span and earliest start. Null and empty texts yield empty
    lists. Rows are scanned independently, so duplicate rows are preserved.
    """
    if len(templates) > MAX_TEMPLATES:
        raise ValueError(f"Scan for at most {MAX_TEMPLATES} templates at a time")
    by_window = defaultdict(list)
    for template in templates:
        words = terms(pa.array([template.text]))
        width = min(shingle_words, len(words.starts))
        if not width:
            raise ValueError(f"A template of {template.license} has no words")
        shingles, _ = window_hashes(words.hashes(), words.first, width)
        span = int(MAX_SPAN_RATIO * len(shingles))
        by_window[width, 1 << (span - 1).bit_length()].append(
            _ShingledTemplate(template.license, np.unique(shingles), span)
        )
    indexes = [
        _BandIndex(*window, group, min_containment, miss_probability)
        for window, group in by_window.items()
    ]
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            docs.sparkSession,
            partial(_detect_licenses, indexes),
            _RESULT_SCHEMA,
            sanitize_text(text_col),
        ),
    )


class _BandIndex:
    """An LSH index of the templates that share a window size of 2 * `stride` shingles of `width` words each."""

    def __init__(
        self,
        width: int,
        stride: int,
        templates: list[_ShingledTemplate],
        min_containment: float,
        miss_probability: float,
    ) -> None:
        self.width = width
        self.stride = stride
        self.wordings = templates
        self.min_containment = min_containment
        min_shingles = min(len(template.shingles) for template in templates)
        min_similarity = (
            min_containment
            * min_shingles
            / (2 * stride + (1 - min_containment) * min_shingles)
        )
        n_bands = min_lsh_bands(min_similarity, miss_probability)
        self._seeds = mix(np.arange(1, n_bands * ROWS_PER_BAND + 1, dtype=np.uint64))
        keys = np.concatenate(
            [self._band_keys(template.shingles) for template in templates]
        )
        self._keys = np.sort(keys)
        self._key_owners = np.argsort(keys) // n_bands
        self.shingles = np.unique(
            np.concatenate([template.shingles for template in templates])
        )

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        signature = mix(shingles[:, None] ^ self._seeds).min(axis=0)
        return mix(signature + self._seeds).reshape(-1, ROWS_PER_BAND).sum(axis=1)

    def matches(
        self, shingles: np.ndarray, hit_positions: np.ndarray
    ) -> Iterator[_Match]:
        """Yield all template matches in one text, given the positions of its shingles that occur in any template.

        Windows without a hit can't share a MinHash value with a template, so their signatures aren't computed. Each
        candidate template is verified once against the whole text, so overlapping windows don't produce duplicates.
        """
        blocks = set((hit_positions // self.stride).tolist())
        candidates: set[int] = set()
        for block in sorted(blocks | {block - 1 for block in blocks if block}):
            start = block * self.stride
            window = shingles[start : start + 2 * self.stride]
            keys = self._band_keys(window)
            low, high = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            buckets = map(slice, low[low < high].tolist(), high[low < high].tolist())
            candidates.update(
                template_idx
                for bucket in buckets
                for template_idx in self._key_owners[bucket].tolist()
            )
        for template_idx in candidates:
            template = self.wordings[template_idx]
            positions = hit_positions[
                _isin_sorted(shingles[hit_positions], template.shingles)
            ]
            min_shared = self.min_containment * len(template.shingles)
            shared = _SharedShingles(
                template,
                self.width,
                min_shared,
                positions.tolist(),
                shingles[positions].tolist(),
            )
            yield from filter(None, map(shared.match, shared.places))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _detect_licenses(indexes: list[_BandIndex], texts: pa.Array) -> pa.StructArray:
    words = terms(texts)
    word_hashes = words.hashes()
    matches_by_row = defaultdict(list)
    for width in {index.width for index in indexes}:
        width_indexes = [index for index in indexes if index.width == width]
        shingles, first_words = window_hashes(word_hashes, words.first, width)
        offsets = np.searchsorted(first_words, words.first)
        prefilter = np.zeros(1 << _MARK_BITS, bool)
        prefilter[
            np.concatenate([index.shingles for index in width_indexes]).view(np.int64)
            & len(prefilter) - 1
        ] = True
        candidate_positions = np.flatnonzero(
            prefilter[shingles.view(np.int64) & len(prefilter) - 1]
        )
        for index in width_indexes:
            hit_positions = candidate_positions[
                _isin_sorted(shingles[candidate_positions], index.shingles)
            ]
            hit_rows = np.searchsorted(offsets, hit_positions, "right") - 1
            for row in hit_rows[run_starts(hit_rows)].tolist():
                start, end = offsets[row : row + 2]
                matches_by_row[row] += index.matches(
                    shingles[start:end], hit_positions[hit_rows == row] - start
                )

    _, text_starts = text_bytes(texts)
    results: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row, matches in matches_by_row.items():
        byte_offset, char_offset = text_starts[row], 0
        for match in _resolve_overlaps(matches):
            byte_span = (
                words.starts[words.first[row] + match.first_word],
                words.ends[words.first[row] + match.last_word],
            )
            char_span = [
                char_offset
                + np.count_nonzero(words.data[byte_offset:end] & 0xC0 != 0x80)
                for end in byte_span
            ]
            results[row].append((match.license, match.containment, *char_span))
            byte_offset, char_offset = byte_span[1], char_span[1]
    names = pa.array(
        [sorted({license for license, *_ in result}) for result in results],
        pa.list_(pa.string()),
    )
    return make_struct_array(
        licenses=names, license_matches=pa.array(results, pa.list_(_MATCH_TYPE))
    )


def _resolve_overlaps(matches: list[_Match]) -> list[_Match]:
    """Greedily select matches, best first. One that overlaps a better match is truncated before it and retried."""
    queue = sorted(matches, key=_Match.merit)
    covered = bytearray(max((match.last_word + 1 for match in matches), default=0))
    selected: list[_Match] = []
    while queue:
        match = queue.pop()
        start, end = match.first_word, match.last_word + 1
        overlap_start = covered.find(1, start, end)
        if overlap_start < 0:
            selected.append(match)
            covered[start:end] = b"\x01" * (end - start)
        elif truncated := match.traces.match(start, overlap_start):
            insort(queue, truncated, key=_Match.merit)
    return sorted(selected, key=lambda match: match.first_word)

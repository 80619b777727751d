"""Vectorized tokenization, word hashing and n-gram hashing for Arrow string arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)
# Longer words are rare, so hashing them individually is cheaper than more vectorized 8-byte passes.
_LONG_WORD_BYTES = 48


class WordSpans(NamedTuple):
    """Byte ranges of words in `data`. Text `i` contains the words at indices `first[i]:first[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of each word's text within the batch."""
        return offsets_to_group_ids(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(
            mix(lengths.astype(np.uint64))
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive group lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal rows in the sorted columns."""
    is_start = np.zeros(len(sorted_columns[0]), bool)
    is_start[:1] = True
    for values in sorted_columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


def find_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    split_points: np.ndarray | None = None,
) -> WordSpans:
    """Return the byte runs marked in `word_mask`, split at text boundaries and before each of `split_points`."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    if split_points is not None:
        is_continuation[split_points] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Tokenize on ASCII whitespace, keeping punctuation in the tokens."""
    data, offsets = text_bytes(texts)
    return find_words(data, offsets, ~is_whitespace(data))


def terms(texts: pa.Array) -> WordSpans:
    """Tokenize into alphanumeric terms, lowercasing ASCII letters.

    Non-ASCII characters are treated as letters, except for the symbols from U+0080 to U+00BF and the
    spaces, dashes and quotes from U+2000 to U+203F.
    """
    data, offsets = text_bytes(pc.ascii_lower(texts))
    word_mask = (
        is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    )
    word_mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_positions = np.flatnonzero(data == 0xE2)
    word_mask[lead_positions[data[lead_positions + 1] == 0x80, None] + np.arange(3)] = (
        False
    )
    return find_words(data, offsets, word_mask)


def window_hashes(
    word_hashes: np.ndarray, word_offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of each n-gram that does not cross a text boundary."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for shift in range(1, ngram_size):
        hashes = mix(hashes) + word_hashes[shift : shift + num_ngrams]
    within_text = np.ones(num_ngrams, bool)
    crossing_starts = (word_offsets[1:, None] - np.arange(1, ngram_size)).ravel()
    within_text[
        crossing_starts[(crossing_starts >= 0) & (crossing_starts < num_ngrams)]
    ] = False
    return hashes[within_text], np.flatnonzero(within_text)

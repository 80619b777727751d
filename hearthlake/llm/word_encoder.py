"""Caching wrapper around the `tokenizers` library that encodes each distinct word only once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from hearthlake.llm.words import (
    WordSpans,
    find_words,
    is_ascii_letter,
    is_whitespace,
    lengths_to_offsets,
    text_bytes,
)

# About 70 MB at roughly 30 bytes per word. The cache is cleared when it exceeds this limit.
MAX_REMEMBERED_IDS = 10_000_000
# Covers every type of word boundary that `_split_words` splits on.
_PROBE_TEXT = " It's A b,c.d  e\tf\ng\r\nh\x0bi\x0cj 12 3 + - k.) l,'s é ́ m... 東 京 "


def _split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace and between an ASCII letter and a following period or comma."""
    data, offsets = text_bytes(texts)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return find_words(
        data,
        offsets,
        ~is_whitespace(data),
        before_punct[is_ascii_letter(data[before_punct])] + 1,
    )


def _decode_words(words: WordSpans, indices: np.ndarray | slice) -> list[str]:
    data = words.data.data
    starts = words.starts[indices].tolist()
    ends = words.ends[indices].tolist()
    return [str(data[start:end], "utf-8") for start, end in zip(starts, ends)]


class WordEncoder:
    """Produces the same token ids as `Tokenizer.encode`, without added special tokens, truncation or padding.

    If the tokenizer drops whitespace and splits on punctuation, a word's encoding is independent of context,
    so token ids are cached by the word's 64-bit hash. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = self._keeps_words_apart()
        self._forget()

    def _keeps_words_apart(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def split_text(text: str) -> list[str]:
            return _decode_words(_split_words(pa.array([text])), slice(None))

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            split_text("a" + token.content) != ["a" + token.content]
            for token in added_tokens
        ):
            return False
        return pre_tokenize(_PROBE_TEXT) == [
            piece for word in split_text(_PROBE_TEXT) for piece in pre_tokenize(word)
        ]

    def _forget(self) -> None:
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._known = self._ask([])

    def _ask(self, texts: Sequence[str]) -> pa.ListArray:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(encoded), self._id_type)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if not self.by_word:
            token_ids = self._ask(texts.to_pylist())
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        if len(self._known.values) + len(self._known) > MAX_REMEMBERED_IDS:
            self._forget()
        words = _split_words(texts)
        codes, unique_hashes = pd.factorize(words.hashes(), sort=True)
        insert_positions = np.searchsorted(self._hashes, unique_hashes)
        misses = np.flatnonzero(
            insert_positions == np.searchsorted(self._hashes, unique_hashes, "right")
        )
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        self._hashes = np.insert(
            self._hashes, insert_positions[misses], unique_hashes[misses]
        )
        self._entries = np.insert(
            self._entries,
            insert_positions[misses],
            len(self._known) + np.arange(len(misses)),
        )
        self._known = pa.concat_arrays(
            [self._known, self._ask(_decode_words(words, word_indices[misses]))]
        )
        token_ids = self._known.take(
            self._entries[np.searchsorted(self._hashes, unique_hashes)]
        ).take(codes)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[words.first]

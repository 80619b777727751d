from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.llm.tasks import slices
from hearthlake.llm.words import split_on_whitespace, terms, window_hashes
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "b", "é", " ", "\n", "\x00", "a" * 7, "b" * 47])
    ).map("".join)
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_ngrams_match(texts, width):
    words = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    hashes, _ = window_hashes(words.hashes(), words.first, width)
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in map(words_of, texts)
        for i in range(len(tokens) - width + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert (
        len(set(zip(hashes.tolist(), ngrams)))
        == len(set(ngrams))
        == len(set(hashes.tolist()))
    )


def test_terms_ignore_case_and_punctuation():
    result = terms(pa.array(["“Naïve”—it's ©2.0 X", "", "東京"]))
    decoded_terms = [
        bytes(result.data[start:end]).decode()
        for start, end in zip(result.starts, result.ends)
    ]
    assert decoded_terms == ["naïve", "it", "s", "2", "0", "x", "東京"]
    assert result.first.tolist() == [0, 6, 6, 7]


def test_slices_cover_every_text_once():
    texts = pa.array(["", "abc", "x" * 50, "", "de", "fgh", "ijklm"])
    assert [
        text
        for batch_slice in slices(texts, 6)
        for text in texts[batch_slice].to_pylist()
    ] == texts.to_pylist()
    assert list(slices(texts[:0])) == []

from __future__ import annotations

from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.llm.merge_dropout import PieceModel
from hearthlake.llm.pieces import decode_pieces, encode_pieces
from hearthlake.llm.vocabularies import PIECE_MODEL, tokenizer_file
from hearthlake.llm.words import mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    generate_text(1, 300),
    generate_text(2, 80).replace(" ", ""),
    " " * 300 + "a<s>",
    "ab" * 200,
]
FRAGMENTS = st.sampled_from(
    [" ", "  ", "the", "in", "g", "a", "é", "\n", "=", "1", "▁"]
) | st.text(max_size=3)


@cache
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@cache
def model():
    return PieceModel(Path(tokenizer_file(PIECE_MODEL)).read_bytes())


def encode(texts, dropout, key=7):
    return model().encode(
        pa.array(texts, pa.string()), np.full(len(texts), key, np.uint64), dropout
    )


def naive_bpe_merge(text, dropout, key=7):
    """Encode text with brute-force BPE-dropout, rescanning all adjacent pairs for every merge."""

    @cache
    def can_merge(position, piece):
        piece_id = library().piece_to_id(piece)
        dropped = (
            int(mix(np.array([(key + position) ^ piece_id << 40], np.uint64))[0])
            < dropout * 2**64
        )
        return piece_id > 258 and not dropped

    symbols = list(enumerate((" " + text).replace(" ", "▁"))) if text else []
    while True:
        pairs = [
            (i, position, left + right)
            for i, ((position, left), (_, right)) in enumerate(pairwise(symbols))
        ]
        candidates = [
            (-library().get_score(library()[pair[2]]), *pair)
            for pair in pairs
            if can_merge(*pair[1:])
        ]
        if not candidates:
            break
        _, i, position, piece = min(candidates)
        symbols[i : i + 2] = [(position, piece)]
    symbol_pieces = (
        [piece] if library()[piece] else [f"<0x{byte:02X}>" for byte in piece.encode()]
        for _, piece in symbols
    )
    return [library()[piece] for pieces in symbol_pieces for piece in pieces]


def test_ids_match_sentencepiece_without_dropout():
    assert encode(TEXTS, 0.0).to_pylist() == library().encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_naive_bpe(dropout):
    texts = [text[:330] for text in TEXTS]
    assert encode(texts, dropout).to_pylist() == [
        naive_bpe_merge(text, dropout) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(FRAGMENTS).map("".join), min_size=1),
    st.sampled_from([0.0, 0.1, 0.7]),
)
def test_text_round_trips_with_piece_model_and_sentencepiece_decoders(texts, dropout):
    ids = encode(texts, dropout)
    assert [raw.decode() for raw in model().decode(ids).to_pylist()] == texts
    assert [library().decode(token_ids) for token_ids in ids.to_pylist()] == texts


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(spark):
    docs = table(spark, [(doc_id, generate_text(1, 200)) for doc_id in (1, 2, 2, None)])

    def collect_token_ids(df, seed):
        encoded_df = encode_pieces(df, tokenizer_file(PIECE_MODEL), seed=seed)
        return [row.token_ids for row in encoded_df.orderBy("doc_id").collect()]

    baseline = collect_token_ids(docs, 0)
    assert (
        baseline == collect_token_ids(docs.coalesce(1), 0) != collect_token_ids(docs, 1)
    )
    assert baseline[0] != baseline[1] != baseline[2] == baseline[3]
    assert len(baseline[0]) > len(library().encode(generate_text(1, 200)))


def test_edge_case_rows_round_trip_through_spark(spark):
    path = tokenizer_file(PIECE_MODEL)
    docs = with_conflicting_columns(
        table(spark, enumerate([*EDGE_CASE_TEXTS, "a▁b", generate_text(1, 150_000)])),
        "token_ids",
        "fields",
    )
    rows = decode_pieces(encode_pieces(docs, path), path, text_col="decoded").collect()
    assert len(rows) == docs.count()
    assert all(
        row.decoded == (row.text or "")
        and row.lossless
        and row.n_tokens == len(row.token_ids)
        for row in rows
    )
    assert encode_pieces(table(spark, []), path).collect() == []


def test_decoding_skips_nulls_and_control_ids(spark):
    id_lists = [None, [], [1, *library().encode("a b"), None, 2], [library()["<0xFF>"]]]
    decoded_df = decode_pieces(
        table(spark, enumerate(id_lists), "n long, token_ids array<int>"),
        tokenizer_file(PIECE_MODEL),
    )
    assert [row.text for row in decoded_df.orderBy("n").collect()] == [
        "",
        "",
        "a b",
        "�",
    ]

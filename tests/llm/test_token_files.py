from __future__ import annotations

import struct
from functools import cache
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthlake.llm import word_encoder
from hearthlake.llm.token_files import (
    SequenceFormat,
    TokenFile,
    read_token_documents,
    write_token_files,
)
from hearthlake.llm.vocabularies import WORD_TOKENIZER, tokenizer_file
from hearthlake.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", ".", ",", "'s", "The", "a", "1", "́", "Σ", "<|endoftext|>"]
)
FRAGMENTS = EDGE_CASE_FRAGMENTS | st.text(max_size=3)


@cache
def encoders(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    return word_encoder.WordEncoder(
        tokenizer_json, np.dtype("<u2")
    ), Tokenizer.from_str(tokenizer_json)


def plain_ids(text, name=WORD_TOKENIZER):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def get_token_ids_per_text(texts, name=WORD_TOKENIZER):
    ids, offsets = encoders(name)[0].encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert encoders(WORD_TOKENIZER)[0].by_word
    assert get_token_ids_per_text(texts) == list(map(plain_ids, texts))


def test_ids_match_with_full_cache_and_whitespace_preserving_tokenizer(monkeypatch):
    monkeypatch.setattr(word_encoder, "MAX_REMEMBERED_IDS", 10)
    for name in (WORD_TOKENIZER, "byte_bpe_50k.json"):
        for text in (generate_text(1, 40), generate_text(1, 60) + "  a.\n"):
            assert get_token_ids_per_text([text], name) == [plain_ids(text, name)]


def test_files_contain_all_documents_in_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "# # #",
        generate_text(1, 30_000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    sorted_rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "nameless")]
    docs = with_conflicting_columns(
        table(spark, reversed(sorted_rows)), "start", "file"
    )
    output_dir = str(tmp_path / "token files")
    layout = SequenceFormat(end_id=2, length=16, pad_id=9, batch_sequences=8)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = sorted(
            write_token_files(
                docs, output_dir, tokenizer_file(WORD_TOKENIZER), layout
            ).collect()
        )
    ids_per_doc = [[*plain_ids(text), 2] for _, text in sorted_rows]
    expected = [
        (doc_id, start, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (doc_id, _), start, ids in zip(
            sorted_rows, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
        )
    ]
    assert len(manifest) > 1
    assert (
        list(
            map(
                tuple,
                read_token_documents(spark, output_dir).orderBy("start").collect(),
            )
        )
        == expected
    )

    files = [TokenFile(f"{output_dir}/{entry.file}") for entry in manifest]
    allocated_before = pa.total_allocated_bytes()
    sequences = [file[i] for file in files for i in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(sequences) == manifest[-1].first_sequence + manifest[-1].n_sequences
    assert {(len(tokens), len(mask)) for tokens, mask in sequences} == {(16, 16)}
    tokens, mask = (np.concatenate(column) for column in zip(*sequences))
    assert tokens[mask].tolist() == [token for ids in ids_per_doc for token in ids]
    assert set(tokens[~mask].tolist()) == {9}
    stream = pa.ipc.open_stream(Path(output_dir, manifest[0].file).read_bytes()[8:])
    assert stream.read_all().num_rows == manifest[0].n_sequences


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tmp_path):
    args = (
        table(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_file(WORD_TOKENIZER),
        SequenceFormat(2),
    )
    write_token_files(*args)
    assert read_token_documents(spark, args[1]).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_token_ids_above_uint16_range_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    layout = SequenceFormat(70_000, length=2)
    write_token_files(
        table(spark, [(1, "a")]), output_dir, tokenizer_file(WORD_TOKENIZER), layout
    )
    assert read_token_documents(spark, output_dir).first().token_ids == [
        *plain_ids("a"),
        70_000,
    ]

from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from hearthlake.llm import duckdb_sql, queries
from hearthlake.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark):
    clean = [generate_text(seed, 200) for seed in range(59)] + [
        generate_text(99, 40_000)
    ]
    texts = [
        *clean,
        clean[0].replace(" ", "\n"),
        replace_random_words(clean[1], 1, 2),
        *EDGE_CASE_TEXTS,
        "spam and eggs " * 50,
    ]
    rows = [
        (n, text, ["en", None][n % 2], ["a", "a", None][n % 3], None)
        for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        table(spark, rows + rows[:1], DOCUMENTS_SCHEMA),
        "kept",
        "digest",
        "key",
        "topic",
        "n_tokens",
    )
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert ids_by_stage[:3] == [[0, *range(62)], [*range(60), 61], [*range(60)]]
    assert set() < set(ids_by_stage[3]) < set(ids_by_stage[2])
    assert ids_by_stage[4] == ids_by_stage[3]
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 200
        for row in docs.collect()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, duckdb_sql.EXACT_DUPLICATES),
        (queries.near_duplicates, duckdb_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.warc_contents, duckdb_sql.ARCHIVED_PAGES),
    ],
    ids=["exact_copies", "near_duplicates", "warc_contents"],
)
def test_queries_match_duckdb_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert sorted(map(tuple, query(spark, sample_dir).collect())) == sorted(
            conn.sql(statement).fetchall()
        )

"""Test each stage in isolation on uncleaned rows, and each query on empty tables. All rows are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from hearthlake.llm import queries
from hearthlake.llm.chat import (
    audit_formatted,
    records_from_rows,
    with_formatted,
    with_turns,
)
from hearthlake.storage.scratch import materialize
from tests.llm.corpus import generate_text, table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"
# Column names that the stages use internally.
INTERNAL_COLUMN_NAMES = "Digest rank Key row measured cell rate copies sample_rate fields family ratio home label _salt".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (None, None, None, None, None),
        (None, generate_text(1, 120), "en", "a", 1),
        (1, "", "en", None, 0),
        (2, " \n", None, "a", 2),
        *[(3, generate_text(2, 120), "en", "a", None)] * 2,
        (4, generate_text(2, 120), "de", "b", -1),
        (-5, generate_text(3, 150_000), None, None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), *INTERNAL_COLUMN_NAMES
    )
    return materialize(docs.selectExpr("*", "map('tag', array(1)) AS nested"))


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.apply_quality_rules, [None, 3, 3, 4, -5]),
        (corpus_pipeline.remove_exact_copies, [None, 1, 2, 3, -5]),
        (corpus_pipeline.remove_near_copies, [None, None, 1, 2, 3, 3, -5]),
    ],
)
def test_filter_stage_retains_expected_edge_case_rows(spark, odd_docs, stage, staying):
    filtered_df = materialize(stage(spark, odd_docs, "unused"))
    output_rows = filtered_df.collect()
    input_rows = odd_docs.collect()
    assert filtered_df.schema == odd_docs.schema
    assert Counter(row.doc_id for row in output_rows) == Counter(staying)
    assert all(row in input_rows for row in output_rows)


def test_mixing_samples_edge_case_rows_unchanged(spark, odd_docs):
    mixed_df = materialize(corpus_pipeline.mix_sources(spark, odd_docs, "unused"))
    input_rows = odd_docs.collect()
    assert mixed_df.schema == odd_docs.schema
    assert all(row in input_rows for row in mixed_df.collect())
    assert mixed_df.where("doc_id = 3").count() in (0, 2)


def test_encoding_retains_edge_case_rows_and_is_lossless(spark, odd_docs):
    rows = corpus_pipeline.encode(spark, odd_docs, "unused").collect()
    assert [(row.lossless, row.fields) for row in rows] == [(True, "fields")] * 8
    assert Counter(row.doc_id for row in rows if not row.token_ids) == Counter(
        [None, 1]
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }.items():
        table(spark, [], schema).limit(0).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "result_column"),
    [
        (queries.exact_copies, "keep_id"),
        (queries.license_scan, "licenses"),
        (queries.near_duplicates, "component_id"),
        (queries.dropout_pieces, "token_ids"),
        (queries.token_file_contents, "ids_crc32"),
        (queries.toxicity_scores, "score"),
        (queries.source_mix, "sample_rate"),
        (queries.quality_verdicts, "kept"),
        (queries.warc_contents, "record_type"),
    ],
)
def test_query_on_empty_tables_returns_no_rows_with_expected_column(
    spark, empty_dir, query, result_column
):
    result = query(spark, empty_dir)
    assert result.collect() == [] and result_column in result.columns


def test_empty_turns_table_produces_no_chats(spark):
    records = records_from_rows(
        table(spark, [], "conv_id long, turn long, role string, text string")
    )
    assert audit_formatted(with_formatted(with_turns(records))).collect() == []

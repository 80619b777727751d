from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if, xxhash64

from hearthlake.llm.bloom import build_bloom_filter, might_be_duplicate
from hearthlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

LONG = generate_text(1, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a \n b",
    "a\tb",
    " a b",
    "A b",
    "a b",
    LONG,
    LONG,
    LONG + "!",
    *["hot"] * 300,
]
ROWS = [*enumerate(TEXTS), (3, "one"), (None, "one"), (None, "nameless")]


def digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


def expected_duplicates():
    digests = [(doc_id, digest(text)) for doc_id, text in ROWS]
    for doc_id, doc_digest in digests:
        group_ids = [
            other_id for other_id, other_digest in digests if other_digest == doc_digest
        ]
        keep_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, doc_digest


@pytest.mark.parametrize("max_filter_bytes", [8, 1 << 20])
def test_duplicate_groups_match_brute_force_at_any_bloom_filter_size(
    spark, as_if_large, max_filter_bytes
):
    docs_df = with_conflicting_columns(table(spark, ROWS), "keep_id", "text_sha256")
    actual = find_exact_duplicates(docs_df, max_filter_bytes=max_filter_bytes).collect()
    assert Counter(map(tuple, actual)) == Counter(expected_duplicates())


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(table(spark, ROWS), "digest", "RANK")
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        (keep_id, doc_digest, "digest", "RANK")
        for _, keep_id, _, _, doc_digest in expected_duplicates()
    }
    assert Counter(
        (row.doc_id, digest(row.text), row.digest, row.RANK)
        for row in deduped_df.collect()
    ) == Counter(expected)
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(deduped_df))


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(0, 42_000, 1, 5).select((col("id") % 40_000).alias("key"))
    is_dup = col("key") < 2000
    key_hash = xxhash64("key")
    predicates = might_be_duplicate(df, key_hash), build_bloom_filter(
        df.where(is_dup), key_hash
    ).might_hold(key_hash)
    for predicate in predicates:
        true_positives, false_positives = (
            df.where(predicate).agg(count_if(is_dup), count_if(~is_dup)).first()
        )
        assert true_positives == 4000
        assert false_positives < 0.02 * 38_000


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(table(spark, [])).collect()
        == drop_exact_duplicates(table(spark, [])).collect()
        == []
    )

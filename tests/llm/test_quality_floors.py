from __future__ import annotations

import numpy as np
import pytest

from hearthlake.llm.quality import QualityRules, drop_low_quality
from hearthlake.llm.quality_floors import fit_floors
from hearthlake.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

CLEAN_TEXTS = [generate_text(seed, 200 + 2 * seed) for seed in range(500)]
SIZES = np.geomspace(1, 1 << 24, 200)
# The compression ratio bands are wide enough that only a fitted lower bound can reject a document.
LENIENT_RULES = QualityRules(bands=((128, 0.1, 1.0), (1 << 20, 0.1, 0.9)))


def get_retained_ids(spark, texts, fitted=True):
    docs = table(spark, enumerate(texts))
    rules = fit_floors(docs, rules=LENIENT_RULES) if fitted else LENIENT_RULES
    return sorted(
        row.doc_id
        for row in drop_low_quality(docs, rules=rules).select("doc_id").collect()
    )


def test_padded_text_passes_lenient_bands_but_fails_fitted_floor(spark):
    # Synthetic prose, deliberately corrupted with separators.
    padded_texts = [
        generate_text(1000 + size, size).replace(" ", " ||| ")
        for size in (300, 400, 500)
    ]
    assert get_retained_ids(spark, CLEAN_TEXTS + padded_texts, fitted=False) == [
        *range(503)
    ]
    assert get_retained_ids(spark, CLEAN_TEXTS + padded_texts) == [*range(500)]


def test_clean_text_is_retained_despite_many_poorly_compressible_near_duplicates(spark):
    high_entropy_text = " ".join(
        f"{word}{i * 7919 % 1000}"
        for i, word in enumerate(generate_text(1, 400).split())
    )
    near_duplicates = [
        replace_random_words(high_entropy_text, seed, seed % 3) for seed in range(600)
    ]
    assert get_retained_ids(spark, CLEAN_TEXTS + near_duplicates) == [*range(1100)]


def test_fit_only_raises_floors_and_ignores_duplicates_and_partitioning(spark):
    rules = fit_floors(table(spark, enumerate(CLEAN_TEXTS)), rules=LENIENT_RULES)
    (lower, upper), (initial_lower, initial_upper) = rules.band(
        SIZES
    ), LENIENT_RULES.band(SIZES)
    assert (lower >= initial_lower).all() and (lower > initial_lower).any()
    assert upper == pytest.approx(initial_upper)
    duplicated_df = with_conflicting_columns(
        table(spark, [*enumerate(CLEAN_TEXTS + EDGE_CASE_TEXTS)] * 3),
        "measured",
        "ratio",
    ).repartition(7)
    assert fit_floors(duplicated_df, rules=LENIENT_RULES) == rules


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_rules_are_unchanged_when_corpus_has_no_prose(spark, texts):
    assert fit_floors(table(spark, enumerate(texts))) == QualityRules()


def test_single_very_long_text_is_retained(spark):
    assert get_retained_ids(spark, [generate_text(1, 200_000), None]) == [0]


def test_fitted_rules_agree_with_unseen_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_df = (
        quality_verdicts(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] >= 0.995 and retention_rates[0] <= 0.5

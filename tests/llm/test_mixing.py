from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from hearthlake.llm.mixing import (
    MixConfig,
    TemperatureWeights,
    fit_mix,
    mix_documents,
    with_sample_counts,
)
from hearthlake.llm.topics import token_count_and_topic
from tests.large_plans import plans_for_large_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, lang string, n_tokens long"


def rates(spark, rows, targets, budget_share, **options):
    docs = table(spark, [(n, *row) for n, row in enumerate(rows)], TOKEN_COUNTS_SCHEMA)
    mix = fit_mix(docs, targets, "n_tokens", budget_share, **options)
    return [
        row.sample_rate
        for row in with_sample_counts(docs, mix).orderBy("doc_id").collect()
    ], mix


def test_sample_matches_three_target_marginals_without_shuffle(spark):
    docs = spark.range(0, 60_000, 1, 4).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 10 < 5 OR id % 7 < 3, 'en', 'de') AS lang",
        "IF(id % 3 = 0, 'law', 'sport') AS topic",
        "10 + id % 91 AS n_tokens",
    )
    source_weights = {"hot": 5, "books": 3, None: 2, "absent": 9}
    targets = {
        "source": source_weights,
        "lang": TemperatureWeights(0),
        "topic": {"law": 3, "sport": 1},
    }
    sampled_df = with_sample_counts(
        docs, fit_mix(docs, targets, "n_tokens", 0.5, max_epochs=4)
    )
    assert "hashpartitioning" not in get_physical_plan(sampled_df)
    rows = sampled_df.toPandas().fillna("none")
    budget = rows.n_tokens.sum() / 2
    for column, shares in {
        "source": [0.3, 0.5, 0.2],
        "lang": [0.5, 0.5],
        "topic": [0.75, 0.25],
    }.items():
        for multiplier, tolerance in ((rows.sample_rate, 1e-4), (rows.copies, 0.015)):
            token_counts = (rows.n_tokens * multiplier).groupby(rows[column]).sum()
            assert list(token_counts / budget) == pytest.approx(shares, abs=tolerance)
    assert rows.copies.max() > 1
    assert ((rows.copies - rows.sample_rate).abs() < 1).all()


def test_raking_preserves_odds_ratio(spark):
    rows = [("a", "x", 400), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)]
    sample_rates, _ = rates(
        spark,
        rows,
        {"source": TemperatureWeights(0), "lang": TemperatureWeights(0)},
        3 / 14,
    )
    assert sample_rates == pytest.approx(
        [50 / 400, 25 / 100, 25 / 100, 50 / 100], abs=1e-4
    )


@pytest.mark.parametrize(
    ("asked", "rate", "drawn"), [(0.5, 0.5, 0.5), (0.9, 1, 0.9), (0.95, 1, 0.9)]
)
def test_scarce_source_is_fully_sampled_and_other_target_sources_fill_budget(
    spark, caplog, asked, rate, drawn
):
    rows = [
        ("a", "x", 800),
        ("b", "x", 100),
        ("unnamed", "x", 100),
        ("a", None, None),
        ("c", "x", -4),
    ]
    sample_rates, mix = rates(spark, rows, {"source": {"a": 1, "b": 1, "c": 1}}, asked)
    assert sample_rates == pytest.approx([rate, 1, 0, rate, 0])
    assert (mix.budget_share, mix.gap) == pytest.approx((drawn, 0.5 - 0.1 / drawn))
    assert "too scarce" in caplog.text
    assert ("can be drawn" in caplog.text) == (drawn < asked)


@pytest.mark.parametrize("stray", [(None, "x", 100), ("new", None, 100)])
def test_single_outlier_document_barely_changes_sample_rates(spark, stray):
    rows = [(f"site{n}", lang, 100_000 + 9000 * n) for n in range(20) for lang in "xy"]
    targets = {"source": MixConfig().source, "lang": MixConfig().lang}
    baseline_rates, _ = rates(spark, rows, targets, 0.6)
    sample_rates, _ = rates(spark, [*rows, stray], targets, 0.6)
    token_counts = [row[2] for row in (*rows, stray)]
    assert sample_rates == pytest.approx([*baseline_rates, 1], abs=1e-3)
    assert sum(
        rate * count for rate, count in zip(sample_rates, token_counts)
    ) == pytest.approx(0.6 * sum(token_counts))


def test_conflicting_targets_still_fill_budget(spark):
    rows = [("a", "x", 100), ("a", "y", 900), ("b", "x", 1000)]
    sample_rates, mix = rates(
        spark, rows, {"source": {"a": 1, "b": 1}, "lang": {"x": 99, "y": 1}}, 0.5
    )
    assert (*sample_rates, mix.budget_share, mix.gap) == pytest.approx(
        (1, 4 / 9, 0.5, 0.5, 0.39)
    )


def test_conflicting_targets_report_gap_and_first_takes_precedence(spark):
    targets = {"source": {"a": 1, "b": 1}, "lang": {"x": 9, "y": 1}}
    sample_rates, mix = rates(spark, [("a", "x", 100), ("b", "y", 100)], targets, 0.5)
    assert (*sample_rates, mix.gap) == pytest.approx((0.5, 0.5, 0.4))


def test_each_long_tail_source_has_its_own_target(spark):
    sources = [None, "", "null", *(f"site{n}" for n in range(997))]
    rows = [(source, "x", 1000 + n) for n, source in enumerate(sources)]
    sample_rates, _ = rates(spark, rows, {"source": TemperatureWeights(0.3)}, 0.6)
    scale = 0.6 * sum(row[2] for row in rows) / sum(row[2] ** 0.3 for row in rows)
    assert sample_rates == pytest.approx([scale * row[2] ** -0.7 for row in rows])


def test_targets_support_millions_of_combinations(spark):
    rows = [(f"site{n}", f"lang{n}", 100) for n in range(1500)]
    sample_rates, _ = rates(
        spark,
        rows,
        {"source": TemperatureWeights(0.3), "lang": TemperatureWeights(0.8)},
        0.6,
    )
    assert sample_rates == pytest.approx([0.6] * 1500)


def test_large_data_plan_matches_in_memory_rates(spark):
    rows = [("a", "x", 100)] * 8 + [
        ("a", None, 700),
        ("b", "x", 400),
        ("b", None, 300),
        (None, "x", 10),
        ("b", "z", 9),
    ]
    targets = {"source": TemperatureWeights(0.3), "lang": {"x": 1, None: 1, "z": 0}}
    expected, small_mix = rates(spark, rows, targets, 0.6)
    with plans_for_large_data(spark):
        actual, large_mix = rates(spark, rows, targets, 0.6)
        assert rates(spark, [], targets, 0.6)[0] == []
    assert (*actual, large_mix.budget_share, large_mix.gap) == pytest.approx(
        (*expected, 0.6, small_mix.gap)
    )
    assert actual[-2:] == pytest.approx([1, 0])


def test_sampling_preserves_edge_case_rows_and_is_order_independent(spark):
    rows = [
        (n, generate_text(n, 20), ["en", None][n % 2], ["a", "a", None][n % 3])
        for n in range(60)
    ]
    rows += (
        [(None, text, "en", "a") for text in EDGE_CASE_TEXTS]
        + rows[:10]
        + [(99, generate_text(1, 50_000), "en", "a")]
    )
    docs = table(spark, rows, "doc_id long, text string, lang string, source string")
    docs = with_conflicting_columns(docs, "topic", "n_tokens", "copies", "row", "cell")
    sampled_counts = Counter(mix_documents(docs).collect())
    input_counts = Counter(docs.collect())
    assert 0 < len(sampled_counts) < len(input_counts)
    assert all(input_counts[row] == count for row, count in sampled_counts.items())
    assert sampled_counts == Counter(
        mix_documents(docs.orderBy(desc("doc_id")), MixConfig()).collect()
    )


def test_assigns_topic_with_most_keyword_matches(spark):
    docs = table(
        spark,
        enumerate([None, "Patient, doctor and bank", "law bank", "nothing at all"]),
    )
    rows = (
        docs.select("doc_id", token_count_and_topic(docs).alias("found"))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row.found) for row in rows] == [
        (0, "general"),
        (4, "health"),
        (2, "business"),
        (3, "general"),
    ]

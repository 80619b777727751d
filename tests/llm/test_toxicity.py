"""Toxicity classifier tests. The insults and group names in the test data are invented words."""

from __future__ import annotations

import pickle
import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from hearthlake.llm import toxicity
from hearthlake.llm.factorization import FactorizationMachine
from hearthlake.llm.queries import toxicity_scores
from hearthlake.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


def make_targeted_insults(spark, neutral_rows=True):
    """Build labelled documents where each of two insults is toxic with one group name but not the other."""
    rng, rows = random.Random(0), []
    for doc_id in range(1500):
        insult, group = (
            (rng.randrange(2), rng.randrange(2))
            if doc_id % 3 or not neutral_rows
            else (2, 3)
        )
        words = (
            ["Blorf", "snizz", ""][insult],
            generate_text(doc_id, 15),
            ["zuggans!", "quibbers", "", ""][group],
        )
        rows.append((doc_id, " ".join(words), int(insult == group)))
    return table(spark, rows, LABELLED_SCHEMA)


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(3, 6))
    )
    features = [0, 2, 3, 5]
    interaction_sum = sum(
        model.factors[:, a] @ model.factors[:, b] for a, b in combinations(features, 2)
    )
    log_odds = np.array([0.3, 0.3 + model.weights[features].sum() + interaction_sum])
    assert model.probabilities(np.ones(4, int), np.array(features), 2) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


@pytest.mark.parametrize(
    "neutral_rows", [True, False], ids=["words_tell_alone", "only_pairs_tell"]
)
def test_latent_factors_learn_interactions_that_linear_model_cannot(
    spark, neutral_rows
):
    docs = make_targeted_insults(spark, neutral_rows)

    def compute_held_out_accuracy(rank):
        model = fit_toxicity_model(
            docs, docs.where("doc_id < 1100"), rank=rank, max_rows=1000
        )
        scored_df = with_toxicity(docs.where("doc_id >= 1100"), model)
        return scored_df.agg(avg(expr("int(predicted = toxic)"))).first()[0]

    assert compute_held_out_accuracy(4) > 0.99
    assert compute_held_out_accuracy(0) < 0.88


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, f"{generate_text(n, 10)} {'blorf' * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(80)
    ]
    edge_cases = [(None, text, 1) for text in EDGE_CASE_TEXTS] + [
        (90, generate_text(1, 100_000) + " BLORF", None)
    ]
    docs = with_conflicting_columns(
        table(spark, rows + rows[:3] + edge_cases, LABELLED_SCHEMA),
        "score",
        "label",
        "id",
    )
    model = fit_toxicity_model(docs, docs)
    scored_rows = with_toxicity(docs, model).collect()
    assert len(scored_rows) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == ("blorf" in (row.text or "").lower())
        for row in scored_rows
    )
    zero_bias_model = replace(model, machine=replace(model.machine, bias=np.zeros(1)))
    assert with_toxicity(docs.where("text IS NULL"), zero_bias_model).select(
        "score", "predicted"
    ).first() == (0.5, 1)


def test_long_texts_are_passed_to_training_as_untruncated_feature_bitmaps(
    spark, monkeypatch
):
    texts = [" ".join(f"{i}x{doc_id}" for i in range(5000)) for doc_id in range(8)]
    docs = table(
        spark,
        [(doc_id, text, doc_id % 2) for doc_id, text in enumerate(texts)],
        LABELLED_SCHEMA,
    )
    monkeypatch.setattr(toxicity, "fit_machine", lambda examples, *_: examples)
    model = fit_toxicity_model(docs, docs)
    assert len(pickle.dumps(model.machine)) < 2400 * len(texts)
    feature_lists = toxicity._feature_lists(
        model.vocabulary, pa.array(texts)
    ).to_pylist()
    expected = {sum(1 << feature for feature in features) for features in feature_lists}
    assert {int.from_bytes(bitmap, "little") for bitmap in model.machine} == expected


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    model = fit_toxicity_model(empty_df, empty_df)
    assert with_toxicity(empty_df, model).collect() == []
    assert with_toxicity(table(spark, [(1, "any text")]), model).first().predicted == 0


def test_held_out_recall_and_precision_on_sample_corpus(spark, larger_sample_dir):
    labels = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, larger_sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives / sum(row.toxic for row in rows) > 0.75
    assert true_positives / sum(row.predicted for row in rows) > 0.9

"""Test that the models beat simple baselines on held-out data, avoid data leakage and handle edge cases."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, least, lit, when

from hearthlake.functions.measures import start_of_day
from hearthlake.models import forecast, intake, queries
from hearthlake.models.clusters import cluster_zips
from hearthlake.models.heat_risk import predict_heat_risk
from hearthlake.plans.duckdb_sql import COMPLAINT_FACTS, LOT_DIMENSION
from hearthlake.plans.views import read_facts, read_lots
from hearthlake.storage.scratch import materialize
from tests.comparing import query_duckdb, assert_same_rows, collect_sorted_rows


def load_complaint_facts(data_dir):
    return query_duckdb(COMPLAINT_FACTS, data_dir).to_pandas()


def run_query_to_pandas(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


def area_under_roc(labels, probabilities):
    assert probabilities.between(0, 1).all()
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        probabilities.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize(
    ("folder", "allowed_share"), [("sample_dir", 0.95), ("larger_sample_dir", 0.7)]
)
def test_monthly_forecast_beats_group_mean_baseline(
    spark, request, folder, allowed_share
):
    data_dir = request.getfixturevalue(folder)
    group_cols = ["borough", "complaint_category"]
    facts, result = load_complaint_facts(data_dir), run_query_to_pandas(
        queries.forecast_complaints, spark, data_dir
    )
    means = (
        facts[facts.created_at < "2024-08-01"]
        .groupby(group_cols)
        .size()
        .rename("usual")
        / 36
    )
    actual = facts.groupby(
        [*group_cols, facts.created_at.dt.to_period("M").dt.start_time.dt.date]
    ).size()
    result = result.join(means, on=group_cols)
    assert len(result) == 12 * len(means) and (result.forecast >= 0).all()
    assert result.actual.tolist() == [
        actual.get(tuple(key), 0) for key in result[[*group_cols, "month_start"]].values
    ]
    assert (result.forecast - result.actual).abs().sum() <= allowed_share * (
        result.usual - result.actual
    ).abs().sum()


def test_forecast_ignores_months_before_series_start(spark):
    def make_constant_series(
        borough, num_months, rows_per_month, end_date="2024-07-15"
    ):
        created_at = f"timestamp(add_months(DATE '{end_date}', -int(id % {num_months}))) AS created_at"
        labels = f"'{borough}' AS borough", "'MOLD' AS complaint_category"
        return spark.range(num_months * rows_per_month).selectExpr(*labels, created_at)

    new_series_df = make_constant_series("NEW", 12, 1000)
    misdated_df = make_constant_series("OLD", 1, 5, end_date="1900-01-01")
    for requests_df in (
        new_series_df.union(misdated_df),
        new_series_df.union(make_constant_series("OLD", 60, 300)).union(misdated_df),
    ):
        forecasts = collect_sorted_rows(
            forecast.forecast_monthly_by_borough(requests_df, date(2024, 8, 1)).where(
                "borough = 'NEW'"
            ),
            "forecast",
        )
        assert forecasts == [(pytest.approx(1000, rel=0.05),)] * 12


def test_forecasts_annual_total_from_one_year_of_history(spark, larger_sample_dir):
    forecast_df = queries.forecast_complaints(
        spark, larger_sample_dir, first_month=date(2022, 8, 1)
    )
    actual_total, forecast_total = forecast_df.agg(
        F.sum("actual"), F.sum("forecast")
    ).first()
    assert forecast_total == pytest.approx(actual_total, rel=0.2)


def test_weekly_forecast_beats_zip_mean_baseline_with_calibrated_intervals(
    spark, larger_sample_dir
):
    facts = load_complaint_facts(larger_sample_dir)
    result = run_query_to_pandas(queries.forecast_zip_weekly, spark, larger_sample_dir)
    means = facts[facts.created_at < "2024-07-29"].groupby("zip").size() / 156
    assert len(result) == 52 * len(means) and result.week_start.min() == date(
        2024, 7, 29
    )
    assert (result.lower_bound >= 0).all() and result.forecast.between(
        result.lower_bound, result.upper_bound
    ).all()
    assert (
        0.65
        <= result.actual.between(result.lower_bound, result.upper_bound).mean()
        <= 0.97
    )
    assert ((result.forecast - result.actual) ** 2).sum() < (
        (result.zip.map(means) - result.actual) ** 2
    ).sum()


def test_validation_model_meets_auc_threshold_on_held_out_requests(spark, sample_dir):
    facts = load_complaint_facts(sample_dir)
    result = run_query_to_pandas(queries.predict_validation, spark, sample_dir)
    held_out = facts[facts.created_at >= "2025-01-01"]
    assert sorted(zip(result.unique_key, result.validation)) == sorted(
        zip(held_out.unique_key, held_out.validation)
    )
    assert area_under_roc(result.validation, result.probability) >= 0.72


def test_resolution_days_model_beats_median_baseline(spark, sample_dir):
    facts = load_complaint_facts(sample_dir)
    result = run_query_to_pandas(queries.predict_resolution_days, spark, sample_dir)
    median = facts[facts.closed_at < "2025-01-01"].resolution_time.median()
    assert (
        len(result) == (facts.created_at >= "2025-01-01").sum()
        and (result.predicted_days >= 0).all()
    )
    mae = (result.predicted_days - result.resolution_time).abs().mean()
    assert mae <= 0.85 * (median - result.resolution_time).abs().mean()


def test_suggested_categories_meet_accuracy_threshold(spark, sample_dir):
    result = run_query_to_pandas(queries.suggest_categories, spark, sample_dir)
    held_out = result[result.complaint_category != "OTHER"]
    assert len(held_out) < len(result) and "OTHER" not in set(result.suggested_category)
    assert (held_out.suggested_category == held_out.complaint_category).mean() >= 0.72


def test_heat_risk_is_predicted_for_every_residential_lot(spark, sample_dir):
    lots = query_duckdb(LOT_DIMENSION, sample_dir).to_pandas()
    result = run_query_to_pandas(queries.predict_lot_heat_risk, spark, sample_dir)
    heat_requests = load_complaint_facts(sample_dir).query(
        "complaint_category == 'HEAT_ISSUE' and '2024-10-01' <= created_at < '2025-06-01'"
    )
    assert sorted(result.lot_key) == sorted(lots[lots.units > 0].lot_key)
    assert (result.had_heat_request == result.lot_key.isin(heat_requests.lot_key)).all()
    assert area_under_roc(result.had_heat_request, result.probability) >= 0.70


def test_zip_clusters_meet_explained_variance_threshold(spark, sample_dir):
    facts = load_complaint_facts(sample_dir)
    result = run_query_to_pandas(
        queries.zip_profile_clusters, spark, sample_dir
    ).set_index("zip")
    profiles = pd.crosstab(facts.zip, facts.complaint_category, normalize="index")
    squared_distances = (
        (profiles - profiles.groupby(result.cluster_no).transform("mean")) ** 2
    ).sum(axis=1)
    assert set(result.cluster_no) == {0, 1, 2, 3}
    assert np.allclose(result.distance.sort_index() ** 2, squared_distances)
    assert (
        squared_distances.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_cluster_count_is_capped_by_distinct_profiles(spark, profiles):
    category = get(
        lit(["MOLD", "SAFETY", "MISC", "OTHER"]),
        least(col("id"), lit(profiles - 1)).cast("int"),
    )
    requests_df = spark.range(200).select(
        col("id").cast("string").alias("zip"), category.alias("complaint_category")
    )
    assert set(
        collect_sorted_rows(cluster_zips(requests_df), "cluster_no", "distance")
    ) == {(cluster_no, 0.0) for cluster_no in range(profiles)}


@pytest.fixture(scope="module")
def awkward_facts(spark, awkward_dir):
    return materialize(read_facts(spark, awkward_dir, *intake.INTAKE_COLUMNS))


CUTOFF_DATE = date(2025, 7, 7)


@pytest.mark.parametrize(
    "predict", [intake.predict_validation, intake.predict_resolution_days]
)
def test_future_outcomes_do_not_leak_into_intake_predictions(awkward_facts, predict):
    def replace_from_cutoff(timestamp_col, replacement, target_col):
        return when(
            col(timestamp_col) >= start_of_day(CUTOFF_DATE), replacement
        ).otherwise(col(target_col))

    perturbed_df = awkward_facts.withColumns(
        {
            "validation": replace_from_cutoff(
                "created_at", 1 - col("validation"), "validation"
            ),
            "resolution_time": replace_from_cutoff(
                "closed_at", lit(999), "resolution_time"
            ),
        }
    )
    original_predictions, perturbed_predictions = (
        [
            (key, prediction)
            for key, _, prediction in collect_sorted_rows(predict(facts, CUTOFF_DATE))
        ]
        for facts in (awkward_facts, perturbed_df)
    )
    assert original_predictions and all(
        math.isfinite(prediction) and prediction >= 0
        for _, prediction in original_predictions
    )
    assert_same_rows(original_predictions, perturbed_predictions)


def test_future_requests_do_not_leak_into_forecasts_or_heat_risk(
    spark, awkward_dir, awkward_facts
):
    lots_df = materialize(read_lots(spark, awkward_dir))
    history_df = awkward_facts.where(
        col("created_at") < start_of_day(date(2024, 10, 1))
    )
    for predict in (
        lambda facts: forecast.forecast_monthly_by_borough(
            facts, date(2024, 10, 1)
        ).drop("actual"),
        lambda facts: forecast.forecast_weekly_by_zip(facts, date(2024, 10, 1)).drop(
            "actual"
        ),
        lambda facts: predict_heat_risk(facts, lots_df, 2024).drop("had_heat_request"),
    ):
        full_data_predictions = collect_sorted_rows(predict(awkward_facts))
        assert full_data_predictions and all(
            None not in row for row in full_data_predictions
        )
        assert_same_rows(
            full_data_predictions, collect_sorted_rows(predict(history_df))
        )


def test_suggestions_ignore_case_and_handle_unseen_words(spark):
    # Synthetic descriptors.
    before_cutoff = datetime(2024, 1, 1)
    training_rows = [
        ("1", before_cutoff, "MOLD", "black Flöße"),
        ("2", before_cutoff, "ELEVATOR", "lift stuck"),
        ("3", before_cutoff, "ELEVATOR", "lift"),
    ]
    scoring_rows = [
        ("4", before_cutoff, "OTHER", "FLÖSSE"),
        ("5", None, "SAFETY", "flöße"),
        ("6", before_cutoff, "OTHER", "?!"),
    ]
    requests_df = spark.createDataFrame(
        training_rows + scoring_rows,
        ["unique_key", "created_at", "complaint_category", "descriptor"],
    )
    suggestions = collect_sorted_rows(
        intake.suggest_categories(requests_df, CUTOFF_DATE),
        "unique_key",
        "suggested_category",
    )
    assert suggestions == [("4", "MOLD"), ("5", "MOLD"), ("6", "ELEVATOR")]

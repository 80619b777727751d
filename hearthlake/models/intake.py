"""Models that score a request using only the information available at intake.

Features are hashed into fixed-size vectors, so model size is independent of the vocabulary and
unseen values need no special handling. Requests with identical inputs are aggregated into a single
weighted example before training.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expm1,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    trim,
    upper,
)

from hearthlake.domain import CATEGORIES, OTHER_CATEGORY
from hearthlake.functions.measures import start_of_day
from hearthlake.models.fitting import fit_regression, with_estimate, with_probability
from hearthlake.storage.scratch import materialize
from hearthlake.storage.versions import CommitLogTable

# Raw export columns that these models require in addition to the cleaned columns.
INTAKE_COLUMNS = ("agency", "descriptor", "open_data_channel_type")
NUM_HASHED_FEATURES = 1 << 14
# Input columns that are also available in the complaint feed.
FEED_INPUTS = ("complaint_category", "borough", "agency", "descriptor")

_INPUTS = ("complaint_category", "borough", *INTAKE_COLUMNS)


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )


def _with_features(df: DataFrame, terms: Column) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.transform(df.withColumn("terms", terms))


def _with_intake_features(df: DataFrame) -> DataFrame:
    """Add hashed features from the descriptor tokens, the categorical inputs and an agency-channel feature cross."""
    col_groups = [
        *([name] for name in _INPUTS if name != "descriptor"),
        ["agency", "open_data_channel_type"],
    ]
    categorical_terms = (
        concat_ws("=", lit(f"<{' '.join(names)}>"), *names) for names in col_groups
    )
    return _with_features(
        df, array_union(array(*categorical_terms), _tokenize("descriptor"))
    )


def _normalize_intake_columns(requests: DataFrame) -> DataFrame:
    return requests.withColumns({name: upper(trim(name)) for name in INTAKE_COLUMNS})


def _materialize_intake_rows(requests: DataFrame, *outcome_cols: str) -> DataFrame:
    return materialize(
        _normalize_intake_columns(requests).select(
            "unique_key", "created_at", *_INPUTS, *outcome_cols
        )
    )


def predict_validation(facts: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that the housing agency validates each request created on or after `cutoff`."""
    intake_df = _materialize_intake_rows(facts, "validation")
    is_before_cutoff = col("created_at") < start_of_day(cutoff)
    grouped = intake_df.where(is_before_cutoff).groupBy(
        *_INPUTS, col("validation").alias("label")
    )
    train_df = _with_intake_features(grouped.agg(count("*").alias("weight")))
    predictions = with_probability(
        _with_intake_features(intake_df.where(~is_before_cutoff)), train_df
    )
    return predictions.select("unique_key", "validation", "probability")


def predict_resolution_days(requests: DataFrame, cutoff: date) -> DataFrame:
    """Predict days to resolve each request created on or after `cutoff`, training on requests closed before it.

    Resolution time is long-tailed. Regressing on its logarithm predicts the typical wait, which is
    more useful to a tenant than a mean inflated by a few stale requests.
    """
    intake_df = _materialize_intake_rows(requests, "closed_at", "resolution_time")
    test_df = intake_df.where(col("created_at") >= start_of_day(cutoff))
    return _with_predicted_days(test_df, _fit_days_model(intake_df, cutoff)).select(
        "unique_key", "resolution_time", "predicted_days"
    )


def _fit_days_model(df: DataFrame, cutoff: date) -> Model | None:
    examples = (
        df.where(
            isnotnull("resolution_time") & (col("closed_at") < start_of_day(cutoff))
        )
        .groupBy(*_INPUTS)
        .agg(avg(log1p("resolution_time")).alias("label"), count("*").alias("weight"))
    )
    return fit_regression(_with_intake_features(examples))


def _with_predicted_days(df: DataFrame, model: Model | None) -> DataFrame:
    predicted_days = greatest(expm1("estimate"), lit(0.0))
    return with_estimate(_with_intake_features(df), model).withColumn(
        "predicted_days", predicted_days
    )


def _normalize_feed_inputs(requests: DataFrame) -> DataFrame:
    return _normalize_intake_columns(
        requests.withColumn("open_data_channel_type", lit(None).cast("string"))
    )


def train_and_save_days_model(
    requests: DataFrame, cutoff: date, model_dir: str
) -> None:
    """Train the resolution time model on the `FEED_INPUTS` of requests closed before `cutoff`, and commit it."""
    commit_log = CommitLogTable(requests.sparkSession, model_dir)
    model = _fit_days_model(_normalize_feed_inputs(requests), cutoff)
    version = model and f"version-{uuid.uuid4().hex[:12]}"
    if model:
        model.save(f"{model_dir}/{version}")
    commit_log.commit(
        commit_log.last_commit(), version=version, closed_before=cutoff.isoformat()
    )


def load_days_model(
    spark: SparkSession, model_dir: str
) -> Callable[[DataFrame], DataFrame]:
    """Load the saved model as a function that adds `predicted_days` to a DataFrame with the `FEED_INPUTS` columns."""
    version = CommitLogTable(spark, model_dir).required_commit()["version"]
    model = version and LinearRegressionModel.load(f"{model_dir}/{version}")
    return lambda requests: _with_predicted_days(
        _normalize_feed_inputs(requests), model
    )


def suggest_categories(requests: DataFrame, cutoff: date) -> DataFrame:
    """Suggest a category from each request's descriptor, training on categorized requests created before `cutoff`.

    Returns every non-training request with a descriptor: those filed as OTHER, which need a
    suggestion, and later categorized requests, which serve as a holdout set. The model is naive
    Bayes over descriptor tokens, fitted in one pass over the distinct descriptors.
    """
    category = col("complaint_category")
    is_example = (
        (col("created_at") < start_of_day(cutoff)) & (category != OTHER_CATEGORY)
    ).eqNullSafe(True)
    intake_df = materialize(
        requests.where(isnotnull("descriptor")).select(
            "unique_key",
            category,
            upper("descriptor").alias("descriptor"),
            is_example.alias("is_example"),
        )
    )
    examples = intake_df.where("is_example")
    scoring_df = intake_df.where("NOT is_example")
    # MLlib uses contiguous class indices. The collected set is bounded by the size of `CATEGORIES`.
    seen_categories = sorted(
        examples.agg(collect_set(category)).first()[0], key=CATEGORIES.index
    )
    if not seen_categories:
        return scoring_df.select(
            "unique_key", category, lit(OTHER_CATEGORY).alias("suggested_category")
        )
    classes = lit(seen_categories)
    train_df = examples.groupBy(
        "descriptor", (array_position(classes, category) - 1).alias("label")
    ).count()
    model = NaiveBayes(weightCol="count", smoothing=0.01).fit(
        _with_features(train_df, _tokenize("descriptor"))
    )
    suggestion = get(classes, col("prediction").cast("int")).alias("suggested_category")
    return model.transform(_with_features(scoring_df, _tokenize("descriptor"))).select(
        "unique_key", category, suggestion
    )

"""Fit and apply linear models using the `features`, `label` and `weight` columns."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hearthlake.storage.scratch import materialize

# Standardization is disabled so that regularization shrinks rare words more than common ones.
_ESTIMATOR_PARAMS = {
    "weightCol": "weight",
    "regParam": 0.001,
    "standardization": False,
    "maxIter": 20,
    "tol": 1e-4,
}


def _fit_or_none(estimator: Estimator, train_df: DataFrame) -> Model | None:
    # Materialize first because MLlib scans its input twice before caching it.
    examples = materialize(train_df.select("features", "label", "weight"))
    return None if examples.isEmpty() else estimator.fit(examples)


def with_probability(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit a logistic regression and add the `probability` of label 1, or 0.5 if `train_df` is empty."""
    model = _fit_or_none(
        LogisticRegression(family="binomial", **_ESTIMATOR_PARAMS), train_df
    )
    if model is None:
        return df.withColumn("probability", lit(0.5))
    return model.transform(df).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def fit_regression(train_df: DataFrame) -> Model | None:
    """Fit a linear regression, or return None if `train_df` is empty."""
    return _fit_or_none(
        LinearRegression(
            solver="l-bfgs", predictionCol="estimate", **_ESTIMATOR_PARAMS
        ),
        train_df,
    )


def with_estimate(df: DataFrame, model: Model | None) -> DataFrame:
    """Add the regression prediction as `estimate`, defaulting to 0 if `model` is None."""
    return df.withColumn("estimate", lit(0.0)) if model is None else model.transform(df)

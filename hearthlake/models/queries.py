"""Queries that run the models on a data directory. Default cutoffs hold out the exports' last months for testing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthlake.models import forecast, intake
from hearthlake.models.clusters import cluster_zips
from hearthlake.models.heat_risk import predict_heat_risk
from hearthlake.plans.views import read_facts, read_lots, read_requests

INTAKE_CUTOFF = date(2025, 1, 1)


def forecast_complaints(
    spark: SparkSession, data_dir: str, first_month: date = date(2024, 8, 1)
) -> DataFrame:
    """Return one year of forecast and actual monthly request counts per borough and category."""
    return forecast.forecast_monthly_by_borough(
        read_requests(spark, data_dir), first_month
    )


def forecast_zip_weekly(
    spark: SparkSession, data_dir: str, first_week: date = date(2024, 7, 29)
) -> DataFrame:
    """Return one year of forecast and actual weekly request counts per ZIP code, with 80% prediction intervals."""
    return forecast.forecast_weekly_by_zip(read_requests(spark, data_dir), first_week)


def predict_validation(
    spark: SparkSession, data_dir: str, cutoff: date = INTAKE_CUTOFF
) -> DataFrame:
    """Predict from intake data the probability that the housing agency validates each request."""
    return intake.predict_validation(
        read_facts(spark, data_dir, *intake.INTAKE_COLUMNS), cutoff
    )


def predict_resolution_days(
    spark: SparkSession, data_dir: str, cutoff: date = INTAKE_CUTOFF
) -> DataFrame:
    """Predict each request's resolution time in days from intake data."""
    return intake.predict_resolution_days(
        read_requests(spark, data_dir, *intake.INTAKE_COLUMNS), cutoff
    )


def suggest_categories(
    spark: SparkSession, data_dir: str, cutoff: date = INTAKE_CUTOFF
) -> DataFrame:
    """Suggest a category from the descriptor for requests that the static mapping classifies as OTHER."""
    return intake.suggest_categories(
        read_requests(spark, data_dir, "descriptor"), cutoff
    )


def predict_lot_heat_risk(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Predict each residential lot's probability of a heat request in the heating season starting in `year`."""
    return predict_heat_risk(
        read_facts(spark, data_dir), read_lots(spark, data_dir), year
    )


def zip_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ZIP codes into four clusters with similar complaint category distributions."""
    return cluster_zips(read_requests(spark, data_dir))

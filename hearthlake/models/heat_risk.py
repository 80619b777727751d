"""Predict which residential buildings will report a loss of heat in the upcoming heating season."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    count_if,
    explode,
    get,
    isnull,
    lit,
    log,
    log1p,
    sequence,
    struct,
    zeroifnull,
)

from hearthlake.domain import HEAT_CATEGORY
from hearthlake.functions.measures import start_of_day
from hearthlake.models.fitting import with_probability
from hearthlake.storage.scratch import materialize


def _winter_example(year: int) -> Column:
    """Count a lot's requests in the 12 months before the season starting in `year`, and its in-season heat requests."""
    created_at = col("created_at")
    is_heat = col("complaint_category") == HEAT_CATEGORY
    season_start = start_of_day(date(year, 10, 1))
    in_prior_year = (created_at >= start_of_day(date(year - 1, 10, 1))) & (
        created_at < season_start
    )
    in_season = (created_at >= season_start) & (
        created_at < start_of_day(date(year + 1, 6, 1))
    )
    return struct(
        count_if(in_prior_year & is_heat).alias("heat_before"),
        count_if(in_prior_year & ~is_heat).alias("others_before"),
        count_if(in_season & is_heat).alias("heat_during"),
    )


def predict_heat_risk(facts: DataFrame, lots: DataFrame, year: int) -> DataFrame:
    """Predict each residential lot's probability of a heat request from October of `year` through the next May.

    Each lot contributes one training example per earlier winter, with request features as of that winter's start.
    A winter is used if the data has requests in both the year before and the year after its start.
    """
    facts = materialize(facts.select("lot_key", "created_at", "complaint_category"))
    years_with_data = set(
        facts.agg(collect_set(F.year(add_months("created_at", -9)))).first()[0]
    )
    winter_years = [
        year,
        *sorted(y for y in years_with_data if y < year and y - 1 in years_with_data),
    ]
    counts_by_lot = facts.groupBy("lot_key").agg(
        array(*map(_winter_example, winter_years)).alias("winters")
    )
    winter_counts = get("winters", "winter_no")
    numeric_features = {
        "heat_before": log1p(zeroifnull(winter_counts["heat_before"])),
        "others_before": log1p(zeroifnull(winter_counts["others_before"])),
        "size": log("units"),
        "centuries_old": zeroifnull((year - col("yearbuilt")) / 100),
        "age_unknown": isnull("yearbuilt").cast("double"),
    }
    categorical_cols = ["landuse_category", "borough"]
    lot_winters = materialize(
        lots.where(col("units") > 0)
        .join(counts_by_lot, "lot_key", "left")
        .withColumn("winter_no", explode(sequence(lit(0), lit(len(winter_years) - 1))))
        .withColumns(
            {
                **numeric_features,
                "had_heat_request": (zeroifnull(winter_counts["heat_during"]) > 0).cast(
                    "int"
                ),
            }
        )
        .select(
            "lot_key",
            "winter_no",
            "had_heat_request",
            *numeric_features,
            *categorical_cols,
        )
    )
    features_df = FeatureHasher(
        inputCols=[*numeric_features, *categorical_cols],
        outputCol="features",
        numFeatures=1024,
    ).transform(lot_winters)
    train_df = features_df.where("winter_no > 0").selectExpr(
        "features", "had_heat_request AS label", "1 AS weight"
    )
    predictions = with_probability(features_df.where("winter_no = 0"), train_df)
    return predictions.select("lot_key", "had_heat_request", "probability")

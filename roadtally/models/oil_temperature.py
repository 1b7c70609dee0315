"""Imputation of transmission oil temperature for vehicles without that sensor.

Scoring defaults a missing oil temperature to 0 degrees, which costs these vehicles nine points per
day. The model uses only other sensors from the same row, never a vehicle's own oil readings, so
it also works for vehicles that have never reported one.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, explode, expr, lit, max_by, min_by

from roadtally.catalog import query
from roadtally.functions.clock import ALL_TIME, Period, days_before, local_date
from roadtally.functions.sensors import plausible
from roadtally.models.linear import LinearModel, fit_linear_regression
from roadtally.plans.scoring.features import (
    VEHICLE_DAY,
    build_measured_features,
    with_missing_defaults,
)
from roadtally.plans.scoring.scores import INVALID_VALUE_DEFAULTS, with_scores
from roadtally.sources.extracts import read_feeds, read_table
from roadtally.sources.schemas import PERIODIC, SCORE_FEEDS, Feed
from roadtally.sources.warehouse import Warehouse

MODEL_NAME = "oil_temperature_model"

# Oil temperature tracks coolant temperature; cabin temperature is a proxy for vehicle warm-up.
FEATURES = ("engine_coolant_temp", "temperature_ambient", "temperature_cabin")

_DAILY_OIL = "transmission_oil_temp_avg"


def _select_plausible_readings(periodic: DataFrame, period: Period) -> DataFrame:
    return periodic.filter(period.holds_timestamp()).select(
        "vehicle_id",
        "timestamp",
        plausible("transmission_oil_temp").alias("observed_temp"),
        *(plausible(name).alias(name) for name in FEATURES),
    )


def fit_oil_model(periodic: DataFrame, period: Period) -> LinearModel:
    """Fit the model on rows in `period` that have a plausible oil temperature."""
    train_df = _select_plausible_readings(periodic, period).filter(
        "observed_temp IS NOT NULL"
    )
    default_temp = INVALID_VALUE_DEFAULTS[_DAILY_OIL]
    return fit_linear_regression(
        train_df, FEATURES, "observed_temp", prior=default_temp
    )


def estimate_oil_temperature(
    periodic: DataFrame, model: LinearModel, period: Period
) -> DataFrame:
    """Return the predicted and, if plausible, observed temperature for each row in `period`."""
    predictions = _select_plausible_readings(periodic, period).withColumn(
        "predicted_temp", model.value()
    )
    return predictions.drop(*FEATURES)


def rescore_with_imputed_oil_temp(
    feeds: Mapping[Feed, DataFrame], model: LinearModel
) -> DataFrame:
    """Rescore vehicle-days that have periodic rows but no oil reading, using the imputed value."""
    daily_estimates = (
        estimate_oil_temperature(feeds[PERIODIC], model, ALL_TIME)
        .groupBy("vehicle_id", local_date().alias("analysis_date"))
        .agg(avg("predicted_temp").alias("estimated_oil_temp"))
    )
    missing_oil_df = (
        build_measured_features(feeds)
        .filter(f"{_DAILY_OIL} IS NULL")
        .join(daily_estimates, VEHICLE_DAY)
    )
    # Score each day twice: once with the default and once with the imputed value.
    scenarios = (
        with_missing_defaults(missing_oil_df)
        .withColumn("estimated", explode(lit([False, True])))
        .withColumn(
            _DAILY_OIL, expr(f"if(estimated, estimated_oil_temp, {_DAILY_OIL})")
        )
    )
    return (
        with_scores(scenarios)
        .groupBy(*VEHICLE_DAY, "estimated_oil_temp")
        .agg(
            min_by("final_score", "estimated").alias("final_score"),
            max_by("final_score", "estimated").alias("score_with_estimate"),
        )
    )


@query
def oil_temp_imputation(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 2, 15),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Estimate oil temperature from other sensors over the holdout period."""
    periodic = read_table(spark, data_dir, PERIODIC)
    model = fit_oil_model(periodic, days_before(cutoff))
    warehouse = warehouse or Warehouse.temporary(spark)
    model.save(warehouse, MODEL_NAME)
    return estimate_oil_temperature(periodic, model, Period(first=cutoff))


@query
def score_with_estimated_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore vehicles that have no oil sensor using an imputed oil temperature."""
    feeds = read_feeds(spark, data_dir, SCORE_FEEDS)
    return rescore_with_imputed_oil_temp(
        feeds, fit_oil_model(feeds[PERIODIC], ALL_TIME)
    )

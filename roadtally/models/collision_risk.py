"""Prediction of a vehicle's collision risk over the next two weeks from its driving behaviour."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, datediff, expr, lit, when

from roadtally.catalog import query
from roadtally.functions.clock import Period, days_from, is_night, local_date
from roadtally.functions.filters import has_vehicle_and_timestamp, is_moving
from roadtally.functions.numeric import value_range
from roadtally.functions.sensors import plausible
from roadtally.models.linear import LinearModel, fit_logistic_regression
from roadtally.operators.reshape import union_by_name
from roadtally.session import materialise
from roadtally.sources.extracts import read_feeds
from roadtally.sources.schemas import ACCELERATIONS, COLLISIONS, ENGINE, REALTIME, Feed
from roadtally.sources.warehouse import Warehouse

MODEL_NAME = "collision_risk_model"
HORIZON_DAYS = 14
HISTORY_DAYS = 28
PRIOR_WEIGHT = 30

# A daily range above this indicates a counter reset, so that day's count is unknown.
MAX_DAILY_COUNT = 100

_STYLE_SENSORS = ("vehicle_speed", "engine_rpm", "throttle_position", "brake_pressure")
_STYLE_COUNTERS = (
    "abs_activation_count",
    "aeb_activation_count",
    "line_departure_warning_cont",
)


def driving_days(feeds: Mapping[Feed, DataFrame], period: Period) -> DataFrame:
    """Aggregate driving metrics and a collision flag per vehicle-day in `period`."""
    key_cols = ["vehicle_id", "timestamp"]
    sensor_cols = [plausible(name).alias(name) for name in _STYLE_SENSORS]
    events = union_by_name(
        [
            feeds[ENGINE].selectExpr(*key_cols, *_STYLE_COUNTERS, "1 AS engine_row"),
            feeds[REALTIME]
            .filter(is_moving())
            .select(*key_cols, *sensor_cols, is_night().alias("night")),
            feeds[ACCELERATIONS].selectExpr(*key_cols, "1 AS acceleration"),
            feeds[COLLISIONS].selectExpr(*key_cols, "1 AS collision"),
        ]
    )
    return (
        events.filter(has_vehicle_and_timestamp() & period.holds_timestamp())
        .groupBy("vehicle_id", local_date().alias("local_date"))
        .agg(
            expr("count(engine_row) > 0 AS has_engine_rows"),
            expr("count(collision) > 0 AS had_collision"),
            count("acceleration").alias("accelerations"),
            count("night").alias("readings"),
            avg(col("night").cast("int")).alias("night"),
            *(avg(name).alias(name) for name in _STYLE_SENSORS),
            *(_daily_counter_delta(name).alias(name) for name in _STYLE_COUNTERS),
        )
    )


def _daily_counter_delta(counter: str) -> Column:
    return when(value_range(counter) <= MAX_DAILY_COUNT, value_range(counter))


def build_collision_examples(daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Build one example per vehicle that was in use shortly before `cutoff`.

    Features use data before `cutoff`; the `collided` label uses data from `cutoff` onwards. Most
    features are rates, so they are comparable regardless of how much history is available.
    """
    history_filter = f"FILTER (WHERE age BETWEEN 1 AND {HISTORY_DAYS})"
    recent_filter = f"FILTER (WHERE age BETWEEN 1 AND {HORIZON_DAYS})"
    label_condition = f"had_collision AND age BETWEEN {1 - HORIZON_DAYS} AND 0"
    agg_exprs = [
        f"bool_or(has_engine_rows) {recent_filter} AS in_use",
        f"bool_or({label_condition}) AS collided",
        f"log1p(sum(readings) {recent_filter}) AS log_exposure",
        f"ln((sum(accelerations) {history_filter} + 1) / (sum(readings) {history_filter} + 50)) AS log_sudden_rate",
        f"count_if(had_collision) {history_filter} / (count(*) {history_filter} + 5) AS collision_day_share",
        *(
            f"log1p(avg({name}) {history_filter}) AS log_{name}"
            for name in _STYLE_COUNTERS
        ),
        *(
            f"avg({name}) {history_filter} AS mean_{name}"
            for name in (*_STYLE_SENSORS, "night")
        ),
    ]
    return (
        daily_df.withColumn("age", datediff(lit(cutoff), "local_date"))
        .groupBy("vehicle_id")
        .agg(*map(expr, agg_exprs))
        .filter("in_use")
        .drop("in_use")
    )


def fit_collision_model(daily_df: DataFrame, cutoff: date) -> LinearModel:
    """Fit the model, using collisions in the two weeks before `cutoff` as labels."""
    examples = materialise(
        build_collision_examples(daily_df, cutoff - timedelta(days=HORIZON_DAYS))
    )
    feature_cols = examples.drop("vehicle_id", "collided").columns
    return fit_logistic_regression(examples, feature_cols, "collided", PRIOR_WEIGHT)


def predict_collision_risk(
    daily_df: DataFrame, model: LinearModel, cutoff: date
) -> DataFrame:
    """Return each vehicle's predicted `risk` and actual outcome for the two weeks from `cutoff`."""
    risk = model.probability().alias("risk")
    return build_collision_examples(daily_df, cutoff).select(
        "vehicle_id", "collided", risk
    )


@query
def collision_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 2, 15),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict each vehicle's collision risk over a two-week holdout period."""
    feeds = read_feeds(spark, data_dir, (ENGINE, REALTIME, ACCELERATIONS, COLLISIONS))
    lookback = HISTORY_DAYS + HORIZON_DAYS
    period = days_from(cutoff - timedelta(days=lookback), lookback + HORIZON_DAYS)
    daily_df = materialise(driving_days(feeds, period))
    model = fit_collision_model(daily_df, cutoff)
    warehouse = warehouse or Warehouse.temporary(spark)
    model.save(warehouse, MODEL_NAME)
    return predict_collision_risk(daily_df, model, cutoff)

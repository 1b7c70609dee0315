"""Prediction of warning light risk over the next week, for maintenance planning."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    greatest,
    least,
    lit,
    log1p,
    unix_date,
)

from roadtally.catalog import query
from roadtally.functions.clock import Period, days_before, local_date
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.sensors import WHEELS, plausible
from roadtally.models.linear import LinearModel, fit_logistic_regression
from roadtally.operators.reshape import union_by_name
from roadtally.session import materialise
from roadtally.sources.extracts import read_feeds
from roadtally.sources.schemas import ENGINE, PERIODIC, WARNINGS, Feed
from roadtally.sources.warehouse import Warehouse

MODEL_NAME = "warning_risk_model"
HORIZON_DAYS = 7

# A vehicle's consecutive days are highly correlated, so use a strong prior.
PRIOR_WEIGHT = 100

_KEY_AND_LABEL = ["vehicle_id", "local_date", "warned"]


def build_warning_examples(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build one example per vehicle-day in the engine feed.

    Features use data up to and including that day; the `warned` label covers the following week.
    Windows run over one row per day, so partition size is bounded by the number of days.
    """
    window = Window.partitionBy("vehicle_id").orderBy(unix_date("local_date"))

    def rolling(agg_expr: Column, days: int) -> Column:
        return agg_expr.over(window.rangeBetween(1 - days, 0))

    def clip_at_zero(excess: Column) -> Column:
        return greatest(excess, lit(0.0))

    # Sensor readings are only informative outside their normal operating range.
    features = {
        "warning_days_3": rolling(F.sum("had_warning"), 3),
        "warning_days_7": rolling(F.sum("had_warning"), 7),
        "warning_share_28": rolling(avg("had_warning"), 28),
        "fault_share_7": rolling(avg("had_fault"), 7),
        "fault_share_28": rolling(avg("had_fault"), 28),
        "active_days_7": rolling(count("*"), 7),
        "log_engine_rows_7": log1p(rolling(F.sum("engine_rows"), 7)),
        "battery_low": clip_at_zero(13.4 - rolling(avg("battery"), 3)),
        "alternator_low": clip_at_zero(13.8 - rolling(avg("alternator"), 3)),
        "tyre_low": clip_at_zero(230 - rolling(avg("softest_tyre"), 3)),
        "coolant_high": clip_at_zero(rolling(avg("peak_coolant"), 3) - 92),
        "oil_high": clip_at_zero(rolling(avg("peak_oil"), 3) - 90),
    }
    label = (
        F.max("had_warning").over(window.rangeBetween(1, HORIZON_DAYS)).eqNullSafe(1)
    )
    return (
        _aggregate_daily_condition(feeds)
        .withColumns({**features, "warned": label})
        .filter("engine_rows > 0")
        .select(*_KEY_AND_LABEL, *features)
    )


def _aggregate_daily_condition(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    events = union_by_name(
        [
            feeds[ENGINE].selectExpr(
                "vehicle_id", "timestamp", "dct_count", "1 AS engine_row"
            ),
            feeds[WARNINGS].selectExpr("vehicle_id", "timestamp", "1 AS warning"),
            feeds[PERIODIC],
        ]
    )
    return (
        events.filter(has_vehicle_and_timestamp())
        .groupBy("vehicle_id", local_date().alias("local_date"))
        .agg(
            count("engine_row").alias("engine_rows"),
            expr("int(count(warning) > 0) AS had_warning"),
            expr("int(max(dct_count) > min(dct_count)) AS had_fault"),
            avg(plausible("battery_voltage")).alias("battery"),
            avg(plausible("alternator_output")).alias("alternator"),
            avg(least(*map(plausible, WHEELS))).alias("softest_tyre"),
            F.max(plausible("engine_coolant_temp")).alias("peak_coolant"),
            F.max(plausible("transmission_oil_temp")).alias("peak_oil"),
        )
    )


def fit_warning_model(examples: DataFrame, cutoff: date) -> LinearModel:
    """Fit the model on examples whose one-week label window ends before `cutoff`."""
    is_label_complete = days_before(cutoff - timedelta(days=HORIZON_DAYS)).holds_date(
        "local_date"
    )
    feature_cols = examples.drop(*_KEY_AND_LABEL).columns
    return fit_logistic_regression(
        examples.filter(is_label_complete), feature_cols, "warned", PRIOR_WEIGHT
    )


def predict_warning_risk(
    examples: DataFrame, model: LinearModel, period: Period
) -> DataFrame:
    """Return the predicted `risk` and actual outcome for each example in `period`."""
    period_df = examples.filter(period.holds_date("local_date"))
    return period_df.select(*_KEY_AND_LABEL, model.probability().alias("risk"))


@query
def warning_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 2, 15),
    last_day: date = date(2024, 2, 26),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict the risk of a warning light within a week for each day of the holdout period."""
    feeds = read_feeds(spark, data_dir, (ENGINE, PERIODIC, WARNINGS))
    examples = materialise(build_warning_examples(feeds))
    model = fit_warning_model(examples, cutoff)
    warehouse = warehouse or Warehouse.temporary(spark)
    model.save(warehouse, MODEL_NAME)
    return predict_warning_risk(examples, model, Period(cutoff, last_day))

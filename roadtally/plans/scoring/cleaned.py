"""Recompute scores from cleaned telemetry to remove the effect of data quality issues.

Penalties and defaults match the standard score, but the metrics differ: rows with implausible
timestamps are dropped, readings are deduplicated, NaN and error codes are ignored, counters are
adjusted for resets, and engine starts are counted per trip rather than per ignition-on row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, least, when

from roadtally.catalog import query
from roadtally.functions.clock import has_plausible_time, local_date
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.numeric import value_range
from roadtally.functions.sensors import plausible
from roadtally.operators.sequences import max_per_timestamp, with_last_known
from roadtally.plans.driving.trips import find_ignition_trips
from roadtally.plans.scoring.features import (
    AVERAGED_SENSORS,
    COUNTER_SOURCE_COLUMNS,
    VEHICLE_DAY,
    build_features,
    aggregate_feed_metrics,
    with_missing_defaults,
)
from roadtally.plans.scoring.scores import score_features
from roadtally.sources.extracts import read_feeds
from roadtally.sources.schemas import (
    ACCELERATIONS,
    ENGINE,
    PERIODIC,
    REALTIME,
    SCORE_FEEDS,
    Feed,
)

# Maximum plausible counter increase between two readings. Larger deltas are treated as glitches.
MAX_COUNTER_STEP = 1000


def build_cleaned_features(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build cleaned features for every vehicle-day that has a counter reading."""
    feeds = {feed: df.filter(has_plausible_time()) for feed, df in feeds.items()}
    engine_starts = (
        find_ignition_trips(feeds[ENGINE])
        .groupBy("vehicle_id", local_date("start_time").alias("analysis_date"))
        .agg(count("*").alias("engine_start_count"))
    )
    deduplicated_feeds = {
        REALTIME: _deduplicate_readings(
            feeds[REALTIME],
            ["vehicle_speed", "engine_rpm", "brake_pressure"],
            states=["engine_status_ignition", "gear_position_mode"],
        ),
        PERIODIC: _deduplicate_readings(feeds[PERIODIC], AVERAGED_SENSORS),
        ACCELERATIONS: _deduplicate_readings(feeds[ACCELERATIONS], []),
    }
    features = _daily_counter_increases(feeds[ENGINE])
    for metrics in (
        engine_starts,
        *(aggregate_feed_metrics(feed, df) for feed, df in deduplicated_feeds.items()),
    ):
        features = features.join(metrics, VEHICLE_DAY, "left")
    return with_missing_defaults(features)


def _daily_counter_increases(engine: DataFrame) -> DataFrame:
    counters = {
        metric: col(source_col) for metric, source_col in COUNTER_SOURCE_COLUMNS.items()
    }
    readings = max_per_timestamp(engine, **counters).withColumn(
        "analysis_date", local_date()
    )
    lagged_df = with_last_known(readings, VEHICLE_DAY, list(counters))
    return lagged_df.groupBy(*VEHICLE_DAY).agg(
        *(_counter_increase(name).alias(name) for name in counters)
    )


def _counter_increase(name: str) -> Column:
    """Compute a counter's daily increase from the deltas between consecutive readings.

    A decrease is a reset only if the counter restarts near zero. Other decreases come from
    out-of-order readings caused by clock errors. These would double-count increases, so the total
    is capped at the day's range unless a reset occurred.
    """
    is_reset = (
        f"{name} BETWEEN 0 AND {MAX_COUNTER_STEP} AND {name} < previous_{name} / 2"
    )
    delta = f"try_subtract({name}, previous_{name})"
    valid_delta = f"if({delta} BETWEEN 0 AND {MAX_COUNTER_STEP}, {delta}, 0)"
    total = expr(f"sum(if({is_reset}, {name}, {valid_delta}))")
    return when(expr(f"any({is_reset})"), total).otherwise(
        least(total, value_range(name))
    )


def _deduplicate_readings(
    df: DataFrame, sensors: Sequence[str], states: Sequence[str] = ()
) -> DataFrame:
    sensor_exprs = (plausible(name).alias(name) for name in sensors)
    readings = df.filter(has_vehicle_and_timestamp()).select(
        "vehicle_id", "timestamp", *states, *sensor_exprs
    )
    return readings.distinct()


def score_cleaned(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Score the cleaned features and add the standard score as `usual_final_score`."""
    baseline_scores = score_features(build_features(feeds))
    baseline_scores = baseline_scores.select(
        *VEHICLE_DAY, col("final_score").alias("usual_final_score")
    )
    return score_features(build_cleaned_features(feeds)).join(
        baseline_scores, VEHICLE_DAY
    )


@query
def cleaned_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare standard daily scores with scores corrected for duplicates, error codes and resets."""
    return score_cleaned(read_feeds(spark, data_dir, SCORE_FEEDS))

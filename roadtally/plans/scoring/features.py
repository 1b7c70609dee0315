"""Daily features: one row of fifteen metrics per vehicle and local day, from four feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit

from roadtally.catalog import query
from roadtally.functions.clock import local_date
from roadtally.functions.filters import ignition_on, is_driving
from roadtally.functions.numeric import integer_mean, value_range
from roadtally.operators.reshape import union_by_name
from roadtally.sources.extracts import read_feeds
from roadtally.sources.schemas import (
    ACCELERATIONS,
    ENGINE,
    FEATURE_STAGING,
    METRIC_COLUMNS,
    PERIODIC,
    REALTIME,
    SCORE_FEEDS,
    Feed,
)
from roadtally.sources.warehouse import Warehouse

VEHICLE_DAY = ["vehicle_id", "analysis_date"]

AVERAGED_SENSORS = (
    "engine_coolant_temp",
    "transmission_oil_temp",
    "battery_voltage",
    "alternator_output",
    "temperature_ambient",
)

# Maps each count metric to its cumulative source counter. The metric is the counter's daily range.
COUNTER_SOURCE_COLUMNS = {
    "dtc_count": "dct_count",
    "gear_change_count": "transmission_gear_change_count",
    "abs_activation_count": "abs_activation_count",
    "suspension_shock_count": "suspension_shock_count",
    "adas_sensor_fault_count": "adas_sensor_fault_count",
    "aeb_activation_count": "aeb_activation_count",
}

# Default value for each metric on days with no readings for it.
MISSING_DEFAULTS = {
    **dict.fromkeys(METRIC_COLUMNS, 0),
    "battery_voltage_avg": 13.5,
    "temperature_ambient_avg": 20,
    "brake_pressure": 30,
}


@dataclass(frozen=True)
class _FeedFeatureSpec:
    """The readings to select from a feed and the metrics to aggregate from them."""

    readings: Callable[[DataFrame], DataFrame]
    metrics: Callable[[], list[Column]]


def _select_with_vehicle_day(df: DataFrame, *cols: Column | str) -> DataFrame:
    timestamped_df = df.filter("timestamp IS NOT NULL")
    return timestamped_df.select(
        "vehicle_id", local_date().alias("analysis_date"), *cols
    )


_FEED_FEATURE_SPECS = {
    ENGINE: _FeedFeatureSpec(
        lambda df: _select_with_vehicle_day(
            df,
            *COUNTER_SOURCE_COLUMNS.values(),
            ignition_on().eqNullSafe(True).cast("long").alias("is_on"),
        ),
        lambda: [
            *(
                value_range(source_col).alias(metric)
                for metric, source_col in COUNTER_SOURCE_COLUMNS.items()
            ),
            F.sum("is_on").alias("engine_start_count"),
        ],
    ),
    REALTIME: _FeedFeatureSpec(
        lambda df: _select_with_vehicle_day(
            df.filter(is_driving()), "engine_rpm", "brake_pressure"
        ),
        lambda: [
            integer_mean("engine_rpm").alias("engine_rpm_avg"),
            avg("brake_pressure").alias("brake_pressure"),
        ],
    ),
    PERIODIC: _FeedFeatureSpec(
        lambda df: _select_with_vehicle_day(df, *AVERAGED_SENSORS),
        lambda: [avg(sensor).alias(f"{sensor}_avg") for sensor in AVERAGED_SENSORS],
    ),
    ACCELERATIONS: _FeedFeatureSpec(
        lambda df: _select_with_vehicle_day(df, lit(1).alias("acceleration")),
        lambda: [count("acceleration").alias("suddenacc_count")],
    ),
}


def aggregate_feed_metrics(feed: Feed, df: DataFrame) -> DataFrame:
    """Aggregate one feed's metrics per vehicle and local day."""
    spec = _FEED_FEATURE_SPECS[feed]
    return spec.readings(df).groupBy(*VEHICLE_DAY).agg(*spec.metrics())


def build_measured_features(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build features for every vehicle-day in the engine feed, leaving unmeasured metrics null.

    Each feed is aggregated to one row per vehicle-day first, so high-volume vehicles do not skew
    the joins and all joins share the same partitioning. Engine rows with a null ID are grouped as
    one vehicle that has no match in the other feeds.
    """
    features = aggregate_feed_metrics(ENGINE, feeds[ENGINE])
    for feed in (REALTIME, PERIODIC, ACCELERATIONS):
        features = features.join(
            aggregate_feed_metrics(feed, feeds[feed]), VEHICLE_DAY, "left"
        )
    return features.selectExpr(*FEATURE_STAGING.schema.names)


def with_missing_defaults(features: DataFrame) -> DataFrame:
    """Fill null metrics with their defaults. NaN values are preserved."""
    filled_cols = {
        name: coalesce(name, lit(default)) for name, default in MISSING_DEFAULTS.items()
    }
    return features.withColumns(filled_cols)


def build_features(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build the feature staging rows for all days in the feeds."""
    return with_missing_defaults(build_measured_features(feeds))


def build_streaming_features(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute `build_features` for non-null vehicle IDs in one streaming-compatible aggregation."""
    readings = union_by_name(
        spec.readings(feeds[feed]) for feed, spec in _FEED_FEATURE_SPECS.items()
    )
    metrics = [
        metric for spec in _FEED_FEATURE_SPECS.values() for metric in spec.metrics()
    ]
    features = (
        readings.filter("vehicle_id IS NOT NULL").groupBy(*VEHICLE_DAY).agg(*metrics)
    )
    return with_missing_defaults(features.filter("engine_start_count IS NOT NULL"))


@query
def daily_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the feature staging table for all days at once."""
    features = build_features(read_feeds(spark, data_dir, SCORE_FEEDS))
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.save(FEATURE_STAGING.name, features)

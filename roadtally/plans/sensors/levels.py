"""Robust sensor statistics: per-vehicle outlier counts and fleet-wide baselines.

Both analyses work on histograms. Sensor values are quantised, so the histograms are far smaller
than the raw readings, but neither analysis relies on that.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    min_by,
    percentile,
    when,
)

from roadtally.catalog import query
from roadtally.functions.clock import local_month
from roadtally.operators.histograms import (
    histogram,
    moments,
    percentiles,
    weighted_mean,
)
from roadtally.operators.reshape import melt_finite, union_by_name
from roadtally.operators.skew import split_skewed_groups
from roadtally.session import materialise, create_small_df
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import PERIODIC

# A reading is an outlier beyond this many median absolute deviations from its vehicle's median.
OUTLIER_SENSORS = (
    "engine_coolant_temp",
    "transmission_oil_temp",
    "battery_voltage",
    "alternator_output",
)
OUTLIER_DEVIATIONS = 6

# Baselines are sigma-clipped at `TRIM_DEVIATIONS` standard deviations, at most `MAX_TRIMS` times.
BASELINE_SENSORS = (
    "engine_coolant_temp",
    "transmission_oil_temp",
    "battery_voltage",
    "temperature_ambient",
)
TRIM_DEVIATIONS = 3
MAX_TRIMS = 10

_VEHICLE_SENSOR = ["vehicle_id", "sensor"]
_MONTH_SENSOR = ["local_month", "sensor"]
_BASELINE_SCHEMA = (
    "local_month date, sensor string, readings long, kept_readings long, rounds long,"
    " baseline double, spread double"
)


def count_outliers(periodic_df: DataFrame) -> DataFrame:
    """Compute the exact median, MAD, outlier counts and raw/clean means per vehicle and sensor."""
    readings_df = periodic_df.select("vehicle_id", *OUTLIER_SENSORS).where(
        "vehicle_id IS NOT NULL"
    )
    regular_df, skewed_df = split_skewed_groups(readings_df, ["vehicle_id"])
    stats_df = _aggregate_outliers(
        _value_counts(regular_df.repartition("vehicle_id")), _with_median_by_window
    )
    if skewed_df is None:
        return stats_df
    return stats_df.unionByName(
        _aggregate_outliers(materialise(_value_counts(skewed_df)), _with_median_by_rank)
    )


def _value_counts(df: DataFrame) -> DataFrame:
    return histogram(melt_finite(df, ["vehicle_id"], OUTLIER_SENSORS), _VEHICLE_SENSOR)


def _with_median_by_window(counts: DataFrame, of: str, name: str) -> DataFrame:
    median = percentile(of, 0.5, col("weight")).over(
        Window.partitionBy(*_VEHICLE_SENSOR)
    )
    return counts.withColumn(name, median)


def _with_median_by_rank(counts: DataFrame, of: str, name: str) -> DataFrame:
    histogram_df = counts.groupBy(*_VEHICLE_SENSOR, col(of).alias("value")).agg(
        F.sum("weight").alias("weight")
    )
    # Safe to broadcast: four rows per vehicle, and `split_skewed_groups` bounds the vehicle count.
    medians_df = materialise(percentiles(histogram_df, _VEHICLE_SENSOR, {name: 0.5}))
    return counts.join(broadcast(medians_df), _VEHICLE_SENSOR)


def _aggregate_outliers(
    counts: DataFrame, with_median: Callable[[DataFrame, str, str], DataFrame]
) -> DataFrame:
    with_median_df = with_median(counts, "value", "median_value")
    residual = col("value") - col("median_value")
    threshold = col("mad") * OUTLIER_DEVIATIONS
    return (
        with_median(
            with_median_df.withColumn("deviation", F.abs(residual)), "deviation", "mad"
        )
        .groupBy(*_VEHICLE_SENSOR)
        .agg(
            F.sum("weight").alias("readings"),
            F.max("median_value").alias("median_value"),
            F.max("mad").alias("mad"),
            F.sum(when(residual < -threshold, col("weight")).otherwise(0)).alias(
                "low_outliers"
            ),
            F.sum(when(residual > threshold, col("weight")).otherwise(0)).alias(
                "high_outliers"
            ),
            weighted_mean().alias("mean_all"),
            weighted_mean(col("deviation") <= threshold).alias("mean_clean"),
        )
    )


def compute_trimmed_baselines(periodic_df: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation per month and sensor after iterative sigma clipping.

    The telemetry is read once. Histograms that fit in a single task are trimmed in pandas.
    """
    timestamped_df = periodic_df.where("timestamp IS NOT NULL")
    values_df = melt_finite(
        timestamped_df, [local_month().alias("local_month")], BASELINE_SENSORS
    )
    counts = materialise(histogram(values_df, _MONTH_SENSOR))
    regular_df, skewed_df = split_skewed_groups(counts, _MONTH_SENSOR)
    baselines_df = _trim_in_pandas(regular_df)
    return (
        baselines_df
        if skewed_df is None
        else baselines_df.unionByName(_trim_distributed(skewed_df))
    )


def _trim_in_pandas(counts: DataFrame) -> DataFrame:
    def trim_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["value"].to_numpy()
        weights = pdf["weight"].to_numpy()
        for iteration in range(MAX_TRIMS + 1):
            count = weights.sum()
            mean = np.clip(values @ weights / count, values.min(), values.max())
            stddev = (
                np.sqrt((values - mean) ** 2 @ weights / (count - 1))
                if count > 1
                else np.nan
            )
            is_extreme = abs(values - mean) > TRIM_DEVIATIONS * stddev
            if not is_extreme.any():
                break
            values = values[~is_extreme]
            weights = weights[~is_extreme]
        return pd.DataFrame(
            [(*key, pdf["weight"].sum(), count, iteration, mean, stddev)]
        )

    return counts.groupBy(*_MONTH_SENSOR).applyInPandas(trim_group, _BASELINE_SCHEMA)


def _trim_distributed(counts: DataFrame) -> DataFrame:
    """Trim with one Spark pass per iteration, each collecting at most four rows per month."""
    stats_history = [_collect_to_local_df(moments(counts, _MONTH_SENSOR))]
    has_extremes = _is_extreme("low") | _is_extreme("high")
    while (
        len(stats_history) <= MAX_TRIMS
        and not stats_history[-1].where(has_extremes).isEmpty()
    ):
        trimmed_df = counts.join(broadcast(stats_history[-1]), _MONTH_SENSOR).where(
            expr("value BETWEEN low AND high") & ~_is_extreme("value")
        )
        stats_history.append(_collect_to_local_df(moments(trimmed_df, _MONTH_SENSOR)))
    return (
        union_by_name(stats_history)
        .groupBy(*_MONTH_SENSOR)
        .agg(
            F.max("readings").alias("readings"),
            F.min("readings").alias("kept_readings"),
            (count_distinct("readings") - 1).alias("rounds"),
            min_by("mean", "readings").alias("baseline"),
            min_by(_sample_stddev(), "readings").alias("spread"),
        )
    )


def _collect_to_local_df(df: DataFrame) -> DataFrame:
    return create_small_df(df.sparkSession, df.collect(), df.schema)


def _sample_stddev() -> Column:
    return expr("sqrt(variance * try_divide(readings, readings - 1))")


def _is_extreme(col_name: str) -> Column:
    exceeds_threshold = (
        F.abs(col(col_name) - col("mean")) > TRIM_DEVIATIONS * _sample_stddev()
    )
    return exceeds_threshold.eqNullSafe(True)


@query
def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers per vehicle and sensor and report their effect on the mean."""
    return count_outliers(read_table(spark, data_dir, PERIODIC))


@query
def sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fleet baselines for the scored sensors, to review their targets."""
    return compute_trimmed_baselines(read_table(spark, data_dir, PERIODIC))

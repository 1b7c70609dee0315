"""Daily score trends per vehicle.

The score table has one row per vehicle and day, so each vehicle's window partition is bounded by
the number of days, regardless of telemetry volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    lag,
    least,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
)

from roadtally.catalog import query
from roadtally.functions.numeric import floor_to_multiple, is_finite
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import SCORES

TREND_DAYS = (7, 30)
LOW_SCORE_THRESHOLD = 80
MIN_STREAK_DAYS = 3
BAND_WIDTH = 10


def vehicle_history_window() -> WindowSpec:
    """Return a per-vehicle window ordered by date. Range frames are measured in calendar days."""
    return Window.partitionBy("vehicle_id").orderBy(unix_date("analysis_date"))


def score_band() -> Column:
    """Return the lower bound of the final score's ten-point band.

    A score of 100 falls in band 90. Scores outside 0..100 map to null.
    """
    band = least(floor_to_multiple("final_score", BAND_WIDTH), lit(100 - BAND_WIDTH))
    return when(col("final_score").between(0, 100), band)


def rolling_trend(scores: DataFrame) -> DataFrame:
    """Return each score with the vehicle's rolling means and previous score, without gap filling."""
    vehicle_window = vehicle_history_window()
    rolling_cols = []
    for days in TREND_DAYS:
        rolling_window = vehicle_window.rangeBetween(1 - days, 0)
        rolling_cols.append(
            avg("final_score").over(rolling_window).alias(f"mean_{days}d")
        )
        rolling_cols.append(count("*").over(rolling_window).alias(f"days_{days}d"))
    return scores.filter(is_finite("final_score")).select(
        "vehicle_id",
        "analysis_date",
        "final_score",
        *rolling_cols,
        lag("analysis_date").over(vehicle_window).alias("previous_date"),
        lag("final_score").over(vehicle_window).alias("previous_score"),
    )


def find_low_streaks(
    scores: DataFrame,
    threshold: float = LOW_SCORE_THRESHOLD,
    min_days: int = MIN_STREAK_DAYS,
) -> DataFrame:
    """Find streaks of consecutive low-score days, `ongoing` if the vehicle has no later row."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("analysis_date") - row_number().over(vehicle_history_window())
    return (
        scores.withColumn(
            "latest", F.max("analysis_date").over(Window.partitionBy("vehicle_id"))
        )
        .filter(col("final_score") < threshold)
        .withColumn("streak", streak_id)
        .groupBy("vehicle_id", "streak")
        .agg(
            F.min("analysis_date").alias("start_date"),
            F.max("analysis_date").alias("end_date"),
            count("*").alias("streak_days"),
            F.min("final_score").alias("min_score"),
            avg("final_score").alias("mean_score"),
            expr("bool_or(analysis_date = latest) AS ongoing"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )


def count_band_transitions(scores: DataFrame) -> DataFrame:
    """Count score band transitions between consecutive days, per month."""
    vehicle_window = vehicle_history_window()
    from_band_window = Window.partitionBy("analysis_month", "from_band")
    return (
        scores.select("vehicle_id", "analysis_date", score_band().alias("to_band"))
        .filter("to_band IS NOT NULL")
        .withColumn("from_band", lag("to_band").over(vehicle_window))
        .withColumn("from_date", lag("analysis_date").over(vehicle_window))
        .filter(datediff("analysis_date", "from_date") == 1)
        .groupBy(
            trunc("analysis_date", "month").alias("analysis_month"),
            "from_band",
            "to_band",
        )
        .agg(count("*").alias("transitions"))
        .withColumn(
            "share", col("transitions") / F.sum("transitions").over(from_band_window)
        )
    )


@query
def score_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily score with the vehicle's previous score and 7-day and 30-day means."""
    return rolling_trend(read_table(spark, data_dir, SCORES))


@query
def low_score_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that scored below 80 on three or more consecutive days."""
    return find_low_streaks(read_table(spark, data_dir, SCORES))


@query
def score_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count day-over-day transitions between ten-point score bands, by month."""
    return count_band_transitions(read_table(spark, data_dir, SCORES))

"""Detect overheating episodes and slow tyre leaks, which daily averages hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    dayofmonth,
    expr,
    inline,
    lit,
    struct,
    when,
)

from roadtally.catalog import query
from roadtally.functions.clock import (
    DAY,
    READING_GAP_SECONDS,
    elapsed,
    local_date,
    local_month,
)
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.numeric import finite, positive_or_null
from roadtally.functions.sensors import WHEELS
from roadtally.operators.sequences import (
    gather_slots,
    max_per_timestamp,
    label_runs,
    aggregate_partial_runs,
)
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import PERIODIC, REALTIME

# An episode begins when the coolant reaches the start temperature and lasts until it drops below
# the end temperature. This hysteresis stops noise near either threshold creating many episodes.
OVERHEAT_START_TEMP = 105
OVERHEAT_END_TEMP = 100

MIN_TREND_DAYS = 3


def find_overheating(realtime_df: DataFrame) -> DataFrame:
    """Return each overheating episode's start and end time, reading count and peak temperature."""
    # Readings below the end threshold can only end an episode, so their temperature isn't shuffled.
    is_warm = finite("coolant_temp") >= OVERHEAT_END_TEMP
    coolant_cols = {"warm": is_warm, "temp": when(is_warm, col("coolant_temp"))}
    readings_df = gather_slots(
        realtime_df, ["vehicle_id"], coolant_cols, after=READING_GAP_SECONDS
    )
    deduped_df = max_per_timestamp(
        readings_df, gathered_by=["vehicle_id"], warm=col("warm"), temp=col("temp")
    )
    warm_df = label_runs(
        deduped_df, ["vehicle_id"], READING_GAP_SECONDS, same="warm", gathered=True
    ).filter("warm")
    is_hot = col("temp") >= OVERHEAT_START_TEMP
    aggregations = {
        "peak_temp": (F.max, col("temp")),
        "hot_time": (F.min, when(is_hot, col("timestamp"))),
        "hot_position": (F.min, when(is_hot, col("position"))),
        "first_position": (F.min, col("position")),
        "last_position": (F.max, col("position")),
    }
    # Within a run of warm readings, the episode spans the first hot reading to the end of the run.
    onset = F.min("hot_time").over(Window.partitionBy("vehicle_id", "run"))
    reading_count_sql = (
        "last_position - if(hot_time = onset, hot_position, first_position) + 1"
    )
    return (
        aggregate_partial_runs(
            warm_df, ["vehicle_id"], aggregations, keep=col("hot_time").isNotNull()
        )
        .withColumn("onset", onset)
        .filter("end_time >= onset")
        .groupBy("vehicle_id", "run")
        .agg(
            F.min("onset").alias("start_time"),
            F.max("end_time").alias("end_time"),
            expr(f"sum({reading_count_sql}) AS readings"),
            F.max("peak_temp").alias("peak_temp"),
        )
        .drop("run")
    )


def fit_tyre_trends(periodic_df: DataFrame) -> DataFrame:
    """Fit the least-squares slope of tyre pressure, in kPa/day, per vehicle, month and wheel."""
    return (
        periodic_df.filter(has_vehicle_and_timestamp())
        .withColumn("local_month", local_month())
        .withColumn("day_of_month", dayofmonth(local_date()))
        .withColumn(
            "time", elapsed("cast(local_month AS timestamp_ntz)", "timestamp", DAY)
        )
        .withColumns({wheel: positive_or_null(wheel) for wheel in WHEELS})
        .groupBy("vehicle_id", "local_month")
        .agg(array(*map(_wheel_trend, WHEELS)).alias("wheels"))
        .select("vehicle_id", "local_month", inline("wheels"))
        .filter(col("days_seen") >= MIN_TREND_DAYS)
    )


def _wheel_trend(wheel: str) -> Column:
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    day_mask_sql = (
        f"bit_or(shiftleft(1L, day_of_month)) FILTER (WHERE {wheel} IS NOT NULL)"
    )
    slope_sql = f"if(min({wheel}) = max({wheel}), 0D, regr_slope({wheel}, time))"
    return struct(
        lit(wheel).alias("wheel"),
        count(wheel).alias("readings"),
        expr(f"bigint(bit_count({day_mask_sql})) AS days_seen"),
        avg(wheel).alias("mean_pressure"),
        expr(f"{slope_sql} AS slope_per_day"),
    )


@query
def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find engine overheating episodes."""
    return find_overheating(read_table(spark, data_dir, REALTIME))


@query
def tyre_pressure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each tyre's monthly pressure trend to detect slow leaks."""
    return fit_tyre_trends(read_table(spark, data_dir, PERIODIC))

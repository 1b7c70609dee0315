"""Vehicle usage metrics: driving time, engine load and fuel consumption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    weekday,
    when,
)

from roadtally.catalog import query
from roadtally.functions.clock import (
    MICROS_PER_SECOND,
    READING_GAP_SECONDS,
    epoch_micros,
    is_night,
    local_date,
    local_month,
)
from roadtally.functions.filters import (
    ignition_on,
    has_vehicle_and_timestamp,
    is_driving,
    moving_speed,
)
from roadtally.functions.numeric import floor_to_multiple
from roadtally.operators.sequences import (
    gather_slots,
    max_per_timestamp,
    with_last_known,
    with_next,
)
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import PERIODIC, REALTIME

# Bin widths for the load profile, and the sentinel value reported by a failed speed sensor.
SPEED_BIN_WIDTH = 20
RPM_BIN_WIDTH = 500
SPEED_ERROR_CODE = 255

# A fuel level increase above this many percentage points counts as a refuel rather than sloshing.
REFUEL_THRESHOLD = 10


def aggregate_driving_time(realtime_df: DataFrame) -> DataFrame:
    """Sum the seconds spent moving, idling and moving at night per vehicle and local day.

    Each reading's state lasts until the next reading, unless there is a reporting gap. Unlike row
    counts, these durations are independent of the device's reporting frequency.
    """
    state_cols = {"moving": moving_speed().isNotNull(), "running": ignition_on()}
    readings_df = gather_slots(
        realtime_df, ["vehicle_id"], state_cols, before=READING_GAP_SECONDS
    )
    deduplicated_df = max_per_timestamp(
        readings_df,
        gathered_by=["vehicle_id"],
        moving=col("moving"),
        running=col("running"),
    )

    def sum_seconds(condition: Column) -> Column:
        return (
            coalesce(F.sum(when(condition, col("micros"))), lit(0)) / MICROS_PER_SECOND
        )

    return (
        with_next(deduplicated_df, ["vehicle_id"], READING_GAP_SECONDS, gathered=True)
        .withColumn("micros", epoch_micros("next_timestamp") - epoch_micros())
        .groupBy("vehicle_id", local_date().alias("local_date"))
        .agg(
            sum_seconds(col("moving")).alias("moving_seconds"),
            sum_seconds(col("running") & ~col("moving")).alias("idle_seconds"),
            sum_seconds(col("moving") & is_night()).alias("night_moving_seconds"),
        )
    )


def build_usage_cube(realtime_df: DataFrame) -> DataFrame:
    """Cube moving readings by month, weekday (Monday is 1) and night flag. Null marks a subtotal.

    Readings are pre-aggregated per vehicle, so the cube's 8x expansion applies only to those rows.
    """
    dimensions = {
        "local_month": local_month(),
        "weekday": (weekday(local_date()) + 1).cast("long"),
        "night": is_night(),
    }
    return (
        realtime_df.withColumns({**dimensions, "speed": moving_speed()})
        .filter("timestamp IS NOT NULL AND speed IS NOT NULL")
        .groupBy(*dimensions, "vehicle_id")
        .agg(
            count("*").alias("count"),
            F.sum("speed").alias("sum"),
            F.max("speed").alias("max"),
        )
        .cube(*dimensions)
        .agg(
            F.sum("count").alias("readings"),
            count_distinct("vehicle_id").alias("vehicles"),
            (F.sum("sum") / F.sum("count")).alias("avg_speed"),
            F.max("max").alias("max_speed"),
        )
    )


def build_load_profile(realtime_df: DataFrame) -> DataFrame:
    """Return the count and share of driving readings by speed and rpm bin per vehicle and month."""
    is_valid_reading = col("engine_rpm").isNotNull() & (
        col("vehicle_speed") < SPEED_ERROR_CODE
    )
    vehicle_month_window = Window.partitionBy("vehicle_id", "local_month")
    return (
        realtime_df.filter(
            has_vehicle_and_timestamp() & is_driving() & is_valid_reading
        )
        .groupBy(
            "vehicle_id",
            local_month().alias("local_month"),
            floor_to_multiple("vehicle_speed", SPEED_BIN_WIDTH).alias("speed_from"),
            floor_to_multiple("engine_rpm", RPM_BIN_WIDTH).alias("rpm_from"),
        )
        .agg(count("*").alias("readings"))
        .withColumn(
            "share", col("readings") / F.sum("readings").over(vehicle_month_window)
        )
    )


def aggregate_fuel_use(periodic_df: DataFrame) -> DataFrame:
    """Compute fuel added and used per vehicle and local day, as a percentage of tank capacity.

    Small increases are subtracted from the fuel used so that gauge noise cancels out.
    """
    valid_df = periodic_df.filter("fuel_level BETWEEN 0 AND 100")
    fuel_levels_df = max_per_timestamp(valid_df, level=col("fuel_level"))
    return (
        with_last_known(fuel_levels_df, ["vehicle_id"], ["level"])
        .withColumn("change", expr("coalesce(level - previous_level, 0D)"))
        .withColumn("refuel", col("change") > REFUEL_THRESHOLD)
        .groupBy("vehicle_id", local_date().alias("local_date"))
        .agg(
            count_if("refuel").alias("refuels"),
            expr("sum(if(refuel, change, 0D)) AS fuel_added"),
            expr("sum(if(refuel, 0D, -change)) AS fuel_used"),
            max_by("level", "timestamp").alias("end_level"),
        )
    )


@query
def driving_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily time spent moving, idling and moving at night."""
    return aggregate_driving_time(read_table(spark, data_dir, REALTIME))


@query
def fleet_usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet usage by month, weekday and day or night, with all subtotals."""
    return build_usage_cube(read_table(spark, data_dir, REALTIME))


@query
def speed_rpm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly speed and rpm histogram for each vehicle."""
    return build_load_profile(read_table(spark, data_dir, REALTIME))


@query
def fuel_use_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each vehicle's daily fuel use and refuelling stops from the tank level."""
    return aggregate_fuel_use(read_table(spark, data_dir, PERIODIC))

"""Event rates normalised by distance, so that high- and low-mileage vehicles are comparable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
)

from roadtally.catalog import query
from roadtally.functions.clock import local_month
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.numeric import positive_or_null, value_range
from roadtally.operators.reshape import union_by_name
from roadtally.plans.driving.positions import deduplicate_events
from roadtally.session import materialise
from roadtally.sources.extracts import read_tables
from roadtally.sources.schemas import ACCELERATIONS, COLLISIONS, ENGINE

RATE_KM = 1000


def compute_event_rates(
    engine_df: DataFrame, accelerations_df: DataFrame, collisions_df: DataFrame
) -> DataFrame:
    """Return events per 1,000 km for each vehicle-month in the engine feed, with the fleet rate."""
    odometer = positive_or_null("total_distance").alias("odometer")
    combined_df = union_by_name(
        [
            engine_df.filter(has_vehicle_and_timestamp()).select(
                "vehicle_id", "timestamp", odometer
            ),
            deduplicate_events(accelerations_df).withColumn("is_collision", lit(False)),
            deduplicate_events(collisions_df).withColumn("is_collision", lit(True)),
        ]
    )
    monthly_df = materialise(
        combined_df.groupBy("vehicle_id", local_month().alias("local_month"))
        .agg(
            coalesce(value_range("odometer"), lit(0)).alias("distance_km"),
            count_if(~col("is_collision")).alias("accelerations"),
            count_if("is_collision").alias("collisions"),
            bool_or(col("is_collision").isNull()).alias("has_engine_rows"),
        )
        .filter("has_engine_rows")
        .drop("has_engine_rows")
    )
    # Safe to broadcast: one row per calendar month, regardless of fleet size.
    fleet_rates_df = broadcast(
        monthly_df.filter("distance_km > 0")
        .groupBy("local_month")
        .agg(
            _rate(F.sum("accelerations"), F.sum("distance_km")).alias(
                "fleet_acceleration_rate"
            )
        )
    )
    return monthly_df.join(fleet_rates_df, "local_month", "left").select(
        *monthly_df.columns,
        _rate(col("accelerations"), col("distance_km")).alias("acceleration_rate"),
        _rate(col("collisions"), col("distance_km")).alias("collision_rate"),
        "fleet_acceleration_rate",
    )


def _rate(event_count: Column, distance_km: Column) -> Column:
    return try_divide(event_count * RATE_KM, distance_km)


@query
def event_rates_per_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's monthly sudden accelerations and collisions per 1,000 km."""
    return compute_event_rates(
        *read_tables(spark, data_dir, ENGINE, ACCELERATIONS, COLLISIONS)
    )

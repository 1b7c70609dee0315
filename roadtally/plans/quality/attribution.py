"""Attribution of engine rows without a valid vehicle id, based on counter continuity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from roadtally.catalog import query
from roadtally.functions.clock import epoch_micros
from roadtally.functions.identity import is_unregistered
from roadtally.operators.boxes import join_points_to_boxes
from roadtally.operators.sequences import consecutive_pairs, max_per_timestamp
from roadtally.operators.skew import salted_join
from roadtally.session import materialise
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import ENGINE

# Log2 of the smallest cell size per axis: 71 minutes, 16 km, 128 gear changes and 64 shocks. Time
# uses separate grids because a parked vehicle's counters stay constant for days.
_TIME_AXES = {"micros": 32}
_COUNTER_AXES = {
    "total_distance": 4,
    "transmission_gear_change_count": 7,
    "suspension_shock_count": 6,
}

_READING = ["timestamp", *_COUNTER_AXES]


def infer_vehicle_ids(engine_df: DataFrame) -> DataFrame:
    """Return rows with a missing or factory-default id, adding `candidates` and `attributed_id`.

    A vehicle is a candidate if the row's timestamp, odometer, gear change count and shock count all
    fall between two of its consecutive readings, inclusive. A row is attributed only if it has
    exactly one candidate. Rows missing any of the four values or with a non-positive odometer are
    excluded from both sides of the match. Readings with the same vehicle and timestamp are
    deduplicated by taking the maximum of each counter.
    """
    has_unregistered_id = is_unregistered(col("vehicle_id"))
    valid_df = engine_df.dropna(subset=_READING).filter("total_distance > 0")
    readings_df = max_per_timestamp(
        valid_df.filter(~has_unregistered_id),
        **{name: col(name) for name in _COUNTER_AXES},
    )
    ranges_df = consecutive_pairs(
        readings_df.withColumn("micros", epoch_micros()),
        ["vehicle_id"],
        [*_TIME_AXES, *_COUNTER_AXES],
    )
    unregistered_df = (
        valid_df.filter(has_unregistered_id)
        .select(*_READING, epoch_micros().alias("micros"))
        .distinct()
    )
    matches_df = (
        join_points_to_boxes(unregistered_df, ranges_df, [_TIME_AXES, _COUNTER_AXES])
        .groupBy(*_READING)
        .agg(
            count_distinct("vehicle_id").alias("candidates"),
            F.min("vehicle_id").alias("owner"),
        )
        .selectExpr(
            *_READING, "candidates", "if(candidates = 1, owner, NULL) AS attributed_id"
        )
    )
    attributed_df = salted_join(
        engine_df.filter(has_unregistered_id), materialise(matches_df), _READING, "left"
    )
    return attributed_df.fillna({"candidates": 0})


@query
def unregistered_row_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the source vehicle of each engine row with a missing or factory-default id."""
    engine_df = read_table(spark, data_dir, ENGINE).select("vehicle_id", *_READING)
    return infer_vehicle_ids(engine_df).select(
        "vehicle_id", "timestamp", "total_distance", "candidates", "attributed_id"
    )

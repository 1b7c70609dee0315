"""Acceleration burst and collision alerts, emitted in the micro-batch that triggers them.

Watermarks are used only to bound state. Waiting for the watermark would delay alerts over a week.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.clock import MINUTE, from_epoch_micros, local_date, time_bucket
from roadtally.functions.numeric import finite
from roadtally.plans.scoring.scores import ACCELERATION_ALLOWANCE
from roadtally.session import materialise
from roadtally.sources.schemas import (
    ACCELERATIONS,
    COLLISIONS,
    DATE,
    REAL,
    TEXT,
    TIME,
    WARNINGS,
    WHOLE,
    TableSpec,
    columns,
)
from roadtally.sources.warehouse import Table, Warehouse
from roadtally.streaming.site import StreamSite

BURST_WINDOW = "30 minutes"
BURST_SLIDE = "10 minutes"

# A warning light is attributed to a collision if it follows within this many seconds.
POST_COLLISION_WINDOW = 10 * MINUTE

BURSTS = TableSpec(
    "acceleration_bursts",
    columns(
        vehicle_id=TEXT,
        window_start=TIME,
        window_end=TIME,
        event_count=WHOLE,
        max_speed=REAL,
        local_date=DATE,
    ),
    partition_by=("local_date",),
    key=("vehicle_id", "window_start"),
)

COLLISION_ALERTS = TableSpec(
    "collision_warnings",
    columns(
        vehicle_id=TEXT,
        collision_time=TIME,
        damage=REAL,
        warning_time=TIME,
        warning_type=TEXT,
        local_date=DATE,
    ),
    partition_by=("local_date",),
)


def start_burst_alerts(site: StreamSite) -> list[StreamingQuery]:
    """Upsert 30-minute windows where a vehicle exceeds the daily sudden acceleration allowance."""
    bursts_df = (
        site.watermarked_rows(ACCELERATIONS)
        .groupBy("vehicle_id", window("event_time", BURST_WINDOW, BURST_SLIDE))
        .agg(
            count("*").alias("event_count"),
            F.max(finite("vehicle_speed")).alias("max_speed"),
        )
        .filter(col("event_count") > ACCELERATION_ALLOWANCE)
        .withColumn("window_start", from_epoch_micros(unix_micros("window.start")))
        .withColumn("window_end", from_epoch_micros(unix_micros("window.end")))
        .withColumn("local_date", local_date("window_start"))
    )
    return [site.upsert(bursts_df, site.warehouse.table(BURSTS))]


def acceleration_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the bursts detected so far, including those that late data may still update."""
    return warehouse.table(BURSTS).read().drop("local_date")


def start_collision_alerts(site: StreamSite) -> list[StreamingQuery]:
    """Write each collision on arrival, then replace it with joined rows once warnings match.

    The join key includes a time bucket as well as the vehicle id. This spreads a hot key's state
    across tasks and compares each new row only with rows close to it in time.
    """
    collisions_df = site.watermarked_rows(COLLISIONS, "collided").select(
        "vehicle_id",
        col("timestamp").alias("collision_time"),
        "damage",
        "collided",
        time_bucket(POST_COLLISION_WINDOW).alias("slot"),
    )
    candidate_buckets = array(
        time_bucket(POST_COLLISION_WINDOW), time_bucket(POST_COLLISION_WINDOW) - 1
    )
    warnings_df = site.watermarked_rows(WARNINGS, "warned").select(
        col("vehicle_id").alias("warned_id"),
        col("timestamp").alias("warning_time"),
        col("type").alias("warning_type"),
        "warned",
        explode(candidate_buckets).alias("cause_slot"),
    )
    join_condition = expr(
        "vehicle_id = warned_id AND slot = cause_slot"
        f" AND warned >= collided AND warned <= collided + INTERVAL {POST_COLLISION_WINDOW} SECONDS"
    )
    alerts_df = (
        collisions_df.join(warnings_df, join_condition)
        .drop("collided", "warned")
        .unionByName(collisions_df.drop("collided"), allowMissingColumns=True)
        .withColumn("local_date", local_date("collision_time"))
        .select(*COLLISION_ALERTS.schema.names)
    )
    table = site.warehouse.table(COLLISION_ALERTS)
    return [site.maintain(alerts_df, table, partial(add_alerts, table), mode="append")]


def add_alerts(table: Table, batch: DataFrame, batch_number: int) -> None:
    """Merge a batch idempotently, dropping null-warning rows for collisions that have a match."""
    incoming_df = materialise(batch)

    def merge_alerts(existing_df: DataFrame) -> DataFrame:
        alerts_df = existing_df.unionByName(incoming_df)
        join_keys = ["vehicle_id", "collision_time"]
        matched_df = alerts_df.filter("warning_time IS NOT NULL")
        matched_keys_df = matched_df.select(*join_keys).distinct()
        unmatched_df = alerts_df.filter("warning_time IS NULL").join(
            matched_keys_df, join_keys, "anti"
        )
        return matched_df.unionByName(unmatched_df)

    if days := {
        day for (day,) in incoming_df.select("local_date").distinct().collect()
    }:
        table.rewrite(merge_alerts, days, change_id=f"batch-{batch_number}")


def collision_warnings(warehouse: Warehouse) -> DataFrame:
    """Return one row per collision and subsequent warning, with nulls if none has matched yet."""
    return warehouse.table(COLLISION_ALERTS).read().drop("local_date")

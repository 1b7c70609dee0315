"""Maintain each vehicle's latest known state by incrementally merging new landing partitions.

Every value is stored with its event time. The merge takes the maximum of (timestamp, value), so
it is idempotent and order-independent, and a late-arriving row never overwrites a newer one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from roadtally.functions.clock import ALL_TIME, Period, arrival_lag_days
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.numeric import is_number
from roadtally.operators.reshape import union_by_name
from roadtally.sources.schemas import (
    ENGINE,
    PERIODIC,
    REAL,
    TEXT,
    TIME,
    Feed,
    TableSpec,
    columns,
)
from roadtally.sources.warehouse import Table

# Maps each tracked column to its source feed.
TRACKED_COLUMNS = {
    "fuel_level": PERIODIC,
    "battery_voltage": PERIODIC,
    "total_distance": ENGINE,
    "engine_status_ignition": ENGINE,
}

STATE_FEEDS = (PERIODIC, ENGINE)

VEHICLE_STATE = TableSpec(
    "vehicle_state",
    columns(
        vehicle_id=TEXT,
        last_seen=TIME,
        **{
            name: columns(timestamp=TIME, value=feed.payload[name].dataType)
            for name, feed in TRACKED_COLUMNS.items()
        },
    ),
    key=("vehicle_id",),
)


def merge_into_state(
    feeds: Mapping[Feed, DataFrame], table: Table, arrival_period: Period = ALL_TIME
) -> None:
    """Merge the rows that arrived during `arrival_period` into the state table.

    Rows dated after their arrival are ignored, as a future timestamp could block updates for years.
    """
    is_eligible = (
        arrival_period.holds_date("folder_date")
        & has_vehicle_and_timestamp()
        & (arrival_lag_days() >= 0)
    )
    update_dfs = [
        feeds[feed]
        .filter(is_eligible)
        .select(
            "vehicle_id",
            col("timestamp").alias("last_seen"),
            *(
                _timestamped_value(feed, name)
                for name, source in TRACKED_COLUMNS.items()
                if source == feed
            ),
        )
        for feed in STATE_FEEDS
    ]
    latest_aggs = [F.max(name).alias(name) for name in ("last_seen", *TRACKED_COLUMNS)]
    table.rewrite(
        lambda state_df: union_by_name([state_df, *update_dfs])
        .groupBy("vehicle_id")
        .agg(*latest_aggs)
    )


def read_current_state(table: Table) -> DataFrame:
    """Read the state table without the per-value timestamps."""
    value_columns = (col(f"{name}.value").alias(name) for name in TRACKED_COLUMNS)
    return table.read().select("vehicle_id", "last_seen", *value_columns)


def _timestamped_value(feed: Feed, name: str) -> Column:
    has_value = (
        is_number(name)
        if feed.payload[name].dataType == REAL
        else col(name).isNotNull()
    )
    return when(has_value, struct("timestamp", col(name).alias("value"))).alias(name)

"""Sessionise the realtime feed into driving sessions, including those still in progress.

A streaming session window emits a session only after the watermark passes it, here over a week
later. Instead, the output table serves as the state: each micro-batch is aggregated into spans,
which are merged with existing sessions recent enough to fall within the session gap.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.clock import MINUTE, Period, local_date
from roadtally.functions.filters import moving_speed
from roadtally.operators.sessions import merge_spans, aggregate_slot_spans
from roadtally.session import materialise
from roadtally.sources.schemas import (
    DATE,
    REAL,
    REALTIME,
    TEXT,
    TIME,
    WHOLE,
    TableSpec,
    columns,
)
from roadtally.sources.warehouse import Table, Warehouse
from roadtally.streaming.site import StreamSite

# A session ends after more than this many seconds without movement.
SESSION_GAP = 5 * MINUTE

SESSIONS = TableSpec(
    "driving_sessions",
    columns(
        vehicle_id=TEXT,
        start_time=TIME,
        end_time=TIME,
        readings=WHOLE,
        avg_speed=REAL,
        max_speed=REAL,
        speed_sum=REAL,
        end_date=DATE,
    ),
    partition_by=("end_date",),
)


def start_driving_sessions(site: StreamSite) -> list[StreamingQuery]:
    """Start the query that updates the session table. Late data can extend or merge sessions."""
    table = site.warehouse.table(SESSIONS)
    moving_df = site.timely_rows(REALTIME).filter(moving_speed().isNotNull())
    readings_df = moving_df.select("vehicle_id", "timestamp", "vehicle_speed")
    return [site.maintain(readings_df, table, partial(add_readings, table))]


def add_readings(table: Table, readings: DataFrame, batch_number: int) -> None:
    """Idempotently merge a batch of moving-vehicle readings into the existing sessions."""
    speed = col("vehicle_speed")
    aggregations = {
        "readings": (F.sum, lit(1)),
        "speed_sum": (F.sum, speed),
        "max_speed": (F.max, speed),
    }
    spans_df = materialise(
        aggregate_slot_spans(readings, ["vehicle_id"], SESSION_GAP, aggregations)
    )
    lookback_date = local_date(f"start_time - INTERVAL {SESSION_GAP} SECONDS")
    (first_day,) = spans_df.agg(F.min(lookback_date)).first()
    if first_day is None:
        return

    def merge_sessions(existing_df: DataFrame) -> DataFrame:
        combined_df = spans_df.unionByName(existing_df.select(*spans_df.columns))
        return merge_spans(
            combined_df, ["vehicle_id"], SESSION_GAP, aggregations
        ).withColumns(
            {
                "avg_speed": expr("speed_sum / readings"),
                "end_date": local_date("end_time"),
            }
        )

    table.rewrite(
        merge_sessions, Period(first=first_day), change_id=f"batch-{batch_number}"
    )


def driving_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the driving sessions recorded so far."""
    return warehouse.table(SESSIONS).read().drop("speed_sum", "end_date")

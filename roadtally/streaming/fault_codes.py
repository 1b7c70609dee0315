"""Detect changes in each vehicle's fault-code counter in event-time order.

A late reading can add, shift or retract a change. Readings for days that can still receive data
are therefore carried over between batches, along with one older reading per vehicle, and the
changes for those days are recomputed. The carryover is stored in a table because per-vehicle
streaming state would put a week of rows for a hot key into a single task.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.clock import ALL_TIME, Period, local_date
from roadtally.operators.sequences import with_last_known
from roadtally.session import materialise
from roadtally.sources.schemas import (
    DATE,
    ENGINE,
    TEXT,
    TIME,
    WHOLE,
    TableSpec,
    columns,
)
from roadtally.sources.warehouse import Warehouse
from roadtally.streaming.site import MAX_LAG_DAYS, OutOfOrderError, StreamSite

FAULT_CHANGES = TableSpec(
    "fault_code_changes",
    columns(
        vehicle_id=TEXT,
        change_time=TIME,
        previous_count=WHOLE,
        new_count=WHOLE,
        kind=TEXT,
        local_date=DATE,
    ),
    partition_by=("local_date",),
)

CARRYOVER_READINGS = TableSpec(
    "fault_code_readings",
    columns(vehicle_id=TEXT, timestamp=TIME, dct_count=WHOLE, folder_date=DATE),
)


def start_fault_code_changes(site: StreamSite) -> list[StreamingQuery]:
    """Start the stream that maintains the table of raised and cleared fault codes."""
    engine_df = site.timely_rows(ENGINE).filter("dct_count IS NOT NULL")
    readings_df = engine_df.select(*CARRYOVER_READINGS.schema.names)
    table = site.warehouse.table(FAULT_CHANGES)
    return [site.maintain(readings_df, table, partial(add_readings, site.warehouse))]


def add_readings(warehouse: Warehouse, batch: DataFrame, batch_number: int) -> None:
    """Merge a micro-batch of readings and recompute the changes for days within the watermark.

    The carryover is updated only after the changes are written, so a retry repeats both steps.
    """

    def merge_batch(carryover_df: DataFrame) -> DataFrame:
        open_period = _watermark_period(carryover_df)
        if (
            open_period.first
            and not batch.filter(~open_period.holds_timestamp()).isEmpty()
        ):
            raise OutOfOrderError(
                f"A folder came late, with readings from before {open_period.first}."
            )
        readings_df = materialise(
            carryover_df.unionByName(batch)
            .groupBy("vehicle_id", "timestamp")
            .agg(
                F.max("dct_count").alias("dct_count"),
                F.max("folder_date").alias("folder_date"),
            )
        )
        changes_df = _detect_count_changes(readings_df).filter(
            open_period.holds_date("local_date")
        )
        warehouse.table(FAULT_CHANGES).replace(changes_df, local_date=open_period)
        return _select_carryover_readings(readings_df)

    warehouse.table(CARRYOVER_READINGS).rewrite(
        merge_batch, change_id=f"batch-{batch_number}"
    )


def fault_code_changes(warehouse: Warehouse) -> DataFrame:
    """Return the fault-code changes computed from the data received so far."""
    return warehouse.table(FAULT_CHANGES).read().drop("local_date")


def _watermark_period(readings_df: DataFrame) -> Period:
    """Return the date range that can still receive on-time rows from the latest folder onwards."""
    (latest_date,) = readings_df.agg(F.max("folder_date")).first()
    return (
        Period(first=latest_date - timedelta(days=MAX_LAG_DAYS))
        if latest_date
        else ALL_TIME
    )


def _detect_count_changes(readings_df: DataFrame) -> DataFrame:
    return (
        with_last_known(readings_df, ["vehicle_id"], ["dct_count"])
        .filter("dct_count != previous_dct_count")
        .withColumn("local_date", local_date())
        .selectExpr(
            "vehicle_id",
            "timestamp AS change_time",
            "previous_dct_count AS previous_count",
            "dct_count AS new_count",
            "if(dct_count > previous_dct_count, 'raised', 'cleared') AS kind",
            "local_date",
        )
    )


def _select_carryover_readings(readings_df: DataFrame) -> DataFrame:
    is_within_watermark = _watermark_period(readings_df).holds_timestamp()
    latest_values = (
        max_by(name, "timestamp").alias(name) for name in readings_df.columns[1:]
    )
    baseline_df = (
        readings_df.filter(~is_within_watermark)
        .groupBy("vehicle_id")
        .agg(*latest_values)
    )
    return readings_df.filter(is_within_watermark).unionByName(baseline_df)

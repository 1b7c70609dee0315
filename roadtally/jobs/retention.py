"""Roll up expired realtime readings into an hourly archive and delete them from the source table.

The archive stores sums and counts, so late-arriving rows can be merged into an existing hour. Each
archive commit has a manifest of the arrival dates it includes. Each date is therefore aggregated
exactly once, and its readings are only deleted afterwards, even if runs are repeatedly interrupted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from roadtally.functions.clock import (
    HOUR,
    days_before,
    local_date,
    time_bucket_start,
    time_bucket,
)
from roadtally.functions.filters import is_driving, moving_speed
from roadtally.functions.numeric import finite, is_finite
from roadtally.operators.sequences import AggSpec, merge_aggregates, build_aggregates
from roadtally.sources.schemas import DATE, REAL, TEXT, TIME, WHOLE, TableSpec, columns
from roadtally.sources.warehouse import Table

RETENTION_DAYS = 31

# `archive_date` is the hour's local date. Null timestamps go to the 1970-01-01 partition.
ARCHIVE = TableSpec(
    "realtime_hourly_archive",
    columns(
        vehicle_id=TEXT,
        hour_start=TIME,
        archive_date=DATE,
        readings=WHOLE,
        moving_readings=WHOLE,
        speed_sum=REAL,
        max_speed=REAL,
        rpm_sum=REAL,
        rpm_count=WHOLE,
        brake_pressure_sum=REAL,
        brake_pressure_count=WHOLE,
    ),
    partition_by=("archive_date",),
)

_HOUR_KEY = "vehicle_id", "hour_start", "archive_date"


def archive_expired(
    readings: Table, archive: Table, run_date: date, keep_days: int = RETENTION_DAYS
) -> int:
    """Archive readings that arrived over `keep_days` days ago; return the newly archived count.

    Only affected archive partitions are rewritten; retained readings never are. A reloaded folder
    that was already archived is deleted without double counting. If its row count has grown, the
    run fails before modifying anything, because new rows cannot be distinguished from old ones.
    """
    if keep_days < 0:
        raise ValueError("The days to keep cannot be negative.")
    if "folder_date" not in readings.spec.partition_by:
        raise ValueError(f"{readings.spec.name} is not arranged by day of arrival.")
    expired_period = days_before(run_date - timedelta(days=keep_days))
    expired_df = readings.read().filter(expired_period.holds_date("folder_date"))
    stats = expired_df.groupBy("folder_date").agg(
        F.count("*"), collect_set(_archive_date())
    )
    stats, archived_counts = stats.collect(), _get_archived_row_counts(archive)
    if grown_days := [
        day for day, count, _ in stats if count > archived_counts.get(day, count)
    ]:
        raise ValueError(
            f"The folder of {min(grown_days)} has more rows than when it was archived."
        )

    new_counts = {day: count for day, count, _ in stats if day not in archived_counts}
    if new_counts:
        affected_days = {
            target
            for day, _, targets in stats
            if day in new_counts
            for target in targets
        }
        hourly_df = hourly_totals(
            expired_df.filter(col("folder_date").isin(list(new_counts)))
        )
        archive.rewrite(
            lambda df: _merge_hourly_totals(df, hourly_df),
            affected_days,
            _record_pending_commit(archive, new_counts),
        )
    if stats:
        readings.clear(folder_date=[day for day, _, _ in stats])
    return sum(new_counts.values())


def hourly_totals(readings_df: DataFrame) -> DataFrame:
    """Aggregate to one `ARCHIVE` row per vehicle and UTC hour, including null ids and times."""
    hour_start = time_bucket_start(HOUR, time_bucket(HOUR))
    keyed_df = readings_df.withColumns(
        {"hour_start": hour_start, "archive_date": _archive_date()}
    )
    return keyed_df.groupBy(*_HOUR_KEY).agg(*build_aggregates(_hourly_aggregates()))


def hourly_summaries(totals_df: DataFrame) -> DataFrame:
    """Convert `ARCHIVE` sums to averages: speed while moving, RPM and brake pressure in gear D."""
    return totals_df.selectExpr(
        "vehicle_id",
        "hour_start",
        "readings",
        "moving_readings",
        "try_divide(speed_sum, moving_readings) AS avg_speed",
        "max_speed",
        "try_divide(rpm_sum, rpm_count) AS avg_rpm",
        "try_divide(brake_pressure_sum, brake_pressure_count) AS avg_brake_pressure",
    )


def _hourly_aggregates() -> dict[str, AggSpec]:
    def count_non_null(value: Column) -> AggSpec:
        return F.sum, value.isNotNull().cast("long")

    speed = moving_speed()
    driving = is_driving() & is_finite("vehicle_speed")
    rpm = when(driving, col("engine_rpm").cast("double"))
    pressure = when(driving, finite("brake_pressure"))
    return {
        "readings": (F.sum, lit(1)),
        "moving_readings": count_non_null(speed),
        "speed_sum": (F.sum, speed),
        "max_speed": (F.max, speed),
        "rpm_sum": (F.sum, rpm),
        "rpm_count": count_non_null(rpm),
        "brake_pressure_sum": (F.sum, pressure),
        "brake_pressure_count": count_non_null(pressure),
    }


def _archive_date() -> Column:
    return coalesce(local_date(), lit(date(1970, 1, 1)))


def _merge_hourly_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return (
        existing_df.unionByName(new_df)
        .groupBy(*_HOUR_KEY)
        .agg(*merge_aggregates(_hourly_aggregates()))
    )


def _record_pending_commit(archive: Table, row_counts: Mapping[date, int]) -> str:
    """Write the folder manifest for a pending commit and return the id the commit must use."""
    commit_id = uuid.uuid4().hex
    manifest = json.dumps({str(day): count for day, count in row_counts.items()})
    (archive.meta / "folders").add_note(commit_id, manifest)
    return commit_id


def _get_archived_row_counts(archive: Table) -> dict[date, int]:
    """Return the number of archived rows per folder date."""
    manifests = map((archive.meta / "folders").read_note, archive.change_ids())
    return {
        date.fromisoformat(day): count
        for manifest in manifests
        for day, count in json.loads(manifest or "{}").items()
    }

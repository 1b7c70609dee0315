"""Tests for retention and erasure on loaded tables, including recovery from interrupted runs."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from roadtally.cli import main
from roadtally.functions.clock import local_date
from roadtally.jobs import erasure
from roadtally.jobs.erasure import StagedDataRemainsError, erase_departed
from roadtally.jobs.loads import create_tables, feed_table
from roadtally.jobs.retention import ARCHIVE, archive_expired, hourly_summaries
from roadtally.sources.schemas import COLLISIONS, REALTIME, SCORES
from roadtally.sources.warehouse import Table
from tests.failures import stop_while_writing
from tests.rows import INF, NAN, create_df, telemetry_row, utc

NOON = utc("2024-01-20 12:00")
RUN_DATE = date(2024, 3, 5)
DRIVING = {"engine_status_ignition": "ON", "gear_position_mode": "D"}


def load_table(warehouse, feed, rows):
    table = feed_table(warehouse, feed)
    table.overwrite(
        create_df(warehouse.spark, feed, rows).withColumn("local_date", local_date())
    )
    return table


def list_data_files(folder):
    return set(Path(folder.path).rglob("part-*.parquet"))


def read_vehicle_ids(folder):
    arrow_tables = (
        pq.ParquetFile(file).read(["vehicle_id"]) for file in list_data_files(folder)
    )
    return sorted(
        (
            vehicle_id
            for table in arrow_tables
            for vehicle_id in table["vehicle_id"].to_pylist()
        ),
        key=str,
    )


def collect_summaries(archive):
    return {row[:2]: row[2:] for row in hourly_summaries(archive.read()).collect()}


READINGS = [
    *[
        telemetry_row(
            "A",
            NOON,
            vehicle_speed=10.0,
            engine_rpm=1000,
            brake_pressure=NAN,
            **DRIVING,
        )
    ]
    * 2,
    telemetry_row("A", NOON, vehicle_speed=INF, engine_rpm=9000, **DRIVING),
    telemetry_row(None, NOON) | {"timestamp": None},
    telemetry_row(
        "A",
        NOON,
        13,
        vehicle_speed=40.0,
        engine_rpm=4000,
        brake_pressure=6.0,
        **DRIVING,
    ),
    telemetry_row("A", NOON, 14, vehicle_speed=99.0, **DRIVING),
]
ARCHIVED = {
    ("A", NOON): (4, 3, 20.0, 40.0, 2000.0, 6.0),
    (None, None): (1, 0, *[None] * 4),
}


@pytest.fixture
def tables(warehouse):
    return load_table(warehouse, REALTIME, READINGS), warehouse.table(ARCHIVE)


def test_archive_merges_late_rows_and_preserves_unexpired_partitions(warehouse, tables):
    readings, archive = tables
    unexpired_files = list_data_files(
        readings.folder / "local_date=2024-01-20/folder_date=2024-02-03"
    )
    assert archive_expired(*tables, date(2024, 2, 20)) == 0
    assert archive_expired(*tables, date(2024, 2, 21)) == 4
    main(["archive", "--warehouse", warehouse.root.path, "--date", str(RUN_DATE)])
    files_before = list_data_files(warehouse.root)
    assert archive_expired(*tables, RUN_DATE) == 0
    assert unexpired_files and unexpired_files < files_before == list_data_files(
        warehouse.root
    )
    assert collect_summaries(archive) == ARCHIVED
    assert read_vehicle_ids(readings.folder) == ["A"]


def test_interrupted_archive_does_not_lose_or_duplicate_readings(tables):
    readings, archive = tables
    original_empty = Table._empty

    def fail_on_one_partition(table, partition):
        if "local_date=2024" in partition.path:
            raise OSError("stopped by the test")
        original_empty(table, partition)

    with patch.object(Table, "_commit", side_effect=OSError), pytest.raises(OSError):
        archive_expired(*tables, date(2024, 2, 21))
    with stop_while_writing(ARCHIVE.name, rows_written=1):
        archive_expired(*tables, date(2024, 2, 21))
    with patch.object(Table, "_empty", fail_on_one_partition), pytest.raises(OSError):
        archive_expired(*tables, date(2024, 2, 22))
    assert archive_expired(*tables, RUN_DATE) == 1
    assert collect_summaries(archive) == ARCHIVED
    assert read_vehicle_ids(readings.folder) == ["A"]


def test_archive_counts_reloaded_partition_once_and_rejects_extra_rows(
    warehouse, tables
):
    readings, archive = tables
    assert archive_expired(*tables, RUN_DATE) == 5
    load_table(warehouse, REALTIME, READINGS)
    assert archive_expired(*tables, RUN_DATE) == 0
    assert read_vehicle_ids(readings.folder) == ["A"]
    load_table(warehouse, REALTIME, [*READINGS, telemetry_row("B", NOON)])
    with pytest.raises(ValueError, match="more rows"):
        archive_expired(*tables, RUN_DATE)
    assert readings.read().count() == 7
    assert collect_summaries(archive) == ARCHIVED


RETAINED_IDS = sorted([None, "", " |x", "vh-00000000 ", "VH-A", "vh-é"], key=str)
ERASED_IDS = ["VH-B", " vh-b |dump", "\tVH-A", "VH-É"]


def score(vehicle_id, day=RUN_DATE):
    return {"vehicle_id": vehicle_id, "analysis_date": day}


@pytest.fixture
def fleet(spark, warehouse):
    create_tables(warehouse)
    rows = [
        telemetry_row(vehicle_id, NOON) for vehicle_id in (*RETAINED_IDS, *ERASED_IDS)
    ]
    null_ts_rows = [
        telemetry_row(vehicle_id, NOON) | {"timestamp": None}
        for vehicle_id in ("VH-A", "VH-B")
    ]
    load_table(
        warehouse,
        REALTIME,
        [*rows, *null_ts_rows, telemetry_row("VH-B", NOON, days_late=14)],
    )
    load_table(
        warehouse,
        COLLISIONS,
        [
            telemetry_row(vehicle_id, NOON, days_late=15)
            for vehicle_id in (" vh-a|1", "VH-é")
        ],
    )
    scores = [score("VH-A"), score("VH-B"), score("VH-C", date(2023, 11, 1))]
    warehouse.table(SCORES).overwrite(create_df(spark, SCORES, scores))
    return warehouse


def assert_erased(fleet):
    assert read_vehicle_ids(feed_table(fleet, REALTIME).folder) == sorted(
        [*RETAINED_IDS, "VH-A"], key=str
    )
    assert read_vehicle_ids(fleet.table(SCORES).folder) == ["VH-A"]
    assert not {*ERASED_IDS, "VH-C"} & set(read_vehicle_ids(fleet.root))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_erasure_deletes_only_inactive_vehicles_including_id_variants(
    fleet, strained, broadcast_bytes
):
    collision_files = list_data_files(feed_table(fleet, COLLISIONS).folder)
    with patch.object(erasure, "_BROADCAST_BYTES", broadcast_bytes):
        report = erase_departed(fleet, RUN_DATE).collect()
    assert sorted((source, str(day), count) for source, day, count in report) == [
        ("collision", "2024-02-04", 0),
        ("realtime_data", "2024-01-20", 5),
        ("realtime_data", "2024-02-03", 1),
        ("vehicle_score_daily", "2023-11-01", 1),
        ("vehicle_score_daily", "2024-03-05", 1),
    ]
    assert_erased(fleet)
    files_before = list_data_files(fleet.root)
    main(["erase-departed", "--warehouse", fleet.root.path, "--date", str(RUN_DATE)])
    assert collision_files < files_before == list_data_files(fleet.root)


def test_interrupted_erasure_preserves_other_rows_and_completes_on_retry(fleet):
    with stop_while_writing(REALTIME.name, rows_written=1):
        erase_departed(fleet, RUN_DATE)
    assert feed_table(fleet, REALTIME).read().count() == len(RETAINED_IDS) + 1
    erase_departed(fleet, RUN_DATE)
    assert_erased(fleet)


def test_erasure_reports_staged_data_left_by_failed_upsert(spark, fleet):
    scores = fleet.table(SCORES)
    with stop_while_writing(SCORES.name, rows_written=1):
        scores.upsert(create_df(spark, SCORES, [score("VH-D")]))
    (staging_dir,) = scores.leftover_stages()
    with pytest.raises(StagedDataRemainsError, match=staging_dir.name):
        erase_departed(fleet, RUN_DATE)
    assert read_vehicle_ids(scores.folder) == ["VH-A"]


def test_erasure_rejects_streaming_sink_before_deleting_data(fleet):
    (feed_table(fleet, COLLISIONS).folder / "_spark_metadata").create()
    files_before = list_data_files(fleet.root)
    with pytest.raises(ValueError, match="stream"):
        erase_departed(fleet, RUN_DATE)
    assert list_data_files(fleet.root) == files_before


def test_erase_command_rejects_date_with_no_active_vehicles(fleet):
    files_before = list_data_files(fleet.root)
    with pytest.raises(ValueError, match="No vehicle"):
        main(["erase-departed", "--warehouse", fleet.root.path, "--date", "2042-03-05"])
    assert list_data_files(fleet.root) == files_before

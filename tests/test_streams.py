"""Tests for streaming jobs with late data, multiple micro-batches, restarts and failures."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, rand

from roadtally import cli
from roadtally.catalog import equivalent_sql
from roadtally.functions.clock import local_date
from roadtally.sources.extracts import DataFolder
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import (
    ACCELERATIONS,
    COLLISIONS,
    ENGINE,
    HABIT_FEEDS,
    HABITS,
    PERIODIC,
    REAL,
    REALTIME,
    SCORE_FEEDS,
    SCORES,
    WARNINGS,
)
from roadtally.streaming import (
    alerts,
    driving_sessions,
    fault_codes,
    ingest,
    live_scores,
)
from roadtally.streaming.gate import start_stream
from roadtally.streaming.replays import run_backfill, replay
from roadtally.streaming.site import StreamSite, await_all
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import stop_while_writing
from tests.rows import NAN, create_df, to_local_date, telemetry_row, utc
from tests.settings import session_settings


def timestamp_at(seconds: float):
    """Return the timestamp `seconds` after local midnight on 2024-01-10."""
    return utc("2024-01-10 00:00", seconds)


END_OF_LAST_ON_TIME_DAY = timestamp_at(8 * 86_400 - 0.000001)
WEEKS_LATER = timestamp_at(30 * 86_400)


@pytest.fixture
def site(landing, warehouse):
    return StreamSite(landing, warehouse)


@pytest.fixture
def deliver(spark, landing):
    return lambda feed, *rows: landing.write(feed, create_df(spark, feed, rows))


def delete_last_commit(table) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(table.meta.path, "stream", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_ingest_stores_each_row_once_across_restarts(site, deliver):
    initial_rows = [
        telemetry_row("car", timestamp_at(0)),
        telemetry_row("car", timestamp_at(0)),
        {**telemetry_row(None, timestamp_at(0)), "timestamp": None},
    ]
    new_rows = [
        telemetry_row("car", timestamp_at(5), days_late=40),
        telemetry_row("car", WEEKS_LATER, days_late=-9),
    ]
    table = ingest.ingest_table(site.warehouse, COLLISIONS)
    await_all(ingest.start_ingest(site, [COLLISIONS]))
    deliver(COLLISIONS, *initial_rows)
    await_all(ingest.start_ingest(site, [COLLISIONS]))
    delete_last_commit(table)
    deliver(COLLISIONS, *new_rows)
    for _ in range(2):
        await_all(
            ingest.start_ingest(replace(site, max_files_per_batch=1), [COLLISIONS])
        )
        stored_df = table.read().drop("local_date")
        assert_same_rows(
            stored_df, create_df(table.spark, COLLISIONS, initial_rows + new_rows)
        )
    # Orphan files from failed tasks are uncommitted and must not be read.
    partition_date = to_local_date(timestamp_at(0))
    stored_df.write.mode("append").parquet(
        f"{table.folder.path}/local_date={partition_date}"
    )
    assert table.read({partition_date}).count() == 3


@pytest.mark.parametrize(
    ("source", "folder", "session_split", "most_megabytes"),
    [
        (DataFolder, "periodic_data.parquet", "134217728b", 20),
        (Landing, "periodic/year=2024/month=01/day=10", "1GB", 20),
        (DataFolder, "periodic_data.parquet", "4m", 7),
    ],
    ids=["data folder", "landing area", "smaller splits in the session"],
)
def test_ingest_limits_task_input_size_for_backlog(
    spark, tmp_path, warehouse, source, folder, session_split, most_megabytes
):
    # Generate incompressible synthetic readings in a single file of about 40 MB.
    sensor_columns = PERIODIC.columns_of_type(REAL)
    reading_df = create_df(spark, PERIODIC, [telemetry_row("car", timestamp_at(0))])
    backlog_df = (
        spark.range(300_000, numPartitions=1)
        .crossJoin(broadcast(reading_df))
        .drop("id")
    )
    backlog_df = backlog_df.withColumns(
        {name: rand(seed) for seed, name in enumerate(sensor_columns)}
    )
    backlog_df.write.option("parquet.block.size", 2**20).parquet(str(tmp_path / folder))
    # minPartitionNum=1 gives the split size of a backlog large enough to saturate every core.
    split_size_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(
        spark, {split_size_key: session_split, "spark.sql.files.minPartitionNum": "1"}
    ):
        env = StreamSite(source(spark, str(tmp_path)), warehouse)
        await_all(ingest.start_ingest(env, [PERIODIC]))
        assert spark.conf.get(split_size_key) == session_split
    table = ingest.ingest_table(warehouse, PERIODIC)
    # All rows share one date partition, so each file holds everything its task had to sort.
    file_sizes = [
        file.stat().st_size for file in Path(table.folder.path).glob("*/*.parquet")
    ]
    assert max(file_sizes) < most_megabytes * 2**20
    checksum_exprs = count("*"), F.sum(F.hash(*PERIODIC.schema.names))
    assert (
        table.read().agg(*checksum_exprs).first()
        == backlog_df.agg(*checksum_exprs).first()
    )


def test_ingest_query_uses_caller_session_and_leaks_no_temp_views(spark, site):
    views_before = spark.catalog.listTables("global_temp")
    (query,) = ingest.start_ingest(
        replace(site, interval="100 milliseconds"), [COLLISIONS]
    )
    try:
        assert query.id in [active_query.id for active_query in spark.streams.active]
        assert spark.catalog.listTables("global_temp") == views_before
    finally:
        query.stop()


def test_running_stream_discovers_first_partition_and_its_date(site, deliver):
    (query,) = ingest.start_ingest(
        replace(site, interval="100 milliseconds"), [COLLISIONS]
    )
    try:
        query.processAllAvailable()
        deliver(COLLISIONS, telemetry_row("car", timestamp_at(0)))
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = ingest.ingest_table(site.warehouse, COLLISIONS).read()
    assert stored_df.select("folder_date").collect() == [
        (to_local_date(timestamp_at(0)),)
    ]


@pytest.mark.parametrize(
    "folders", [[], ["local_date", "folder_date"]], ids=["flat", "by day"]
)
def test_parquet_directory_can_be_streamed_in_place(spark, tmp_path, folders):
    collisions_df = create_df(
        spark,
        COLLISIONS,
        [
            telemetry_row("car", timestamp_at(0)),
            telemetry_row("car", timestamp_at(5), days_late=3),
        ],
    )
    source_df = collisions_df.withColumn("local_date", local_date())
    source_df.write.partitionBy(*folders).parquet(
        str(tmp_path / f"{COLLISIONS.name}.parquet")
    )
    warehouse = run_backfill(
        spark, str(tmp_path), lambda env: ingest.start_ingest(env, [COLLISIONS])
    )
    assert_same_rows(ingest.ingest_table(warehouse, COLLISIONS).read(), source_df)


def test_very_late_row_updates_daily_score(site, deliver):
    scores_table = site.warehouse.table(SCORES)
    deliver(
        ENGINE,
        telemetry_row("car", timestamp_at(0)),
        telemetry_row("other", WEEKS_LATER),
    )
    deliver(
        ACCELERATIONS,
        telemetry_row("car", timestamp_at(0)),
        telemetry_row("no engine rows", timestamp_at(0)),
    )
    with stop_while_writing(SCORES.name, rows_written=1):
        await_all(live_scores.start_daily_scores(site))
    deliver(
        PERIODIC,
        telemetry_row("car", timestamp_at(9), days_late=60, engine_coolant_temp=85.0),
    )
    await_all(live_scores.start_daily_scores(site))
    actual_df = scores_table.read().select(
        "vehicle_id", "suddenacc_count", "final_score"
    )
    assert_same_rows(actual_df, [("car", 1, 91.0), ("other", 0, 78.5)])


def test_very_late_row_updates_monthly_habits(site, deliver):
    deliver(
        ENGINE,
        *(
            telemetry_row("car", timestamp_at(s), engine_status_ignition="ON")
            for s in (0, 600)
        ),
    )
    await_all(live_scores.start_monthly_habits(site))
    deliver(ACCELERATIONS, telemetry_row("car", timestamp_at(3 * 86_400), days_late=60))
    with stop_while_writing(HABITS.name, rows_written=None):
        await_all(live_scores.start_monthly_habits(site))
    await_all(live_scores.start_monthly_habits(site))
    habits_df = site.warehouse.table(HABITS).read()
    assert habits_df.select(
        "acceleration_events", "avg_drive_duration_minutes"
    ).collect() == [(1, 10)]


def test_deduplicates_through_last_on_time_day_then_evicts_state(site, deliver):
    def make_event(timestamp, days_late=0, speed=0.0, throttle=NAN):
        return telemetry_row(
            "car", timestamp, days_late, vehicle_speed=speed, throttle_position=throttle
        )

    batches = [
        [
            make_event(timestamp_at(0)),
            make_event(END_OF_LAST_ON_TIME_DAY),
            make_event(WEEKS_LATER, days_late=-25),
        ],
        [make_event(END_OF_LAST_ON_TIME_DAY)],
        [
            make_event(timestamp_at(0), 7, -0.0, -NAN),
            make_event(timestamp_at(0), 7, speed=5.0),
            make_event(timestamp_at(0), 8, speed=6.0),
        ],
        [make_event(WEEKS_LATER)],
        [make_event(WEEKS_LATER, days_late=1)],
    ]
    for rows in batches:
        deliver(ACCELERATIONS, *rows)
        (query,) = ingest.start_deduplication(site)
        query.awaitTermination()
    assert_same_rows(
        ingest.read_distinct_accelerations(site.warehouse).select(
            "timestamp", "vehicle_speed"
        ),
        [
            (timestamp_at(0), 0.0),
            (timestamp_at(0), 5.0),
            (END_OF_LAST_ON_TIME_DAY, 0.0),
            (WEEKS_LATER, 0.0),
        ],
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_late_row_merges_sessions_across_midnight_exactly_once(site, deliver):
    def make_driving_row(seconds, days_late=0):
        return telemetry_row(
            "car",
            timestamp_at(seconds),
            days_late,
            engine_status_ignition="ON",
            vehicle_speed=30.0,
        )

    def run_and_read_sessions():
        await_all(driving_sessions.start_driving_sessions(site))
        sessions_df = driving_sessions.driving_sessions(site.warehouse)
        return sessions_df.select("start_time", "end_time", "readings")

    deliver(REALTIME, make_driving_row(-100), make_driving_row(500))
    assert_same_rows(
        run_and_read_sessions(),
        [
            (timestamp_at(-100), timestamp_at(-100), 1),
            (timestamp_at(500), timestamp_at(500), 1),
        ],
    )
    deliver(REALTIME, make_driving_row(200, days_late=7))
    with stop_while_writing(driving_sessions.SESSIONS.name, rows_written=None):
        run_and_read_sessions()
    assert_same_rows(
        run_and_read_sessions(), [(timestamp_at(-100), timestamp_at(500), 3)]
    )
    delete_last_commit(site.warehouse.table(driving_sessions.SESSIONS))
    assert_same_rows(
        run_and_read_sessions(), [(timestamp_at(-100), timestamp_at(500), 3)]
    )


def test_collision_is_emitted_immediately_and_matched_to_late_warning(site, deliver):
    def run_and_read_alerts():
        await_all(alerts.start_collision_alerts(site))
        alerts_dir = site.warehouse.table(alerts.COLLISION_ALERTS).folder
        return alerts_dir.spark.read.parquet(alerts_dir.path).select(
            "collision_time", "warning_time"
        )

    deliver(
        COLLISIONS,
        telemetry_row("car", timestamp_at(300)),
        telemetry_row("car", timestamp_at(300)),
    )
    assert_same_rows(run_and_read_alerts(), [(timestamp_at(300), None)] * 2)
    deliver(
        WARNINGS,
        *(
            telemetry_row("car", timestamp_at(s), days_late=7)
            for s in (299.999999, 900, 900.000001)
        ),
    )
    assert_same_rows(
        run_and_read_alerts(), [(timestamp_at(300), timestamp_at(900))] * 2
    )


def test_late_reading_retracts_fault_change_and_old_readings_are_evicted(site, deliver):
    def run_and_read_changes():
        await_all(fault_codes.start_fault_code_changes(site))
        return fault_codes.fault_code_changes(site.warehouse).drop("vehicle_id")

    deliver(
        ENGINE,
        telemetry_row("car", timestamp_at(0), dct_count=4),
        telemetry_row("car", timestamp_at(60), dct_count=1),
    )
    assert_same_rows(run_and_read_changes(), [(timestamp_at(60), 4, 1, "cleared")])
    correction = telemetry_row("car", timestamp_at(60), days_late=7, dct_count=4)
    deliver(ENGINE, correction, telemetry_row("other", WEEKS_LATER, dct_count=0))
    with stop_while_writing(fault_codes.CARRYOVER_READINGS.name, rows_written=0):
        run_and_read_changes()
    assert run_and_read_changes().isEmpty()
    assert site.warehouse.table(fault_codes.CARRYOVER_READINGS).read().count() == 2
    deliver(ENGINE, telemetry_row("car", WEEKS_LATER, days_late=1, dct_count=6))
    assert_same_rows(run_and_read_changes(), [(WEEKS_LATER, 4, 6, "raised")])


def test_out_of_order_backlog_loses_no_rows(site, deliver):
    for days in (60, 40, 20, 0):
        deliver(ACCELERATIONS, telemetry_row("car", timestamp_at(days * 86_400)))
    await_all(ingest.start_deduplication(replace(site, max_files_per_batch=1)))
    assert ingest.read_distinct_accelerations(site.warehouse).count() == 4


def test_start_stream_processes_backlog_in_bounded_batches_in_partition_order(
    site, deliver
):
    for days in (60, 0, 40, 20, 80):
        deliver(ACCELERATIONS, telemetry_row("car", timestamp_at(days * 86_400)))
    job = cli.STREAMS["deduplicate"]
    stored_days_before_batch = []

    def record_and_start(batch_env):
        stored_rows = ingest.read_distinct_accelerations(site.warehouse).collect()
        stored_days_before_batch.append(
            sorted((row.timestamp - timestamp_at(0)).days for row in stored_rows)
        )
        return job.start(batch_env)

    for _ in range(2):
        await_all(
            [
                start_stream(
                    replace(site, max_files_per_batch=2),
                    replace(job, start=record_and_start),
                )
            ]
        )
    assert stored_days_before_batch == [[], [0, 20], [0, 20, 40, 60]]
    assert ingest.read_distinct_accelerations(site.warehouse).count() == 5


def test_start_stream_processes_each_feed_on_arrival(site, deliver):
    query = start_stream(
        replace(site, interval="100 milliseconds"), cli.STREAMS["collision-alerts"]
    )
    try:
        deliver(COLLISIONS, telemetry_row("car", timestamp_at(0)))
        query.processAllAvailable()
        deliver(WARNINGS, telemetry_row("car", timestamp_at(5), days_late=3))
        query.processAllAvailable()
    finally:
        query.stop()
    assert alerts.collision_warnings(site.warehouse).select(
        "warning_time"
    ).collect() == [(timestamp_at(5),)]


def test_start_stream_fails_on_late_partition_that_would_lose_rows(
    site, deliver, tmp_path
):
    def run_and_count_rows():
        await_all([start_stream(site, cli.STREAMS["deduplicate"])])
        return ingest.read_distinct_accelerations(site.warehouse).count()

    deliver(ACCELERATIONS, telemetry_row("car", timestamp_at(8 * 86_400)))
    assert run_and_count_rows() == 1
    deliver(ACCELERATIONS, telemetry_row("car", timestamp_at(86_400)))
    assert run_and_count_rows() == 2
    deliver(
        ACCELERATIONS,
        telemetry_row("car", timestamp_at(0)),
        telemetry_row("car", WEEKS_LATER),
    )
    for _ in range(2):
        with pytest.raises(
            Exception, match="files for 2024-01-10 came after those for 2024-01-18"
        ):
            run_and_count_rows()
    late_partition_dir = Path(
        site.source.root.path, ACCELERATIONS.prefix, "year=2024/month=01/day=10"
    )
    late_partition_dir.rename(tmp_path / "set aside")
    assert run_and_count_rows() == 3


@pytest.mark.parametrize("name", ["deduplicate", "fault-codes"])
def test_directly_started_job_fails_on_out_of_order_partition(site, deliver, name):
    job = cli.STREAMS[name]
    for days_late in (0, 1):
        deliver(*job.feeds, telemetry_row("car", WEEKS_LATER, days_late, dct_count=1))
        await_all(job.start(site))
    deliver(*job.feeds, telemetry_row("car", timestamp_at(0), dct_count=0))
    with pytest.raises(Exception, match="came late"):
        await_all(job.start(site))


# Maps each stream name to its input feeds, start function and result reader.
STREAMS = {
    "stream_telemetry_ingest": (SCORE_FEEDS, ingest.start_ingest, ingest.ingested_days),
    "stream_daily_scores": (
        SCORE_FEEDS,
        live_scores.start_daily_scores,
        lambda warehouse: warehouse.table(SCORES).read(),
    ),
    "stream_monthly_habits": (
        HABIT_FEEDS,
        live_scores.start_monthly_habits,
        lambda warehouse: warehouse.table(HABITS).read(),
    ),
    "stream_acceleration_bursts": (
        [ACCELERATIONS],
        alerts.start_burst_alerts,
        alerts.acceleration_bursts,
    ),
    "stream_collision_warnings": (
        [COLLISIONS, WARNINGS],
        alerts.start_collision_alerts,
        alerts.collision_warnings,
    ),
    "stream_driving_sessions": (
        [REALTIME],
        driving_sessions.start_driving_sessions,
        driving_sessions.driving_sessions,
    ),
    "stream_new_fault_codes": (
        [ENGINE],
        fault_codes.start_fault_code_changes,
        fault_codes.fault_code_changes,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_independent_of_batch_boundaries(spark, odd_dir, name):
    feeds, start_queries, read_result = STREAMS[name]
    warehouse = replay(spark, odd_dir, feeds, start_queries, deliveries=7)
    assert_matches_sql(read_result(warehouse), equivalent_sql(name), odd_dir)

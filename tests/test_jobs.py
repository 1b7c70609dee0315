"""Tests for job idempotency, failure recovery and interactions between jobs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from roadtally.catalog import equivalent_sql
from roadtally.functions.clock import ALL_TIME, Period, local_date, is_on_days
from roadtally.jobs import latest_state, repairs
from roadtally.jobs.intake import export_feeds, validate_feeds
from roadtally.jobs.loads import feed_table, load_feeds, overwrite_arrivals
from roadtally.jobs.scheduled import run_daily_scores, run_due_jobs, run_monthly_habits
from roadtally.plans.scoreboard.trends import score_rolling_trend
from roadtally.sources.extracts import read_feeds, read_table
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import (
    ENGINE,
    FEATURE_STAGING,
    HABIT_FEEDS,
    HABIT_STAGING,
    HABITS,
    PERIODIC,
    SCORE_FEEDS,
    SCORES,
    WARNINGS,
    SchemaError,
)
from roadtally.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, physical_plan
from tests.failures import stop_while_writing
from tests.rows import (
    create_arrow_table,
    create_feed_dfs,
    create_df,
    telemetry_row,
    utc,
)

FIRST_OF_MARCH = date(2024, 3, 1)


@pytest.fixture(scope="module")
def landed(spark, odd_dir, tmp_path_factory):
    landing = Landing(spark, str(tmp_path_factory.mktemp("landed")))
    export_feeds(read_feeds(spark, odd_dir, SCORE_FEEDS), landing)
    return landing


def populate_table(warehouse, spec, data_dir):
    table = warehouse.table(spec)
    table.overwrite(read_table(warehouse.spark, data_dir, spec))
    return table


def list_table_files(table) -> set[Path]:
    return set(Path(table.folder.path).rglob("*"))


def test_daily_job_recovers_from_failure_at_each_step(landed, warehouse, odd_dir):
    scores = populate_table(warehouse, SCORES, odd_dir)
    for step in (ENGINE, FEATURE_STAGING, SCORES):
        assert_matches_sql(scores.read(), f"FROM {SCORES.name}", odd_dir)
        with stop_while_writing(step.name, rows_written=2):
            run_daily_scores(landed, warehouse, date(2024, 1, 21))
    assert run_daily_scores(landed, warehouse, date(2024, 1, 21)) > 0
    assert_matches_sql(scores.read(), equivalent_sql("daily_score_job"), odd_dir)
    loaded_df = feed_table(warehouse, ENGINE).read().drop("local_date")
    assert_same_rows(loaded_df, landed.read(ENGINE, Period.day(date(2024, 1, 20))))


def test_monthly_job_recovers_from_failure_at_each_step(landed, warehouse, odd_dir):
    habits = populate_table(warehouse, HABITS, odd_dir)
    for step in (ENGINE, HABIT_STAGING, HABITS):
        assert_matches_sql(habits.read(), f"FROM {HABITS.name}", odd_dir)
        with stop_while_writing(step.name, rows_written=2):
            run_monthly_habits(landed, warehouse, FIRST_OF_MARCH)
    assert run_monthly_habits(landed, warehouse, FIRST_OF_MARCH) > 0
    assert_matches_sql(habits.read(), equivalent_sql("monthly_habit_job"), odd_dir)


@pytest.mark.parametrize(
    ("job", "spec"), [(run_daily_scores, SCORES), (run_monthly_habits, HABITS)]
)
def test_empty_period_leaves_target_unchanged(landed, warehouse, odd_dir, job, spec):
    target = populate_table(warehouse, spec, odd_dir)
    files_before = list_table_files(target)
    assert job(landed, warehouse, date(2024, 1, 1)) == 0
    assert list_table_files(target) == files_before


def test_job_results_are_order_independent_and_only_failed_jobs_rerun(
    spark, landed, warehouse
):
    assert run_due_jobs(landed, warehouse, FIRST_OF_MARCH) == [
        "daily_scores",
        "monthly_habits",
    ]
    retry_warehouse = Warehouse.temporary(spark)
    with stop_while_writing(FEATURE_STAGING.name, rows_written=0):
        run_due_jobs(landed, retry_warehouse, FIRST_OF_MARCH)
    assert run_due_jobs(landed, retry_warehouse, FIRST_OF_MARCH) == ["daily_scores"]
    assert run_due_jobs(landed, retry_warehouse, FIRST_OF_MARCH) == []
    for spec in (SCORES, HABITS):
        assert not warehouse.table(spec).read().isEmpty()
        assert_same_rows(
            retry_warehouse.table(spec).read(), warehouse.table(spec).read()
        )
    # Each source row is stored once. If the daily load runs last, it drops that day's rows
    # that arrived before their event date.
    february_df = landed.read(ENGINE, Period.month(date(2024, 2, 1)))
    february_df = february_df.withColumn("local_date", local_date())
    is_early_arrival = (
        "local_date <=> DATE '2024-02-29' AND folder_date < DATE '2024-02-29'"
    )
    assert_same_rows(feed_table(warehouse, ENGINE).read(), february_df)
    assert_same_rows(
        feed_table(retry_warehouse, ENGINE).read(),
        february_df.filter(f"NOT ({is_early_arrival})"),
    )


@pytest.mark.parametrize(
    ("backfill", "spec", "statement"),
    [
        (repairs.backfill_scores, repairs.SCORE_HISTORY, "daily_score_backfill"),
        (repairs.backfill_habits, repairs.HABIT_HISTORY, "monthly_habit_backfill"),
    ],
)
def test_overlapping_backfills_match_full_backfill(
    warehouse, odd_dir, backfill, spec, statement
):
    feeds = read_feeds(warehouse.spark, odd_dir, SCORE_FEEDS)
    table = warehouse.table(spec)
    with stop_while_writing(spec.name, rows_written=3):
        backfill(feeds, table)
    backfill(feeds, table, Period(first=date(2024, 1, 21)))
    backfill(feeds, table, Period(last=date(2024, 1, 24)))
    assert_matches_sql(table.read(), equivalent_sql(statement), odd_dir)


def test_repairs_are_idempotent(spark, warehouse, odd_dir):
    scores = populate_table(warehouse, SCORES, odd_dir)
    staging = warehouse.table(HABIT_STAGING)
    staging.overwrite(read_table(spark, odd_dir, HABITS))
    months = [date(2023, 12, 1), date(2024, 1, 1)]
    for _ in range(2):
        repairs.rescore_late_days(read_feeds(spark, odd_dir, SCORE_FEEDS), scores)
        repairs.refresh_habit_months(
            read_feeds(spark, odd_dir, HABIT_FEEDS), staging, months
        )
    assert_matches_sql(scores.read(), equivalent_sql("late_row_rescore"), odd_dir)
    assert_matches_sql(staging.read(), equivalent_sql("habit_staging_refresh"), odd_dir)


def test_rescore_is_noop_without_late_rows(spark, warehouse, odd_dir):
    scores = populate_table(warehouse, SCORES, odd_dir)
    files_before = list_table_files(scores)
    on_time_feeds = create_feed_dfs(
        spark, {ENGINE: [telemetry_row("VH-A", utc("2024-01-20 23:59"))]}
    )
    assert repairs.rescore_late_days(on_time_feeds, scores) == 0
    assert list_table_files(scores) == files_before


def test_vehicle_state_is_independent_of_merge_order(landed, warehouse, odd_dir):
    table = warehouse.table(latest_state.VEHICLE_STATE)
    for arrival_period in (
        Period(first=date(2024, 2, 1)),
        Period(last=date(2024, 2, 20)),
    ):
        feeds = {
            feed: landed.read(feed, arrival_period) for feed in latest_state.STATE_FEEDS
        }
        latest_state.merge_into_state(feeds, table)
    state_df = latest_state.read_current_state(table)
    assert_matches_sql(state_df, equivalent_sql("vehicle_latest_state"), odd_dir)


def test_validation_accepts_or_quarantines_every_row_unchanged(
    spark, warehouse, odd_dir
):
    source_df = read_table(spark, odd_dir, WARNINGS)
    validate_feeds(odd_dir, warehouse, [WARNINGS])
    quarantined_df = spark.read.parquet(
        f"{warehouse.root.path}/{WARNINGS.name}_quarantine.parquet"
    )
    valid_df = read_table(spark, warehouse.root.path, WARNINGS)
    assert_same_rows(valid_df.unionByName(quarantined_df.drop("status")), source_df)
    reasons = {row.status for row in quarantined_df.collect()}
    assert reasons == {"too_long", "no_timestamp", "no_vehicle"}


def test_validation_fails_if_a_later_file_lacks_a_column(warehouse, tmp_path):
    folder = tmp_path / f"{WARNINGS.name}.parquet"
    folder.mkdir()
    arrow_table = create_arrow_table(
        WARNINGS, [telemetry_row("car", utc("2024-01-20 12:00"), type="ABS")]
    )
    pq.write_table(arrow_table, folder / "a.parquet")
    pq.write_table(arrow_table.drop_columns("type"), folder / "b.parquet")
    with pytest.raises(SchemaError, match="b.parquet: type"):
        validate_feeds(str(tmp_path), warehouse, [WARNINGS])
    assert not warehouse.root.exists()


def test_report_reads_complete_data_after_interrupted_upsert(
    spark, landed, warehouse, odd_dir
):
    populate_table(warehouse, SCORES, odd_dir)
    with stop_while_writing(SCORES.name, rows_written=1):
        run_daily_scores(landed, warehouse, date(2024, 1, 21))
    rows_after_failure = score_rolling_trend(spark, warehouse.root.path).collect()
    assert run_daily_scores(landed, warehouse, date(2024, 1, 21)) > 1
    assert_same_rows(
        score_rolling_trend(spark, warehouse.root.path), rows_after_failure
    )


def test_load_preserves_rows_when_landing_partitions_are_missing(
    spark, landed, warehouse, tmp_path
):
    january = Period.month(date(2024, 1, 1))
    load_feeds(landed, warehouse, [ENGINE], january)
    files_before = list_table_files(feed_table(warehouse, ENGINE))
    partial_landing = Landing(spark, str(tmp_path / "expired"))
    partial_landing.write(ENGINE, landed.read(ENGINE, Period(first=date(2024, 1, 21))))
    for landing in (Landing(spark, landed.root.parent.path), partial_landing):
        with pytest.raises(FileNotFoundError):
            load_feeds(landing, warehouse, [ENGINE], january)
    for period in (ALL_TIME, Period(first=january.first), Period(last=january.last)):
        with pytest.raises(ValueError, match="first and a last day"):
            load_feeds(landed, warehouse, [ENGINE], period)
    load_feeds(landed, warehouse, [ENGINE], Period.day(date(2022, 5, 5)))
    assert (
        files_before and list_table_files(feed_table(warehouse, ENGINE)) == files_before
    )


def test_load_reads_each_source_row_once(spark, landed, warehouse):
    january = Period.month(date(2024, 1, 1))
    read_count = spark.sparkContext.accumulator(0)
    source_df = landed.read(ENGINE, january)
    counting_udf = udf(
        lambda: read_count.add(1) is None, "boolean"
    ).asNondeterministic()
    overwrite_arrivals(
        feed_table(warehouse, ENGINE), source_df.filter(counting_udf()), january
    )
    assert read_count.value == source_df.count()
    assert_same_rows(feed_table(warehouse, ENGINE).read().drop("local_date"), source_df)


def test_rescore_reads_only_partitions_with_affected_days(
    spark, landing, warehouse, monkeypatch
):
    def noon(day):
        return utc(f"2024-01-{day:02} 12:00")

    engine_rows = [telemetry_row("car", noon(day)) for day in range(1, 21)]
    bad_timestamp_row = {**engine_rows[14], "timestamp": utc("1970-01-02 12:00")}
    periodic_rows = [
        telemetry_row("car", noon(12), lag, engine_coolant_temp=85 + lag)
        for lag in (-3, 3)
    ]
    landing.write(ENGINE, create_df(spark, ENGINE, [*engine_rows, bad_timestamp_row]))
    landing.write(PERIODIC, create_df(spark, PERIODIC, periodic_rows))
    scanned_partitions = set()
    original_build_features = repairs.build_features

    def build_features_spy(feeds):
        scanned_partitions.update(
            file.split("/")[-2] for df in feeds.values() for file in df.inputFiles()
        )
        return original_build_features(feeds)

    monkeypatch.setattr(repairs, "build_features", build_features_spy)
    for _ in range(2):
        assert (
            repairs.rescore_landed_days(
                landing, warehouse, Period.day(date(2024, 1, 15))
            )
            == 2
        )
    assert scanned_partitions == {"day=09", "day=12", "day=15"}
    rescored_df = (
        warehouse.table(SCORES)
        .read()
        .select("analysis_date", "engine_coolant_temp_avg")
    )
    assert_same_rows(rescored_df, [(date(2024, 1, 12), 85.0), (date(1970, 1, 2), 0.0)])


def test_non_contiguous_days_are_pushed_down_as_separate_ranges(spark, sample_dir):
    days = [date(1970, 1, 1), date(2024, 1, 20), date(2024, 1, 21), date(2024, 1, 23)]
    df = read_table(spark, sample_dir, ENGINE)
    assert (
        physical_plan(df.filter(is_on_days(days))).count("GreaterThanOrEqual(timestamp")
        == 3
    )
    assert_same_rows(df.filter(is_on_days(days)), df.filter(local_date().isin(days)))

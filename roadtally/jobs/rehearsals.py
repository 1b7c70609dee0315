"""Dry runs of production jobs against a data directory, each in its own temporary warehouse.

A dry run copies the source rows, unchanged, into the landing folders and tables that the job
expects, runs the job, and returns its output. The data directory is never modified. Use a dry run
to preview a job's results before pointing it at the production warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtally.catalog import query
from roadtally.functions.clock import (
    ALL_TIME,
    Period,
    analysis_day,
    analysis_month,
    days_before,
    local_date,
)
from roadtally.jobs import erasure, latest_state, repairs, retention
from roadtally.jobs.loads import feed_table, load_feeds, summarise_stored_days
from roadtally.jobs.scheduled import run_daily_scores, run_due_jobs, run_monthly_habits
from roadtally.session import map_concurrently, new_workspace
from roadtally.sources.extracts import read_feeds, read_table
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import (
    HABIT_COLUMNS,
    HABIT_FEEDS,
    HABIT_STAGING,
    HABITS,
    METRIC_COLUMNS,
    REALTIME,
    SCORE_FEEDS,
    SCORES,
    Feed,
    TableSpec,
)
from roadtally.sources.warehouse import Table, Warehouse


def _set_up_sandbox(
    spark: SparkSession,
    data_dir: str,
    feed_periods: Mapping[Feed, Period],
    *tables: TableSpec,
) -> tuple[Landing, Warehouse]:
    """Copy the given daily folders to a new landing zone and `tables` to a temporary warehouse."""
    landing = Landing(spark, new_workspace(spark))
    warehouse = Warehouse.temporary(spark)

    def copy_table(table: Feed | TableSpec) -> None:
        df = read_table(spark, data_dir, table)
        if table in feed_periods:
            landing.write(
                table, df.filter(feed_periods[table].holds_date("folder_date"))
            )
        else:
            warehouse.table(table).overwrite(df)

    map_concurrently(spark, copy_table, [*feed_periods, *tables])
    return landing, warehouse


def _seed_previous_loads(
    warehouse: Warehouse, data_dir: str, feeds: Iterable[Feed], period: Period
) -> None:
    def seed_feed(feed: Feed) -> None:
        df = read_table(warehouse.spark, data_dir, feed).filter(
            period.holds_date("folder_date")
        )
        feed_table(warehouse, feed).overwrite(df.withColumn("local_date", local_date()))

    map_concurrently(warehouse.spark, seed_feed, feeds)


def _copy_to_warehouse(
    warehouse: Warehouse, data_dir: str, source: Feed | TableSpec
) -> Table:
    """Copy a table into the warehouse. Feeds are partitioned by arrival date."""
    is_feed = isinstance(source, Feed)
    spec = (
        TableSpec(source.name, source.schema, ("folder_date",)) if is_feed else source
    )
    table = warehouse.table(spec)
    table.overwrite(read_table(warehouse.spark, data_dir, source))
    return table


@query
def daily_score_job(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 1, 21)
) -> DataFrame:
    """Run the nightly job and return the score table after its upsert."""
    feed_periods = dict.fromkeys(SCORE_FEEDS, analysis_day(run_date))
    landing, warehouse = _set_up_sandbox(spark, data_dir, feed_periods, SCORES)
    run_daily_scores(landing, warehouse, run_date)
    return warehouse.table(SCORES).read()


@query
def monthly_habit_job(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Run the monthly job and return the habit table after its upsert."""
    feed_periods = dict.fromkeys(HABIT_FEEDS, analysis_month(run_date))
    landing, warehouse = _set_up_sandbox(spark, data_dir, feed_periods, HABITS)
    run_monthly_habits(landing, warehouse, run_date)
    return warehouse.table(HABITS).read()


@query
def month_start_run(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Run both jobs on one warehouse and return each vehicle's latest score and monthly habits."""
    day = analysis_day(run_date)
    month = analysis_month(run_date)
    feed_periods = dict.fromkeys(SCORE_FEEDS, day) | dict.fromkeys(HABIT_FEEDS, month)
    landing, warehouse = _set_up_sandbox(spark, data_dir, feed_periods, SCORES, HABITS)
    run_due_jobs(landing, warehouse, run_date)
    scores_df = warehouse.table(SCORES).read(day).select("vehicle_id", "final_score")
    habits_df = warehouse.table(HABITS).read(month).select("vehicle_id", *HABIT_COLUMNS)
    return scores_df.join(habits_df, "vehicle_id", "full")


@query
def daily_load(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 20)
) -> DataFrame:
    """Load a day twice on top of earlier loads to simulate a retry, and summarise stored days."""
    landing, warehouse = _set_up_sandbox(
        spark, data_dir, dict.fromkeys(SCORE_FEEDS, Period.day(day))
    )
    _seed_previous_loads(warehouse, data_dir, SCORE_FEEDS, days_before(day))
    for _ in range(2):
        load_feeds(landing, warehouse, SCORE_FEEDS, Period.day(day))
    return summarise_stored_days(warehouse, SCORE_FEEDS)


@query
def monthly_load(
    spark: SparkSession, data_dir: str, first_unloaded_day: date = date(2024, 2, 15)
) -> DataFrame:
    """Reload a month partially covered by daily loads, and summarise stored days."""
    month = Period.month(first_unloaded_day)
    landing, warehouse = _set_up_sandbox(
        spark, data_dir, dict.fromkeys(HABIT_FEEDS, month)
    )
    _seed_previous_loads(
        warehouse, data_dir, HABIT_FEEDS, days_before(first_unloaded_day)
    )
    load_feeds(landing, warehouse, HABIT_FEEDS, month)
    return summarise_stored_days(warehouse, HABIT_FEEDS)


@query
def daily_score_backfill(
    spark: SparkSession, data_dir: str, days: Period = ALL_TIME
) -> DataFrame:
    """Backfill daily scores for all vehicles in a single run."""
    table = Warehouse.temporary(spark).table(repairs.SCORE_HISTORY)
    repairs.backfill_scores(read_feeds(spark, data_dir, SCORE_FEEDS), table, days)
    return table.read()


@query
def monthly_habit_backfill(
    spark: SparkSession, data_dir: str, months: Period = ALL_TIME
) -> DataFrame:
    """Backfill monthly habits for all vehicles in a single run."""
    table = Warehouse.temporary(spark).table(repairs.HABIT_HISTORY)
    repairs.backfill_habits(read_feeds(spark, data_dir, HABIT_FEEDS), table, months)
    return table.read()


@query
def habit_staging_refresh(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = (date(2023, 12, 1), date(2024, 1, 1)),
) -> DataFrame:
    """Rebuild the given months in a staging copy of the habit table."""
    staging = Warehouse.temporary(spark).table(HABIT_STAGING)
    staging.overwrite(read_table(spark, data_dir, HABITS))
    repairs.refresh_habit_months(
        read_feeds(spark, data_dir, HABIT_FEEDS), staging, months
    )
    return staging.read()


@query
def late_row_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the vehicle-days with late-arriving rows and return the updated score table."""
    table = Warehouse.temporary(spark).table(SCORES)
    table.overwrite(read_table(spark, data_dir, SCORES))
    repairs.rescore_late_days(read_feeds(spark, data_dir, SCORE_FEEDS), table)
    return table.read()


@query
def stored_score_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current scoring rules to a copy of the stored metrics."""
    scores_df = repairs.recompute_scores(read_table(spark, data_dir, SCORES))
    return (
        Warehouse.temporary(spark)
        .save("vehicle_score_rescored", scores_df)
        .drop(*METRIC_COLUMNS)
    )


@query
def vehicle_latest_state(
    spark: SparkSession, data_dir: str, second_delivery: date = date(2024, 2, 15)
) -> DataFrame:
    """Build the vehicle state from the earlier folders, then merge in the later ones."""
    feeds = read_feeds(spark, data_dir, latest_state.STATE_FEEDS)
    table = Warehouse.temporary(spark).table(latest_state.VEHICLE_STATE)
    for arrival_period in (days_before(second_delivery), Period(first=second_delivery)):
        latest_state.merge_into_state(feeds, table, arrival_period)
    return latest_state.read_current_state(table)


@query
def telemetry_retention(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2024, 2, 27), date(2024, 3, 5), date(2024, 3, 5)),
    keep_days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Run retention on each date and return hourly summaries of archived and retained readings."""
    warehouse = Warehouse.temporary(spark)
    readings = _copy_to_warehouse(warehouse, data_dir, REALTIME)
    archive = warehouse.table(retention.ARCHIVE)
    for run_date in run_dates:
        retention.archive_expired(readings, archive, run_date, keep_days)

    def summarise(totals_df: DataFrame, archived: bool) -> DataFrame:
        return retention.hourly_summaries(totals_df).select(
            lit(archived).alias("archived"), "*"
        )

    retained_df = retention.hourly_totals(readings.read())
    return summarise(archive.read(), True).unionByName(summarise(retained_df, False))


@query
def departed_vehicle_erasure(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 3, 5),
    silent_days: int = erasure.INACTIVITY_DAYS,
) -> DataFrame:
    """Erase inactive vehicles from copies of all tables, and count erased and remaining rows."""
    warehouse = Warehouse.temporary(spark)
    map_concurrently(
        spark, partial(_copy_to_warehouse, warehouse, data_dir), erasure.ERASED_TABLES
    )
    erased_df = erasure.erase_departed(warehouse, run_date, silent_days, allow_all=True)
    remaining_df = erasure.summarise_remaining_partitions(warehouse)
    return erased_df.join(remaining_df, ["source", "slice_date"], "left").fillna(0)

"""The command line: one subcommand per job, for a scheduler or a person to call."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadtally.catalog import all_queries
from roadtally.functions.clock import ALL_TIME, Period
from roadtally.jobs import (
    erasure,
    intake,
    latest_state,
    loads,
    repairs,
    retention,
    scheduled,
)
from roadtally.plans.sketches import activity
from roadtally.session import build_session
from roadtally.sources.extracts import read_feeds
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import (
    ACCELERATIONS,
    ALL_FEEDS,
    COLLISIONS,
    ENGINE,
    HABIT_FEEDS,
    HABIT_STAGING,
    HABITS,
    REALTIME,
    SCORE_FEEDS,
    SCORES,
    WARNINGS,
    Feed,
)
from roadtally.sources.warehouse import Warehouse
from roadtally.streaming import (
    alerts,
    driving_sessions,
    fault_codes,
    ingest,
    live_scores,
)
from roadtally.streaming.gate import StreamJob, start_stream
from roadtally.streaming.site import StreamSite, await_all

_STREAM_JOBS = (
    StreamJob("ingest", SCORE_FEEDS, ingest.start_ingest),
    StreamJob(
        "deduplicate", [ACCELERATIONS], ingest.start_deduplication, needs_order=True
    ),
    StreamJob("daily-scores", SCORE_FEEDS, live_scores.start_daily_scores),
    StreamJob("monthly-habits", HABIT_FEEDS, live_scores.start_monthly_habits),
    StreamJob("driving-sessions", [REALTIME], driving_sessions.start_driving_sessions),
    StreamJob(
        "acceleration-bursts",
        [ACCELERATIONS],
        alerts.start_burst_alerts,
        needs_order=True,
    ),
    StreamJob(
        "collision-alerts",
        [COLLISIONS, WARNINGS],
        alerts.start_collision_alerts,
        needs_order=True,
    ),
    StreamJob(
        "fault-codes", [ENGINE], fault_codes.start_fault_code_changes, needs_order=True
    ),
)
STREAMS = {job.name: job for job in _STREAM_JOBS}


class Invocation:
    """A command's options and what they stand for. Spark starts when it is first needed."""

    def __init__(self, options: Namespace) -> None:
        self.options = options

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.options.landing)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def period(self) -> Period:
        return Period(self.options.first, self.options.last)

    def landed(
        self, feeds: Iterable[Feed], arrivals: Period = ALL_TIME
    ) -> dict[Feed, DataFrame]:
        return {feed: self.landing.read(feed, arrivals) for feed in feeds}


def _run(call: Invocation) -> None:
    """Run the jobs that are due on a date: scores every day, habits on the first of a month."""
    job = scheduled.JOBS.get(call.options.job, scheduled.run_due_jobs)
    job(call.landing, call.warehouse, call.options.date)


def _load(call: Invocation) -> None:
    """Load the day folders of a period into the warehouse's telemetry tables."""
    feeds = [
        feed
        for feed in ALL_FEEDS
        if not call.options.feed or feed.name in call.options.feed
    ]
    loads.load_feeds(call.landing, call.warehouse, feeds, call.period)


def _backfill_scores(call: Invocation) -> None:
    """Score the days of a period from all their rows, into the score history."""
    table = call.warehouse.table(repairs.SCORE_HISTORY)
    repairs.backfill_scores(call.landed(SCORE_FEEDS), table, call.period)
    if call.options.deliver:
        repairs.deliver(table, call.warehouse.table(SCORES), call.period)


def _backfill_habits(call: Invocation) -> None:
    """Derive the habits of a period's months from all their rows, into the habit history."""
    table = call.warehouse.table(repairs.HABIT_HISTORY)
    repairs.backfill_habits(call.landed(HABIT_FEEDS), table, call.period)
    if call.options.deliver:
        repairs.deliver(table, call.warehouse.table(HABITS), call.period.whole_months())


def _refresh_habits(call: Invocation) -> None:
    """Rebuild chosen months of the habit staging table."""
    table = call.warehouse.table(HABIT_STAGING)
    repairs.refresh_habit_months(call.landed(HABIT_FEEDS), table, call.options.months)


def _rescore(call: Invocation) -> None:
    """Correct the scores of the vehicle-days whose late rows arrived during a period."""
    repairs.rescore_landed_days(call.landing, call.warehouse, call.period)


def _merge_state(call: Invocation) -> None:
    """Merge the day folders of a period into the table of each vehicle's latest state."""
    feeds = call.landed(latest_state.STATE_FEEDS, call.period)
    latest_state.merge_into_state(
        feeds, call.warehouse.table(latest_state.VEHICLE_STATE)
    )


def _sketch_activity(call: Invocation) -> None:
    """Store a period's daily sketches of active vehicles, and print the estimate for all of it."""
    table = call.warehouse.table(activity.DAILY_ACTIVITY)
    activity.write_activity_sketches(call.landing.read(REALTIME), table, call.period)
    print(activity.estimate_active_vehicles(table.read(), call.period))


def _archive(call: Invocation) -> None:
    """Move expired realtime readings into the archive of hourly summaries."""
    tables = loads.feed_table(call.warehouse, REALTIME), call.warehouse.table(
        retention.ARCHIVE
    )
    count = retention.archive_expired(
        *tables, call.options.date, call.options.keep_days
    )
    print(f"Archived {count} readings.")


def _erase_departed(call: Invocation) -> None:
    """Erase the telemetry, scores and habits of vehicles that have fallen silent, for good."""
    options = call.options
    report = erasure.erase_departed(
        call.warehouse, options.date, options.silent_days, options.allow_all
    )
    report.groupBy("source").sum("erased_rows").show(truncate=False)


def _stream(call: Invocation) -> None:
    """Follow the landing folders with a stream. Without an interval it catches up and ends."""
    site = StreamSite(
        call.landing, call.warehouse, call.options.interval, call.options.max_files
    )
    await_all([start_stream(site, STREAMS[call.options.name])])


def _validate(call: Invocation) -> None:
    """Split a data folder's telemetry into accepted and quarantined rows."""
    counts = intake.validate_feeds(call.options.data, call.warehouse)
    counts.groupBy("source").pivot("status").sum("row_count").show(truncate=False)


def _export(call: Invocation) -> None:
    """Lay out a data folder's telemetry as day folders."""
    feeds = read_feeds(call.spark, call.options.data, ALL_FEEDS)
    intake.export_feeds(feeds, call.landing, call.period)


def _query(call: Invocation) -> None:
    """Run a named query on a data folder or a warehouse, and show or store its result."""
    function = all_queries()[call.options.name]
    storage = {}
    if call.options.warehouse:
        if "warehouse" not in inspect.signature(function).parameters:
            raise ValueError(
                f"{call.options.name} keeps no table or model; use --output."
            )
        storage["warehouse"] = call.warehouse
    result = function(call.spark, call.options.data, **storage)
    if call.options.output:
        result.write.parquet(call.options.output)
    else:
        result.show(truncate=False)


def _list(call: Invocation) -> None:
    """List the named queries."""
    for name, function in all_queries().items():
        print(f"{name:28} {function.__doc__.splitlines()[0]}")


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="roadtally", description="Analytics on connected-car telemetry."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add(action: Callable, *folders: str, period: bool = False) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if period:
            is_closed = action is _load
            for flag, end in ("--from", "first"), ("--to", "last"):
                meaning = f"{end} day" if is_closed else f"{end} day; default: open"
                command.add_argument(
                    flag, dest=end, required=is_closed, help=meaning, **day
                )
        return command

    run = add(_run, "landing", "warehouse")
    run.add_argument(
        "--date", required=True, help="run date; the day before is analysed", **day
    )
    run.add_argument(
        "--job", choices=scheduled.JOBS, help="run only this, even if already done"
    )

    load = add(_load, "landing", "warehouse", period=True)
    load.add_argument(
        "--feed", action="append", choices=[feed.name for feed in ALL_FEEDS]
    )

    for action in (_backfill_scores, _backfill_habits):
        backfill = add(action, "landing", "warehouse", period=True)
        backfill.add_argument(
            "--deliver", action="store_true", help="upsert the result as well"
        )

    for action in (_rescore, _merge_state, _sketch_activity):
        add(action, "landing", "warehouse", period=True)
    add(_refresh_habits, "landing", "warehouse").add_argument(
        "months", nargs="+", **day
    )

    archive = add(_archive, "warehouse")
    erase = add(_erase_departed, "warehouse")
    for command in (archive, erase):
        command.add_argument("--date", required=True, help="run date", **day)
    archive.add_argument("--keep-days", type=int, default=retention.RETENTION_DAYS)
    erase.add_argument("--silent-days", type=int, default=erasure.INACTIVITY_DAYS)
    erase.add_argument(
        "--allow-all", action="store_true", help="even if no vehicle would stay"
    )

    stream = add(_stream, "landing", "warehouse")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--interval", help="time between batches, such as '10 minutes'")
    stream.add_argument("--max-files", type=int, default=1000, help="files per batch")

    add(_validate, "data", "warehouse")
    add(_export, "data", "landing", period=True)

    named = add(_query, "data")
    named.add_argument("name", choices=all_queries(), metavar="NAME")
    named.add_argument(
        "--output", metavar="FOLDER", help="a new folder to write Parquet to"
    )
    named.add_argument(
        "--warehouse", metavar="FOLDER", help="where to keep its table or model"
    )
    add(_list)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command in `arguments`, by default those of the process."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(Invocation(options))

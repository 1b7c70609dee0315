"""The nightly score job, the monthly habit job, and the entry point that runs whichever is due."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from roadtally.functions.clock import analysis_day, analysis_month
from roadtally.jobs.loads import load_feeds, read_loaded_partitions
from roadtally.plans.scoring.features import build_features
from roadtally.plans.scoring.habits import build_habits
from roadtally.plans.scoring.scores import score_features
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import (
    FEATURE_STAGING,
    HABIT_FEEDS,
    HABIT_STAGING,
    HABITS,
    SCORE_FEEDS,
    SCORES,
)
from roadtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Job = Callable[[Landing, Warehouse, date], int]


class JobsFailedError(RuntimeError):
    """Raised when one or more due jobs fail. `errors` maps job names to their exceptions."""

    def __init__(self, errors: dict[str, Exception]) -> None:
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = errors


def run_daily_scores(landing: Landing, warehouse: Warehouse, run_date: date) -> int:
    """Load the day before `run_date`, stage its features and upsert its scores.

    Returns the number of vehicles scored. Rows with a null vehicle id are staged but not upserted.
    """
    day = analysis_day(run_date)
    load_feeds(landing, warehouse, SCORE_FEEDS, day)
    staging = warehouse.table(FEATURE_STAGING)
    staging.overwrite(
        build_features(read_loaded_partitions(warehouse, SCORE_FEEDS, day))
    )
    scores_df = score_features(staging.read().filter("vehicle_id IS NOT NULL"))
    row_count = warehouse.table(SCORES).upsert(scores_df)
    log.info("Scored %d vehicles for %s.", row_count, day.first)
    return row_count


def run_monthly_habits(landing: Landing, warehouse: Warehouse, run_date: date) -> int:
    """Load the month containing the day before `run_date`, stage its habits and upsert them.

    Returns the number of vehicles upserted. Other months in the staging table are unchanged.
    """
    month = analysis_month(run_date)
    load_feeds(landing, warehouse, HABIT_FEEDS, month)
    staging = warehouse.table(HABIT_STAGING)
    habits_df = build_habits(read_loaded_partitions(warehouse, HABIT_FEEDS, month))
    staging.replace(habits_df, analysis_month=month)
    row_count = warehouse.table(HABITS).upsert(
        staging.read(month).filter("vehicle_id IS NOT NULL")
    )
    log.info(
        "Derived the habits of %d vehicles for the month of %s.", row_count, month.first
    )
    return row_count


JOBS: dict[str, Job] = {
    "daily_scores": run_daily_scores,
    "monthly_habits": run_monthly_habits,
}


def due_jobs(run_date: date) -> list[str]:
    """Return the job names due on `run_date`: scores daily, habits on the first of the month."""
    return ["daily_scores", "monthly_habits"] if run_date.day == 1 else ["daily_scores"]


def run_due_jobs(landing: Landing, warehouse: Warehouse, run_date: date) -> list[str]:
    """Run the jobs due on `run_date` that have not yet succeeded for it; return their names.

    The jobs reload the same telemetry tables, so they run sequentially. A failure does not block
    the next job, and calling again retries only the failed jobs.
    """
    marker_dir = warehouse.meta / "runs" / run_date.isoformat()
    succeeded, errors = [], {}
    for name in due_jobs(run_date):
        if (marker_dir / name).exists():
            continue
        try:
            row_count = JOBS[name](landing, warehouse, run_date)
        except Exception as error:
            log.exception("%s failed for run date %s.", name, run_date)
            errors[name] = error
        else:
            marker_dir.add_note(name, f"{row_count} rows delivered\n")
            succeeded.append(name)
    if errors:
        raise JobsFailedError(errors) from next(iter(errors.values()))
    return succeeded

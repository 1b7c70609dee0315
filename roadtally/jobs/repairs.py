"""Jobs that reprocess historical data for backfills, late-arriving rows and scoring rule changes.

Each handles any number of days in one Spark job, instead of replaying the nightly runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from roadtally.functions.clock import (
    ALL_TIME,
    Period,
    arrival_lag_days,
    local_date,
    is_on_days,
)
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.operators.reshape import union_by_name
from roadtally.plans.scoring.features import (
    MISSING_DEFAULTS,
    VEHICLE_DAY,
    build_features,
)
from roadtally.plans.scoring.habits import build_habits
from roadtally.plans.scoring.scores import score_features, with_scores
from roadtally.session import materialise
from roadtally.sources.landing import Landing
from roadtally.sources.landing_days import LANDING_DAYS, read_days, update_day_index
from roadtally.sources.schemas import (
    HABITS,
    METRIC_COLUMNS,
    SCORE_COLUMNS,
    SCORE_FEEDS,
    SCORES,
    Feed,
)
from roadtally.sources.warehouse import Table, Warehouse

# Backfills retain the results for null vehicle ids, which the published tables do not allow.
SCORE_HISTORY = replace(SCORES, name="vehicle_score_history")
HABIT_HISTORY = replace(HABITS, name="driving_habit_history")


def backfill_scores(
    feeds: Mapping[Feed, DataFrame], table: Table, days: Period = ALL_TIME
) -> None:
    """Recompute and overwrite the scores for `days` from `feeds`, regardless of arrival date."""
    scores_df = score_features(
        build_features(_filter_feeds(feeds, days.holds_timestamp()))
    )
    table.replace(scores_df, analysis_date=days)


def backfill_habits(
    feeds: Mapping[Feed, DataFrame], table: Table, months: Period = ALL_TIME
) -> None:
    """Recompute and overwrite the habits for every month that overlaps the period."""
    months = months.whole_months()
    table.replace(
        build_habits(_filter_feeds(feeds, months.holds_timestamp())),
        analysis_month=months,
    )


def deliver(source: Table, target: Table, period: Period) -> int:
    """Upsert a period's staged or backfilled rows that have a vehicle id; return the row count."""
    return target.upsert(source.read(period).filter("vehicle_id IS NOT NULL"))


def refresh_habit_months(
    feeds: Mapping[Feed, DataFrame], table: Table, months: Iterable[date]
) -> None:
    """Rebuild the given months, which need not be contiguous. Months without trips are cleared."""
    month_starts = {month.replace(day=1) for month in months}
    conditions = (Period.month(day).holds_timestamp() for day in sorted(month_starts))
    filtered_feeds = _filter_feeds(feeds, reduce(or_, conditions, lit(False)))
    table.replace(build_habits(filtered_feeds), analysis_month=month_starts)


def rescore_late_days(
    feeds: Mapping[Feed, DataFrame], table: Table, arrival_period: Period = ALL_TIME
) -> int:
    """Rescore the vehicle-days that received late rows in `arrival_period`; return their count.

    Scores are recomputed from all matching rows in `feeds`, regardless of arrival date.
    """
    return _rescore(feeds, arrival_period, lambda days: feeds, table)


def rescore_landed_days(
    landing: Landing, warehouse: Warehouse, arrival_period: Period
) -> int:
    """Like `rescore_late_days`, but read only the landing folders that contain an affected day.

    The warehouse maintains an index of the days in each folder. The first call builds it by
    scanning the timestamps in all folders.
    """

    def read_feeds_for_days(days: list[date]) -> Mapping[Feed, DataFrame]:
        day_index = warehouse.table(LANDING_DAYS)
        update_day_index(landing, day_index, SCORE_FEEDS, changed=arrival_period)
        return read_days(landing, day_index, SCORE_FEEDS, days)

    incoming_feeds = {feed: landing.read(feed, arrival_period) for feed in SCORE_FEEDS}
    return _rescore(
        incoming_feeds, arrival_period, read_feeds_for_days, warehouse.table(SCORES)
    )


def _rescore(
    incoming_feeds: Mapping[Feed, DataFrame],
    arrival_period: Period,
    read_feeds_for_days: Callable[[list[date]], Mapping[Feed, DataFrame]],
    table: Table,
) -> int:
    is_late = (
        has_vehicle_and_timestamp()
        & arrival_period.holds_date("folder_date")
        & (arrival_lag_days() > 0)
    )
    affected_df = materialise(
        union_by_name(
            df.select("vehicle_id", local_date().alias("analysis_date"))
            for df in _filter_feeds(incoming_feeds, is_late).values()
        ).distinct()
    )
    days = [day for (day,) in affected_df.select("analysis_date").distinct().collect()]
    if not days:
        return 0
    features_df = build_features(
        _filter_feeds(read_feeds_for_days(days), is_on_days(days))
    )
    return table.upsert(
        score_features(features_df.join(affected_df, VEHICLE_DAY, "left_semi"))
    )


def recompute_scores(stored: DataFrame) -> DataFrame:
    """Rescore stored metrics with the current rules, adding a `previous_final_score` column.

    The metrics are returned unchanged. Brake pressure is not stored, so its default is used.
    """
    rescored_df = with_scores(
        stored.withColumns(
            {
                "stored": struct(*METRIC_COLUMNS),
                "previous_final_score": col("final_score"),
                "brake_pressure": lit(float(MISSING_DEFAULTS["brake_pressure"])),
            }
        )
    )
    return rescored_df.select(
        *VEHICLE_DAY, "stored.*", "previous_final_score", *SCORE_COLUMNS
    )


def _filter_feeds(
    feeds: Mapping[Feed, DataFrame], condition: Column
) -> dict[Feed, DataFrame]:
    return {feed: df.filter(condition) for feed, df in feeds.items()}

"""Incrementally update daily scores and monthly habits as telemetry arrives.

Both streams reuse the batch jobs' logic. A row must update its day however late it arrives, so
there is no watermark. The state holds one small row of running totals per vehicle-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import StreamingQuery

from roadtally.plans.scoring.features import build_streaming_features
from roadtally.plans.scoring.habits import (
    VEHICLE_DAY,
    aggregate_daily_totals,
    aggregate_monthly_habits,
)
from roadtally.plans.scoring.scores import score_features
from roadtally.session import materialise
from roadtally.sources.schemas import (
    HABIT_FEEDS,
    HABITS,
    SCORE_FEEDS,
    SCORES,
    TableSpec,
)
from roadtally.streaming.site import StreamSite


def start_daily_scores(site: StreamSite) -> list[StreamingQuery]:
    """Upsert scores for the vehicle-days affected by each micro-batch."""
    features_df = build_streaming_features(
        {feed: site.all_rows(feed) for feed in SCORE_FEEDS}
    )
    return [site.upsert(score_features(features_df), site.warehouse.table(SCORES))]


def start_monthly_habits(site: StreamSite) -> list[StreamingQuery]:
    """Upsert habits for the vehicle-months affected by each micro-batch.

    Habits require chained aggregations, which a stream cannot update in one step. The stream
    maintains daily totals, and each affected month is recomputed from at most 31 stored days.
    """
    feed_dfs = {
        feed: site.all_rows(feed).filter("vehicle_id IS NOT NULL")
        for feed in HABIT_FEEDS
    }
    totals_df = aggregate_daily_totals(feed_dfs).withColumn(
        "analysis_month", trunc("local_date", "month")
    )
    daily_table = site.warehouse.table(
        TableSpec(
            "driving_totals_daily",
            totals_df.schema,
            HABITS.partition_by,
            tuple(VEHICLE_DAY),
        )
    )
    habits_table = site.warehouse.table(HABITS)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialise(batch_df)
        daily_table.upsert(updates_df)
        months = {
            month
            for (month,) in updates_df.select("analysis_month").distinct().collect()
        }
        habits_table.upsert(
            aggregate_monthly_habits(
                daily_table.read(months).join(updates_df, list(HABITS.key), "semi")
            )
        )

    return [site.maintain(totals_df, habits_table, upsert_batch)]

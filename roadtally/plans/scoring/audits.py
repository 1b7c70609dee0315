"""Read-only audits that reconcile delivered scores with scores recomputed from all telemetry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit, struct, when

from roadtally.catalog import query
from roadtally.functions.clock import arrival_lag_days
from roadtally.functions.numeric import finite
from roadtally.plans.scoring.features import VEHICLE_DAY, build_features
from roadtally.plans.scoring.scores import score_features
from roadtally.sources.extracts import read_feeds, read_table
from roadtally.sources.schemas import SCORE_FEEDS, SCORES, Feed


def audit_scores(
    delivered_scores: DataFrame, feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Compare `delivered_scores` with final scores recomputed from all rows in `feeds`, per day.

    A score is `missing` if it was expected but not delivered, and `unsupported` if it was delivered
    but has no matching engine row. Error metrics are absolute errors over the `differing` scores.
    """

    def select_final_scores(scores: DataFrame, alias: str) -> DataFrame:
        valid_df = scores.filter("vehicle_id IS NOT NULL")
        score_struct = struct(finite("final_score").alias("score"))
        return valid_df.select(*VEHICLE_DAY, score_struct.alias(alias))

    expected_scores = select_final_scores(score_features(build_features(feeds)), "due")
    return _compare_scores(
        expected_scores.join(
            select_final_scores(delivered_scores, "delivered"), VEHICLE_DAY, "full"
        )
    )


def audit_nightly_scores(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Apply the `audit_scores` comparison to nightly runs, which only see same-day arrivals.

    Only days with a delivered score are reported, so invalid timestamps do not add spurious days.
    Each feed is read once, and on-time rows contribute to both the nightly and expected scores.
    """
    on_time_flags = when(arrival_lag_days() == 0, lit([False, True]))
    is_nightly = explode(on_time_flags.otherwise(lit([False])))
    tagged_feeds = {
        feed: df.withColumn("is_nightly", is_nightly).withColumn(
            "vehicle_id", struct("vehicle_id", "is_nightly")
        )
        for feed, df in feeds.items()
    }
    score_struct = struct(finite("final_score").alias("score"))
    paired_scores = (
        score_features(build_features(tagged_feeds))
        .select("vehicle_id.*", "analysis_date", "final_score")
        .filter("vehicle_id IS NOT NULL")
        .groupBy(*VEHICLE_DAY)
        .agg(
            F.max(when(col("is_nightly"), score_struct)).alias("delivered"),
            F.max(when(~col("is_nightly"), score_struct)).alias("due"),
        )
    )
    return (
        _compare_scores(paired_scores)
        .filter("matching + differing > 0")
        .drop("unsupported")
    )


def _compare_scores(paired_scores: DataFrame) -> DataFrame:
    both_present = "due IS NOT NULL AND delivered IS NOT NULL"
    return (
        paired_scores.withColumn(
            "error", expr("nullif(abs(delivered.score - due.score), 0)")
        )
        .groupBy("analysis_date")
        .agg(
            expr("count_if(delivered.score = due.score) AS matching"),
            expr(
                f"count_if({both_present} AND NOT delivered.score <=> due.score) AS differing"
            ),
            expr("count_if(delivered IS NULL) AS missing"),
            expr("count_if(due IS NULL) AS unsupported"),
            avg("error").alias("mean_error"),
            F.max("error").alias("max_error"),
        )
    )


@query
def score_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's stored scores that are stale, missing or without telemetry."""
    feeds = read_feeds(spark, data_dir, SCORE_FEEDS)
    return audit_scores(read_table(spark, data_dir, SCORES), feeds)


@query
def nightly_score_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the nightly score error caused by rows that do not arrive on their event date."""
    return audit_nightly_scores(read_feeds(spark, data_dir, SCORE_FEEDS))

"""Reports that break down stored scores and compare them with collisions and warning lights."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    max_by,
    struct,
    trunc,
)

from roadtally.catalog import query
from roadtally.functions.clock import Period, days_before, days_from, local_month
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.numeric import all_finite, finite
from roadtally.operators.reshape import union_by_name
from roadtally.plans.scoreboard.trends import score_band
from roadtally.plans.scoring.scores import COMPONENT_NAMES, COMPONENTS
from roadtally.sources.extracts import read_table, read_tables
from roadtally.sources.schemas import (
    COLLISIONS,
    HABIT_COLUMNS,
    HABITS,
    SCORES,
    WARNINGS,
)
from roadtally.sources.warehouse import Warehouse

# Length of the follow-up period used to validate a score against incidents.
OUTCOME_DAYS = 30

_VEHICLE_MONTH = ["vehicle_id", "analysis_month"]


def losses_by_component(scores: DataFrame) -> DataFrame:
    """Compute mean final-score points lost and days ranked lowest per vehicle, month and component."""
    component_losses = (
        struct(
            lit(component.name).alias("component"),
            count("*").alias("scored_days"),
            avg(component.weight * (100 - col(component.name))).alias(
                "mean_points_lost"
            ),
            count_if(col(component.name) == col("weakest")).alias("weakest_days"),
        )
        for component in COMPONENTS
    )
    return (
        scores.filter(all_finite(COMPONENT_NAMES))
        .withColumn("weakest", least(*COMPONENT_NAMES))
        .groupBy("vehicle_id", trunc("analysis_date", "month").alias("analysis_month"))
        .agg(array(*component_losses).alias("losses"))
        .select(*_VEHICLE_MONTH, inline("losses"))
    )


def build_monthly_report(
    scores: DataFrame, habits: DataFrame, collisions: DataFrame, warnings: DataFrame
) -> DataFrame:
    """Return one row per vehicle-month present in any input table.

    Uses a union and a single aggregation to avoid three outer joins.
    """
    daily_scores = scores.select(
        "vehicle_id",
        "analysis_date",
        trunc("analysis_date", "month").alias("analysis_month"),
        finite("final_score").alias("score"),
    )
    incidents = _union_incidents(collisions, warnings).withColumn(
        "analysis_month", local_month()
    )
    return (
        union_by_name([daily_scores, habits, incidents])
        .groupBy(*_VEHICLE_MONTH)
        .agg(
            count("score").alias("scored_days"),
            avg("score").alias("mean_score"),
            expr(
                "max_by(score, analysis_date) FILTER (WHERE score IS NOT NULL) AS last_score"
            ),
            *(F.max(name).alias(name) for name in HABIT_COLUMNS),
            count("collision").alias("collisions"),
            count("warning").alias("warnings"),
        )
    )


def incidents_by_band(
    scores: DataFrame, collisions: DataFrame, warnings: DataFrame, outcome: Period
) -> DataFrame:
    """Count incidents in the `outcome` period, grouped by each vehicle's latest prior score band."""
    prior_bands = (
        scores.withColumn("band", score_band())
        .filter(
            days_before(outcome.first).holds_date("analysis_date")
            & col("band").isNotNull()
        )
        .select("vehicle_id", "analysis_date", "band")
    )
    return (
        union_by_name(
            [
                prior_bands,
                _union_incidents(collisions, warnings).filter(
                    outcome.holds_timestamp()
                ),
            ]
        )
        .groupBy("vehicle_id")
        .agg(
            max_by("band", "analysis_date").alias("score_band"),
            count("collision").alias("collided"),
            count("warning").alias("warned"),
        )
        .filter("score_band IS NOT NULL")
        .groupBy("score_band")
        .agg(
            count("*").alias("vehicles"),
            F.sum("collided").alias("collisions"),
            F.sum("warned").alias("warnings"),
            expr("count_if(collided > 0) AS vehicles_with_collision"),
            expr("count_if(warned > 0) AS vehicles_with_warning"),
            expr("count_if(collided > 0) / count(*) AS collision_share"),
        )
    )


def _union_incidents(collisions: DataFrame, warnings: DataFrame) -> DataFrame:
    return union_by_name(
        [
            collisions.selectExpr("vehicle_id", "timestamp", "true AS collision"),
            warnings.selectExpr("vehicle_id", "timestamp", "true AS warning"),
        ]
    ).filter(has_vehicle_and_timestamp())


@query
def score_loss_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each vehicle's monthly score loss by component."""
    return losses_by_component(read_table(spark, data_dir, SCORES))


@query
def monthly_vehicle_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save a monthly summary of each vehicle's scores, habits, collisions and warnings."""
    tables = read_tables(spark, data_dir, SCORES, HABITS, COLLISIONS, WARNINGS)
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.save("vehicle_report_monthly", build_monthly_report(*tables))


@query
def score_versus_incidents(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 15)
) -> DataFrame:
    """Backtest the score by counting the next 30 days' collisions and warnings per score band."""
    tables = read_tables(spark, data_dir, SCORES, COLLISIONS, WARNINGS)
    return incidents_by_band(*tables, outcome=days_from(cutoff, OUTCOME_DAYS))

"""Break down score deductions by rule, per vehicle and across the fleet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if, expr, struct, trunc

from roadtally.catalog import query
from roadtally.plans.scoring.features import (
    MISSING_DEFAULTS,
    VEHICLE_DAY,
    build_measured_features,
    with_missing_defaults,
)
from roadtally.plans.scoring.scores import COMPONENTS, INVALID_VALUE_DEFAULTS
from roadtally.sources.extracts import read_feeds
from roadtally.sources.schemas import SCORE_FEEDS, Feed


def apply_rules(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Evaluate the scoring rules, returning one row per vehicle-day and rule.

    `scored_value` is the rule's input, and `defaulted` flags inputs that were imputed rather than
    measured. `points_lost` is in final-score points and, apart from rounding, sums to 100 minus the
    final score for each vehicle-day.
    """
    outcome_structs = ", ".join(
        f"struct('{component.name}' AS component, '{rule.metric}' AS metric,"
        f" double({rule.metric}) AS scored_value,"
        f" NOT {rule.metric} <=> measured.{rule.metric} AS defaulted,"
        f" {rule.points_sql()} AS rule_points,"
        f" {component.weight * rule.weight / component.rule_weight}D AS share)"
        for component in COMPONENTS
        for rule in component.rules
    )
    features = build_measured_features(feeds).filter("vehicle_id IS NOT NULL")
    return (
        with_missing_defaults(
            features.withColumn("measured", struct(*MISSING_DEFAULTS))
        )
        .fillna(INVALID_VALUE_DEFAULTS)
        .selectExpr(*VEHICLE_DAY, f"inline(array({outcome_structs}))")
        .withColumn("points_lost", expr("(100 - rule_points) * share"))
        .drop("share")
    )


def summarise_rule_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate `apply_rules` output into penalty and default counts per month and rule."""
    month = trunc("analysis_date", "month").alias("analysis_month")
    return outcomes.groupBy(month, "component", "metric").agg(
        count("*").alias("vehicle_days"),
        count_if("defaulted").alias("defaulted_days"),
        expr("count_if(rule_points < 100) AS penalised_days"),
        expr("count_if(rule_points = 0) AS zero_point_days"),
        avg("points_lost").alias("mean_points_lost"),
    )


@query
def score_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the penalised metrics and points deducted for each vehicle and day."""
    return apply_rules(read_feeds(spark, data_dir, SCORE_FEEDS)).filter(
        "rule_points < 100"
    )


@query
def scoring_rule_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which scoring rules never trigger, always trigger, or mostly use default values."""
    return summarise_rule_outcomes(
        apply_rules(read_feeds(spark, data_dir, SCORE_FEEDS))
    )

"""Fleet-wide rankings: lowest scores, score distributions and habit percentile ranks.

Each day or month holds the whole fleet, so these queries avoid sorting one in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    expr,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from roadtally.catalog import query
from roadtally.functions.numeric import finite, is_number
from roadtally.operators.histograms import (
    histogram,
    percentiles,
    weighted_mean,
    with_cumulative_weights,
)
from roadtally.operators.reshape import melt_finite
from roadtally.operators.sequences import cumulative_window
from roadtally.operators.skew import salted_join
from roadtally.plans.scoring.scores import COMPONENT_NAMES
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import HABIT_COLUMNS, HABITS, SCORE_COLUMNS, SCORES

WORKSHOP_LIST_LENGTH = 10


def lowest_scores(scores: DataFrame, max_rank: int = WORKSHOP_LIST_LENGTH) -> DataFrame:
    """Return each day's lowest scores up to `max_rank`. Ties share a rank and are all included."""
    valid_scores = scores.filter(is_number("final_score"))
    rank_window = Window.partitionBy("analysis_date").orderBy("final_score")
    rank = F.sum("count").over(cumulative_window(rank_window)) - col("count") + 1
    # Spark pushes the limit on `place` below the window's shuffle, leaving at most `max_rank`
    # scores per day to broadcast.
    ranks = (
        valid_scores.groupBy("analysis_date", "final_score")
        .count()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_rank)
        .select("analysis_date", "final_score", rank.alias("score_rank"))
        .filter(col("score_rank") <= max_rank)
    )
    return (
        valid_scores.join(broadcast(ranks), ["analysis_date", "final_score"])
        .withColumn("weakest", least(*map(_component_struct, COMPONENT_NAMES)))
        .selectExpr(
            "analysis_date",
            "vehicle_id",
            "final_score",
            "score_rank",
            "weakest.name AS weakest_component",
            "weakest.score AS weakest_score",
        )
    )


def _component_struct(name: str) -> Column:
    return when(is_number(name), expr(f"struct({name} AS score, '{name}' AS name)"))


def score_distribution(scores: DataFrame) -> DataFrame:
    """Compute the vehicle count, mean and exact p10, p50 and p90 per day and score column."""
    group_keys = ["analysis_date", "score_name"]
    return percentiles(
        histogram(
            melt_finite(scores, ["analysis_date"], SCORE_COLUMNS, "score_name"),
            group_keys,
        ),
        group_keys,
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        F.sum("weight").alias("vehicles"),
        weighted_mean().alias("mean_score"),
    )


def rank_habits(habits: DataFrame) -> DataFrame:
    """Return the percentile rank and previous month's value per vehicle, month and habit.

    The rank, `share_below`, is the fraction of the fleet with a lower value.
    """
    group_keys = ["analysis_month", "habit"]
    value_counts = histogram(
        melt_finite(habits, ["analysis_month"], HABIT_COLUMNS, "habit"), group_keys
    )
    ranked_df = salted_join(
        _with_previous_month(habits),
        with_cumulative_weights(value_counts, group_keys),
        [*group_keys, "value"],
    )
    return ranked_df.selectExpr(
        "vehicle_id",
        *group_keys,
        "value AS habit_value",
        "total AS peers",
        "below / total AS share_below",
        "previous_value",
    )


def _with_previous_month(habits: DataFrame) -> DataFrame:
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("analysis_month")
    is_consecutive = lag("analysis_month").over(vehicle_window) == add_months(
        "analysis_month", -1
    )
    habit_structs = (
        struct(
            lit(name).alias("habit"),
            col(name).alias("value"),
            when(is_consecutive, lag(name).over(vehicle_window)).alias(
                "previous_value"
            ),
        )
        for name in HABIT_COLUMNS
    )
    return (
        habits.withColumns(
            {name: finite(name).cast("double") for name in HABIT_COLUMNS}
        )
        .withColumn("entries", array(*habit_structs))
        .select("vehicle_id", "analysis_month", inline("entries"))
        .filter("value IS NOT NULL")
    )


@query
def lowest_scores_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten lowest-scoring vehicles and their weakest component, for the workshop."""
    return lowest_scores(read_table(spark, data_dir, SCORES))


@query
def fleet_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily fleet percentiles for the final score and each component."""
    return score_distribution(read_table(spark, data_dir, SCORES))


@query
def habit_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each vehicle's monthly habits against the fleet and add the previous month's values."""
    return rank_habits(read_table(spark, data_dir, HABITS))

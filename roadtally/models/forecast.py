"""Forecasting of each vehicle's next daily score from its score history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, greatest, lag, least, lit

from roadtally.catalog import query
from roadtally.functions.numeric import finite, is_finite
from roadtally.models.linear import LinearModel, fit_linear_regression
from roadtally.operators.sequences import earlier
from roadtally.plans.scoreboard.trends import vehicle_history_window
from roadtally.plans.scoring.scores import COMPONENTS
from roadtally.session import materialise
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import SCORES
from roadtally.sources.warehouse import Warehouse

MODEL_NAME = "score_forecast_model"

# Fallback prediction when there is no training data.
TYPICAL_SCORE = 80

_KEY_AND_LABEL = ["vehicle_id", "analysis_date", "final_score"]


def build_forecast_examples(scores: DataFrame) -> DataFrame:
    """Build features from preceding rows only, for every score except each vehicle's first."""
    window = vehicle_history_window()
    weighted_score = sum(
        component.weight * coalesce(finite(component.name), "final_score")
        for component in COMPONENTS
    )
    features = {
        "previous_score": lag("final_score").over(window),
        "previous_components": lag(weighted_score).over(window),
        "previous_faults": lag(col("dtc_count") > 0).over(window).cast("int"),
        "mean_of_last_3": avg("final_score").over(window.rowsBetween(-3, -1)),
        "mean_of_last_10": avg("final_score").over(window.rowsBetween(-10, -1)),
        "mean_of_all": avg("final_score").over(earlier(window)),
    }
    return (
        scores.filter(is_finite("final_score"))
        .withColumns(features)
        .filter("previous_score IS NOT NULL")
        .select(*_KEY_AND_LABEL, *features)
    )


def fit_forecast_model(examples: DataFrame, cutoff: date) -> LinearModel:
    """Fit the model on scores dated before `cutoff`."""
    train_df = examples.filter(col("analysis_date") < cutoff)
    return fit_linear_regression(
        train_df, examples.drop(*_KEY_AND_LABEL).columns, "final_score", TYPICAL_SCORE
    )


def forecast_scores(examples: DataFrame, model: LinearModel, cutoff: date) -> DataFrame:
    """Return the predicted, actual and previous score for each example from `cutoff` onwards."""
    prediction = least(greatest(model.value(), lit(0.0)), lit(100.0))
    return examples.filter(col("analysis_date") >= cutoff).select(
        *_KEY_AND_LABEL, "previous_score", prediction.alias("predicted_score")
    )


@query
def score_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast each vehicle's next daily score over the holdout period."""
    examples = materialise(build_forecast_examples(read_table(spark, data_dir, SCORES)))
    model = fit_forecast_model(examples, cutoff)
    warehouse = warehouse or Warehouse.temporary(spark)
    model.save(warehouse, MODEL_NAME)
    return forecast_scores(examples, model, cutoff)

"""Calibration of component weights so that the final score best predicts warning lights."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, when

from roadtally.catalog import query
from roadtally.functions.clock import Period, days_before, days_from
from roadtally.functions.numeric import all_finite
from roadtally.operators.reshape import union_by_name
from roadtally.plans.scoreboard.reports import OUTCOME_DAYS
from roadtally.plans.scoring.scores import COMPONENT_NAMES
from roadtally.session import create_small_df
from roadtally.sources.extracts import read_tables
from roadtally.sources.schemas import REAL, SCORES, TEXT, WARNINGS, WHOLE, columns

_WEIGHTS_SCHEMA = columns(
    component=TEXT, fitted_weight=REAL, mean_squared_error=REAL, vehicles=WHOLE
)


def calibrate_weights(
    scores: DataFrame, warnings: DataFrame, outcome: Period
) -> DataFrame:
    """Fit non-negative weights summing to 1 on per-vehicle component means before `outcome`.

    The target is 0 for a vehicle with a warning during `outcome` and 100 otherwise. Because the
    weights sum to 1, the residual is the weighted sum of the per-component residuals. Spark only
    aggregates their mean pairwise products into a 6x6 matrix; the driver then solves exactly.
    """
    is_training = days_before(outcome.first).holds_date("analysis_date") & all_finite(
        COMPONENT_NAMES
    )
    target = when(count("timestamp") > 0, 0).otherwise(100)
    residuals = (
        union_by_name(
            [scores.filter(is_training), warnings.filter(outcome.holds_timestamp())]
        )
        .groupBy("vehicle_id")
        .agg(*((avg(name) - target).alias(name) for name in COMPONENT_NAMES))
        .dropna()
    )
    product_exprs = (
        f"avg({a} * {b})" for a in COMPONENT_NAMES for b in COMPONENT_NAMES
    )
    num_vehicles, *mean_products = residuals.selectExpr(
        "count(*)", *product_exprs
    ).first()
    rows = []
    if num_vehicles:
        gram_matrix = np.reshape(mean_products, (len(COMPONENT_NAMES), -1))
        weights = minimise_on_simplex(gram_matrix)
        mse = max(float(weights @ gram_matrix @ weights), 0.0)
        rows = [
            (name, w, mse, num_vehicles)
            for name, w in zip(COMPONENT_NAMES, weights.tolist())
        ]
    return create_small_df(scores.sparkSession, rows, _WEIGHTS_SCHEMA)


def minimise_on_simplex(matrix: np.ndarray) -> np.ndarray:
    """Return the weights w >= 0 with sum 1 minimising w'Mw, for a small positive semi-definite M.

    The minimum is a stationary point within one face of the simplex, so all faces are enumerated.
    """
    size = len(matrix)
    scaled = matrix / (np.trace(matrix) or 1)
    candidates = []
    for face_size in range(1, size + 1):
        for face in map(list, combinations(range(size), face_size)):
            ones = np.ones((face_size, 1))
            kkt_matrix = np.block([[scaled[np.ix_(face, face)], ones], [ones.T, 0]])
            stationary_point = np.linalg.lstsq(kkt_matrix, np.eye(face_size + 1)[-1])[
                0
            ][:-1]
            weights = np.zeros(size)
            weights[face] = stationary_point.clip(min=0)
            candidates.append(weights / weights.sum())
    return min(candidates, key=lambda weights: weights @ matrix @ weights)


@query
def score_weight_calibration(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 15)
) -> DataFrame:
    """Calibrate the six component weights against subsequent warning lights."""
    tables = read_tables(spark, data_dir, SCORES, WARNINGS)
    return calibrate_weights(*tables, outcome=days_from(cutoff, OUTCOME_DAYS))

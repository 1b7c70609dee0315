"""Multivariate anomaly detection for vehicle-days, using Mahalanobis distance from fleet history.

This detects combinations that per-metric thresholds miss, such as many gear changes on a day with
very few engine starts.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from roadtally.catalog import query
from roadtally.functions.numeric import all_finite
from roadtally.operators.covariance import pairwise_moments
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import (
    METRIC_COLUMNS,
    REAL,
    SCORES,
    TEXT,
    TableSpec,
    columns,
)
from roadtally.sources.warehouse import Table, Warehouse

# One row per ordered pair of metrics, with the mean of the first metric.
FLEET_NORM = TableSpec(
    "vehicle_day_norm",
    columns(column_a=TEXT, column_b=TEXT, mean_a=REAL, covariance=REAL),
)

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class FleetNorm:
    """Fleet baseline: the mean vector and sample covariance matrix of the non-constant metrics."""

    metrics: list[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def load(cls, table: Table) -> FleetNorm:
        """Load the baseline saved by `fit_norm`."""
        pairs = {(row.column_a, row.column_b): row for row in table.read().collect()}
        metrics = sorted(
            a for (a, b), row in pairs.items() if a == b and row.covariance
        )
        return cls(
            metrics,
            np.array([pairs[a, a].mean_a for a in metrics]),
            np.array([[pairs[a, b].covariance for b in metrics] for a in metrics]),
        )

    def distance(self) -> Column:
        """Return the Mahalanobis distance; null if no metric varies or covariance is singular."""
        whitening = self._whitening()
        if whitening is None:
            return lit(None).cast("double")
        centred = [f"({name} - {mean}D)" for name, mean in zip(self.metrics, self.mean)]
        axes = (
            " + ".join(f"{w}D * {x}" for w, x in zip(row, centred) if w)
            for row in whitening
        )
        return expr(f"sqrt({' + '.join(f'pow({axis}, 2)' for axis in axes)})")

    def _whitening(self) -> np.ndarray | None:
        """Return the Cholesky whitening matrix, or None if the covariance is empty or singular."""
        if not self.metrics:
            return None
        # Use correlations so that the singularity check is independent of the metrics' units.
        stddev = np.sqrt(np.diag(self.covariance))
        correlation = self.covariance / np.outer(stddev, stddev)
        if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
            return None
        return np.tril(np.linalg.inv(np.linalg.cholesky(correlation))) / stddev


def fit_norm(scores: DataFrame, table: Table) -> None:
    """Compute and save the means and sample covariances of rows whose metrics are all finite."""
    moments = pairwise_moments(
        scores.filter(all_finite(METRIC_COLUMNS)), METRIC_COLUMNS
    )
    table.overwrite(
        moments.withColumn("covariance", expr("try_divide(products, readings - 1)"))
    )


def score_anomalies(scores: DataFrame, norm: FleetNorm) -> DataFrame:
    """Compute `anomaly_score` for each row whose metrics are all finite."""
    valid_df = scores.filter(all_finite(METRIC_COLUMNS))
    return valid_df.select(
        "vehicle_id", "analysis_date", norm.distance().alias("anomaly_score")
    )


@query
def vehicle_day_anomalies(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute a multivariate anomaly score for each vehicle-day against fleet history."""
    scores = read_table(spark, data_dir, SCORES)
    warehouse = warehouse or Warehouse.temporary(spark)
    table = warehouse.table(FLEET_NORM)
    fit_norm(scores.filter(col("analysis_date") < cutoff), table)
    return score_anomalies(
        scores.filter(col("analysis_date") >= cutoff), FleetNorm.load(table)
    )

"""Pairwise correlations between periodic sensors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadtally.catalog import query
from roadtally.operators.covariance import pairwise_moments
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import PERIODIC, REAL

SLOW_SENSORS = tuple(
    c for c in PERIODIC.columns_of_type(REAL) if not c.startswith("location_")
)


def correlate(df: DataFrame, sensors: Sequence[str] = SLOW_SENSORS) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair over the rows where both are finite.

    The correlation is null if either sensor is constant in those rows.
    """
    return (
        pairwise_moments(df, sensors)
        .filter("column_a < column_b")
        .withColumn(
            "r", expr("try_divide(products, sqrt(squares_a) * sqrt(squares_b))")
        )
        .selectExpr(
            "column_a AS sensor_a",
            "column_b AS sensor_b",
            "readings AS pair_count",
            "if(abs(r) > 1, signum(r), r) AS correlation",
        )
    )


@query
def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide correlation of each pair of periodic sensors."""
    return correlate(read_table(spark, data_dir, PERIODIC))

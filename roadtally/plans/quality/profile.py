"""Profile every numeric telemetry column in a single pass over each feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from roadtally.catalog import query
from roadtally.functions.numeric import is_finite
from roadtally.operators.histograms import histogram, moments
from roadtally.operators.reshape import union_by_name, union_feeds
from roadtally.sources.extracts import read_feeds
from roadtally.sources.schemas import ALL_FEEDS, REAL, WHOLE, Feed

_PROFILE_KEYS = ["source", "column_name"]


def profile_columns(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each numeric column's null and non-finite counts and exact finite-value statistics."""
    value_counts = union_feeds(feeds, _value_counts)
    stats_df = moments(
        value_counts.withColumn("finite", is_finite("value")),
        [*_PROFILE_KEYS, "finite"],
    )
    return (
        union_by_name([union_feeds(feeds, _row_count_per_column), stats_df])
        .groupBy(*_PROFILE_KEYS)
        .agg(
            expr("max(row_count) AS row_count"),
            expr(
                "coalesce(max(readings) FILTER (WHERE finite IS NULL), 0) AS null_count"
            ),
            expr(
                "coalesce(max(readings) FILTER (WHERE NOT finite), 0) AS non_finite_count"
            ),
            expr(
                "coalesce(max(distinct_values) FILTER (WHERE finite), 0) AS distinct_count"
            ),
            expr("max(low) FILTER (WHERE finite) AS min_value"),
            expr("max(high) FILTER (WHERE finite) AS max_value"),
            expr("max(mean) FILTER (WHERE finite) AS mean_value"),
            expr("sqrt(max(variance) FILTER (WHERE finite)) AS stddev_value"),
        )
    )


def _numeric_columns(rows: DataFrame) -> dict[str, str]:
    return {name: dtype for name, dtype in rows.dtypes if dtype in ("double", "bigint")}


def _value_counts(rows: DataFrame) -> DataFrame:
    """Build a histogram per column, grouping by column index as it hashes much faster than name."""
    dtypes = _numeric_columns(rows)
    # `low_bits` distinguishes large integers that round to the same double.
    stack_args = ", ".join(
        f"{index}, double({name}), "
        + (f"int({name} & 2047)" if dtype == "bigint" else "0")
        for index, (name, dtype) in enumerate(dtypes.items())
    )
    unpivoted_df = rows.selectExpr(
        f"stack({len(dtypes)}, {stack_args}) AS (number, value, low_bits)"
    )
    counts = histogram(unpivoted_df, ["number", "low_bits"])
    return counts.withColumn("column_name", lit(list(dtypes))[col("number")])


def _row_count_per_column(rows: DataFrame) -> DataFrame:
    """Return the row count for each numeric column, even if the feed is empty."""
    column_names = explode(lit(list(_numeric_columns(rows)))).alias("column_name")
    return rows.agg(count("*").alias("row_count")).select(column_names, "row_count")


@query
def sensor_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric telemetry column: nulls, distinct values, range, mean and stddev."""
    numeric_feeds = [feed for feed in ALL_FEEDS if feed.columns_of_type(REAL, WHOLE)]
    return profile_columns(read_feeds(spark, data_dir, numeric_feeds))

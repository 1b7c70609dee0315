"""Exact ranks, percentiles and moments for groups of any size.

Spark's exact `percentile` holds a group's distinct values in one aggregation buffer, and a ranking
window sorts a group in one task. Here a group is reduced to a histogram, one row per distinct
`value` with its `weight`, and ranked in narrow value buckets that are sorted independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    var_pop,
    when,
)

from roadtally.operators.sequences import earlier, cumulative_window

# Buckets are log-spaced, each about 0.1% wide, so they suit values of any unit.
_BUCKETS_PER_LOG_UNIT = 1024


def histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per group and distinct `value` as `weight`."""
    return df.groupBy(*keys, "value").agg(count("*").alias("weight"))


def weighted_mean(condition: Column | None = None) -> Column:
    """Return an aggregate for a histogram's weighted mean, optionally filtered by `condition`."""
    weight = col("weight") if condition is None else when(condition, col("weight"))
    return try_divide(F.sum(col("value") * weight), F.sum(weight))


def moments(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `readings`, `distinct_values`, `low`, `high`, `mean` and `variance` per group.

    `variance` is the population variance. Spark's numerically stable aggregate takes no weights,
    so it is applied per distinct weight and then pooled. A histogram of n readings has at most
    sqrt(2n) distinct weights.
    """
    stats_by_weight = histogram_df.groupBy(*keys, "weight").agg(
        F.sum("weight").alias("readings"),
        count("*").alias("distinct_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )
    sum_squares = "sum(readings * (variance + pow(mean - pooled_mean, 2)))"
    return (
        stats_by_weight.withColumn("pooled_mean", pooled_mean("mean", keys))
        .groupBy(*keys)
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("distinct_values").alias("distinct_values"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            expr("if(min(low) = max(high), min(low), max(pooled_mean)) AS mean"),
            expr(
                f"if(min(low) = max(high), 0D, {sum_squares} / sum(readings)) AS variance"
            ),
        )
    )


def pooled_mean(mean_col: str, keys: Sequence[str]) -> Column:
    """Return a window expression for the group mean of `mean_col`, weighted by `readings`.

    Intended for pre-aggregated input with few rows per group.
    """
    group_window = Window.partitionBy(*keys)
    weighted_sum = F.sum(col("readings") * col(mean_col)).over(group_window)
    return try_divide(weighted_sum, F.sum("readings").over(group_window))


def with_cumulative_weights(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `below`, the cumulative weight of smaller values, and `total`, the group's weight.

    The histogram's values must be finite.
    """
    bucket = expr(f"floor(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT})")
    bucketed_df = histogram_df.withColumn("band", bucket)
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("band_weight"))
        .select(
            *keys,
            "band",
            F.sum("band_weight")
            .over(earlier(group_window.orderBy("band")))
            .alias("weight"),
            F.sum("band_weight").over(group_window).alias("total"),
        )
    )
    # Each bucket's offset row holds the weight of all lower buckets. Its null value sorts first.
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        bucketed_df.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "below": coalesce(F.sum("weight").over(earlier(bucket_window)), lit(0)),
                "total": F.max("total").over(cumulative_window(bucket_window)),
            }
        )
        .filter("value IS NOT NULL")
        .drop("band")
    )


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute `extra_aggs` and one column per named quantile for each group of a histogram.

    Quantile q lies at position q * (n - 1) among the n sorted values,
    interpolated linearly between its two neighbours.
    """
    percentile_aggs = [
        _percentile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return (
        with_cumulative_weights(df, keys)
        .groupBy(*keys)
        .agg(*extra_aggs, *percentile_aggs)
    )


def _percentile(quantile: float) -> Column:
    position = f"{quantile}D * (total - 1)"
    lower = f"max(if(below <= floor({position}), value, NULL))"
    upper = f"max(if(below <= ceil({position}), value, NULL))"
    fraction = f"max({position} - floor({position}))"
    interpolated = f"{lower} * (1 - {fraction}) + {upper} * {fraction}"
    return expr(f"least(greatest({interpolated}, {lower}), {upper})")

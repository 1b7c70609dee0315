"""Skew detection and salting for groups that are too large for one task.

Skewed groups are detected from a small sample of the key columns. The sample only affects
partitioning: every row is processed, and results do not depend on it. Each function here samples
eagerly when it is called, so pass DataFrames that are cheap to recompute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, when, xxhash64

from roadtally.session import create_small_df
from roadtally.sources.schemas import WHOLE, columns

SKEW_THRESHOLD_CONF = "spark.roadtally.crowdedRows"
_DEFAULT_SKEW_THRESHOLD = 100_000

# Expected number of sampled rows for a group exactly at the skew threshold.
_SAMPLES_AT_THRESHOLD = 100

# At most this many groups are treated as skewed, which bounds what is collected and broadcast. The
# largest are chosen, so any omitted group holds less than 0.01% of the rows.
_MAX_SKEWED_GROUPS = 10_000
_MAX_SALT_BUCKETS = 10_000

_SALT_COUNTS_SCHEMA = columns(group_hash=WHOLE, lanes=WHOLE)


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-skewed and skewed rows. The latter is None if no group is skewed."""
    skewed_sizes = _estimate_skewed_group_sizes(df, keys)
    if not skewed_sizes:
        return df, None
    is_skewed = expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, skewed_sizes))})"
    )
    return df.filter(~is_skewed), df.filter(is_skewed)


def with_salt(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `lane` to both sides, so that a join on key and salt keeps every match.

    For a skewed group, left rows are spread over several salt buckets and right rows are replicated
    to each. All other groups get salt 0 and are not replicated.
    """
    left_sizes = _estimate_skewed_group_sizes(left, keys)
    if not left_sizes:
        return left.withColumn("lane", lit(0)), right.withColumn("lane", lit(0))
    # A bucket gets at least as many left rows as right, so replication at most doubles the work.
    threshold = _get_skew_threshold(left)
    right_sizes = _estimate_skewed_group_sizes(right, keys)
    salt_counts = (
        (
            key_hash,
            min(
                math.ceil(size / right_sizes.get(key_hash, threshold)),
                _MAX_SALT_BUCKETS,
            ),
        )
        for key_hash, size in left_sizes.items()
    )
    counts_df = broadcast(
        create_small_df(left.sparkSession, salt_counts, _SALT_COUNTS_SCHEMA)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        join_condition = xxhash64(*keys) == col("group_hash")
        return df.join(counts_df, join_condition, "left").fillna({"lanes": 1})

    # Salting by row position also spreads exact duplicates. Sorting first makes a retried task
    # assign the same salts regardless of input order, which a random salt would not.
    left_df = with_salt_count(left).sortWithinPartitions(
        when(col("lanes") > 1, _row_hash(left))
    )
    salt_expr = "pmod(xxhash64(monotonically_increasing_id()), lanes) AS lane"
    right_df = with_salt_count(right)
    return (
        left_df.selectExpr(*left.columns, salt_expr),
        right_df.selectExpr(*right.columns, "explode(sequence(0, lanes - 1)) AS lane"),
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left or anti join, salting skewed keys of `left` to spread them over tasks."""
    left, right = with_salt(left, right, keys)
    return left.join(right, [*keys, "lane"], how).drop("lane")


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so those are cast to strings."""
    hashable_cols = (
        col(name).cast("string") if "map<" in dtype or "variant" in dtype else col(name)
        for name, dtype in df.dtypes
    )
    return xxhash64(*hashable_cols)


def _get_skew_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_CONF, str(_DEFAULT_SKEW_THRESHOLD))
    )


def _estimate_skewed_group_sizes(
    df: DataFrame, keys: Sequence[str]
) -> dict[int, float]:
    """Return the estimated row count of each skewed group, indexed by its key hash."""
    threshold = _get_skew_threshold(df)
    fraction = min(_SAMPLES_AT_THRESHOLD / threshold, 1.0)
    skewed_groups = (
        df.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys))
        .agg((count("*") / fraction).alias("size"))
        .filter(col("size") > threshold)
        .orderBy(desc("size"))
        .limit(_MAX_SKEWED_GROUPS)
    )
    return dict(skewed_groups.collect())

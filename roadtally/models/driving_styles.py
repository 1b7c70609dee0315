"""Driving style similarity: nearest-neighbour search and k-means segmentation of vehicles.

Both use Euclidean distance over the six habit features, standardised to be independent of units.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
)

from roadtally.catalog import query
from roadtally.functions.numeric import all_finite
from roadtally.operators.neighbours import nearest_neighbours
from roadtally.session import map_concurrently, materialise
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import HABIT_COLUMNS, HABITS
from roadtally.sources.warehouse import Warehouse

NUM_PEERS = 5
NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so keep the best of this many seeded runs.
NUM_KMEANS_RUNS = 5

SCALING_TABLE = "driver_segment_scaling"
CENTRES_TABLE = "driver_segment_centres"

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4
_FEATURE_INDICES = range(len(HABIT_COLUMNS))


def find_peers(habits: DataFrame, num_peers: int = NUM_PEERS) -> DataFrame:
    """Find each vehicle's exact `num_peers` nearest neighbours within the same month."""
    valid_df = habits.filter(all_finite(HABIT_COLUMNS))
    # Safe to broadcast: one row per calendar month, regardless of fleet size.
    scaling_df = broadcast(valid_df.groupBy("analysis_month").agg(_scaling_stats()))
    points = valid_df.join(scaling_df, "analysis_month").select(
        col("analysis_month").alias("group"),
        col("vehicle_id").alias("id"),
        _standardised_features(),
    )
    return nearest_neighbours(points, len(HABIT_COLUMNS), num_peers).selectExpr(
        "id AS vehicle_id",
        "group AS analysis_month",
        "rank AS neighbour_rank",
        "neighbour_id",
        "distance",
    )


def segment_drivers(
    habits: DataFrame, warehouse: Warehouse, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster vehicle-months with k-means; save the scaling stats and centroids to `warehouse`."""
    valid_df = habits.filter(all_finite(HABIT_COLUMNS))
    scaling_df = warehouse.save(
        SCALING_TABLE, valid_df.agg(count("*").alias("rows"), _scaling_stats())
    )
    row_count, feature_stats = scaling_df.first()
    # Seeded sampling depends on partitioning and row order, so make both deterministic.
    points = materialise(
        valid_df.withColumn("scaling", scaling_df.select("scaling").scalar())
        .select(*HABITS.key, _standardised_features())
        .repartition(
            max(row_count // _ROWS_PER_PARTITION, _MIN_PARTITIONS), *HABITS.key
        )
        .sortWithinPartitions(*HABITS.key)
    ).withColumn("features", array_to_vector("position"))
    if any(stats.spread for stats in feature_stats):
        clustered_df = _fit_best_kmeans(points, num_segments).transform(points)
    else:
        clustered_df = points.withColumn("segment", lit(0))
    centroid = array(*(avg(col("position")[i]) for i in _FEATURE_INDICES)).alias(
        "centre"
    )
    centroids = warehouse.save(
        CENTRES_TABLE, clustered_df.groupBy("segment").agg(centroid)
    )
    squared_distance = " + ".join(
        f"pow(position[{i}] - centre[{i}], 2)" for i in _FEATURE_INDICES
    )
    centroid_map = centroids.agg(map_from_entries(collect_list(struct("*")))).scalar()
    return clustered_df.withColumn("centre", centroid_map[col("segment")]).selectExpr(
        *HABITS.key,
        "bigint(segment) AS segment",
        f"sqrt({squared_distance}) AS centre_distance",
    )


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        )
        return kmeans.fit(points)

    models = map_concurrently(points.sparkSession, fit, range(NUM_KMEANS_RUNS))
    # Runs with the same clustering differ only by floating-point error, so pick the first.
    cost_threshold = min(model.summary.trainingCost for model in models) * (1 + 1e-9)
    return next(
        model for model in models if model.summary.trainingCost <= cost_threshold
    )


def _scaling_stats() -> Column:
    """Aggregate each feature's mean and population standard deviation (exactly 0 if constant)."""
    template = "struct(avg({0}) AS mean, if(min({0}) < max({0}), stddev_pop({0}), 0) AS spread) AS {0}"
    fields_sql = ", ".join(map(template.format, HABIT_COLUMNS))
    return expr(f"struct({fields_sql}) AS scaling")


def _standardised_features() -> Column:
    standardised = ", ".join(
        f"coalesce(try_divide({name} - scaling.{name}.mean, scaling.{name}.spread), 0D)"
        for name in HABIT_COLUMNS
    )
    return expr(f"array({standardised}) AS position")


@query
def similar_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five vehicles with the most similar driving habits for each vehicle-month."""
    return find_peers(read_table(spark, data_dir, HABITS))


@query
def driver_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster all vehicle-months into four driving styles."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return segment_drivers(read_table(spark, data_dir, HABITS), warehouse)

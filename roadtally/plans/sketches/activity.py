"""Estimate active vehicle counts over any period from stored daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from roadtally.catalog import query
from roadtally.functions.clock import ALL_TIME, Period, local_date
from roadtally.functions.filters import ignition_on, has_vehicle_and_timestamp
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import DATE, REALTIME, WHOLE, TableSpec, columns
from roadtally.sources.warehouse import Table, Warehouse

# A HyperLogLog sketch of 2**14 registers takes 16 KB and has a standard error of about 0.8%.
SKETCH_BITS = 14

TRAILING_DAYS = (1, 7, 30)

DAILY_ACTIVITY = TableSpec(
    "vehicle_activity_daily",
    columns(local_date=DATE, on_rows=WHOLE, vehicles=BinaryType()),
    partition_by=("local_date",),
)


def write_activity_sketches(
    realtime_df: DataFrame, table: Table, period: Period = ALL_TIME
) -> None:
    """Overwrite the partitions in `period` with daily sketches of vehicles with the ignition on."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    vehicle_sketch = hll_sketch_agg(xxhash64("vehicle_id"), SKETCH_BITS)
    sketches_df = (
        realtime_df.filter(
            has_vehicle_and_timestamp() & ignition_on() & period.holds_timestamp()
        )
        .groupBy(local_date().alias("local_date"))
        .agg(count("*").alias("on_rows"), vehicle_sketch.alias("vehicles"))
    )
    table.replace(sketches_df, local_date=period)


def estimate_active_vehicles(sketches_df: DataFrame, period: Period) -> int:
    """Estimate the number of distinct vehicles that were active during `period`."""
    distinct_count = hll_sketch_estimate(hll_union_agg("vehicles"))
    return (
        sketches_df.filter(period.holds_date("local_date"))
        .agg(distinct_count)
        .first()[0]
    )


def estimate_trailing_activity(sketches_df: DataFrame) -> DataFrame:
    """Estimate trailing 1-, 7- and 30-day active vehicle counts for each day with activity."""
    day_offset = col("age")
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("vehicles")))
        ).alias(f"active_{days}d")
        for days in TRAILING_DAYS
    )
    return (
        sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(TRAILING_DAYS) - 1)))
        )
        .groupBy(date_add("local_date", day_offset).alias("local_date"))
        .agg(F.max(when(day_offset == 0, col("on_rows"))).alias("on_rows"), *estimates)
        .filter("on_rows IS NOT NULL")
    )


@query
def approx_active_vehicles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active vehicles from stored daily sketches."""
    warehouse = warehouse or Warehouse.temporary(spark)
    table = warehouse.table(DAILY_ACTIVITY)
    write_activity_sketches(read_table(spark, data_dir, REALTIME), table)
    return estimate_trailing_activity(table.read())

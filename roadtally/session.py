"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Stop AQE from coalescing a small write that spans hundreds of date partitions into one task.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}

# These settings must be applied at start-up. Results do not depend on the session or its time zone.
_START_UP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run reuses a few hundred generated classes, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# These apply unless overridden by the cluster configuration or the command line.
_TUNING_DEFAULTS = {
    **SMALL_PARTITION_SETTINGS,
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods; above this limit Spark generates smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_defaults_lock = threading.Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this package's jobs, with `settings` overriding the defaults."""
    builder = SparkSession.builder.appName("roadtally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_START_UP_SETTINGS, **(settings or {})}).getOrCreate()
    _set_where_unset(spark, _TUNING_DEFAULTS)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roadtally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/roadtally-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss.

    Upstream shuffle files are never read again, so they are cleaned up immediately.
    """
    get_checkpoint_dir(df.sparkSession)
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        # A DataFrame captures the setting at creation, so create a new one with `select`.
        return df.select("*").checkpoint()


def unique_column_name() -> str:
    """Return a temporary column name that does not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting a Python worker per core."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _defaults_lock:
        acquired_keys = [key for key in settings if _default_ref_counts[spark, key]]
        acquired_keys += _set_where_unset(spark, settings)
        _default_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            for key in acquired_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def _set_where_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to a few independent items in threads, submitting their Spark jobs concurrently.

    All calls run to completion before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]

"""Temporary Spark session config overrides for tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from roadtally.operators.sequences import SLOT_SECONDS_CONF
from roadtally.operators.skew import SKEW_THRESHOLD_CONF

# These settings must not affect results. They force small inputs through the skew-handling paths.
STRESS_SETTINGS = {
    SLOT_SECONDS_CONF: "420",
    SKEW_THRESHOLD_CONF: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

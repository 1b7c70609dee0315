"""Registry of named queries: functions of `(spark, data_dir)` that the CLI can run."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_FOLDER = Path(__file__).parent
_QUERY_PACKAGES = "jobs", "models", "plans", "streaming"
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register `function` by name. The first line of its docstring is its CLI description."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Discover and return all telemetry queries, keyed by name."""
    for name in _QUERY_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.walk_packages(
            package.__path__, prefix=f"{package.__name__}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def has_sql(name: str) -> bool:
    """Check whether the query `name` has a reference `.sql` file."""
    return any(_PACKAGE_FOLDER.rglob(f"{name}.sql"))


def equivalent_sql(name: str) -> str:
    """Return the DuckDB statement in `<name>.sql`, with each `{{other}}` replaced by `other.sql`.

    The statements are unoptimised reference implementations used to test the Spark plans.
    """
    (path,) = _PACKAGE_FOLDER.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: equivalent_sql(match[1]), template)

"""Fixtures for running a named query on small inputs and checking hand-computed results."""

from __future__ import annotations

import pytest

from roadtally.catalog import all_queries
from tests.comparison import assert_same_rows
from tests.rows import write_data_dir


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, tables: all_queries()[query_name](
        spark, write_data_dir(tmp_path, tables)
    )


@pytest.fixture
def expect(run):
    return lambda query_name, tables, *expected: assert_same_rows(
        run(query_name, tables), expected
    )

"""Test that results are unchanged when shuffle files are repeatedly lost and recomputed."""

from __future__ import annotations

import pytest

from roadtally.catalog import all_queries, equivalent_sql
from tests.comparison import assert_matches_sql
from tests.failures import losing_the_machine


@pytest.mark.parametrize(
    "name",
    ["daily_score_backfill", "telemetry_retention", "unregistered_row_attribution"],
)
def test_query_recovers_from_node_loss(strained, odd_dir, name):
    with losing_the_machine(strained):
        result = all_queries()[name](strained, odd_dir)
        assert assert_matches_sql(result, equivalent_sql(name), odd_dir)

"""Test that operators that shuffle return the same results after repeated shuffle file loss."""

from __future__ import annotations

import pytest

from roadtally.llm import queries
from tests.comparison import assert_same_rows
from tests.failures import losing_the_machine


def chat_digests(spark, data_dir):
    return queries.chat_tree_digests(
        queries.read_corpus_table(spark, data_dir, "conversations")
    )


@pytest.mark.parametrize(
    "report",
    [
        chat_digests,
        queries.repeated_passage_removal,
        queries.near_duplicate_components,
        queries.toxicity_scores,
    ],
)
def test_query_recovers_from_node_loss(strained, sample_dir, report):
    expected = report(strained, sample_dir).collect()
    with losing_the_machine(strained):
        assert_same_rows(report(strained, sample_dir), expected)

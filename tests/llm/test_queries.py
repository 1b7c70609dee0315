"""Test queries that have a SQL equivalent against DuckDB on the sample corpus."""

from __future__ import annotations

import duckdb
import pytest

from roadtally.catalog import equivalent_sql
from roadtally.llm import queries
from tests.comparison import SPARK_TYPE_OF, assert_same_rows

QUERIES_WITH_SQL = [
    "benchmark_contamination",
    "repeated_passage_removal",
    "near_duplicate_components",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(equivalent_sql(name))
    result_df = getattr(queries, name)(spark, sample_dir)
    expected_types = [SPARK_TYPE_OF[str(dtype)] for dtype in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def test_tokenisation_round_trips_all_sample_documents(spark, sample_dir):
    counts = (
        queries.document_pieces(spark, sample_dir)
        .groupBy("round_trip")
        .count()
        .collect()
    )
    assert counts == [
        (True, queries.read_corpus_table(spark, sample_dir, "documents").count())
    ]


def test_warns_when_pseudonym_key_is_missing(spark):
    with pytest.warns(UserWarning, match=queries.KEY_SETTING):
        queries.pseudonym_key(spark)

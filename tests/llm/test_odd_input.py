"""Tests for every document operator on edge-case rows, empty input and conflicting column names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from roadtally.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from roadtally.llm.jaccard_join import drop_near_duplicates
from roadtally.llm.piece_lattice import PieceModel
from roadtally.llm.pseudonyms import pseudonymise
from roadtally.llm.quality import fit_profiles, judge_quality, keep_good_documents
from roadtally.llm.repeated_passages import remove_repeated_passages
from roadtally.llm.secret_scan import find_secrets, fit_thresholds, redact_secrets
from roadtally.llm.sentence_pieces import encode_pieces
from roadtally.llm.toxicity import score_toxicity, train
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, create_df, generate_text


def benchmark(df):
    return create_df(
        df.sparkSession, [(1, "nowhere to be found")], "item_id long, text string"
    )


ROW_PRESERVING_OPERATORS = {
    "find_contamination": lambda df: find_contamination(df, benchmark(df)),
    "cut_contamination": lambda df: cut_contamination(df, benchmark(df)),
    "find_secrets": lambda df: find_secrets(df, fit_thresholds(df)),
    "redact_secrets": lambda df: redact_secrets(df, fit_thresholds(df)),
    "pseudonymise": lambda df: pseudonymise(df, "made-up key"),
    "remove_repeated_passages": remove_repeated_passages,
    "encode_pieces": lambda df: encode_pieces(df, PieceModel()),
    "judge_quality": lambda df: judge_quality(df, fit_profiles(df, min_documents=1)),
    "score_toxicity": lambda df: score_toxicity(
        df, train(df.filter("doc_id = 4"), df, 0.1)
    ),
}
FILTERS = {
    "drop_contaminated": lambda df: drop_contaminated(df, benchmark(df)),
    "drop_near_duplicates": drop_near_duplicates,
    "keep_good_documents": lambda df: keep_good_documents(df, fit_profiles(df)),
}
OPERATORS = ROW_PRESERVING_OPERATORS | FILTERS

# Output and intermediate column names used by the operators, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    n_words n_hit item_ids secrets n_pseudonyms n_removed piece_ids score kept component_id input0
    text_hash serial digest size first own group hashes words count a.b two`ticks
""".split()


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_returns_each_edge_case_row_exactly_once(spark, name):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "lang", lit(None).cast("string")
    )
    result = OPERATORS[name](docs_df).toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    empty_df = create_df(spark, [], "doc_id long, text string, lang string")
    assert OPERATORS[name](empty_df).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_unless_overwritten_by_output(spark, name):
    docs_df = create_df(
        spark,
        [(4, generate_text(1, 90), "en")],
        "doc_id long, text string, lang string",
    )
    expected = OPERATORS[name](docs_df).first().asDict()
    extra_columns = [
        create_map(lit("mine"), lit(1)).alias(column)
        for column in CONFLICTING_COLUMN_NAMES
    ]
    result_df = OPERATORS[name](docs_df.select("*", *extra_columns))
    assert len(result_df.columns) == len(set(result_df.columns))
    assert (
        result_df.first().asDict()
        == dict.fromkeys(CONFLICTING_COLUMN_NAMES, {"mine": 1}) | expected
    )


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_invalid_utf8_does_not_fail_job(spark, name):
    # Synthetic text with deliberately invalid UTF-8 sequences.
    invalid_utf8 = b"caf\xe9 \xff 1 \xf0\x9f"
    raw_df = create_df(
        spark, [(4, invalid_utf8, "en")], "doc_id long, raw binary, lang string"
    )
    result_df = OPERATORS[name](raw_df.withColumn("text", col("raw").cast("string")))
    assert len(result_df.withColumn("text", F.hex("text")).collect()) == 1

"""End-to-end tests for the corpus pipeline, using a synthetic corpus with a case for each stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import length, lit

import corpus_pipeline
from roadtally.llm.piece_lattice import PieceModel
from roadtally.llm.queries import KEY_SETTING, read_corpus_table
from roadtally.llm.sentence_pieces import decode_pieces
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    create_df,
    generate_text,
)
from tests.settings import session_settings

BENCHMARK_ITEM = generate_text(500, 15)


@pytest.fixture(autouse=True)
def made_up_key(spark):
    with session_settings(spark, {KEY_SETTING: "made-up key"}):
        yield


def write_data_dir(spark, data_dir, rows, **extra_columns):
    columns = {
        "lang": lit("en"),
        "source": lit("s"),
        "n_chars": length("text").cast("long"),
    }
    docs_df = documents(spark, rows).withColumns(columns | extra_columns)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)}
    dirty_texts = {
        100: generate_text(100, 20),
        101: generate_text(101, 150).upper(),
        102: clean_texts[3],
        103: f"{clean_texts[4]} With a few more words.",
        104: f"{generate_text(104, 100)} {BENCHMARK_ITEM}",
        105: f"{generate_text(105, 150)} Write to jo.doe@example.org.",
    }
    data_dir = write_data_dir(
        spark, tmp_path / "data", (clean_texts | dirty_texts).items()
    )
    result_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    input_df = read_corpus_table(spark, data_dir, "documents")
    dropped_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = read_corpus_table(spark, f"{tmp_path}/out", name)
        assert output_df.schema == input_df.schema
        dropped_ids.append(
            set(collect_by_id(input_df, "text")) - set(collect_by_id(output_df, "text"))
        )
        input_df = output_df
    assert dropped_ids == [{100, 101}, {102, 103}, {104}, set()]

    texts = collect_by_id(
        decode_pieces(result_df.select("doc_id", "piece_ids"), PieceModel()), "text"
    )
    pseudonymised_text = texts.pop(105)
    assert texts == clean_texts
    assert (
        "jo.doe" not in pseudonymised_text
        and len(pseudonymised_text) == collect_by_id(result_df, "n_chars")[105]
    )


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    extra_columns = {
        "lang": lit(None).cast("string"),
        "kept": lit(0),
        "n_pseudonyms": lit("x"),
    }
    result_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, EDGE_CASE_DOCUMENTS, **extra_columns)
    )
    output_rows = result_df.select(
        "doc_id", "kept", "n_pseudonyms", "round_trip"
    ).collect()
    assert Counter(output_rows) == {
        (doc_id, 0, "x", True): 1 for doc_id in (4, -7, 2**62)
    }


def test_interrupted_run_resumes_after_completed_stages(spark, tmp_path, monkeypatch):
    def failing_stage(*_):
        raise InterruptedError

    data_dir = write_data_dir(spark, tmp_path, [(1, generate_text(1, 150))])
    output_dir = f"{tmp_path}/out"
    first_stage, *_, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], failing_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], failing_stage), last_stage]
    )
    assert collect_by_id(
        corpus_pipeline.run(spark, data_dir, output_dir, resume=True), "round_trip"
    ) == {1: True}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, []))
    assert "piece_ids" in result_df.columns and result_df.collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_only_quality_stage_drops_null_or_blank_text(spark, tmp_path, name, stage):
    data_dir = write_data_dir(spark, tmp_path, [(1, None), (2, ""), (None, " ")])
    output_texts = collect_by_id(
        stage(spark, read_corpus_table(spark, data_dir, "documents"), data_dir), "text"
    )
    assert output_texts == ({} if name == "quality" else {1: None, 2: "", None: " "})

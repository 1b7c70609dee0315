"""Test the toxicity classifier's held-out accuracy on synthetic text and labelled sample data."""

from __future__ import annotations

import random
import zlib
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from roadtally.llm import toxicity
from roadtally.llm.queries import toxicity_scores
from roadtally.llm.toxicity import (
    TrainingConfig,
    score_toxicity,
    train,
    train_from_labels,
)
from roadtally.llm.words import Words
from tests.llm.corpus import collect_by_id, documents, create_df, generate_text

# Nonsense words used in place of real insults.
TOXIC_WORDS = "snarfle grumbox blatherwick dweezil fopdoodle clodpate".split()


def text(doc_id):
    """Generate a document's text, adding toxic words when its ID is a multiple of five."""
    toxic_words = (
        random.Random(doc_id).sample(TOXIC_WORDS, 2) if doc_id % 5 == 0 else []
    )
    return " ".join([generate_text(doc_id, 60), *toxic_words])


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(doc_id, text(doc_id)) for doc_id in range(1_500)])


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(max_positives=80, max_unlabelled=700)]
)
def test_classifies_unseen_texts_without_negative_labels(spark, corpus, training):
    model = train(corpus.filter("doc_id % 15 = 0"), corpus, 0.2, training)
    unseen_df = documents(
        spark, [(doc_id, text(doc_id)) for doc_id in range(2_000, 2_500)]
    )
    scores = collect_by_id(score_toxicity(unseen_df, model), "score")
    assert (
        mean((score >= 0.3) == (doc_id % 5 == 0) for doc_id, score in scores.items())
        >= 0.97
    )
    # Two thirds of the toxic texts are unlabelled. Treating them as negatives would halve the mean.
    assert mean(score for doc_id, score in scores.items() if doc_id % 5 == 0) > 0.85


def test_score_uses_full_text_and_ignores_formatting_and_filler(spark, corpus):
    model = train(corpus.filter("doc_id % 15 = 0"), corpus, 0.2)
    texts = [
        "SNARFLE, dweezil!",
        "filler " * 400_000 + "snarfle dweezil",
        None,
        "",
        "filler",
    ]
    scores = collect_by_id(
        score_toxicity(documents(spark, enumerate(texts)), model), "score"
    )
    assert scores[0] == scores[1] > 0.7
    assert 0 < scores[2] == scores[3] == scores[4] < 0.2


def test_near_duplicates_do_not_dominate_feature_selection(spark, corpus):
    base_text = generate_text(7_000, 300)
    duplicates_df = documents(
        spark, [(5_000 + n, f"{base_text} snarfle no{n}") for n in range(200)]
    )
    positives_df = corpus.filter("doc_id % 15 = 0").union(duplicates_df)
    config = TrainingConfig(max_features=10)
    model = train(positives_df, corpus.union(duplicates_df), 0.3, config)
    toxic_hashes = Words(pa.array([" ".join(TOXIC_WORDS)])).hashes().view("int64")
    assert set(toxic_hashes) <= set(model.words)


def test_negative_class_risk_stays_non_negative():
    # The single feature memorises the positives, so an unbiased risk estimate would approach -0.2.
    examples = pa.table(
        {"is_positive": [True, False], "features": [[0], []], "count": [10, 100]}
    )
    weight, bias = toxicity._minimise_risk(
        examples, 1, 0.2, TrainingConfig(steps=2_000)
    )
    assert (
        toxicity._sigmoid(bias) ** 2 - 0.2 * toxicity._sigmoid(weight + bias) ** 2
        > -0.02
    )


def test_training_handles_edge_case_labels(spark):
    docs_df = documents(spark, [(1, "a"), (2, "a"), (None, "a")])
    dirty_labels = [(1, 0), (1, 1), (1, 1), (2, 0), (3, 0), (4, None), (None, 1)]
    for label_rows, prior in (
        (dirty_labels, 1.1 / 4),
        ([], 0.1),
        ([(1, 0)], 0.05),
        ([(1, 1)], 0.55),
    ):
        model = train_from_labels(docs_df, labels(spark, label_rows))
        assert score_toxicity(docs_df, model).first().score == pytest.approx(prior)


def test_held_out_precision_and_recall_on_large_sample(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows)
    assert mean(row.toxic for row in rows if row.predicted) >= 0.85
    assert mean(row.predicted for row in rows if row.toxic) >= 0.8


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    expected, actual = (
        collect_by_id(toxicity_scores(spark, d), "score")
        for d in (sample_dir, tmp_path)
    )
    assert expected == actual

"""Toxicity scoring with a positive-unlabelled (PU) classifier, which needs no labelled negatives.

Unlabelled text is a mixture of toxic and non-toxic text, where the toxic fraction (the class prior)
is known. The risk on negatives is therefore the risk on the mixture minus the toxic contribution,
which is estimated from labelled positives. That difference drops below zero when a model overfits,
so it is kept non-negative following Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled
learning with non-negative risk estimator" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from roadtally.llm.batches import (
    Columns,
    with_arrow_columns,
    map_arrow_batches,
    to_valid_utf8,
)
from roadtally.llm.words import ALPHANUMERIC, Words
from roadtally.session import materialise

# Assumed fraction of toxic text. It smooths the estimated prior with the weight of one label.
_DEFAULT_PRIOR = 0.1

# Bottom-k sketch size. Texts with the same k smallest word hashes are treated as duplicates.
_SKETCH_WORDS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters.

    A word is selected as a feature if it is more frequent in distinct toxic texts than in
    unlabelled ones, with a likelihood-ratio statistic of at least `min_evidence`.
    """

    max_positives: int = 5_000
    max_unlabelled: int = 25_000
    max_features: int = 2_000
    min_evidence: float = 7.0
    penalty: float = 0.01
    steps: int = 300
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on binary bag-of-words features, identified by word hash."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def train_from_labels(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on `documents`, using the `doc_id`s with `toxic` = 1 in `labels` as positives.

    The labels must cover a random sample of the documents, because their toxic fraction estimates
    the class prior. Labels of 0 are used only for that estimate. An id with several labels is toxic
    if any of them is 1. Null ids and labels are ignored.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int") == 1).alias("toxic"))
    n_labelled, n_toxic = doc_labels.select(count("*"), count_if("toxic")).first()
    sampled_ids = _sample_ids(
        doc_labels.where("toxic"), config.max_positives, is_positive=True
    ).union(_sample_ids(documents, config.max_unlabelled, is_positive=False))
    prior = (n_toxic + _DEFAULT_PRIOR) / (n_labelled + 1)
    return _fit(_get_sampled_texts(documents, sampled_ids), prior, config)


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on bounded samples of toxic texts and of unlabelled texts with toxic fraction `prior`.

    Sampling is by `doc_id`, taking one text per id and skipping null ids. Word counting and feature
    selection run in Spark, and only the samples' selected features are collected to the driver. If
    either sample is empty or no feature is selected, the model scores every text as `prior`.
    """
    positive_sample = _get_sampled_texts(
        positives, _sample_ids(positives, config.max_positives, is_positive=True)
    )
    unlabelled_sample = _get_sampled_texts(
        unlabelled, _sample_ids(unlabelled, config.max_unlabelled, is_positive=False)
    )
    return _fit(positive_sample.union(unlabelled_sample), prior, config)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability from 0 to 1 that the text is toxic.

    All rows are returned and scored independently on their full text. Null or empty text gets the
    same score as any text with no feature words.
    """

    def score_batch(texts: pa.Array) -> Columns:
        words = Words(texts, ALPHANUMERIC, lower=True)
        feature_idx = pd.Index(model.words).get_indexer(words.hashes().view(np.int64))
        matches = np.flatnonzero(feature_idx >= 0)
        pairs = np.unique(words.text_numbers(matches) << 32 | feature_idx[matches])
        margins = np.bincount(
            pairs >> 32, model.weights[pairs.astype(np.int32)], len(texts)
        )
        return {"score": _sigmoid(margins + model.bias)}

    return with_arrow_columns(
        documents, score_batch, "score double", to_valid_utf8("text")
    )


def _fit(sample: DataFrame, prior: float, config: TrainingConfig) -> ToxicityModel:
    if not 0 < prior < 1:
        raise ValueError("The class prior lies between 0 and 1.")

    def hash_distinct_words(texts: pa.Array, is_positive: pa.Array) -> Columns:
        words = Words(texts, ALPHANUMERIC, lower=True)
        per_text = np.split(words.hashes().view(np.int64), words.first[1:-1])
        return {
            "is_positive": is_positive,
            "words": [np.unique(hashes) for hashes in per_text],
        }

    schema = "is_positive boolean, words array<long>"
    inputs = col("text"), col("is_positive")
    examples = materialise(
        map_arrow_batches(sample, hash_distinct_words, schema, *inputs)
    )
    features = _select_features(examples, config)

    def encode_features(words: pa.ListArray, is_positive: pa.Array) -> Columns:
        vocabulary = pd.Index(features)
        indices = (vocabulary.get_indexer(hashes.values.to_numpy()) for hashes in words)
        return {
            "is_positive": is_positive,
            "features": [idx[idx >= 0] for idx in indices],
        }

    schema = "is_positive boolean, features array<int>"
    train_df = map_arrow_batches(
        examples, encode_features, schema, col("words"), col("is_positive")
    )
    train_df = (
        train_df.groupBy("is_positive", "features")
        .count()
        .orderBy("is_positive", "features")
    )
    weights = _minimise_risk(train_df.toArrow(), len(features), prior, config)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def _sample_ids(df: DataFrame, limit: int, is_positive: bool) -> DataFrame:
    """Sample up to `limit` ids by hash, so the result is deterministic across runs and retries."""
    ids = df.select("doc_id").dropna().distinct()
    id_hash = xxhash64(lit(is_positive), "doc_id")
    sampled_ids = ids.where(pmod(id_hash, max(ids.count(), 1)) < limit)
    return (
        sampled_ids.orderBy(id_hash)
        .limit(limit)
        .withColumn("is_positive", lit(is_positive))
    )


def _get_sampled_texts(documents: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    texts = documents.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return texts.groupBy("doc_id", "is_positive").agg(
        F.min(to_valid_utf8("text")).alias("text")
    )


def _select_features(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the hashes of the words most associated with toxic text, ranked by a G-test.

    Exact duplicates and most near duplicates are counted once. Otherwise every harmless word in a
    heavily duplicated toxic text would look predictive and displace useful features.
    """
    sketch = F.slice("words", 1, _SKETCH_WORDS)
    deduplicated = examples.groupBy("is_positive", sketch).agg(
        F.min("words").alias("words")
    )
    n_positive, n_total = deduplicated.select(
        count_if("is_positive"), count("*")
    ).first()
    if n_positive in (0, n_total):
        return np.empty(0, np.int64)

    def g_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (rate * doc_freq))
        ).otherwise(0)

    toxic_freq = col("toxic")
    doc_freq = col("holders")
    pos_rate = n_positive / n_total
    selected = (
        deduplicated.select("is_positive", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("is_positive").alias("toxic"), count("*").alias("holders"))
        .withColumn(
            "evidence",
            2
            * (
                g_term(toxic_freq, pos_rate)
                + g_term(doc_freq - toxic_freq, 1 - pos_rate)
            ),
        )
        .where(
            (toxic_freq > pos_rate * doc_freq)
            & (col("evidence") >= config.min_evidence)
        )
        .orderBy(desc("evidence"), "word")
        .limit(config.max_features)
    )
    return np.array([row["word"] for row in selected.collect()], np.int64)


def _minimise_risk(
    examples: pa.Table, n_features: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam and return the weights, followed by the bias.

    The loss is the squared error of the score. It is bounded, which stabilises the risk estimate,
    and is minimised when the scores are the true probabilities.
    """
    weights = np.append(np.zeros(n_features), math.log(prior / (1 - prior)))
    if not n_features:
        return weights
    features = examples["features"].combine_chunks()
    row_idx = features.value_parent_indices().to_numpy()
    feature_idx = features.flatten().to_numpy()
    counts = examples["count"].to_numpy()
    is_positive = examples["is_positive"].to_numpy()
    pos_loss_weights = prior * counts * is_positive / counts[is_positive].sum()
    neg_loss_weights = (
        counts * ~is_positive / counts[~is_positive].sum() - pos_loss_weights
    )
    l2_penalty = config.penalty / counts[is_positive].sum()

    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, config.steps + 1):
        scores = _sigmoid(
            np.bincount(row_idx, weights[feature_idx], len(counts)) + weights[-1]
        )
        if neg_loss_weights @ scores**2 >= 0:
            row_grads = pos_loss_weights * (scores - 1) + neg_loss_weights * scores
        else:
            # A risk below zero indicates overfitting, so take a gradient ascent step on it instead.
            row_grads = -neg_loss_weights * scores
        row_grads *= 2 * scores * (1 - scores)
        gradient = (
            np.bincount(feature_idx, row_grads[row_idx], n_features)
            + l2_penalty * weights[:-1]
        )
        gradient = np.append(gradient, row_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-5
        weights -= config.learning_rate * first_moment / (1 - 0.9**step) / scale
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))

"""Quality filtering that compares character and common-word distributions to language profiles."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from roadtally.llm.batches import (
    Columns,
    with_arrow_columns,
    map_arrow_batches,
    to_valid_utf8,
)
from roadtally.llm.text_statistics import (
    CHARACTER_CLASSES,
    TextStatistics,
    compute_text_statistics,
)
from roadtally.llm.words import ALPHANUMERIC, Words
from roadtally.session import materialise, unique_column_name

_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean,
    nearest_lang string, class_distance double, word_distance double
"""

# Each row counts either word occurrences or documents with a given per-mille share of a class.
_PROFILE_COUNTS_SCHEMA = "lang string, word string, class long, per_mille long, n long"

# The stop words that indicate prose, such as articles and prepositions, are short.
_MAX_COMMON_WORD_LENGTH = 5

# Texts that reach these ratios are excluded from profile fitting, but may still match a profile.
_MAX_PROSE_NOISE_RATIO = 0.05
_MAX_PROSE_UPPERCASE_RATIO = 0.25


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents that are short, repetitive or far from every profile.

    The distance thresholds apply to very long texts. To allow for sampling noise in a histogram of
    n items in k bins, the squared threshold is raised by `noise_allowance` * (k - 1) / n. Histograms
    with fewer than `min_chars` characters or `min_plain_words` words are ignored.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.17
    max_word_distance: float = 0.25
    noise_allowance: float = 0.6
    min_chars: int = 200
    min_plain_words: int = 40

    def base_failed(self, statistics: TextStatistics) -> np.ndarray:
        """Return a mask of the texts that are too short or too repetitive."""
        repeat_limit = self.max_repeat_percent * statistics.n_words
        return (statistics.n_words < self.min_words) | (
            100 * statistics.n_repeat_words > repeat_limit
        )


class LanguageProfile(NamedTuple):
    """A language's character-class and common-word distributions. Other words share the last bin."""

    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def fit_profiles(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common_words: int = 16,
    min_documents: int = 10,
    max_languages: int = 500,
) -> dict[str, LanguageProfile]:
    """Fit a profile for each `lang` in a single pass over the documents that are clearly prose.

    This excludes junk even when its duplicates dominate a language, and class shares use medians
    to be robust to any that remains. Only the `max_languages` largest languages with at least
    `min_documents` prose documents are profiled. A null `lang` is treated as "".
    """

    def count_features(texts: pa.Array, langs: pa.Array) -> Columns:
        statistics = compute_text_statistics(texts)
        is_eligible = ~rules.base_failed(statistics) & _is_prose(statistics)
        texts, langs = texts.filter(is_eligible), langs.filter(is_eligible)
        words = Words(texts, ALPHANUMERIC, lower=True)
        text_indices, short_words = _short_words(words)
        per_mille = np.rint(
            1000 * _normalise_counts(statistics.classes[is_eligible])
        ).astype(np.int64)
        row_indices, class_indices = np.indices(per_mille.shape).reshape(2, -1)
        count_tables = [
            pa.table(keys)
            .group_by(list(keys), use_threads=False)
            .aggregate([([], "count_all")])
            for keys in (
                {"lang": langs.take(text_indices), "word": short_words},
                {
                    "lang": langs.take(row_indices),
                    "class": class_indices,
                    "per_mille": per_mille.ravel(),
                },
            )
        ]
        word_totals = pa.table({"lang": langs, "count_all": words.counts})
        table = pa.concat_tables(
            [*count_tables, word_totals], promote_options="default"
        )
        return dict(zip(table.column_names, table.columns), n=table["count_all"])

    feature_counts = materialise(
        map_arrow_batches(
            documents,
            count_features,
            _PROFILE_COUNTS_SCHEMA,
            to_valid_utf8("text"),
            to_valid_utf8("lang"),
        )
        .groupBy("lang", "word", "class", "per_mille")
        .agg(F.sum("n").alias("n"))
    )
    class_medians = (
        feature_counts.where("class IS NOT NULL")
        .groupBy("lang", "class")
        .agg(
            expr("percentile(per_mille, 0.5, n) AS median"),
            F.sum("n").alias("documents"),
        )
        .groupBy("lang", "documents")
        .agg(expr("sort_array(collect_list(struct(class, median))).median AS medians"))
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "word")
    common_words = (
        feature_counts.where("word IS NOT NULL")
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") <= n_common_words)
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(rank, word, n))) AS common"))
    )
    totals = feature_counts.where("word IS NULL AND class IS NULL").select("lang", "n")
    top_languages = (
        class_medians.where(col("documents") >= min_documents)
        .join(common_words, "lang")
        .join(totals, "lang")
        .orderBy(desc("documents"), "lang")
        .limit(max_languages)
        .select("lang", "medians", "common.word", "common.n", "n")
    )
    return {
        lang: LanguageProfile(
            _normalise_counts(medians),
            words,
            _normalise_counts([*counts, total - sum(counts)]),
        )
        for lang, medians, words, counts, total in top_languages.collect()
    }


def judge_quality(
    documents: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the `TextStatistics` counts, `base_failed`, `kept` and the nearest language profile.

    `class_distance` and `word_distance` are Jensen-Shannon distances to `nearest_lang`, from 0 to
    1. A document may match any profile, so a mislabelled `lang` does not cause rejection. If a
    row's own `lang` has no profile, there is no baseline for it and only the base rules apply.

    Rows are evaluated independently and none are dropped. Null or empty text fails the base rules.
    """

    def evaluate_batch(texts: pa.Array, langs: pa.Array) -> Columns:
        return _evaluate_quality(texts, langs, profiles, rules)

    return with_arrow_columns(
        documents,
        evaluate_batch,
        _QUALITY_SCHEMA,
        to_valid_utf8("text"),
        to_valid_utf8("lang"),
    )


def keep_good_documents(
    documents: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with their columns unchanged."""
    flag_column = unique_column_name()

    def evaluate_batch(texts: pa.Array, langs: pa.Array) -> Columns:
        return {flag_column: _evaluate_quality(texts, langs, profiles, rules)["kept"]}

    flagged = with_arrow_columns(
        documents,
        evaluate_batch,
        f"{flag_column} boolean",
        to_valid_utf8("text"),
        to_valid_utf8("lang"),
    )
    return flagged.where(flag_column).drop(flag_column)


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of counts to a reference distribution."""
    observed = _normalise_counts(counts)
    divergence = (
        _entropy((observed + reference) / 2)
        - (_entropy(observed) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _evaluate_quality(
    texts: pa.Array,
    langs: pa.Array,
    profiles: Mapping[str, LanguageProfile],
    rules: QualityRules,
) -> Columns:
    statistics = compute_text_statistics(texts)
    words = Words(texts, ALPHANUMERIC, lower=True)
    vocabulary = sorted(
        {word for profile in profiles.values() for word in profile.common_words}
    )
    vocabulary = pa.array(vocabulary, pa.string())
    text_indices, short_words = _short_words(words)
    word_ids = pc.index_in(short_words, vocabulary)
    text_indices = text_indices[np.array(word_ids.is_valid())]
    word_ids = word_ids.drop_null().to_numpy()

    def scale_by_threshold(
        counts: np.ndarray, distance: np.ndarray, threshold: float, min_count: int
    ):
        n = counts.sum(axis=1)
        noise = rules.noise_allowance * (counts.shape[1] - 1) / np.maximum(n, 1)
        return np.where(n >= min_count, distance / np.sqrt(threshold**2 + noise), 0)

    best_ratio = np.full(len(texts), np.inf)
    nearest_lang = np.full(len(texts), None)
    distances = np.full((2, len(texts)), np.nan)
    for lang, profile in profiles.items():
        n_bins = len(profile.word_shares)
        word_bins = pc.index_in(vocabulary, pa.array(profile.common_words)).fill_null(
            n_bins - 1
        )
        counts = np.bincount(
            text_indices * n_bins + word_bins.to_numpy()[word_ids],
            minlength=len(texts) * n_bins,
        )
        counts = counts.reshape(-1, n_bins)
        counts[:, -1] += words.counts - counts.sum(axis=1)
        class_distance = jensen_shannon_distance(
            statistics.classes, profile.class_shares
        )
        word_distance = jensen_shannon_distance(counts, profile.word_shares)
        ratio = np.maximum(
            scale_by_threshold(
                statistics.classes,
                class_distance,
                rules.max_class_distance,
                rules.min_chars,
            ),
            scale_by_threshold(
                counts, word_distance, rules.max_word_distance, rules.min_plain_words
            ),
        )
        is_closer = (ratio < best_ratio) & (statistics.n_words > 0)
        best_ratio[is_closer], nearest_lang[is_closer] = ratio[is_closer], lang
        distances[:, is_closer] = class_distance[is_closer], word_distance[is_closer]

    base_failed = rules.base_failed(statistics)
    has_profile = np.array(pc.is_in(langs, pa.array(profiles.keys(), pa.string())))
    return statistics._asdict() | {
        "base_failed": base_failed,
        "kept": ~base_failed & ((best_ratio <= 1) | ~has_profile),
        "nearest_lang": nearest_lang,
        "class_distance": pa.array(distances[0], from_pandas=True),
        "word_distance": pa.array(distances[1], from_pandas=True),
    }


def _is_prose(statistics: TextStatistics) -> np.ndarray:
    ratios = dict(zip(CHARACTER_CLASSES, _normalise_counts(statistics.classes).T))
    noise_ratio = ratios["digit"] + ratios["exclamation"] + ratios["symbol"]
    return (noise_ratio < _MAX_PROSE_NOISE_RATIO) & (
        ratios["upper case"] < _MAX_PROSE_UPPERCASE_RATIO
    )


def _short_words(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Return the text index and string of each word short enough to be a common word."""
    is_char_start = np.frombuffer(words.data, np.uint8) >> 6 != 0b10
    char_offsets = np.append(0, np.cumsum(is_char_start, dtype=np.int32))
    short_indices = np.flatnonzero(
        char_offsets[words.ends] - char_offsets[words.starts] <= _MAX_COMMON_WORD_LENGTH
    )
    return words.text_numbers(short_indices), words.strings(short_indices)


def _normalise_counts(counts: np.ndarray | list) -> np.ndarray:
    return counts / np.maximum(np.sum(counts, axis=-1, keepdims=True), 1)


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)

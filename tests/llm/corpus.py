"""Synthetic test documents and helpers for loading them into DataFrames."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadtally.session import create_small_df

_FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was with as on be by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
_SYLLABLES = "ba ken lo mir su tal vé ron pi dus ga fel nü cha wo zet".split()


def generate_text(seed: int | random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences that mix synthetic words with Zipf-distributed function words of `lang`."""
    rng = seed if isinstance(seed, random.Random) else random.Random(seed)
    function_words = _FUNCTION_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(function_words) + 1)]
    words = []
    for position in range(n_words):
        if rng.random() < 0.35:
            (word,) = rng.choices(function_words, weights)
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        words.append({0: word.capitalize(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(words)


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    return create_small_df(spark, rows, StructType.fromDDL(ddl)).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def collect_by_id(df: DataFrame, column: str) -> dict:
    """Collect `column` into a dict keyed by the first column, which must be a unique ID."""
    return dict(df.select(df.columns[0], column).collect())


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls, blank text, duplicate rows and IDs, unusual characters, and texts longer than a batch.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, generate_text(4, 80)),
    (4, generate_text(4, 80)),
    (4, generate_text(5, 70)),
    (None, generate_text(4, 80)),
    (None, generate_text(6, 60)),
    (None, None),
    (-7, generate_text(5, 70)),
    (8, "ÀB c d \x00 \x1c 😀𝔘 ▁ İſK </s> 漢字"),
    (9, generate_text(9, 3_000) * 120),
    (10, "x" * 50_000),
    (11, "again " * 5_000),
    (2**62, generate_text(6, 60)),
]

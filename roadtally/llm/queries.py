"""Queries that run each operator on a full table in a data directory and report one row per item."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from roadtally.llm.batches import to_valid_utf8
from roadtally.llm.chat_template import ChatTokenizer
from roadtally.llm.chat_trees import pack_chat_trees, unpack_chat_trees
from roadtally.llm.decontamination import find_contamination
from roadtally.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from roadtally.llm.piece_lattice import PieceModel
from roadtally.llm.pseudonyms import pseudonymise
from roadtally.llm.quality import fit_profiles, judge_quality
from roadtally.llm.repeated_passages import remove_repeated_passages
from roadtally.llm.secret_scan import PATTERN_KINDS, find_secrets, fit_thresholds
from roadtally.llm.sentence_pieces import encode_pieces
from roadtally.llm.site_templates import extract_main_text
from roadtally.llm.toxicity import score_toxicity, train_from_labels

KEY_SETTING = "spark.roadtally.pseudonymSecret"

_TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, or warn and fall back to an insecure test key."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    warnings.warn(
        f"{KEY_SETTING} is not set, so anyone can undo these pseudonyms.", stacklevel=2
    )
    return "a public key for trials"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, with a count and hash of the matched items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def chat_tree_digests(messages: DataFrame) -> DataFrame:
    """Round-trip conversations through packed trees and hash each one's turns and loss text."""
    tokenizer = ChatTokenizer()
    unpacked = unpack_chat_trees(pack_chat_trees(messages, tokenizer), tokenizer)
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return unpacked.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a hash of the pattern matches, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    documents = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(documents, fit_thresholds(documents)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and count the replaced values."""
    return pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), pseudonym_key(spark)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "n_template_blocks")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    normalised_text = trim(
        regexp_replace(to_valid_utf8("text"), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four best SentencePiece segmentations of each document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(documents, PieceModel()).drop("text")
    return encoded.withColumn("n_pieces", size("piece_ids").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, distances to the nearest language and filter result."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return judge_quality(documents, fit_profiles(documents)).drop("text", "lang")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 25% of the documents held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_from_labels(documents.filter(~held_out), labels.filter(~held_out))
    predicted = (col("score") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs at 85% Jaccard similarity of 4-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=4, threshold=0.85)
    )

"""Preprocess raw documents: quality filter, deduplicate, decontaminate, pseudonymise, tokenise.

Each stage reads the output of the previous one. All but the last preserve the input schema.

The first stage drops null and empty texts, and the second removes duplicate rows, keeping the
smallest id. Later stages pass null texts through, and the last produces no tokens for them. Nulls
in other columns, very long texts and extra columns pass through unchanged, except that the last
stage overwrites columns with the same names as its outputs. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from roadtally.llm.decontamination import drop_contaminated
from roadtally.llm.jaccard_join import drop_near_duplicates
from roadtally.llm.piece_lattice import PieceModel
from roadtally.llm.pseudonyms import pseudonymise_text
from roadtally.llm.quality import fit_profiles, keep_good_documents
from roadtally.llm.queries import KEY_SETTING, pseudonym_key, read_corpus_table
from roadtally.llm.sentence_pieces import encode_pieces
from roadtally.session import build_session, new_workspace
from roadtally.sources.files import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or match no language profile of the corpus."""
    return keep_good_documents(docs, fit_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with length-preserving pseudonyms, so `n_chars` remains valid."""
    return docs.withColumn(
        "text", pseudonymise_text(docs["text"], pseudonym_key(spark))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's best SentencePiece token ids, with the next best encoded as edits."""
    return encode_pieces(docs, PieceModel())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", protect_personal_data),
    ("sentence_pieces", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes `<name>.parquet`, which must not exist yet, to `output_dir`. This defaults to
    a new directory under `spark.checkpoint.dir`. With `resume`, the run starts at the first stage
    that has no completed output there. Existing tables are never overwritten.
    """
    output_dir = output_dir or new_workspace(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Folder(spark, output_dir) / f"{name}.parquet"
        resume = resume and (stage_dir / "_SUCCESS").exists()
        if not resume:
            stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
        docs = read_corpus_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one table per stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are finished"
    )
    options = parser.parse_args()
    session = build_session()
    if not session.conf.get(KEY_SETTING, None):
        parser.error(f"Set {KEY_SETTING}, or anyone could undo the pseudonyms.")
    run(session, options.data_dir, options.output_dir, options.resume)

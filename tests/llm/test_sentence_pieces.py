"""Test n-best segmentation against exhaustive search and the SentencePiece library."""

from __future__ import annotations

import struct
from functools import cache

import pytest
import sentencepiece

from roadtally.llm.piece_lattice import PieceModel
from roadtally.llm.sentence_pieces import decode_pieces, encode_pieces, segmentation
from roadtally.llm.vocabularies import read_vocabulary
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    create_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    proto = read_vocabulary(None, "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def n_best(spark, model, texts, n):
    """Yield each text's n-best segmentations as (score, piece IDs) pairs, highest score first."""
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), model, n).orderBy(
        "doc_id"
    )
    rows = encoded_df.select(
        "score", "alternatives.score", *map(segmentation, range(n))
    ).collect()
    for score, alternative_scores, *ids in rows:
        assert not any(ids[1 + len(alternative_scores) :])
        yield list(zip([score, *alternative_scores], ids))


def build_unigram_model_file(pieces, keeps_spaces=True):
    """Serialise (piece, score, type) triples as a SentencePiece unigram model protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_entry(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = (encode_entry(*triple) for triple in pieces)
    trainer_spec = encode_field(
        2, b"\x18\x01\x98\x02\x01"
    )  # Unigram model with byte fallback.
    return (
        b"".join(entries)
        + trainer_spec
        + encode_field(3, bytes([0x20, not keeps_spaces]))
    )


def test_n_best_matches_exhaustive_search(spark, model, library):
    @cache
    def enumerate_segmentations(text):
        if not text:
            return [[]]
        prefixes = [
            (n, [library.piece_to_id(text[:n])]) for n in range(1, len(text) + 1)
        ]
        if prefixes[0][1] == [library.unk_id()]:
            prefixes[0] = 1, [
                library.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ]
        in_vocab = [(n, ids) for n, ids in prefixes if ids != [library.unk_id()]]
        return [
            ids + rest
            for n, ids in in_vocab
            for rest in enumerate_segmentations(text[n:])
        ]

    texts = ["tokenisation", "to be or", "aaaaaaaaaa", "the the the", "a"]
    texts += ["\n", "x 𝔘\n  é漢", "12.5%"]
    for text, actual in zip(texts, n_best(spark, model, texts, 12)):
        segmentations = enumerate_segmentations("▁" + text.replace(" ", "▁"))
        scores = sorted(
            (model.scores[ids].sum() for ids in segmentations), reverse=True
        )
        assert [score for score, _ in actual] == scores[:12]
        assert all(
            ids in segmentations and model.scores[ids].sum() == score
            for score, ids in actual
        )
        assert len({tuple(ids) for _, ids in actual}) == len(actual)


def test_n_best_matches_sentencepiece_for_unigram_model(
    spark, model, library, tmp_path
):
    piece_types = [2, 3, 3] + [6] * 256 + [1] * len(model.scores)
    pieces = list(
        zip(
            map(library.id_to_piece, range(len(model.scores))),
            model.scores,
            piece_types,
        )
    )
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model_file(pieces))
    unigram = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [generate_text(seed, 6) for seed in range(40)]
    for text, actual in zip(texts, n_best(spark, PieceModel(path), texts, 5)):
        expected = [
            model.scores[ids].sum() for ids in unigram.nbest_encode(text, nbest_size=5)
        ]
        assert [score for score, _ in actual] == pytest.approx(expected, abs=1e-3)

    path.write_bytes(build_unigram_model_file(pieces, keeps_spaces=False))
    with pytest.raises(ValueError, match="only add a space"):
        PieceModel(path)


def test_encode_decode_round_trip(spark, model):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "  two  spaces "),
        (21, " " * 3_000),
        (22, "<s><unk><0x0A>"),
    ]
    encoded_df = encode_pieces(documents(spark, rows), model).drop("text")
    decoded_df = decode_pieces(encoded_df, model).select("doc_id", "text", "round_trip")
    assert_same_rows(decoded_df, [(doc_id, text or "", True) for doc_id, text in rows])


def test_sentencepiece_decodes_all_alternatives_to_original_text(spark, model, library):
    texts = [generate_text(seed, 300) for seed in range(10)]
    for text, actual in zip(texts, n_best(spark, model, texts, 4)):
        assert [library.decode(ids) for _, ids in actual] == [text] * 4


def test_encoding_is_independent_of_other_texts_in_batch(spark, model):
    texts = [
        "aaaaaaaaaaaaaaaaaaaaaaa ======= the the",
        *(generate_text(seed, 20) for seed in range(30)),
    ]
    assert next(n_best(spark, model, texts, 6)) == next(
        n_best(spark, model, texts[:1], 6)
    )


def test_null_and_empty_texts_have_no_pieces(spark, model):
    assert list(n_best(spark, model, [None, ""], 1)) == [[(0, [])], [(0, [])]]


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    (word_id,) = library.encode("word")
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, 2]),
        (4, [None, -1, 10**6]),
        (5, [3 + 0xC3, word_id]),
    ]
    decoded_df = decode_pieces(
        create_df(spark, rows, "id long, piece_ids array<int>"), model
    )
    assert collect_by_id(decoded_df, "text") == {
        1: None,
        2: "",
        3: "word",
        4: "�" * 3,
        5: "� word",
    }

"""N-best SentencePiece encoding of whole texts, and decoding of piece ids.

A text's lattice splits into independent segments at boundaries that no piece can span, roughly
between words. The best path concatenates the best path of each word, so each distinct word in a
batch is solved once. The N best paths differ from it only in the N - 1 words with the smallest
score gap to their second-best path, so A* searches only those words.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, reverse, size

from roadtally.llm.arrays import to_list_array, counts_to_offsets
from roadtally.llm.batches import Columns, with_arrow_columns, to_valid_utf8
from roadtally.llm.piece_lattice import Lattice, PieceModel
from roadtally.llm.words import split_at_offsets, to_utf8_buffer

_EDITS_TYPE = "array<struct<start: int, end: int, piece_ids: array<int>>>"
_ENCODED_SCHEMA = f"""
    piece_ids array<int>, score double, alternatives array<struct<score: double, edits: {_EDITS_TYPE}>>,
    round_trip boolean
"""


def encode_pieces(
    documents: DataFrame, model: PieceModel, n_best: int = 4
) -> DataFrame:
    """Add the best segmentation's `piece_ids` and `score`, and up to `n_best` - 1 `alternatives`.

    Alternatives are ordered best first and stored as edits that each replace
    `piece_ids[start:end]`; use `segmentation` to reconstruct one. `round_trip` is true if decoding
    the ids reproduces the text.

    All rows are returned and encoded independently, and ties are broken deterministically. Null or
    empty text has no pieces, a score of 0 and no alternatives. Control tokens in the input are
    treated as plain text.
    """
    if n_best < 1:
        raise ValueError("Ask for at least one segmentation.")

    def encode_batch(texts: pa.Array) -> Columns:
        words, word_offsets = _pretokenize(model, texts)
        lattice = Lattice(model, words.dictionary)
        word_ids = words.indices.to_numpy()
        paths = lattice.paths.take(word_ids)
        piece_offsets = counts_to_offsets(paths.value_lengths().to_numpy())
        piece_ids = to_list_array(paths.flatten(), np.diff(piece_offsets[word_offsets]))
        scores = np.diff(
            np.append(0, np.cumsum(lattice.scores[word_ids]))[word_offsets]
        )
        alternatives = [
            _n_best_alternatives(
                lattice,
                word_ids[start:end],
                piece_offsets[start : end + 1],
                score,
                n_best,
            )
            for (start, end), score in zip(pairwise(word_offsets), scores)
        ]
        return {
            "piece_ids": piece_ids,
            "score": scores,
            "alternatives": alternatives,
            "round_trip": pc.equal(_decode(model, piece_ids), texts),
        }

    return with_arrow_columns(
        documents, encode_batch, _ENCODED_SCHEMA, to_valid_utf8("text")
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add `text`, decoded from `piece_ids`.

    A null array decodes to null, and control ids produce no output. Null ids, out-of-vocabulary ids
    and invalid UTF-8 bytes become the replacement character.
    """

    def decode_batch(piece_ids: pa.ListArray) -> Columns:
        return {"text": _decode(model, piece_ids)}

    return with_arrow_columns(df, decode_batch, "text string", col("piece_ids"))


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at zero-based `rank`, or null if absent."""
    if not rank:
        return col("piece_ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["end"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    return aggregate(
        reverse(get("alternatives", rank - 1)["edits"]), "piece_ids", apply_edit
    )


def _pretokenize(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split at boundaries no piece can span. Return the segments and each text's offset in them."""
    data, offsets = to_utf8_buffer(texts)
    has_text = np.diff(offsets) > 0
    symbols = np.insert(np.frombuffer(data, np.uint8), offsets[:-1][has_text], ord(" "))
    offsets = offsets + counts_to_offsets(has_text)
    byte_pairs = symbols[:-1].astype(np.uint16) << 8 | symbols[1:]
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~model.is_inner_pair[byte_pairs] & (symbols[1:] >> 6 != 0b10)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return split_at_offsets(
        symbols.tobytes(), bounds
    ).dictionary_encode(), np.searchsorted(bounds, offsets)


def _n_best_alternatives(
    lattice: Lattice,
    word_ids: np.ndarray,
    piece_offsets: np.ndarray,
    score: float,
    n_best: int,
) -> list[tuple[float, list]]:
    score_gaps = lattice.gaps[word_ids]
    candidate_idx = np.sort(np.argsort(score_gaps, kind="stable")[: n_best - 1])
    if not len(candidate_idx):
        return []
    starts, ends = (
        piece_offsets[[candidate_idx, candidate_idx + 1]] - piece_offsets[0]
    ).tolist()
    (_, best), *alternatives = lattice.n_best(word_ids[candidate_idx], n_best)
    return [
        (
            score - loss,
            [
                edit
                for edit, old in zip(zip(starts, ends, path), best)
                if edit[2] != old
            ],
        )
        for loss, path in alternatives
    ]


def _decode(model: PieceModel, piece_ids: pa.ListArray) -> pa.Array:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.spellings)), ids, model.unknown_id)
    data, offsets = to_utf8_buffer(model.spellings.take(ids))
    bounds = offsets[
        counts_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    texts = [
        data[a:b].removeprefix(b" ").decode(errors="replace")
        for a, b in pairwise(bounds)
    ]
    return pa.array(texts, pa.string(), mask=np.array(piece_ids.is_null()))

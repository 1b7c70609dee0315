"""Segmentation lattice for tokenising words with a SentencePiece vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush, nsmallest
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from roadtally.llm.arrays import to_list_array, enumerate_items, counts_to_offsets
from roadtally.llm.vocabularies import read_vocabulary
from roadtally.llm.words import to_utf8_buffer

# Scores are quantised to this step so that sums are exact in any order and ties compare equal.
_SCORE_STEP = 2.0**-16

# This byte never occurs in valid UTF-8, so no piece can span it.
_SEPARATOR = 0xFF

# Prune the n-best search heap once it exceeds this multiple of n entries.
_HEAP_SLACK = 32


class PieceModel:
    """A lossless SentencePiece model, with byte fallback and no text normalisation.

    `scores` holds unigram log probabilities. A BPE model stores ranks instead, which are converted
    to log probabilities using Zipf's law. The best segmentation is then a valid encoding, but may
    differ from the one produced by the BPE merge order.
    """

    def __init__(self, model_file: str | os.PathLike | None = None):
        proto = read_vocabulary(model_file, "piece_bpe_32k.model")
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        self.unknown_id = model.unk_id()
        if self.unknown_id in self.byte_ids or model.normalize("ﬁ  A") != "▁ﬁ▁▁A":
            raise ValueError(
                "The model must have byte pieces and only add a space before a text."
            )

        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        pieces = {
            i: model.id_to_piece(i).replace("▁", " ").encode() for i in normal_ids
        }
        bytes_by_id = pieces | {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids)
        }
        bytes_by_id[self.unknown_id] = "\N{REPLACEMENT CHARACTER}".encode()
        self.spellings = pa.array([bytes_by_id.get(i, b"") for i in ids])
        self.lengths = np.array([len(bytes_by_id.get(i, b"")) for i in ids], np.int32)
        self.scores = (
            np.round(_log_probabilities(model, normal_ids) / _SCORE_STEP) * _SCORE_STEP
        )

        # Build a trie: the transition at index s, keyed by state * 256 + byte, leads to state s + 1.
        transitions: dict[int, int] = {}
        final_states = []
        self.is_inner_pair = np.zeros(2**16, bool)
        for piece in pieces.values():
            state = 0
            for byte in piece:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            final_states.append(state)
            self.is_inner_pair[[a * 256 + b for a, b in pairwise(piece)]] = True
        self.steps = pd.Index(list(transitions))
        self.piece_at_state = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at_state[final_states] = normal_ids


def _log_probabilities(
    model: sentencepiece.SentencePieceProcessor, normal_ids: list
) -> np.ndarray:
    normal_scores = np.array(model.get_score(normal_ids))
    if (normal_scores == np.round(normal_scores)).all():
        # Integer scores are ranks. Pieces are listed in rank order, even if a stored rank was edited.
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        normal_scores = np.log(weights / weights.sum())
    scores = np.full(model.get_piece_size(), normal_scores.min())
    scores[normal_ids] = normal_scores
    return scores


class Lattice:
    """A lattice with a node per byte position of each word (including its end) and pieces as edges.

    A forward Viterbi pass computes each word's best path (`paths`), its score (`scores`) and its
    margin over the second-best path (`gaps`). The margin is infinite if there is only one path.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        data, offsets = to_utf8_buffer(words)
        symbols = np.insert(np.frombuffer(data, np.uint8), offsets[1:], _SEPARATOR)
        self._last_nodes = offsets[1:] + np.arange(len(words))
        self._word_of, depth = enumerate_items(np.diff(offsets) + 1)

        # Sort edges by end node and nodes by depth, so the forward pass is vectorised across all
        # words, one depth at a time.
        depth_order = np.argsort(depth, kind="stable")
        self._rank = np.empty_like(depth_order)
        self._rank[depth_order] = np.arange(len(depth))
        packed_edges = [
            self._rank[ends] << 32 | ids for ends, ids in _iter_edges(model, symbols)
        ]
        edges = np.sort(np.concatenate(packed_edges))
        self._ids = edges.astype(np.int32)
        ends = depth_order[edges >> 32]
        self._first_edge = counts_to_offsets(
            np.bincount(edges >> 32, minlength=len(depth))
        )
        self._starts = ends - model.lengths[self._ids]

        forward_scores = np.where(depth == 0, 0, -np.inf)
        path_scores = model.scores[self._ids]
        for start, end in pairwise(
            self._first_edge[counts_to_offsets(np.bincount(depth))].tolist()
        ):
            path_scores[start:end] += forward_scores[self._starts[start:end]]
            np.maximum.at(forward_scores, ends[start:end], path_scores[start:end])
        self.scores = forward_scores[self._last_nodes]
        # An edge's loss is the best score at its end node minus the best score via that edge.
        self._losses = forward_scores[ends] - path_scores
        self.paths, self.gaps = self._trace_back(ends)

    def _trace_back(self, ends: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
        """Backtrack to find each best path and its margin, the lowest loss of an alternative edge."""
        best_edge = np.full(len(self._rank), -1)
        zero_loss_edges = np.flatnonzero(self._losses == 0)
        np.maximum.at(best_edge, ends[zero_loss_edges], zero_loss_edges)
        on_path = np.zeros(len(best_edge), bool)
        nodes = self._last_nodes
        while len(nodes := nodes[best_edge[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self._starts[best_edge[nodes]]

        is_alternative = on_path[ends]
        is_alternative[best_edge[on_path]] = False
        gaps = np.full(len(self._last_nodes), np.inf)
        np.minimum.at(
            gaps, self._word_of[ends[is_alternative]], self._losses[is_alternative]
        )
        counts = np.bincount(self._word_of[on_path], minlength=len(gaps))
        return to_list_array(self._ids[best_edge[on_path]], counts), gaps

    def n_best(
        self, words: Sequence[int], n: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return the `n` best segmentations of a word sequence as (loss, piece IDs per word).

        Runs a backward A* search. A node's forward score is an exact heuristic, so partial paths
        are ranked by their best completion, i.e. by the sum of their edge losses. Ties are broken
        in LIFO order, so every popped path leads to a result and only the top `n` heap entries are
        ever needed.
        """
        results = []
        tiebreaker = count(0, -1)
        heap = [
            (0.0, next(tiebreaker), len(words) - 1, self._last_nodes[words[-1]], None)
        ]
        while heap and len(results) < n:
            if len(heap) > _HEAP_SLACK * n:
                heap = nsmallest(n, heap)
            loss, _, word_index, node, tail = heappop(heap)
            edges = self._edges_to(node)
            if edges.start == edges.stop:
                if not word_index:
                    results.append((loss, _unroll_path(tail, len(words))))
                    continue
                word_index -= 1
                edges = self._edges_to(self._last_nodes[words[word_index]])
            edge_columns = (
                column[edges].tolist()
                for column in (self._losses, self._starts, self._ids)
            )
            for edge_loss, start, piece_id in zip(*edge_columns):
                entry = (
                    loss + edge_loss,
                    next(tiebreaker),
                    word_index,
                    start,
                    (word_index, piece_id, tail),
                )
                heappush(heap, entry)
        return results

    def _edges_to(self, node: int) -> slice:
        rank = self._rank.item(node)
        return slice(self._first_edge.item(rank), self._first_edge.item(rank + 1))


def _iter_edges(
    model: PieceModel, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield end nodes and IDs of all pieces in `symbols`. Unknown characters use byte fallback."""
    char_starts = np.flatnonzero(symbols >> 6 != 0b10)
    widths = np.diff(char_starts, append=len(symbols))
    needs_fallback = symbols[char_starts] != _SEPARATOR
    char_indices = np.flatnonzero(needs_fallback)
    positions = char_starts[char_indices]
    state = 0
    length = 0
    while len(positions):
        state = (
            model.steps.get_indexer(state * 256 + symbols[positions].astype(np.int64))
            + 1
        )
        active = np.flatnonzero(state)
        char_indices = char_indices[active]
        positions = positions[active] + 1
        state = state[active]
        length += 1
        ids = model.piece_at_state[state]
        is_piece = ids >= 0
        if length <= 4:
            needs_fallback[
                char_indices[is_piece & (widths[char_indices] == length)]
            ] = False
        yield positions[is_piece], ids[is_piece]
    fallback_positions = np.flatnonzero(np.repeat(needs_fallback, widths))
    yield fallback_positions + 1, model.byte_ids[symbols[fallback_positions]]


def _unroll_path(tail: tuple | None, n_words: int) -> list[list[int]]:
    pieces = [[] for _ in range(n_words)]
    while tail:
        word_index, piece_id, tail = tail
        pieces[word_index].append(piece_id)
    return pieces

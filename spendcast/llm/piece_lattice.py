"""Build segmentation lattices over strings and find their best paths.

A forward Viterbi pass, vectorized over all strings in a batch, computes the best prefix score at every
position. That score is an exact heuristic for a backward A* search (Nagata 1994): a partial path's
priority is the score of its best completion, so complete paths are produced in score order.
"""

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd

from spendcast.llm.arrays import Ragged, lengths_to_offsets, run_offsets, expand_spans
from spendcast.llm.piece_model import UNKNOWN_PENALTY, PieceModel

# Appended to every string. UTF-8 never uses this byte, so no piece matches across it.
_SEPARATOR = 0xFF


class PieceMatcher:
    """A byte trie of a model's pieces, traversed from all positions of a buffer at once."""

    def __init__(self, model: PieceModel):
        self._model = model
        transitions, piece_id_by_node = {}, {}
        for piece_id, piece_bytes in zip(
            model.ordinary.tolist(), model.spells.take(model.ordinary).to_pylist()
        ):
            node = 0
            for byte in piece_bytes:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_id_by_node[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(transitions) + 1)]
        )
        self._fallback_score = model.scores[model.ordinary].min() - UNKNOWN_PENALTY

    def edges(
        self, data: np.ndarray, is_separator: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(starts, ends, ids, scores)`` for fallbacks, then for piece matches in ``data``, shortest first."""
        is_first_byte = (data & 0xC0 != 0x80) | np.roll(is_separator, 1)
        char_starts = np.flatnonzero(is_first_byte)
        char_widths = np.zeros(len(data), dtype=int)
        char_widths[char_starts[:-1]] = np.diff(char_starts)
        needs_fallback = is_first_byte & ~is_separator

        matches = []
        starts = char_starts
        nodes = np.zeros(len(char_starts), dtype=int)
        for length in count(1):
            nodes = self._steps.get_indexer(256 * nodes + data[starts + length - 1]) + 1
            active = np.flatnonzero(nodes)
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]
            matched = np.flatnonzero(self._piece_at[nodes] >= 0)
            pos = starts[matched]
            ids = self._piece_at[nodes[matched]]
            needs_fallback[pos[char_widths[pos] == length]] = False
            matches.append((pos, pos + length, ids, self._model.scores[ids]))

        pos = np.flatnonzero(needs_fallback)
        if self._model.byte_ids is None:
            yield pos, pos + char_widths[pos], np.full(
                len(pos), self._model.unknown_id
            ), np.full(len(pos), self._fallback_score)
        else:
            pos = expand_spans(pos, char_widths[pos])
            yield pos, pos + 1, self._model.byte_ids[data[pos]], is_first_byte[
                pos
            ] * self._fallback_score
        yield from matches


class Lattice:
    """Lattices for a batch of strings. An edge's ``loss`` is its cost relative to the best path to its end node.

    ``word_indices`` gives the word index of each byte and excludes pieces that would cross a word boundary.
    """

    def __init__(
        self,
        strings: Ragged,
        matcher: PieceMatcher,
        word_indices: np.ndarray | None = None,
    ):
        data = np.insert(strings.values, strings.offsets[1:], _SEPARATOR)
        self._offsets = lengths_to_offsets(strings.lengths + 1)
        self._firsts, self._lasts = self._offsets[:-1], self._offsets[1:] - 1
        is_separator = np.zeros(len(data), dtype=bool)
        is_separator[self._lasts] = True
        starts, ends, ids, scores = map(
            np.concatenate, zip(*matcher.edges(data, is_separator))
        )
        if word_indices is not None:
            word_by_byte = np.insert(word_indices, strings.offsets[1:], -1)
            in_word = word_by_byte[starts] == word_by_byte[ends - 1]
            starts = starts[in_word]
            ends = ends[in_word]
            ids = ids[in_word]
            scores = scores[in_word]

        # Edges ending at the same offset within their strings are independent and can be processed together.
        depth_type = np.min_scalar_type(strings.lengths.max(initial=0))
        depths = expand_spans(np.zeros_like(self._firsts), strings.lengths + 1).astype(
            depth_type
        )[ends]
        order = np.argsort(depths, kind="stable")
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        scores = scores[order]
        forward = np.full(len(data), -np.inf)
        forward[self._firsts] = 0
        for low, high in pairwise(run_offsets(depths[order]).tolist()):
            scores[low:high] += forward[starts[low:high]]
            np.maximum.at(forward, ends[low:high], scores[low:high])

        self.best_scores = forward[self._lasts]
        self._starts = starts
        self._ends = ends
        self._ids = ids.astype(np.int32)
        self._losses = forward[ends] - scores

    def best_paths(self) -> tuple[Ragged, np.ndarray]:
        """Return each string's best piece ids and their score margin over the second-best path (infinity if none)."""
        size = self._offsets[-1]
        optimal_edges = np.flatnonzero(self._losses == 0)
        backpointers = np.full(size, -1)
        np.maximum.at(backpointers, self._ends[optimal_edges], optimal_edges)
        alternative_losses = self._losses.copy()
        alternative_losses[backpointers[backpointers >= 0]] = np.inf
        node_margins = np.full(size, np.inf)
        np.minimum.at(node_margins, self._ends, alternative_losses)

        on_path = np.zeros(size, dtype=bool)
        nodes = self._lasts
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self._starts[backpointers[nodes]]
        edges = Ragged(backpointers, self._offsets).where(on_path)
        margins = np.minimum.reduceat(
            np.where(on_path, node_margins, np.inf), self._firsts
        )
        return edges.holding(self._ids[edges.values]), margins

    def ranked_paths(
        self, n_best: int
    ) -> Iterator[list[tuple[float, list[tuple[int, int]]]]]:
        """Yield each string's top ``n_best`` paths as ``(loss, [(start, piece_id), ...])``, using backward A*."""
        order = np.argsort(self._ends, kind="stable")
        incoming_offsets = np.searchsorted(
            self._ends[order], np.arange(self._offsets[-1] + 1)
        ).tolist()
        starts, ids, losses = (
            column[order].tolist() for column in (self._starts, self._ids, self._losses)
        )
        for start_node, end_node in zip(self._firsts.tolist(), self._lasts.tolist()):
            # On equal loss, expand the path closest to the start first so that ties add no extra work.
            heap = [(0.0, end_node, -1, -1)]
            tails = []
            paths = []
            while heap and len(paths) < n_best:
                loss, node, edge, tail = heapq.heappop(heap)
                if node != start_node:
                    for in_edge in range(
                        incoming_offsets[node], incoming_offsets[node + 1]
                    ):
                        heapq.heappush(
                            heap,
                            (
                                loss + losses[in_edge],
                                starts[in_edge],
                                in_edge,
                                len(tails),
                            ),
                        )
                    tails.append((edge, tail))
                    continue
                pieces = []
                while edge >= 0:
                    pieces.append((starts[edge] - start_node, ids[edge]))
                    edge, tail = tails[tail]
                paths.append((loss, pieces))
            yield paths

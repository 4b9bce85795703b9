"""A compressed trie over the token sets of one tile, for batched Jaccard similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from spendcast.llm.arrays import Ragged

_MEMBERSHIP_BYTES = 2**25


@dataclass
class _Node:
    """A trie node whose ``tokens`` are shared by all sets in ``below``. The sets in ``end`` terminate here."""

    tokens: np.ndarray
    below: np.ndarray
    end: np.ndarray
    most_left: int
    least_size: int
    first_row: int
    children: list = field(default_factory=list)


class SetTrie:
    """An index over the first ``num_indexed`` rows of ``sets``, each holding token ids in ascending order.

    ``sizes`` may exceed the row lengths when tokens that cannot match have been filtered out.
    """

    def __init__(self, sets: Ragged, sizes: np.ndarray, num_indexed: int):
        self._sets, self._sizes = sets, sizes
        self._token_count = int(sets.values.max()) + 1
        order = np.array(
            sorted(
                range(num_indexed), key=lambda row: sets[row].astype(">u4").tobytes()
            )
        )
        lengths = sets.lengths[order]
        lcp_lengths = np.array(
            [
                _common_prefix_length(sets[left], sets[right])
                for left, right in pairwise(order)
            ],
            dtype=int,
        )

        self._roots = []
        stack = [(self._roots, 0, num_indexed, 0)]
        while stack:
            siblings, start, stop, depth = stack.pop()
            split_points = (
                start + 1 + np.flatnonzero(lcp_lengths[start : stop - 1] == depth)
            )
            for low, high in pairwise([start, *split_points.tolist(), stop]):
                rows = order[low:high]
                prefix_length = lcp_lengths[low : high - 1].min(initial=lengths[low])
                num_terminal = np.count_nonzero(lengths[low:high] == prefix_length)
                tokens = sets[rows[0]][depth:prefix_length]
                max_remaining = lengths[low:high].max() - depth
                siblings.append(
                    _Node(
                        tokens,
                        rows,
                        rows[:num_terminal],
                        max_remaining,
                        sizes[rows].min(),
                        rows.min(),
                    )
                )
                if low + num_terminal < high:
                    stack.append(
                        (siblings[-1].children, low + num_terminal, high, prefix_length)
                    )

    def similar(
        self, probes: np.ndarray, threshold: Fraction, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed row with the later rows in ``probes`` that meet the Jaccard ``threshold``.

        Pairs of rows with the same value in ``groups`` may be skipped.
        """
        batch_size = max(1, _MEMBERSHIP_BYTES // self._token_count)
        for start in range(0, len(probes), batch_size):
            yield from self._walk(probes[start : start + batch_size], threshold, groups)

    def _walk(
        self, probes: np.ndarray, threshold: Fraction, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        sets = self._sets.take(probes)
        sizes = self._sizes[probes]
        membership = np.zeros((len(probes), self._token_count), dtype=bool)
        flat_indices = sets.owners * self._token_count + sets.values
        membership.reshape(-1)[flat_indices] = True

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        # Count each node's overlap with the active probes once and reuse it for every set in its subtree.
        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), dtype=int))
            for root in self._roots
        ]
        while stack:
            node, active, overlaps = stack.pop()
            remaining = sets.offsets[active + 1] - np.searchsorted(
                flat_indices, active * self._token_count + node.tokens[0]
            )
            is_candidate = meets_threshold(
                overlaps + np.minimum(remaining, node.most_left),
                sizes[active] + node.least_size,
            )
            is_candidate &= probes[active] > node.first_row
            if (groups[node.below] == groups[node.first_row]).all():
                is_candidate &= groups[probes[active]] != groups[node.first_row]
            if not is_candidate.any():
                continue
            active = active[is_candidate]
            overlaps = overlaps[is_candidate] + membership[
                active[:, None], node.tokens
            ].sum(axis=1)
            for row in node.end:
                is_match = meets_threshold(
                    overlaps, sizes[active] + self._sizes[row]
                ) & (probes[active] > row)
                if is_match.any():
                    yield row, probes[active[is_match]]
            stack += [(child, active, overlaps) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length

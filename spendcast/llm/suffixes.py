"""Find the runs (maximal repetitions) of a sequence from its suffix array, within a single task.

Adjacent suffixes are merged in decreasing order of longest common prefix (LCP), as in Kruskal's algorithm, so
two positions join the same class exactly when the current level reaches their suffixes' LCP length. A run with
smallest period ``q`` is detected at that point: its start and the position ``q`` later become adjacent in the
class, since a primitive word has no internal occurrence in its own square.

The suffix array is split into blocks wherever the LCP is too short for a run. No class spans two blocks, so
they are processed one at a time. Positions are 32-bit, which is enough for any text that Spark can hold.
"""

from array import array
from bisect import bisect
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np

_NOWHERE = -1
_CHUNK = 512
_SUFFIXES_AT_ONCE = 2**17


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions in lexicographic order. The last symbol must be a unique sentinel.

    Uses prefix doubling: each step sorts only the suffixes that are still tied, a few groups at a time
    (Larsson and Sadakane 2007). A suffix's rank is the first index of its group.
    """
    suffix_array = np.arange(len(symbols), dtype=np.int32)
    ranks = np.empty(len(symbols), np.int32)

    def refine_ties(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        key_order = np.argsort(keys).astype(np.int32)
        is_boundary = _group_boundary_mask(keys[key_order])
        suffix_array[indices] = suffix_array[indices][key_order]
        ranks[suffix_array[indices]] = np.maximum.accumulate(
            indices * is_boundary[:-1], out=key_order
        )
        return indices[~(is_boundary[:-1] & is_boundary[1:])]

    def build_sort_keys(indices: np.ndarray) -> np.ndarray:
        positions = suffix_array[indices]
        return (
            ranks[positions] * np.int64(len(symbols)) + ranks[prefix_length:][positions]
        )

    tied, prefix_length = refine_ties(suffix_array.copy(), symbols), 1
    while len(tied):
        split_points = np.unique(
            np.searchsorted(tied, ranks[suffix_array[tied[::_SUFFIXES_AT_ONCE]]])
        )
        tied = np.concatenate(
            [
                refine_ties(indices, build_sort_keys(indices))
                for indices in np.split(tied, split_points[1:])
            ]
        )
        prefix_length *= 2
    return suffix_array


def _group_boundary_mask(sorted_keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])


def find_seed_suffix_pairs(
    symbols: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return suffixes, their suffix array predecessors and block ids, for pairs with an LCP of ``at_least`` or more.

    A run cannot be extended to the left, so a block whose suffixes all follow the same symbol cannot seed one
    and is skipped. For a repeated passage of any length, only the block of its first words remains.
    """
    suffix_array = build_suffix_array(symbols)
    shares_prefix, is_left_maximal = np.zeros((2, len(suffix_array)), dtype=bool)
    for start in range(1, len(suffix_array), _SUFFIXES_AT_ONCE):
        indices = np.arange(start, min(start + _SUFFIXES_AT_ONCE, len(suffix_array)))
        for offset in range(at_least):
            indices = indices[
                symbols[suffix_array[indices] + offset]
                == symbols[suffix_array[indices - 1] + offset]
            ]
        shares_prefix[indices] = True
        is_left_maximal[indices] = (
            symbols[suffix_array[indices] - 1] != symbols[suffix_array[indices - 1] - 1]
        )
    block_ids = np.cumsum(~shares_prefix, dtype=np.int32)
    is_seed_block = np.zeros(len(suffix_array) + 1, dtype=bool)
    is_seed_block[block_ids[is_left_maximal]] = True
    shares_prefix &= is_seed_block[block_ids]
    return (
        suffix_array[shares_prefix],
        suffix_array[:-1][shares_prefix[1:]],
        block_ids[shares_prefix],
    )


def compute_lcp_lengths(
    symbols: np.ndarray, suffixes: np.ndarray, predecessors: np.ndarray, at_least: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor, given the lower bound ``at_least`` (Kasai et al. 2001)."""
    lcp_lengths = np.empty(len(suffixes), np.int32)
    match_end = 0
    text, suffix_view, predecessor_view, lcp_view = map(
        memoryview, (symbols, suffixes, predecessors, lcp_lengths)
    )
    for pair_index in memoryview(np.argsort(suffixes)):
        suffix = suffix_view[pair_index]
        predecessor = predecessor_view[pair_index]
        match_end = max(match_end, suffix + at_least)
        while text[match_end] == text[match_end + predecessor - suffix]:
            match_end += 1
        lcp_view[pair_index] = match_end - suffix
    return lcp_lengths


class PositionSet:
    """A sorted set of positions, stored in small chunks so that each insert shifts few elements."""

    def __init__(self, position: int):
        self._chunks = [array("i", [position])]
        self._size = 1

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self._chunks)

    def add(self, position: int) -> tuple[int, int]:
        """Insert a position and return its predecessor and successor, or -1 where there is none."""
        chunks = self._chunks
        chunk_index = bisect(chunks, position, lo=1, key=itemgetter(0)) - 1
        chunk = chunks[chunk_index]
        insert_index = bisect(chunk, position)
        predecessor = chunk[insert_index - 1] if insert_index else _NOWHERE
        if insert_index < len(chunk):
            successor = chunk[insert_index]
        else:
            successor = (
                chunks[chunk_index + 1][0]
                if chunk_index + 1 < len(chunks)
                else _NOWHERE
            )
        chunk.insert(insert_index, position)
        if len(chunk) > 2 * _CHUNK:
            chunks[chunk_index : chunk_index + 1] = chunk[:_CHUNK], chunk[_CHUNK:]
        self._size += 1
        return predecessor, successor


class SuffixClasses:
    """Union-find over positions. Uses union by size, so a position moves at most log n times."""

    def __init__(self, size: int):
        self._roots = memoryview(np.arange(size, dtype=np.int32))
        self._members: dict[int, PositionSet] = {}

    def unite(self, suffix: int, other: int) -> Iterator[tuple[int, int]]:
        """Merge two distinct classes and yield the pairs of positions that become adjacent."""
        roots, members = self._roots, self._members
        small_root = roots[suffix]
        large_root = roots[other]
        if len(members.get(small_root, ())) > len(members.get(large_root, ())):
            small_root, large_root = large_root, small_root
        if large_root not in members:
            members[large_root] = PositionSet(large_root)
        merged = members[large_root]
        previous_position = _NOWHERE
        for position, next_position in pairwise(
            chain(members.pop(small_root, (small_root,)), (len(roots),))
        ):
            roots[position] = large_root
            predecessor, successor = merged.add(position)
            if predecessor != previous_position:
                yield predecessor, position
            if _NOWHERE < successor < next_position:
                yield position, successor
            previous_position = position

    def close(self) -> None:
        """Release the classes built so far. They must not be merged again afterwards."""
        self._members.clear()


def find_maximal_repetitions(symbols: np.ndarray, min_overlap: int = 1) -> np.ndarray:
    """Return runs as ``start, length, period`` rows, sorted by start and period.

    A run is at least twice as long as its smallest period and cannot be extended. Only runs whose length
    exceeds their period by at least ``min_overlap`` are returned. The last symbol must be a unique sentinel.
    """
    suffixes, predecessors, block_ids = find_seed_suffix_pairs(symbols, min_overlap)
    lcp_lengths = compute_lcp_lengths(symbols, suffixes, predecessors, min_overlap)
    merge_order = np.lexsort([lcp_lengths, block_ids])[::-1]

    def iter_runs() -> Iterator[tuple[int, int, int]]:
        text, suffix_view, predecessor_view, lcp_view = map(
            memoryview, (symbols, suffixes, predecessors, lcp_lengths)
        )
        classes = SuffixClasses(len(symbols))
        for _, pair_indices in groupby(
            memoryview(merge_order), memoryview(block_ids).__getitem__
        ):
            for pair_index in pair_indices:
                for start, repeat_start in classes.unite(
                    suffix_view[pair_index], predecessor_view[pair_index]
                ):
                    if (
                        repeat_start - start <= lcp_view[pair_index]
                        and text[start - 1] != text[repeat_start - 1]
                    ):
                        yield start, repeat_start - start + lcp_view[
                            pair_index
                        ], repeat_start - start
            classes.close()

    runs = np.fromiter(iter_runs(), np.dtype((np.int64, 3)))
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]

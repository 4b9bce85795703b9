"""A task-local K²-treap (Brisaboa et al. 2014) over the weighted points of a grid.

This is a quadtree in which each cell stores its maximum-weight point and partitions the rest among its quadrants.
The serialized form is pointerless: each cell has a four-bit mask of non-empty quadrants, the point's coordinates
relative to the cell, and its weight rank, delta-encoded against the parent's.
"""

import io
from typing import NamedTuple

import numpy as np

from spendcast.llm.arrays import run_offsets

# Split several of the best ranges per step to amortize the cost of each array operation.
_RANGES_AT_ONCE = 256
# Above this many queued cells, the narrowest ranges are split first, which bounds the queue for any number of query rows.
_QUEUE_CELLS = 2**20


def pack_treap(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> bytes:
    """Build and serialize a treap. Requires at least one point, unique coordinates and non-negative weights."""
    height = int(max(rows.max(), columns.max())).bit_length()
    morton_table = np.zeros(2**height, np.int64)
    for bit in range(height):
        morton_table[2**bit : 2 ** (bit + 1)] = morton_table[: 2**bit] + 4**bit
    # Interleave the row and column bits (Z-order) so that the points of each cell are contiguous when sorted.
    morton_codes = 2 * morton_table[rows] + morton_table[columns]
    order = np.argsort(morton_codes)
    distinct_weights, ranks = np.unique(weights[order], return_inverse=True)
    morton_codes = morton_codes[order]

    levels = []
    while len(morton_codes):
        cell_shift = 2 * (height - len(levels))
        starts = run_offsets(morton_codes >> cell_shift)[:-1]
        max_indices = np.maximum.reduceat(
            ranks << 32 | np.arange(len(ranks)), starts
        ) & (2**32 - 1)
        levels.append(
            (
                morton_codes[max_indices] >> cell_shift,
                order[max_indices],
                ranks[max_indices],
            )
        )
        is_remaining = np.ones(len(morton_codes), dtype=bool)
        is_remaining[max_indices] = False
        morton_codes = morton_codes[is_remaining]
        order = order[is_remaining]
        ranks = ranks[is_remaining]

    stream = io.BytesIO()
    _write_bit_packed(stream, np.array([height, len(distinct_weights)]))
    _write_bit_packed(stream, distinct_weights)
    parent_ranks = len(distinct_weights) - 1
    for depth, (cells, points, cell_ranks) in enumerate(levels):
        quadrants = levels[depth + 1][0] if depth + 1 < len(levels) else cells[:0]
        parents = np.searchsorted(cells, quadrants >> 2)
        offset_mask = 2 ** (height - depth) - 1
        has_child = np.zeros(4 * len(cells), np.uint8)
        has_child[4 * parents + (quadrants & 3)] = 1
        for values in (
            rows[points] & offset_mask,
            columns[points] & offset_mask,
            parent_ranks - cell_ranks,
            has_child,
        ):
            _write_bit_packed(stream, values)
        parent_ranks = cell_ranks[parents]
    return stream.getvalue()


def _write_bit_packed(stream: io.BytesIO, values: np.ndarray) -> None:
    """Write ``values`` bit-packed at the bit width of the largest value."""
    bit_width = int(values.max()).bit_length()
    stream.write(bytes([bit_width]))
    for bit in range(bit_width):
        stream.write(np.packbits(values & (1 << bit) > 0))


def _read(stream: io.BytesIO, count: int) -> np.ndarray:
    (bit_width,) = stream.read(1)
    values = np.zeros(count, np.min_scalar_type(2**bit_width))
    for bit in range(bit_width):
        bit_plane = np.unpackbits(
            np.frombuffer(stream.read((count + 7) // 8), np.uint8), count=count
        )
        values |= bit_plane.astype(values.dtype) << bit
    return values.astype(np.int64)


class _Ranges(NamedTuple):
    """Ranges of ``2**heights`` columns, each with one cell per query row and an upper bound on its column sums."""

    starts: np.ndarray
    heights: np.ndarray
    cells: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "_Ranges":
        return _Ranges(*(field[indices] for field in self))


class K2Treap:
    """A treap deserialized for searching. Cells are numbered from 1 in level order; 0 denotes an empty cell."""

    def __init__(self, packed: bytes):
        stream = io.BytesIO(packed)
        self._height, weight_count = _read(stream, 2).tolist()
        distinct_weights = _read(stream, weight_count)

        levels = [([-1], [0], [0], np.zeros(4, dtype=bool))]
        top = np.zeros(1, np.int64)
        left = np.zeros(1, np.int64)
        ranks = np.array([weight_count - 1])
        child_size = 2**self._height // 2
        while count := len(ranks):
            rows = top + _read(stream, count)
            columns = left + _read(stream, count)
            ranks = ranks - _read(stream, count)
            has_child = _read(stream, 4 * count) > 0
            levels.append((rows, columns, distinct_weights[ranks], has_child))
            quadrants = np.flatnonzero(has_child)
            parents = quadrants >> 2
            top = top[parents] + child_size * (quadrants >> 1 & 1)
            left = left[parents] + child_size * (quadrants & 1)
            ranks = ranks[parents]
            child_size = child_size // 2

        self.rows, self.columns, self.weights, has_child = map(
            np.concatenate, zip(*levels)
        )
        self._width = int(self.columns.max()) + 1
        # A quadrant's cell number is its rank among the non-empty cells.
        quadrants = ((np.cumsum(has_child, dtype=np.int32) + 1) * has_child).reshape(
            -1, 4
        )
        self._halves = quadrants.reshape(-1, 2)
        self._heaviest_below = np.maximum.reduce(
            [self.weights[cells] for cells in quadrants.T]
        )

    def best_columns(
        self, rows: np.ndarray, row_weights: np.ndarray, k: int, at_least: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` columns and their sums of point weights in ``rows``, scaled by ``row_weights``.

        Ties with the k-th column are included. Sums below ``at_least``, which must be positive, are excluded.
        Runs a best-first branch-and-bound search over all rows at once: a column range is split only while its
        upper bound can still reach the best sums found so far, and the highest bounds are expanded first.
        """
        partial_sums = np.zeros(self._width + 1, np.int64)
        empty = np.zeros(0, np.int64)
        root = (
            np.zeros(1, np.int64),
            np.array([self._height]),
            np.ones((1, len(rows)), np.int32),
        )
        queue = self._enter(*root, rows, row_weights, partial_sums)
        columns = empty
        sums = empty
        batch_size = max(
            1, min(_RANGES_AT_ONCE, _QUEUE_CELLS // (len(rows) * (self._height + 1)))
        )
        while True:
            is_leaf = queue.heights == 0
            if is_leaf.any():
                columns = np.append(columns, queue.starts[is_leaf])
                sums = np.append(sums, queue.bounds[is_leaf])
                if len(sums) >= k:
                    at_least = max(at_least, np.partition(sums, -k)[-k])
                columns = columns[sums >= at_least]
                sums = sums[sums >= at_least]
            pending = np.flatnonzero(~is_leaf & (queue.bounds >= at_least))
            if not len(pending):
                return columns, sums
            if len(pending) > batch_size:
                priority = (
                    -queue.bounds
                    if len(pending) * len(rows) <= _QUEUE_CELLS
                    else queue.heights
                )
                pending = pending[np.argpartition(priority[pending], batch_size)]
            batch = pending[:batch_size]
            deferred = pending[batch_size:]
            halves = self._halve(
                queue.take(batch[np.argsort(queue.starts[batch])]), rows
            )
            children = self._enter(*halves, rows, row_weights, partial_sums)
            queue = (
                _Ranges(*map(np.concatenate, zip(queue.take(deferred), children)))
                if len(deferred)
                else children
            )

    def _halve(
        self, ranges: _Ranges, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each range in half. Each row descends into the two upper or the two lower quadrants of its cell."""
        heights = ranges.heights - 1
        cells = self._halves.take(
            2 * ranges.cells + (rows >> heights[:, None] & 1), axis=0
        )
        starts = np.repeat(ranges.starts, 2)
        starts[1::2] += 1 << heights
        return (
            starts,
            np.repeat(heights, 2),
            cells.transpose(0, 2, 1).reshape(-1, len(rows)),
        )

    def _enter(
        self, starts, heights, cells, rows, row_weights, partial_sums
    ) -> _Ranges:
        """Compute upper bounds for ascending ranges, adding each cell's point to ``partial_sums`` if in its query row.

        A column's sum is its partial sum plus what remains in the subtrees, so the bound is exact for a single column.
        """
        matches = np.flatnonzero(self.rows.take(cells) == rows)
        points = cells.take(matches)
        np.add.at(
            partial_sums,
            self.columns[points],
            row_weights[matches % len(rows)] * self.weights[points],
        )
        edges = np.repeat(starts, 2)
        edges[1::2] += 1 << heights
        max_partial_sums = np.maximum.reduceat(
            partial_sums, np.minimum(edges, self._width)
        )[::2]
        return _Ranges(
            starts,
            heights,
            cells,
            max_partial_sums + self._heaviest_below.take(cells) @ row_weights,
        )

"""Task-local nearest-neighbour search using a kd-tree over Gaussian random projections.

With ``m`` projections, the squared projected distance is the true squared distance times a chi-square variable
with ``m`` degrees of freedom (Sun et al., "SRS", VLDB 2014). Once all points within a projected radius have been
verified, this gives the probability that a point closer than the current k-th best lies outside that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spendcast.llm.arrays import run_offsets, expand_spans

_LEAF_POINTS = 256
_QUERIES_PER_BATCH = 2048
_VALUES_PER_BATCH = 2**16
# The first pass searches the query's own leaf and the last is unbounded. Each pass between doubles the squared radius.
_DOUBLINGS = 7
# Prevents ties from being pruned because of floating-point rounding.
_TOLERANCE = 1e-9


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    term = total = (
        math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
        if half_value > 0
        else 0.0
    )
    while term > 1e-17 * total:
        shape += 1
        term *= half_value / shape
        total += term
    return total


def chi_square_quantile(probability: float, dof: int) -> float:
    if probability >= 1:
        return math.inf
    low, high = 0.0, dof + 20 * math.sqrt(dof) + 80
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def stopping_radius(kth_scores: np.ndarray, radius_scale: float) -> np.ndarray:
    """Return the squared projected distance at which the chi-square test holds, given the current k-th best cosines."""
    return radius_scale * (2 - 2 * kth_scores + _TOLERANCE)


@dataclass(frozen=True)
class Cells:
    """The top levels of a kd-tree, which partition the whole space. Node ``n`` has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, depth: int) -> "Cells":
        cells = cls(np.zeros(2**depth, np.int64), np.full(2**depth, np.inf))
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            if len(points := points_by_node.pop(node)):
                cells.axes[node] = np.argmax(points.var(axis=0))
                cells.cuts[node] = np.median(points[:, cells.axes[node]])
            is_above = points[:, cells.axes[node]] > cells.cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cells

    def of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes


@dataclass(frozen=True)
class KdTree:
    """A kd-tree node: the bounding box of the boxes or points in ``rows``, split at the median of its widest axis."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    halves: tuple

    @classmethod
    def over(
        cls,
        lows: np.ndarray,
        highs: np.ndarray,
        rows: np.ndarray,
        leaf_size: int = _LEAF_POINTS,
    ) -> "KdTree":
        low = lows[rows].min(axis=0)
        high = highs[rows].max(axis=0)
        if len(rows) <= leaf_size:
            return cls(rows, low, high, ())
        halves = np.array_split(
            rows[np.argsort(lows[rows, np.argmax(high - low)], kind="stable")], 2
        )
        return cls(
            rows,
            low,
            high,
            tuple(cls.over(lows, highs, half, leaf_size) for half in halves),
        )

    def leaves_near(
        self, queries: np.ndarray, query_rows: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each leaf's rows, the ``query_rows`` within ``sq_radii`` of its box, and their squared distances."""
        sq_distances = (
            (np.clip(queries[query_rows], self.low, self.high) - queries[query_rows])
            ** 2
        ).sum(axis=1)
        in_range = sq_distances <= sq_radii[query_rows]
        if in_range.any() and not self.halves:
            yield self.rows, query_rows[in_range], sq_distances[in_range]
        elif in_range.any():
            for child in self.halves:
                yield from child.leaves_near(queries, query_rows[in_range], sq_radii)


class Vectors:
    """Vectors of equal dimension, with their norms and the projections of their unit vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, projection: np.ndarray):
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        self.ids = ids
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))
        self.projected = self.values @ projection / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: "Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return each row pair's cosine similarity. Summing per pair gives equal vectors equal scores across shards."""
        dot_products = np.empty(len(rows))
        batch_size = math.ceil(_VALUES_PER_BATCH / self.values.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            dot_products[batch] = np.einsum(
                "ij,ij->i", self.values[rows[batch]], other.values[other_rows[batch]]
            )
        return dot_products / (self.norms[rows] * other.norms[other_rows])


class Shard:
    """A ``k``-nearest-neighbour index. Each query scans a leaf at most once, so no pair is verified twice."""

    def __init__(
        self, ids: np.ndarray, values: np.ndarray, projection: np.ndarray, k: int
    ):
        self._points = Vectors(ids, values, projection)
        self._projection = projection
        self._k = k
        self._tree = KdTree.over(
            self._points.projected, self._points.projected, np.argsort(ids)
        )

    def search(
        self,
        ids: np.ndarray,
        values: np.ndarray,
        radius_scale: float,
        kth_scores: np.ndarray,
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield ``query_id, vec_id, score`` batches. ``kth_scores`` has each query's k-th best from other shards."""
        order = np.argsort(ids)
        for rows in np.array_split(order, math.ceil(len(ids) / _QUERIES_PER_BATCH)):
            queries = Vectors(ids[rows], values[rows], self._projection)
            best_ids, best_scores = self._search(
                queries, radius_scale, kth_scores[rows]
            )
            is_valid = np.isfinite(best_scores)
            query_ids = np.repeat(ids[rows], is_valid.sum(axis=1))
            yield {
                "query_id": query_ids,
                "vec_id": best_ids[is_valid],
                "score": best_scores[is_valid],
            }

    def _search(
        self, queries: Vectors, radius_scale: float, kth_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        points = self._points
        query_count = len(queries.ids)
        best_ids = np.zeros((query_count, self._k), np.int64)
        best_scores = np.full((query_count, self._k), -np.inf)
        stop_sq_radii = stopping_radius(kth_scores, radius_scale)
        inner_sq_radius = -np.inf
        for outer_sq_radius in [
            0,
            *(self._projection.shape[1] * 0.5 ** np.arange(_DOUBLINGS)[::-1]),
            np.inf,
        ]:
            sq_radii = np.minimum(stop_sq_radii, outer_sq_radius)
            for rows, active, sq_distances in self._tree.leaves_near(
                queries.projected,
                np.flatnonzero(stop_sq_radii > inner_sq_radius),
                sq_radii,
            ):
                if not len(active := active[sq_distances > inner_sq_radius]):
                    continue
                # The stopping radius only shrinks, so points currently outside it can be safely pruned.
                projected_sq_distances = _squared_distances(
                    queries.projected[active], points.projected[rows]
                )
                is_candidate = (
                    projected_sq_distances <= stop_sq_radii[active, None]
                ) & (queries.ids[active, None] != points.ids[rows])
                query_indices, point_indices = np.nonzero(is_candidate)
                query_rows = active[query_indices]
                point_rows = rows[point_indices]
                scores = queries.cosines(query_rows, points, point_rows)
                qualifies = scores >= kth_scores[query_rows]
                self._enter(
                    query_rows[qualifies],
                    points.ids[point_rows[qualifies]],
                    scores[qualifies],
                    best_ids,
                    best_scores,
                )
                kth_scores[active] = np.maximum(
                    kth_scores[active], best_scores[active, -1]
                )
                stop_sq_radii[active] = stopping_radius(
                    kth_scores[active], radius_scale
                )
                sq_radii[active] = np.minimum(stop_sq_radii[active], outer_sq_radius)
            inner_sq_radius = outer_sq_radius
        return best_ids, best_scores

    def _enter(self, query_rows, ids, scores, best_ids, best_scores) -> None:
        """Merge scored candidates into each query's current top k, in place."""
        updated_rows = np.unique(query_rows)
        all_query_rows = np.concatenate([np.repeat(updated_rows, self._k), query_rows])
        ids = np.append(best_ids[updated_rows], ids)
        scores = np.append(best_scores[updated_rows], scores)
        order = np.lexsort([ids, -scores, all_query_rows])
        top_k = order[_positions_within_runs(all_query_rows[order]) < self._k].reshape(
            -1, self._k
        )
        best_ids[updated_rows], best_scores[updated_rows] = ids[top_k], scores[top_k]


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    lengths = np.diff(run_offsets(sorted_values))
    return expand_spans(np.zeros_like(lengths), lengths)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T

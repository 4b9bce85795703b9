"""Vectorised leaf lookup for scoring batches of rows on the executors.

A leaf is represented as a box: one interval per feature. The model's thresholds divide each feature
into bins, and each bin has a bitmask of the leaves whose interval covers it. ANDing a row's four
masks gives its leaves in all trees (based on Lucchese et al., "QuickScorer", SIGIR 2015).

Expressing the same trees as nested CASE expressions exceeds the JVM's size limit for a generated method.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

from spendcast.models.trees import LEAF, TreeModel
from spendcast.schema import FEATURES

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALL_FEATURES = tuple(range(len(FEATURES)))

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_FIRST_BIT = _BYTE_BITS.argmax(axis=1)
_MAX_UNPACKED_BITS = 2**19
_ROWS_PER_CHUNK = 256


def feature_matrix(columns: Sequence) -> np.ndarray:
    """Convert Arrow columns to a (row, feature) matrix of doubles. Nulls become NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float)


class Leaves:
    """A model's leaves in tree order, with each tree padded to a byte boundary using empty boxes."""

    def __init__(
        self,
        base_margin,
        is_probability,
        lows,
        highs,
        cover_fractions,
        values,
        tree_ends,
    ):
        self.base_margin = base_margin
        self.is_probability = is_probability
        self.thresholds = [
            np.unique(bounds[np.isfinite(bounds)])
            for bounds in np.hstack([lows, highs])
        ]
        self._masks = []
        for low, high, thresholds in zip(lows, highs, self.thresholds):
            bin_starts = np.append(-np.inf, thresholds)[:, None]
            self._masks.append(
                np.packbits((low <= bin_starts) & (bin_starts < high), axis=1)
            )
        self._shares = cover_fractions
        self._values = values
        self._tree_ends = tree_ends

    def predictions(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -margins)) if self.is_probability else margins

    def staged_margins(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows' cumulative margins after each tree."""
        leaf_masks = self._reached(self._bands(rows, ALL_FEATURES), ALL_FEATURES)
        byte_values = self._values.reshape(-1, 8) @ _BYTE_BITS.T
        margins = np.full(len(rows), self.base_margin)
        for start, end in zip([0, *self._tree_ends], self._tree_ends):
            for byte_idx in range(start, end):
                margins = margins + byte_values[byte_idx].take(leaf_masks[:, byte_idx])
            yield margins

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the final ``staged_margins`` result, using only the single nonzero mask byte per row and tree."""
        margins = np.full(len(rows), self.base_margin)
        bins = self._bands(rows, ALL_FEATURES)
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            leaf_masks = self._reached(
                bins[:, start : start + _ROWS_PER_CHUNK], ALL_FEATURES
            )
            byte_idx = np.flatnonzero(leaf_masks != 0)
            row_idx = byte_idx // leaf_masks.shape[1]
            leaf_idx = 8 * (byte_idx - row_idx * leaf_masks.shape[1]) + _FIRST_BIT.take(
                leaf_masks.take(byte_idx)
            )
            np.add.at(margins[start:], row_idx, self._values.take(leaf_idx))
        return margins

    def margins_with(
        self, rows: np.ndarray, feature: int, values: np.ndarray
    ) -> np.ndarray:
        """Return one column of margins per value, with ``feature`` set to that value in every row."""
        bins = np.searchsorted(self.thresholds[feature], values, side="right")
        weights = np.unpackbits(self._masks[feature][bins], axis=1) * self._values
        return self._weigh(
            rows, [other for other in ALL_FEATURES if other != feature], weights.T
        )

    def margins_knowing(
        self, rows: np.ndarray, known_features: Sequence[int]
    ) -> np.ndarray:
        """Return expected margins given ``known_features``, weighting both branches of other splits by cover."""
        unknown_features = [
            feature for feature in ALL_FEATURES if feature not in known_features
        ]
        return self._weigh(
            rows,
            known_features,
            self._values * self._shares[unknown_features].prod(axis=0),
        )

    def _bands(self, rows: np.ndarray, features: Sequence[int]) -> np.ndarray:
        bins = np.zeros((len(ALL_FEATURES), len(rows)), dtype=np.intp)
        for feature in features:
            bins[feature] = np.searchsorted(
                self.thresholds[feature], rows[:, feature], side="right"
            )
        return bins

    def _reached(self, bins: np.ndarray, features: Sequence[int]) -> np.ndarray:
        leaf_masks = np.full(
            (bins.shape[1], len(self._values) // 8), 255, dtype=np.uint8
        )
        for feature in features:
            leaf_masks &= self._masks[feature][bins[feature]]
        return leaf_masks

    def _weigh(
        self, rows: np.ndarray, features: Sequence[int], weights: np.ndarray
    ) -> np.ndarray:
        """Return the base margin plus the summed weights of the leaves matching each row on ``features``."""
        bins = self._bands(rows, features)
        cells = np.ravel_multi_index(bins, [len(mask) for mask in self._masks])
        _, unique_idx, inverse_idx = np.unique(
            cells, return_index=True, return_inverse=True
        )
        leaf_masks = self._reached(bins[:, unique_idx], features)
        chunks = np.array_split(
            leaf_masks, 1 + leaf_masks.size * 8 // _MAX_UNPACKED_BITS
        )
        sums = np.concatenate(
            [np.unpackbits(chunk, axis=1).astype(float) @ weights for chunk in chunks]
        )
        return self.base_margin + sums[inverse_idx]


def extract_leaves(model: TreeModel) -> Leaves:
    """Traverse each tree once, collecting every leaf's bounds and the per-feature cover fractions along its path."""
    unbounded = np.full(len(FEATURES), np.inf)
    full_cover = np.ones(len(FEATURES))
    leaves, tree_ends = [], []
    for tree in model.trees:
        stack = [(tree[0], -unbounded, unbounded, full_cover)]
        while stack:
            node, low, high, fractions = stack.pop()
            if node.feature == LEAF:
                leaves.append((low, high, fractions, node.leaf_value))
                continue
            split_mask = np.arange(len(FEATURES)) == FEATURES.index(node.feature)
            left = tree[node.left_no]
            right = tree[node.right_no]
            left_high = np.where(split_mask, np.minimum(high, node.threshold), high)
            right_low = np.where(split_mask, np.maximum(low, node.threshold), low)
            stack.append(
                (
                    left,
                    low,
                    left_high,
                    np.where(
                        split_mask, fractions * left.cover / node.cover, fractions
                    ),
                )
            )
            stack.append(
                (
                    right,
                    right_low,
                    high,
                    np.where(
                        split_mask, fractions * right.cover / node.cover, fractions
                    ),
                )
            )
        leaves += [(unbounded, -unbounded, full_cover, 0.0)] * (-len(leaves) % 8)
        tree_ends.append(len(leaves) // 8)
    lows, highs, fractions = (
        np.reshape([leaf[i] for leaf in leaves], (-1, len(FEATURES))).T
        for i in range(3)
    )
    values = np.array([leaf[3] for leaf in leaves], dtype=float)
    return Leaves(
        float(model.base_margin),
        model.target.is_probability,
        lows,
        highs,
        fractions,
        values,
        tree_ends,
    )

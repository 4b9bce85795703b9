"""Histogram-based tree training for large tables, with one Spark job per tree level for all fits on the same rows.

Rows are binned once, and rows with identical bins are aggregated into one cached cell with a count. Each job sums the
cells' residuals into histograms, whose size depends only on the bin count and depth. Only the smaller of two sibling
nodes is aggregated; the other's histogram is derived by subtraction from the parent's.
Thresholds and splits follow MLlib's rules. Ties between splits are broken by feature order, then by lowest threshold.
"""

import math
import pickle
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spendcast.models.fitted_trees import Fitted
from spendcast.models.histograms import (
    Block,
    ResidualFn,
    sum_histograms,
    aggregate_cells,
    histograms_of,
    run_length_encode,
    merged,
    moved,
    downcast_counts,
    slot_offsets,
)
from spendcast.operators.ranking import with_running_totals
from spendcast.schema import FEATURES
from spendcast.sources.scratch import stored_briefly
from spendcast.sources.tables import resolve_hadoop_path, create_lookup_df

_BATCHES_PER_BLOCK = 4
_ROWS_PER_BATCH = 10_000
_MAX_PARTITIONS_PER_TASK = 16
_HISTOGRAMS_PER_BATCH = 16
# Trees added since the last checkpoint are serialized with every task and must be reapplied to recover a lost partition.
_TREES_PER_CHECKPOINT = 10
# Relative tolerance below which differences between sums or gains may be floating-point error.
_ROUNDING_TOLERANCE = 1e-10
# NumPy releases the GIL at every operation, so concurrent fits select splits faster when they run one at a time.
_SELECTION_LOCK = threading.Lock()


class TreeLimits(NamedTuple):
    """Maximum tree depth, and minimum row count and weight per leaf."""

    depth: int
    rows: int
    weight: float


@dataclass
class Branch:
    """A tree node during training: its bin bounds, and its row count, total weight and weighted residual sum."""

    box: np.ndarray
    sums: np.ndarray
    feature: str = ""
    threshold: float = 0.0
    gain: float = 0.0
    children: tuple["Branch", ...] = ()

    def leaf_boxes(self) -> list[np.ndarray]:
        return [box for child in self.children for box in child.leaf_boxes()] or [
            self.box
        ]

    def fitted(self, scale: float = 1.0) -> Fitted:
        """Convert to a ``Fitted`` tree whose labels are the residuals multiplied by ``scale``."""
        row_count, weight, total = self.sums.tolist()
        mean_gain = scale**2 * self.gain / weight
        children = tuple(child.fitted(scale) for child in self.children)
        return Fitted(
            int(row_count),
            weight,
            scale * total,
            self.feature,
            self.threshold,
            mean_gain,
            children,
        )


class Level(NamedTuple):
    """The nodes at one tree depth, with the histogram ``sums`` of their non-empty ``bins``.

    Bins are stored in one contiguous segment per node and feature, with segment sizes in ``lengths``.
    """

    nodes: list[Branch]
    lengths: np.ndarray
    bins: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: list[Branch],
        lengths: np.ndarray,
        bins: np.ndarray,
        sums: np.ndarray,
    ) -> "Level":
        """Build a level, dropping empty bins."""
        non_empty = np.flatnonzero(sums[0] > 0)
        ends = non_empty.searchsorted(lengths.cumsum())
        return cls(
            nodes,
            np.diff(ends, prepend=0),
            bins.take(non_empty),
            sums.take(non_empty, axis=1),
        )

    def split(
        self, thresholds: Sequence[np.ndarray], limits: TreeLimits
    ) -> "Level | None":
        """Split each node in place where squared error falls most. Return the split nodes, or None if none improve."""
        ends = self.lengths.cumsum()
        starts = ends - self.lengths
        gains = self._gains(starts, ends, limits)
        node_starts = starts[:: len(FEATURES)]
        max_gains = np.maximum.reduceat(gains, node_starts)
        node_sizes = self.lengths.reshape(-1, len(FEATURES)).sum(1)
        _, weights, residual_sums = np.array([node.sums for node in self.nodes]).T
        if not (
            is_split := max_gains > (_ROUNDING_TOLERANCE * residual_sums) ** 2
        ).any():
            return None

        candidates = np.flatnonzero(
            gains >= np.repeat(max_gains * (1 - _ROUNDING_TOLERANCE), node_sizes)
        )
        split_indices = candidates[candidates.searchsorted(node_starts[is_split])]
        segments = ends.searchsorted(split_indices, "right")
        child_sums = np.add.reduceat(
            self.sums, np.sort(np.append(starts, split_indices + 1)), axis=1
        ).T
        bounds = np.array([self.bins[starts], self.bins[ends - 1] + 1]).reshape(
            2, -1, len(FEATURES)
        )
        for offset, (segment, last_bin) in enumerate(
            zip(segments.tolist(), self.bins[split_indices].tolist())
        ):
            node_idx, feature = divmod(segment, len(FEATURES))
            node, left, right = (
                self.nodes[node_idx],
                bounds[:, node_idx].copy(),
                bounds[:, node_idx].copy(),
            )
            left[1, feature] = right[0, feature] = last_bin + 1
            node.children = Branch(left, child_sums[segment + offset]), Branch(
                right, child_sums[segment + offset + 1]
            )
            node.feature, node.threshold = FEATURES[feature], float(
                thresholds[feature][last_bin]
            )
            node.gain = float(max_gains[node_idx] / weights[node_idx])
        if is_split.all():
            return self
        indices = np.flatnonzero(is_split.repeat(node_sizes))
        lengths = self.lengths[is_split.repeat(len(FEATURES))]
        nodes = [node for node in self.nodes if node.children]
        return Level(
            nodes, lengths, self.bins.take(indices), self.sums.take(indices, axis=1)
        )

    def children(self) -> tuple[tuple[Branch, ...], ...]:
        """Return two tuples: each node's smaller child and each node's larger child, by row count."""
        return tuple(
            zip(
                *(
                    sorted(node.children, key=lambda child: child.sums[0])
                    for node in self.nodes
                )
            )
        )

    def below(self, histogram: np.ndarray, offsets: np.ndarray) -> "Level":
        """Build the next level by histogram subtraction, given the smaller children's slot ``offsets``."""
        smaller, larger = self.children()
        start, end = (
            np.repeat([child.box[bound] for child in smaller], self.lengths)
            for bound in (0, 1)
        )
        smaller_sums = histogram.take(
            self.bins + offsets.repeat(self.lengths), axis=1, mode="clip"
        )
        smaller_sums *= (start <= self.bins) & (self.bins < end)
        sums = np.hstack([smaller_sums, self.sums - smaller_sums])
        return Level.of(
            [*smaller, *larger], np.tile(self.lengths, 2), np.tile(self.bins, 2), sums
        )

    def _gains(
        self, starts: np.ndarray, ends: np.ndarray, limits: TreeLimits
    ) -> np.ndarray:
        """Return the gain of a split after each bin, times its node's weight, or 0 if it violates ``limits``."""
        totals = np.add.reduceat(self.sums, starts, axis=1)
        left = self.sums.copy()
        # No split follows a segment's last bin. Reset the running sums there to keep precision for low-weight nodes.
        left[:, ends - 1] -= totals
        left.cumsum(axis=1, out=left)
        left[:, ends[0] :] -= left[:, ends[:-1] - 1].repeat(self.lengths[1:], axis=1)
        right = totals.repeat(self.lengths, axis=1)
        right -= left
        is_valid = (np.minimum(left[0], right[0]) >= limits.rows) & (
            np.minimum(left[1], right[1]) >= limits.weight
        )
        weighted_diffs = left[2] * right[1] - right[2] * left[1]
        return np.divide(
            weighted_diffs**2,
            left[1] * right[1],
            out=np.zeros(len(weighted_diffs)),
            where=is_valid,
        )


def tasks_per_pass(num_partitions: int) -> int:
    """Return the task count per pass, grouping partitions to amortize task startup and histogram transfer."""
    return math.ceil(
        max(math.sqrt(num_partitions), num_partitions / _MAX_PARTITIONS_PER_TASK)
    )


def compute_split_thresholds(df: DataFrame, bins: int) -> list[np.ndarray]:
    """Return up to ``bins - 1`` thresholds per feature, between adjacent values at exact quantiles by ``weight``."""
    values_df = df.select(
        F.posexplode(F.array(*FEATURES)).alias("feature", "value"), "weight"
    )
    increments = {"place": F.lit(1), "through": F.col("weight")}
    with (
        stored_briefly(
            values_df.groupBy("feature", "value").agg(F.sum("weight").alias("weight"))
        ) as weights_df,
        stored_briefly(
            with_running_totals(weights_df, ["value"], increments, within=["feature"])
        ) as ranked_df,
    ):
        bucket = (
            F.ceil(
                (F.col("through") - F.col("weight") / 2) * bins / F.col("through_total")
            )
            - 1
        )
        by_bucket = ranked_df.where(F.col("place") > 1).groupBy(
            "feature", "place_total", bucket.alias("passed")
        )
        split_ranks = [[] for _ in FEATURES]
        for feature, num_distinct, num_quantiles, rank in sorted(
            by_bucket.agg(F.min("place")).collect()
        ):
            ranks = split_ranks[feature]
            if num_distinct <= bins:
                ranks[:] = range(2, num_distinct + 1)
            else:
                # If a value spans several quantiles, assign the extra thresholds to the following values.
                start = max(rank, ranks[-1] + 1) if ranks else rank
                ranks.extend(
                    range(
                        start, min(start + num_quantiles - len(ranks), num_distinct + 1)
                    )
                )
        keys = {
            (feature, rank - lag)
            for feature, ranks in enumerate(split_ranks)
            for rank in ranks
            for lag in (0, 1)
        }
        lookup_df = create_lookup_df(
            df.sparkSession, sorted(keys), "feature int, place bigint"
        )
        boundary_rows = (
            ranked_df.join(lookup_df, ["feature", "place"])
            .select("feature", "place", "value")
            .collect()
        )
    values = {row[:2]: row.value for row in boundary_rows}
    return [
        np.nextafter(
            [(values[feature, rank - 1] + values[feature, rank]) / 2 for rank in ranks],
            np.inf,
        )
        for feature, ranks in enumerate(split_ranks)
    ]


class BinnedRows:
    """Cached cells with one margin per fit, built from the feature, ``weight``, ``active`` and ``margin`` columns.

    If residuals are linear in the margin, margins can be ``averaged`` within a cell. Otherwise, rows are only
    aggregated when their margins are equal.
    """

    def __init__(
        self,
        df: DataFrame,
        bins: int,
        num_fits: int,
        num_tasks: int,
        averaged: bool = False,
    ):
        df = df.withColumns({name: F.col(name).cast("double") for name in FEATURES})
        self._spark = df.sparkSession
        self._fits = num_fits
        self._trees = 0
        self._thresholds = compute_split_thresholds(df, bins)
        self._width = 1 + max(map(len, self._thresholds))
        self._outdated: list[RDD] = []
        self._checkpoints: list[RDD] = []
        self._keep(_blocks(df, self._thresholds, num_fits, num_tasks, averaged))

    def grow(self, residual_fn: ResidualFn, limits: TreeLimits) -> list[Branch]:
        """Grow the next tree for each fit and return the roots."""
        root_box = np.array([[0] * len(FEATURES), [self._width] * len(FEATURES)])
        histogram, _ = self._histogram([[root_box]] * self._fits, residual_fn)
        self._release(checkpoints_kept=1)
        lengths = root_box[1]
        bins = np.tile(np.arange(self._width), len(FEATURES))
        levels = [
            Level.of(
                [Branch(root_box, sums[:, : self._width].sum(axis=1))],
                lengths,
                bins,
                sums,
            )
            for sums in np.hsplit(histogram, self._fits)
        ]
        roots = [level.nodes[0] for level in levels]
        # A child weight below this floor could be just rounding error from histogram subtraction.
        fit_limits = [
            limits._replace(weight=max(limits.weight, 64 * math.ulp(root.sums[1])))
            for root in roots
        ]
        for depth in range(1, limits.depth + 1):
            with _SELECTION_LOCK:
                levels = [
                    level and level.split(self._thresholds, limit)
                    for level, limit in zip(levels, fit_limits)
                ]
            if depth < limits.depth and any(levels):
                boxes = [
                    [child.box for child in level.children()[0]] if level else []
                    for level in levels
                ]
                histogram, fit_offsets = self._histogram(boxes, residual_fn)
                with _SELECTION_LOCK:
                    levels = [
                        level and level.below(histogram, offsets)
                        for level, offsets in zip(levels, fit_offsets)
                    ]
        return roots

    def add(
        self, roots: Sequence[Branch], leaf_values: Sequence[Sequence[float]]
    ) -> None:
        """Update each fit's margins with its tree's ``leaf_values``, given in left-to-right order."""
        boxes = [np.array(root.leaf_boxes()) for root in roots]
        values = [*map(np.array, leaf_values)]
        self._outdated.append(self._blocks)
        self._trees += 1
        self._keep(
            self._blocks.mapPartitions(
                _pickled_partial(
                    moved, boxes=boxes, width=self._width, additions=values
                )
            )
        )

    def close(self) -> None:
        self._outdated.append(self._blocks)
        self._release(checkpoints_kept=0)

    def _keep(self, blocks: RDD) -> None:
        # Blocks are already pickled. A serialized storage level would copy all of them in the JVM on every pass.
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self._trees % _TREES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
            self._checkpoints.append(blocks)

    def _histogram(
        self, boxes: Sequence[Sequence], residual_fn: ResidualFn
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Compute the histogram of all rows in one job. Return it with the slot offsets of each fit's ``boxes``."""
        all_boxes = np.array([box for fit_boxes in boxes for box in fit_boxes])
        box_counts = [*map(len, boxes)]
        offsets, size = slot_offsets(all_boxes)
        partials = self._blocks.mapPartitions(
            _pickled_partial(
                histograms_of,
                boxes=all_boxes,
                boxes_per_fit=box_counts,
                width=self._width,
                residuals=residual_fn,
            )
        )
        while (
            num_tasks := math.ceil(partials.getNumPartitions() / _HISTOGRAMS_PER_BATCH)
        ) > 1:
            partials = partials.repartition(num_tasks).mapPartitions(
                _pickled_partial(merged, size=size)
            )
        return sum_histograms(partials.collect(), size), np.split(
            offsets, np.cumsum(box_counts)[:-1]
        )

    def _release(self, checkpoints_kept: int) -> None:
        """Unpersist stale RDDs and delete all but the latest ``checkpoints_kept`` of this object's checkpoints."""
        while self._outdated:
            self._outdated.pop().unpersist()
        while len(self._checkpoints) > checkpoints_kept:
            if checkpoint_file := self._checkpoints.pop(0).getCheckpointFile():
                fs, path = resolve_hadoop_path(self._spark, checkpoint_file)
                fs.delete(path, True)


_cached_pickle = cache(cloudpickle.dumps)


def _pickled_partial(func: Callable, **kwargs) -> Callable:
    """Bind ``kwargs`` like ``partial``, caching the pickled function to avoid serializing it again for every job."""
    pickled_func = _cached_pickle(func)
    return lambda partition: pickle.loads(pickled_func)(partition, **kwargs)


def _blocks(
    df: DataFrame,
    thresholds: Sequence[np.ndarray],
    num_fits: int,
    num_tasks: int,
    averaged: bool,
) -> RDD:
    bin_type = np.min_scalar_type(max(map(len, thresholds)))
    key_cols = ["active", *FEATURES]
    names = [*key_cols, "count", "margin"]
    schema = ", ".join(
        [
            "active boolean",
            *(f"{name} int" for name in FEATURES),
            "count long, margin double",
        ]
    )

    def iter_column_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
            yield [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]

    def bin_and_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Bin and pre-aggregate rows before the shuffle, so that frequent cells do not cause skew."""
        for active, *features, margins in iter_column_chunks(batches):
            bins = [
                edges.searchsorted(values, "right").astype(bin_type)
                for edges, values in zip(thresholds, features)
            ]
            order = np.lexsort([active, *bins])
            keys = [active[order], *(column[order].astype(np.int32) for column in bins)]
            yield pa.record_batch(
                aggregate_cells(
                    keys, np.ones(len(order), np.int64), margins[order], averaged
                ),
                names,
            )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *keys, counts, margins in iter_column_chunks(batches):
            active, *bins, counts, margins = aggregate_cells(
                keys, counts, margins, averaged
            )
            for is_active in np.unique(active).tolist():
                arrays = {
                    "bins": np.array(bins, bin_type),
                    "counts": counts,
                    "margins": margins,
                }
                binary_cols = {
                    name: [array[..., active == is_active].tobytes()]
                    for name, array in arrays.items()
                }
                yield pa.record_batch(binary_cols | {"active": [is_active]})

    def deserialize(row: Row) -> Block:
        bins = np.frombuffer(row.bins, bin_type).reshape(len(FEATURES), -1)
        counts = downcast_counts(np.frombuffer(row.counts, np.int64))
        return (
            run_length_encode(bins),
            counts,
            row.active,
            np.tile(np.frombuffer(row.margins), (num_fits, 1)),
        )

    cells_df = df.select(*key_cols, "margin").mapInArrow(bin_and_aggregate, schema)
    # Floating-point sums are only reproducible in a fixed order. One numeric sort key determines most of that order.
    width = 1.0 + max(map(len, thresholds))
    run_cols = ["active", *FEATURES[1:]]
    sort_key = reduce(
        lambda acc, x: acc * width + x,
        (F.col(name).cast("int") for name in [*run_cols, FEATURES[0]]),
    )
    # Keep each run (cells with equal run_cols) in one partition unless it could exceed a task's share of the rows.
    salt = F.floor(F.col(FEATURES[0]) / math.ceil(_ROWS_PER_BATCH / num_tasks))
    sorted_df = cells_df.repartition(num_tasks, *run_cols, salt).sortWithinPartitions(
        sort_key, *key_cols, "margin", "count"
    )
    return sorted_df.mapInArrow(
        serialize, "bins binary, counts binary, margins binary, active boolean"
    ).rdd.map(deserialize)

"""Build residual histograms by tree node, feature and bin on the executors.

A cell aggregates rows with identical bins for all features, which no split can separate. A block holds its cells'
``bins``, their row ``counts``, one shared ``active`` flag, and their ``margins`` for each fit.

A run is a sequence of consecutive cells that differ only in the first feature. The other features are looked up and
aggregated once per run. Mean amount is derived from frequency and sum, so a large table has far fewer runs than cells.

A node is represented as a box: a half-open bin range per feature. A histogram stores the row count, weight and weighted
residual for each slot. Slots are allocated only for bins inside a box, ordered by box and then by feature.
"""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Avoids division by zero when a probability rounds to 0 or 1.
MIN_HESSIAN = 1e-16

_BOXES_PER_MASK = 64
_OBJECT_COUNT_THRESHOLD = 20_000

# The first feature's bin per cell, the other features' bins per run, and the run lengths.
Bins = tuple[np.ndarray, np.ndarray, np.ndarray]
Block = tuple[Bins, np.ndarray, bool, np.ndarray]
# A histogram's counts, weights and residual sums, each in the smallest sufficient dtype.
PackedHistogram = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps (margins, active) to a single row's weight (per cell, or a shared scalar) and weighted residual.
ResidualFn = Callable[[np.ndarray, bool], tuple[np.ndarray | float, np.ndarray]]


def spend_residuals(margins: np.ndarray, active: bool) -> tuple[float, np.ndarray]:
    """Return a unit weight and the residuals. Margins are relative to the label, so labels need not be stored."""
    return 1.0, -margins


def balanced_residuals(
    margins: np.ndarray, active: bool, odds: float
) -> tuple[float, np.ndarray]:
    weight = 1 / odds if active else 1.0
    return weight, weight * (active - 1 / (1 + np.exp(-margins)))


def curved_residuals(
    margins: np.ndarray, active: bool
) -> tuple[np.ndarray, np.ndarray]:
    probs = 1 / (1 + np.exp(-margins))
    return np.maximum(probs * (1 - probs), MIN_HESSIAN), active - probs


def slot_offsets(boxes: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the bin-to-slot offset for each box and feature, and the total number of slots."""
    ends = (boxes[:, 1] - boxes[:, 0]).cumsum()
    return ends.reshape(len(boxes), -1) - boxes[:, 1], int(ends[-1])


def histograms_of(
    blocks: Iterable[Block],
    boxes: np.ndarray,
    boxes_per_fit: Sequence[int],
    width: int,
    residuals: ResidualFn,
) -> Iterator[PackedHistogram]:
    """Yield one partition's histogram for ``boxes``, which are ordered by fit. Features have up to ``width`` bins."""
    # Workers run GC after every task, and scanning the imported modules takes longer than this pass.
    if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD:
        gc.freeze()
    masks, (offsets, size) = _masks(boxes, width), slot_offsets(boxes)
    histogram = np.zeros((3, size))
    offsets = offsets.T.copy()
    fit_bounds = np.cumsum([0, *boxes_per_fit]).tolist()
    for active, block_group in groupby(blocks, lambda block: block[2]):
        # Pack counts (real) and residuals (imaginary) into complex numbers to accumulate both in one operation.
        pair_sums, weight = np.zeros(size, complex), 0.0
        for bins, counts, _, margins in block_group:
            cell_bins, run_bins, _ = bins = _upcast_bins(bins)
            for fit_idx, cells, runs, lengths, box_indices in _locate_cells(
                bins, masks, fit_bounds
            ):
                weight, weighted_residuals = residuals(margins[fit_idx][cells], active)
                pairs = counts[cells].astype(complex)
                np.multiply(pairs.real, weighted_residuals, out=pairs.imag)
                box_offsets = offsets.take(box_indices, axis=1)
                slots = (
                    cell_bins[cells] + box_offsets[0].repeat(lengths),
                    run_bins.take(runs, axis=1) + box_offsets[1:],
                )
                _accumulate_histogram(pair_sums, pairs, lengths, *slots)
                if not isinstance(weight, float):
                    _accumulate_histogram(
                        histogram[1], pairs.real * weight, lengths, *slots
                    )
        histogram[0] += pair_sums.real
        histogram[2] += pair_sums.imag
        if isinstance(weight, float):
            histogram[1] += weight * pair_sums.real
    yield _pack_histogram(histogram)


def sum_histograms(parts: Iterable[PackedHistogram], size: int) -> np.ndarray:
    """Sum partial histograms into an array indexed by statistic and slot."""
    histogram = np.zeros((3, size))
    for part in parts:
        for total, partial_sum in zip(histogram, part):
            total += partial_sum
    return histogram


def merged(parts: Iterable[PackedHistogram], size: int) -> Iterator[PackedHistogram]:
    yield _pack_histogram(sum_histograms(parts, size))


def moved(
    blocks: Iterable[Block],
    boxes: Sequence[np.ndarray],
    width: int,
    additions: Sequence[np.ndarray],
) -> Iterator[Block]:
    """Yield blocks with margins updated by one tree per fit, given its leaf ``boxes`` and values (``additions``)."""
    updates = []
    for fit_idx, (leaf_boxes, leaf_values) in enumerate(zip(boxes, additions)):
        for first_box, mask in _masks(leaf_boxes, width).items():
            chunk = leaf_values[first_box : first_box + _BOXES_PER_MASK]
            updates.append(
                (
                    fit_idx,
                    mask,
                    np.append(chunk, np.zeros(_BOXES_PER_MASK + 1 - len(chunk))),
                )
            )
    for bins, counts, active, margins in blocks:
        margins = margins.copy()
        upcast_bins = _upcast_bins(bins)
        for fit_idx, mask, values in updates:
            margins[fit_idx] += values.take(
                _set_bit_indices(_box_membership_bits(upcast_bins, mask))
            )
        yield bins, counts, active, margins


def aggregate_cells(
    keys: Sequence[np.ndarray],
    counts: np.ndarray,
    margins: np.ndarray,
    average_margins: bool,
) -> list[np.ndarray]:
    """Merge consecutive cells with equal ``keys``. Margins are part of the grouping key unless ``average_margins``."""
    group_starts = _firsts(keys if average_margins else [*keys, margins])
    group_counts = np.add.reduceat(counts, group_starts)
    means = (
        np.add.reduceat(counts * margins, group_starts) / group_counts
        if average_margins
        else margins[group_starts]
    )
    return [*(key[group_starts] for key in keys), group_counts, means]


def run_length_encode(bins: np.ndarray) -> Bins:
    """Run-length encode a (feature, cell) array. Any cell order is valid, but sorted input gives the fewest runs."""
    run_starts = _firsts(bins[1:])
    return (
        bins[0],
        bins[1:].take(run_starts, axis=1),
        downcast_counts(np.diff(run_starts, append=bins.shape[1])),
    )


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _firsts(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return the start index of each group of consecutive equal ``keys``."""
    is_first = np.zeros(len(keys[0]), bool)
    is_first[:1] = True
    for key in keys:
        is_first[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_first)


def _upcast_bins(bins: Bins) -> Bins:
    return tuple(part.astype(np.intp) for part in bins)


def _accumulate_histogram(
    sums: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
    cell_slots: np.ndarray,
    segment_slots: np.ndarray,
) -> None:
    """Add ``values`` to ``sums`` in place: per cell for the first feature, and per segment for the others."""
    np.add.at(sums, cell_slots, values)
    segment_sums = np.add.reduceat(values, lengths.cumsum() - lengths)
    for slots in segment_slots:
        np.add.at(sums, slots, segment_sums)


def _pack_histogram(histogram: np.ndarray) -> PackedHistogram:
    counts = downcast_counts(histogram[0])
    return (
        counts,
        counts if np.array_equal(histogram[0], histogram[1]) else histogram[1],
        histogram[2],
    )


def _masks(boxes: np.ndarray, width: int) -> dict[int, np.ndarray]:
    """Build bitmasks of the boxes covering each feature and bin, in chunks keyed by their first box index."""
    features, masks = np.arange(boxes.shape[-1]), {}
    for first_box in range(0, len(boxes), _BOXES_PER_MASK):
        chunk = boxes[first_box : first_box + _BOXES_PER_MASK]
        toggles = np.zeros((len(features), width + 1), np.uint64)
        np.bitwise_xor.at(
            toggles,
            (features, chunk),
            1 << np.arange(len(chunk), dtype=np.uint64)[:, None, None],
        )
        masks[first_box] = np.bitwise_xor.accumulate(toggles, axis=1)
    return masks


def _box_membership_bits(bins: Bins, mask: np.ndarray) -> np.ndarray:
    """Return a bitmask of the boxes containing each cell."""
    cell_bins, run_bins, run_lengths = bins
    bits = reduce(np.bitwise_and, map(np.take, mask[1:], run_bins)).repeat(run_lengths)
    bits &= mask[0].take(cell_bins)
    return bits


def _set_bit_indices(bits: np.ndarray) -> np.ndarray:
    """Return the index of the single set bit in each word, or 64 if no bit is set."""
    return np.bitwise_count(bits - 1).astype(np.intp)


def _locate_cells(
    bins: Bins, masks: dict[int, np.ndarray], fit_bounds: Sequence[int]
) -> Iterator[tuple]:
    """Find the cells inside each fit's boxes, whose index ranges are delimited by ``fit_bounds``.

    Cells are grouped into segments that share a run and a box. Yields the fit index and the cell selection,
    followed by the segments' run indices, lengths and box indices.
    """
    *_, run_lengths = bins
    run_indices = np.arange(len(run_lengths)).repeat(run_lengths)
    for first_box, mask in masks.items():
        bits = _box_membership_bits(bins, mask)
        starts = _firsts([bits, run_indices])
        bits = bits.take(starts)
        lengths = np.diff(starts, append=len(run_indices))
        for fit_idx, (start, end) in enumerate(pairwise(fit_bounds)):
            start = max(start - first_box, 0)
            end = min(end - first_box, _BOXES_PER_MASK)
            if start < end and len(
                segments := np.flatnonzero(
                    (fit_bits := bits & np.uint64(2**end - 2**start)) != 0
                )
            ):
                fit_starts = starts.take(segments)
                fit_lengths = lengths.take(segments)
                cells = (
                    slice(None)
                    if len(segments) == len(starts)
                    else _concat_ranges(fit_starts, fit_lengths)
                )
                yield fit_idx, cells, run_indices.take(
                    fit_starts
                ), fit_lengths, first_box + _set_bit_indices(fit_bits.take(segments))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = lengths.cumsum()
    return (starts + lengths - ends).repeat(lengths) + np.arange(ends[-1])

"""Tests that rows with identical bins are aggregated into a single cell."""

from contextlib import closing

import numpy as np
import pytest

from spendcast.models.binned import BinnedRows, TreeLimits
from spendcast.models.histograms import curved_residuals, spend_residuals
from spendcast.schema import FEATURES
from spendcast.sources.tables import create_small_df

SCHEMA = ", ".join(
    [
        *(f"{name} double" for name in FEATURES),
        "weight double, active boolean, margin double",
    ]
)


@pytest.mark.parametrize(
    ("residuals", "averaged", "cells"),
    [(spend_residuals, True, 32), (curved_residuals, False, 96)],
)
def test_aggregating_rows_into_cells_preserves_node_sums(
    spark, residuals, averaged, cells
):
    rng, row_count = np.random.default_rng(3), 12_000
    features = rng.integers(2, size=(len(FEATURES), row_count)).astype(float)
    active = rng.random(row_count) < 0.3
    margins = rng.choice([-1.0, 0.5, 2.0], row_count)
    df = create_small_df(
        spark,
        [
            *zip(
                *features.tolist(), [1.0] * row_count, active.tolist(), margins.tolist()
            )
        ],
        SCHEMA,
    )
    with closing(BinnedRows(df, 8, 1, 3, averaged)) as binned:
        (root,) = binned.grow(residuals, TreeLimits(4, 1, 0.0))
        assert sum(len(counts) for _, counts, _, _ in binned._blocks.collect()) == cells

    row_stats = np.array(np.broadcast_arrays(1, *residuals(margins, active)))
    nodes = [(root, np.ones(row_count, bool))]
    for node, mask in nodes:
        assert node.sums == pytest.approx(row_stats[:, mask].sum(axis=1), rel=1e-12)
        if node.children:
            is_left = features[FEATURES.index(node.feature)] < node.threshold
            nodes += zip(node.children, (mask & is_left, mask & ~is_left))
    assert len(nodes) == 31

"""Tests that cells differing only in recency are stored and aggregated as a single run."""

from contextlib import closing

import numpy as np
import pytest

from spendcast.models.binned import BinnedRows, TreeLimits
from spendcast.models.histograms import spend_residuals
from spendcast.schema import FEATURES
from spendcast.sources.tables import create_small_df
from tests.test_cells import SCHEMA


def test_runs_are_not_split_and_node_sums_match_rows_for_every_fit(spark):
    rng = np.random.default_rng(11)
    row_count = 6000
    learning_rates = (0.1, 1.0)
    features = rng.integers(
        [[50], [2], [3], [4]], size=(len(FEATURES), row_count)
    ).astype(float)
    margins = np.tile(rng.normal(features.sum(axis=0)), (len(learning_rates), 1))
    df = create_small_df(
        spark,
        [
            *zip(
                *features.tolist(),
                [1.0] * row_count,
                [False] * row_count,
                margins[0].tolist()
            )
        ],
        SCHEMA,
    )

    def check_and_apply_tree(node, mask: np.ndarray, fit_idx: int) -> list[float]:
        assert node.sums == pytest.approx(
            [mask.sum(), mask.sum(), -margins[fit_idx, mask].sum()], abs=1e-8
        )
        if not node.children:
            leaf_value = learning_rates[fit_idx] * node.sums[2] / node.sums[1]
            margins[fit_idx, mask] += leaf_value
            return [leaf_value]
        (left, right), is_left = (
            node.children,
            features[FEATURES.index(node.feature)] < node.threshold,
        )
        return check_and_apply_tree(
            left, mask & is_left, fit_idx
        ) + check_and_apply_tree(right, mask & ~is_left, fit_idx)

    with closing(BinnedRows(df, 64, len(learning_rates), 3, averaged=True)) as binned:
        for _ in range(2):
            roots = binned.grow(spend_residuals, TreeLimits(8, 1, 0.0))
            binned.add(
                roots,
                [
                    check_and_apply_tree(root, np.ones(row_count, bool), fit_idx)
                    for fit_idx, root in enumerate(roots)
                ],
            )
        assert sum(len(bins[-1]) for bins, *_ in binned._blocks.collect()) == 2 * 3 * 4

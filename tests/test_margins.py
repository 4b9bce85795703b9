"""Scoring with the full model does not compute staged margins."""

import numpy as np

from spendcast.models.leaves import Leaves, extract_leaves
from spendcast.models.targets import SPEND
from spendcast.models.trees import Node, TreeModel
from spendcast.schema import FEATURES
from tests.support import reference_prediction


def test_margins_match_final_stage_without_computing_staged_margins(monkeypatch):
    rng = np.random.default_rng(5)

    def make_tree(num_splits: int) -> dict[int, Node]:
        split_nodes = [
            Node(FEATURES[rng.integers(4)], rng.normal(), 2 * n + 1, 2 * n + 2)
            for n in range(num_splits)
        ]
        return dict(
            enumerate(
                [
                    *split_nodes,
                    *(Node(leaf_value=rng.normal()) for _ in range(num_splits + 1)),
                ]
            )
        )

    model = TreeModel(SPEND, 0.5, 0.1, tuple(map(make_tree, [0, 1, 7, 8, 63, 200])))
    rows = rng.normal(size=(700, 4))
    *_, final_stage = extract_leaves(model).staged_margins(rows)
    monkeypatch.delattr(Leaves, "staged_margins")
    margins = extract_leaves(model).margins(rows)
    assert margins.tolist() == final_stage.tolist()
    assert np.allclose(
        margins, [reference_prediction(model, dict(zip(FEATURES, row))) for row in rows]
    )
    assert (
        extract_leaves(TreeModel(SPEND, 0.5, 0.1)).margins(rows).tolist() == [0.5] * 700
    )

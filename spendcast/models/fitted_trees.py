"""Convert fitted MLlib trees into ``TreeModel`` nodes."""

import json
import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import SparkSession

from spendcast.models.trees import Node, Tree
from spendcast.schema import FEATURES

# Gains below this threshold may be floating-point noise.
_MIN_SPLIT_GAIN = 1e-6


class Fitted(NamedTuple):
    """A fitted MLlib node with its row count (``rows``), total ``weight`` and weighted label sum (``total``)."""

    rows: int
    weight: float
    total: float
    feature: str = ""
    threshold: float = 0.0
    mean_gain: float = 0.0
    children: tuple["Fitted", ...] = ()

    @property
    def leaf_count(self) -> int:
        return sum(child.leaf_count for child in self.children) or 1


class TreeReader:
    """Read MLlib tree nodes from the JVM, since PySpark does not expose them.

    Serialising to JSON transfers a whole tree at once instead of making ten Py4J calls per node.
    """

    def __init__(self, spark: SparkSession):
        jvm, jackson = spark._jvm, "com.fasterxml.jackson"
        field_accessor = getattr(jvm, f"{jackson}.annotation.PropertyAccessor").FIELD
        any_visibility = getattr(
            jvm, f"{jackson}.annotation.JsonAutoDetect$Visibility"
        ).ANY
        self._writer = getattr(jvm, f"{jackson}.databind.ObjectMapper")().setVisibility(
            field_accessor, any_visibility
        )

    def tree_of(self, model: DecisionTreeRegressionModel) -> Fitted:
        return self._read(model._java_obj)

    def trees_of(
        self, ensemble: GBTClassificationModel | GBTRegressionModel
    ) -> list[Fitted]:
        return [self._read(java_tree) for java_tree in ensemble._java_obj.trees()]

    def _read(self, java_tree) -> Fitted:
        return _parse_node(
            json.loads(self._writer.writeValueAsString(java_tree.rootNode()))
        )


def _parse_node(fields: dict) -> Fitted:
    row_count, (weight, label_sum, _) = (
        fields["impurityStats"]["rawCount"],
        fields["impurityStats"]["stats"],
    )
    if "split" not in fields:
        return Fitted(row_count, weight, label_sum)
    # MLlib branches left on value <= threshold, whereas TreeModel uses value < threshold.
    threshold = math.nextafter(fields["split"]["threshold"], math.inf)
    children = _parse_node(fields["leftChild"]), _parse_node(fields["rightChild"])
    return Fitted(
        row_count,
        weight,
        label_sum,
        FEATURES[fields["split"]["featureIndex"]],
        threshold,
        fields["gain"],
        children,
    )


def scaled_tree(root: Fitted, scale: float) -> Tree:
    """Convert a tree, using total loss reduction as split gain and ``scale`` times the mean label as leaf value."""
    return _flatten_tree(
        root,
        lambda split: split.mean_gain * split.weight,
        lambda leaf: leaf.total / leaf.weight * scale,
    )


def regularise_tree(
    root: Fitted, rate: float, penalty: float, min_weight: float
) -> tuple[Tree, list[float]]:
    """Return the tree with L2-regularised leaves, and the margin update for each MLlib leaf from left to right.

    A split is pruned if its regularised gain is too small or either child's weight is below ``min_weight``.
    """
    leaf_updates = []

    def loss_reduction(node: Fitted) -> float:
        return node.total**2 / (node.weight + penalty)

    def compute_gain(split: Fitted) -> float | None:
        gain = sum(map(loss_reduction, split.children)) - loss_reduction(split)
        return (
            gain
            if gain > _MIN_SPLIT_GAIN
            and all(child.weight >= min_weight for child in split.children)
            else None
        )

    def record_leaf_value(leaf: Fitted) -> float:
        leaf_updates.extend(
            [rate * leaf.total / (leaf.weight + penalty)] * leaf.leaf_count
        )
        return leaf_updates[-1]

    return _flatten_tree(root, compute_gain, record_leaf_value), leaf_updates


def _flatten_tree(
    root: Fitted,
    gain_fn: Callable[[Fitted], float | None],
    value_fn: Callable[[Fitted], float],
) -> Tree:
    """Number the nodes in pre-order, pruning a split to a leaf when ``gain_fn`` returns None."""

    def flatten_subtree(node: Fitted, node_no: int) -> list[Node]:
        if not node.children or (gain := gain_fn(node)) is None:
            return [Node(leaf_value=value_fn(node), cover=node.rows)]
        left = flatten_subtree(node.children[0], node_no + 1)
        right = flatten_subtree(node.children[1], right_no := node_no + 1 + len(left))
        return [
            Node(
                node.feature,
                node.threshold,
                node_no + 1,
                right_no,
                gain=gain,
                cover=node.rows,
            ),
            *left,
            *right,
        ]

    return dict(enumerate(flatten_subtree(root, 0)))

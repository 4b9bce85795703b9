"""Boosted tree training on all training rows and their four untransformed features.

Gradient steps use MLlib's GBT estimators. These support neither leaf regularisation nor warm starts, so Newton
steps (Friedman, Hastie and Tibshirani, "Additive Logistic Regression", 2000) fit one MLlib regression tree at a
time, using each row's residual divided by its Hessian as the label and the Hessian as the weight.

MLlib stores several objects per row and fit, and scans them all at every tree level. All but small tables therefore run
the same algorithms on ``binned`` rows, which cost more per job but far less per row.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import logistic_loss
from spendcast.models.binned import BinnedRows, TreeLimits, tasks_per_pass
from spendcast.models.fitted_trees import TreeReader, regularise_tree, scaled_tree
from spendcast.models.histograms import (
    MIN_HESSIAN,
    balanced_residuals,
    curved_residuals,
    spend_residuals,
)
from spendcast.models.scoring import margin
from spendcast.models.targets import TARGETS, RowCounts, Target, require_rows
from spendcast.models.trees import LEAF, ModelPair, Tree, TreeModel, check_node_limit
from spendcast.schema import FEATURES, LABELS
from spendcast.session import run_concurrently
from spendcast.sources.scratch import materialize

GRADIENT, NEWTON = "gradient", "newton"

# Each tree level runs a job, so tasks need enough rows to justify their startup cost.
_ROWS_PER_TASK = 250_000
# Above this row count, MLlib's processing time per tree level exceeds the startup cost of a job on binned rows.
_MOST_UNBINNED_ROWS = 50_000
_CURVATURE_AT_EVEN_ODDS = 0.25
# Trees added since the last checkpoint are serialized with every task and must be reapplied to recover a lost partition.
_TREES_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Training time is proportional to ``trees * depth``.

    Each feature has at most ``bins - 1`` candidate splits, at quantiles of the training rows; one with fewer distinct
    values can be split between any two. A leaf needs a total weight of at least ``min_leaf_weight``, where a row's
    weight is the Hessian of its loss: 1 for spend, and ``p * (1 - p)`` for a purchase with probability ``p``.

    With ``gradient`` steps, the first tree is the initial estimate and has no shrinkage, so a low learning rate works
    best. Each later leaf value is ``learning_rate`` times the residual sum divided by the weight, with ``p`` fixed at
    0.5. The minimum leaf size is capped at 1% of all rows so that small tables can still be split.

    With ``newton`` steps, predictions start at 0.5, and each leaf value is ``learning_rate`` times the residual sum
    divided by ``weight + leaf_penalty``. A split must have positive gain after this L2 penalty.

    ``cache_node_ids`` makes MLlib cache each row's node between levels instead of traversing from the root again.
    """

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.02
    bins: int = 1024
    seed: int = 123
    min_leaf_weight: float = 10.0
    steps: str = GRADIENT
    leaf_penalty: float = 1.0
    cache_node_ids: bool = field(default=False, repr=False)

    def __post_init__(self):
        if self.steps not in (GRADIENT, NEWTON):
            raise ValueError(f"steps must be {GRADIENT} or {NEWTON}.")
        if min(self.min_leaf_weight, self.leaf_penalty) < 0:
            raise ValueError("min_leaf_weight and leaf_penalty must not be negative.")

    def tree_params(self) -> dict:
        """Return the parameters shared by all MLlib tree estimators."""
        params = {"maxDepth": self.depth, "maxBins": self.bins, "seed": self.seed}
        return params | {"weightCol": "weight", "cacheNodeIds": self.cache_node_ids}

    def min_leaf_rows(self, target: Target, row_count: int) -> int:
        """Return the minimum row count per leaf for gradient steps."""
        min_rows = math.ceil(
            self.min_leaf_weight
            / (_CURVATURE_AT_EVEN_ODDS if target.is_probability else 1)
        )
        return max(1, min(min_rows, row_count // 100))

    @property
    def most_nodes(self) -> int:
        return self.trees * (2 ** (self.depth + 1) - 1)


# Conventional defaults for second-order boosting.
PENALISED = Boosting(learning_rate=0.3, min_leaf_weight=1.0, steps=NEWTON)


class BoostingStage(NamedTuple):
    """A new tree, and a lazy query for the total training and validation losses after adding it."""

    tree: Tree
    losses: DataFrame


def feature_vector() -> Column:
    """Assemble the four features into an MLlib vector column."""
    values = F.array(*(F.col(name).cast("double") for name in FEATURES))
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(FEATURES)}}
    )


def task_count(row_count: int) -> int:
    """Return the number of tasks to partition the training rows across."""
    return math.ceil(row_count / _ROWS_PER_TASK)


def is_large(row_count: int) -> bool:
    """Return whether a table of this size is trained on binned rows."""
    return row_count > _MOST_UNBINNED_ROWS or task_count(row_count) > 1


def materialize_training_rows(training: DataFrame, row_count: int) -> DataFrame:
    """Materialize the rows with deterministic partitioning and ordering, so that training is reproducible."""
    key_cols = ["customer_id", *FEATURES, *LABELS]
    return materialize(
        training.repartition(task_count(row_count), *key_cols).sortWithinPartitions(
            key_cols
        )
    )


def boost(
    rows: DataFrame, target: Target, counts: RowCounts, settings: Boosting
) -> TreeModel:
    """Fit on ``materialize_training_rows`` output, with squared loss for spend and logistic loss for a probability."""
    if settings.steps == NEWTON:
        initial_model = TreeModel(
            target, 0.0 if target.is_probability else 0.5, settings.learning_rate
        )
        return with_newton_trees(initial_model, rows, settings)
    if is_large(counts.rows):
        return boost_rates(rows, target, counts, settings, [settings.learning_rate])[0]

    label = F.col(target.label)
    weight = F.lit(1.0)
    gbt_cls = GBTRegressor
    base_margin = 0.0
    if target.is_probability:
        # MLlib starts at p = 0.5 and needs many trees to move far from it. Training with balanced class
        # weights and adding back the prior log-odds starts it at the observed purchase rate instead.
        weight = F.when(label == 1, 1 / counts.odds).otherwise(1.0)
        gbt_cls = GBTClassifier
        base_margin = math.log(counts.odds)
    # MLlib's losses lack the usual factor of one half, so its gradients are twice the residuals.
    estimator = gbt_cls(
        maxIter=settings.trees,
        stepSize=settings.learning_rate / 2,
        **settings.tree_params(),
    )
    estimator.setMinInstancesPerNode(settings.min_leaf_rows(target, counts.rows))
    estimator.setCheckpointInterval(_TREES_PER_CHECKPOINT)
    ensemble = estimator.fit(
        rows.select(
            feature_vector(),
            label.cast("double").alias("label"),
            weight.alias("weight"),
        )
    )
    # GBTClassifier margins are half the log-odds.
    scales = [
        tree_weight * (2 if target.is_probability else 1)
        for tree_weight in ensemble.treeWeights
    ]
    trees = tuple(
        map(scaled_tree, TreeReader(rows.sparkSession).trees_of(ensemble), scales)
    )
    return TreeModel(target, base_margin, settings.learning_rate, trees)


def boost_rates(
    rows: DataFrame,
    target: Target,
    counts: RowCounts,
    settings: Boosting,
    rates: Sequence[float],
) -> list[TreeModel]:
    """Fit one model per learning rate with gradient steps, sharing passes over ``materialize_training_rows`` output."""
    weight, residual_fn, base_margin, scale = F.lit(1.0), spend_residuals, 0.0, 1
    if target.is_probability:
        weight = F.when(F.col(target.label) == 1, 1 / counts.odds).otherwise(1.0)
        residual_fn, base_margin, scale = (
            partial(balanced_residuals, odds=counts.odds),
            math.log(counts.odds),
            2,
        )
    limits = TreeLimits(
        settings.depth, settings.min_leaf_rows(target, counts.rows), 0.0
    )
    rounds = []
    df = _prepare_examples(rows, target, F.lit(0.0), weight)
    num_tasks = tasks_per_pass(task_count(counts.rows))
    with closing(
        BinnedRows(
            df, settings.bins, len(rates), num_tasks, averaged=not target.is_probability
        )
    ) as binned:
        for tree_idx in range(settings.trees):
            # Match MLlib's label scaling and tree weights, so that gains are comparable across table sizes.
            label_scale, steps = (
                (2 * scale, [rate / 2 for rate in rates])
                if tree_idx
                else (scale, [1.0] * len(rates))
            )
            roots = binned.grow(residual_fn, limits)
            trees = [
                scaled_tree(root.fitted(label_scale), scale * step)
                for root, step in zip(roots, steps)
            ]
            binned.add(
                roots,
                [
                    [node.leaf_value for node in tree.values() if node.feature == LEAF]
                    for tree in trees
                ],
            )
            rounds.append(trees)
    return [
        TreeModel(target, base_margin, rate, tuple(model_trees))
        for rate, *model_trees in zip(rates, *rounds)
    ]


def _prepare_examples(
    rows: DataFrame, target: Target, start: Column, weight: Column
) -> DataFrame:
    """Build the input for ``BinnedRows``. For spend, margins are relative to the label and all rows share one class."""
    label = F.col(target.label)
    active, start = (
        (label > 0, start) if target.is_probability else (F.lit(False), start - label)
    )
    return rows.select(
        *FEATURES, weight.alias("weight"), active.alias("active"), start.alias("margin")
    )


def iter_newton_steps(
    model: TreeModel, rows: DataFrame, settings: Boosting
) -> Iterator[BoostingStage]:
    """Yield Newton boosting stages that continue ``model`` at its own learning rate.

    ``rows`` comes from ``materialize_training_rows``. Rows flagged ``held_back`` are used only for validation.
    """
    label = F.col(model.target.label)
    predicted = model.target.from_margin(F.col("margin"))
    if model.target.is_probability:
        hessian = F.greatest(predicted * (1 - predicted), F.lit(MIN_HESSIAN))
        loss = logistic_loss(F.col("margin"), label, F.lit(1))
    else:
        hessian, loss = F.lit(1.0), F.pow(label - predicted, 2)
    newton_cols = {"label": (label - predicted) / hessian, "weight": hessian}
    losses = [
        F.sum(F.when(F.col("held_back") == is_holdout, loss).otherwise(0.0))
        for is_holdout in (False, True)
    ]
    estimator = DecisionTreeRegressor(leafCol="leaf", **settings.tree_params())
    reader = TreeReader(rows.sparkSession)

    rows = rows.select(
        feature_vector(), "held_back", margin(model).alias("margin"), label
    )
    for tree_idx in count():
        if tree_idx % _TREES_PER_CHECKPOINT == 0:
            rows = materialize(rows)
        training_df = rows.where("NOT held_back").withColumns(newton_cols)
        if tree_idx == 0 or model.target.is_probability:
            # MLlib takes the minimum weight as a fraction of the total, which must be below 0.5.
            min_weight_fraction = (
                settings.min_leaf_weight / training_df.agg(F.sum("weight")).first()[0]
            )
            estimator.setMinWeightFractionPerNode(
                min(min_weight_fraction, math.nextafter(0.5, 0))
            )
        mllib_model = estimator.fit(training_df)
        tree, leaf_values = regularise_tree(
            reader.tree_of(mllib_model),
            model.learning_rate,
            settings.leaf_penalty,
            settings.min_leaf_weight,
        )
        updated_margin = (
            F.col("margin") + F.lit(np.array(leaf_values))[F.col("leaf").cast("int")]
        )
        rows = mllib_model.transform(rows).select(
            "features", "held_back", updated_margin.alias("margin"), label
        )
        yield BoostingStage(tree, rows.agg(*losses))


def with_newton_trees(
    model: TreeModel, rows: DataFrame, settings: Boosting
) -> TreeModel:
    """Return the model after ``settings.trees`` Newton steps on all rows from ``materialize_training_rows``."""
    if is_large(row_count := rows.count()):
        return model.with_trees(
            _fit_binned_newton_trees(model, rows, row_count, settings)
        )
    stages = iter_newton_steps(
        model, rows.withColumn("held_back", F.lit(False)), settings
    )
    return model.with_trees([stage.tree for stage in islice(stages, settings.trees)])


def _fit_binned_newton_trees(
    model: TreeModel, rows: DataFrame, row_count: int, settings: Boosting
) -> list[Tree]:
    residual_fn = curved_residuals if model.target.is_probability else spend_residuals
    df = _prepare_examples(rows, model.target, margin(model), F.lit(1.0))
    trees = []
    num_tasks = tasks_per_pass(task_count(row_count))
    with closing(
        BinnedRows(
            df, settings.bins, 1, num_tasks, averaged=not model.target.is_probability
        )
    ) as binned:
        for _ in range(settings.trees):
            (root,) = binned.grow(
                residual_fn, TreeLimits(settings.depth, 1, settings.min_leaf_weight)
            )
            tree, leaf_values = regularise_tree(
                root.fitted(),
                model.learning_rate,
                settings.leaf_penalty,
                settings.min_leaf_weight,
            )
            binned.add([root], [leaf_values])
            trees.append(tree)
    return trees


def calibrate_base_margin(
    model: TreeModel, rows: DataFrame, counts: RowCounts
) -> TreeModel:
    """Shift a purchase model's base margin so expected and observed buyer counts match. Rankings are unchanged."""
    if not model.target.is_probability:
        return model
    histogram_df = (
        rows.select(F.round(margin(model), 2).alias("margin")).groupBy("margin").count()
    )
    margins, customer_counts = np.array(sorted(histogram_df.collect())).T
    # Bisection bounds: no customer's odds are above the overall odds at low, and none are below them at high.
    low = math.log(counts.odds) - margins[-1]
    high = math.log(counts.odds) - margins[0]
    while low < (mid := (low + high) / 2) < high:
        expected_rate = np.average(
            np.exp(-np.logaddexp(0, -margins - mid)), weights=customer_counts
        )
        low, high = (
            (mid, high)
            if expected_rate < counts.odds / (1 + counts.odds)
            else (low, mid)
        )
    return replace(model, base_margin=model.base_margin + float(mid))


def fit_materialized_rows(
    rows: DataFrame, target: Target, counts: RowCounts, settings: Boosting
) -> TreeModel:
    """Fit a model and calibrate it if needed. Only gradient steps need calibration, as they balance the classes."""
    model = boost(rows, target, counts, settings)
    return (
        calibrate_base_margin(model, rows, counts)
        if settings.steps == GRADIENT
        else model
    )


def fit_model(
    training: DataFrame, target: Target, settings: Boosting = Boosting()
) -> TreeModel:
    """Fit one model to all rows of a stored or materialized training table."""
    return _fit_concurrently(training, [target], settings)[0]


def fit_models(training: DataFrame, settings: Boosting = Boosting()) -> ModelPair:
    """Fit the spend and purchase models concurrently."""
    return ModelPair(*_fit_concurrently(training, list(TARGETS), settings))


def _fit_concurrently(
    training: DataFrame, targets: list[Target], settings: Boosting
) -> list[TreeModel]:
    check_node_limit(training.sparkSession, len(targets) * settings.most_nodes)
    counts = require_rows(training, *targets)
    rows = materialize_training_rows(training, counts.rows)
    return run_concurrently(
        training.sparkSession,
        lambda target: fit_materialized_rows(rows, target, counts, settings),
        targets,
    )

"""Incremental Newton boosting: continue training a saved model, or fit with early stopping."""

import math
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendcast.models.boosting import (
    Boosting,
    materialize_training_rows,
    iter_newton_steps,
    with_newton_trees,
)
from spendcast.models.targets import PURCHASE, TARGETS, require_rows
from spendcast.models.trees import TreeModel, check_node_limit
from spendcast.operators.folds import VALIDATION_EVERY, with_validation_flag
from spendcast.sources.tables import create_small_df


class EarlyStoppingResult(NamedTuple):
    """The model truncated to its best iteration, and the loss curve over all evaluated iterations."""

    model: TreeModel
    curve: DataFrame


def extend_model(model: TreeModel, training: DataFrame, config: Boosting) -> TreeModel:
    """Fit ``config.trees`` additional trees to the model's residuals, using its existing learning rate."""
    check_node_limit(
        training.sparkSession, len(TARGETS) * (model.node_count + config.most_nodes)
    )
    return with_newton_trees(
        model, materialize_training_rows(training, require_rows(training).rows), config
    )


def fit_with_early_stopping(
    training: DataFrame,
    config: Boosting,
    patience: int = 5,
    validate_every: int = VALIDATION_EVERY,
) -> EarlyStoppingResult:
    """Fit a purchase model with up to ``config.trees`` trees, stopping after ``patience`` rounds without improvement.

    Every ``validate_every``-th customer in id order is held out to compute the validation loss.
    """
    check_node_limit(training.sparkSession, config.most_nodes)
    total_count = require_rows(training, at_least=validate_every).rows
    flagged_df = materialize_training_rows(
        with_validation_flag(training, validate_every), total_count
    )
    train_stats = require_rows(flagged_df.where("NOT held_back"), PURCHASE)
    train_count = train_stats.rows
    valid_count = total_count - train_stats.rows
    base_model = TreeModel(PURCHASE, math.log(train_stats.odds), config.learning_rate)

    trees, losses, best_tree_no = [], [], 0
    for tree_no, stage in enumerate(
        islice(iter_newton_steps(base_model, flagged_df, config), config.trees)
    ):
        train_loss, valid_loss = stage.losses.first()
        trees.append(stage.tree)
        losses.append((train_loss / train_count, valid_loss / valid_count))
        if losses[-1][1] < losses[best_tree_no][1]:
            best_tree_no = tree_no
        if tree_no - best_tree_no >= patience:
            break

    curve_df = create_small_df(
        training.sparkSession,
        [
            (tree_no + 1, train_count, valid_count, *pair, tree_no == best_tree_no)
            for tree_no, pair in enumerate(losses)
        ],
        "tree_count int, train_rows bigint, valid_rows bigint, train_loss double, valid_loss double, is_best boolean",
    )
    return EarlyStoppingResult(
        base_model.with_trees(trees[: best_tree_no + 1]), curve_df
    )

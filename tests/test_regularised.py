"""Test leaf penalties and minimum leaf weights against a row-level recomputation and on held-out customers."""

from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.models import serving, tuning
from spendcast.models.boosting import PENALISED, Boosting, fit_model, fit_models
from spendcast.models.fitted_trees import Fitted, regularise_tree
from spendcast.models.targets import PURCHASE, SPEND, NotEnoughDataError
from spendcast.models.trees import LEAF, Node, TreeModel
from spendcast.plans import inputs, scoring, training
from spendcast.sources.tables import create_small_df
from tests import datasets
from tests.support import assert_tree_covers_consistent, mean_error, pairwise_auc

# Use enough trees to exceed the checkpoint interval.
SMALL_PENALISED = replace(PENALISED, trees=7)


def replay_and_verify_trees(
    model: TreeModel, rows, config: Boosting
) -> tuple[np.ndarray, int]:
    """Verify every node against the rows that reach it, and return the predictions and maximum tree depth."""
    columns = {
        name: np.array([row[name] for row in rows], float) for name in rows[0].asDict()
    }
    margins = np.full(len(rows), model.base_margin)
    max_depth = 0

    def predict() -> np.ndarray:
        return (
            1 / (1 + np.exp(-margins))
            if model.target.is_probability
            else margins.copy()
        )

    def score_node(indices: np.ndarray) -> float:
        return residuals[indices].sum() ** 2 / (
            hessians[indices].sum() + config.leaf_penalty
        )

    for tree in model.trees:
        predictions = predict()
        residuals = columns[model.target.label] - predictions
        hessians = (
            predictions * (1 - predictions)
            if model.target.is_probability
            else np.ones(len(rows))
        )
        queue = [(tree[0], np.arange(len(rows)), 0)]
        for node, indices, depth in queue:
            max_depth = max(max_depth, depth)
            assert node.cover == len(indices)
            if node.feature == LEAF:
                newton_step = residuals[indices].sum() / (
                    hessians[indices].sum() + config.leaf_penalty
                )
                assert node.leaf_value == pytest.approx(
                    config.learning_rate * newton_step, abs=1e-8
                )
                margins[indices] += node.leaf_value
                continue
            left_mask = columns[node.feature][indices] < node.threshold
            left = indices[left_mask]
            right = indices[~left_mask]
            assert (
                0
                < node.gain
                == pytest.approx(
                    score_node(left) + score_node(right) - score_node(indices),
                    rel=1e-9,
                    abs=1e-7,
                )
            )
            assert (
                min(hessians[left].sum(), hessians[right].sum())
                >= config.min_leaf_weight - 1e-9
            )
            queue += [
                (tree[node.left_no], left, depth + 1),
                (tree[node.right_no], right, depth + 1),
            ]
    return predict(), max_depth


def test_release_matches_regularised_formulas_and_training_predictions(
    spark, larger_sample_dir, tmp_path
):
    nodes = training.train_regularised_models(
        spark, larger_sample_dir, tmp_path, SMALL_PENALISED
    ).collect()
    rows = scoring.score_customers(
        spark, larger_sample_dir, models_dir=tmp_path
    ).collect()
    models = serving.load_release(spark, tmp_path).models
    assert [(model.base_margin, len(model.trees)) for model in models] == [
        (0.5, 7),
        (0, 7),
    ]
    assert {row[:3]: Node(*row[3:]) for row in nodes} == {
        (model.target.kind, tree_no, node_no): node
        for model in models
        for tree_no, tree in enumerate(model.trees)
        for node_no, node in tree.items()
    }
    for model in models:
        assert_tree_covers_consistent(model, len(rows))
        predictions, depth = replay_and_verify_trees(model, rows, SMALL_PENALISED)
        assert depth == 6 and [
            row[model.target.prediction] for row in rows
        ] == pytest.approx(predictions)
    assert mean_error(rows, "pred_spend") < mean_error(
        rows, fmean(row.holdout_spend for row in rows)
    )
    assert pairwise_auc(rows, "pred_prob") >= pairwise_auc(rows, "recency")


@pytest.mark.parametrize("penalty, weight", [(0.0, 0.0), (25.0, 12.0)])
def test_fit_uses_configured_penalty_min_leaf_weight_and_learning_rate(
    spark, penalty, weight
):
    config = replace(
        PENALISED,
        trees=2,
        learning_rate=0.8,
        leaf_penalty=penalty,
        min_leaf_weight=weight,
    )
    training_df = datasets.make_synthetic_training_df(spark, 600)
    for model in fit_models(training_df, config):
        assert replay_and_verify_trees(model, training_df.collect(), config)[1] > 0


def test_node_is_not_split_when_children_would_be_below_min_leaf_weight(spark):
    rows = [(i, -float(i), 1, 5.0, 5.0, 0.0, int(i < 2)) for i in range(7)]
    training_df = create_small_df(spark, rows, datasets.TRAINING_SCHEMA)
    (tree,) = fit_model(training_df, PURCHASE, replace(PENALISED, trees=1)).trees
    assert tree == {
        0: Node(leaf_value=pytest.approx(0.3 * -1.5 / (7 / 4 + 1)), cover=7)
    }
    with pytest.raises(NotEnoughDataError, match="both classes"):
        fit_models(training_df.where("holdout_active = 1"), PENALISED)


def test_split_with_no_gain_after_penalty_is_pruned_with_its_subtree():
    def make_split(left: Fitted, right: Fitted) -> Fitted:
        return Fitted(*np.add(left[:3], right[:3]), "recency", children=(left, right))

    no_gain_subtree = make_split(
        Fitted(1, 1, 10), make_split(Fitted(1, 1, 9), Fitted(1, 1, 13))
    )
    tree, margin_updates = regularise_tree(
        make_split(no_gain_subtree, Fitted(4, 4, -10)),
        rate=0.5,
        penalty=1,
        min_weight=1,
    )
    assert [node.leaf_value for node in tree.values()] == [
        0,
        4,
        -1,
    ] and margin_updates == [4, 4, 4, -1]


def test_gradient_trees_respect_min_leaf_rows_and_are_unaffected_by_node_id_cache(
    spark,
):
    training_df = datasets.make_synthetic_training_df(spark, 6000)
    config = Boosting(trees=2)
    models = fit_models(training_df, config)
    assert [
        min(node.cover for tree in model.trees for node in tree.values())
        for model in models
    ] == [10, 40]
    assert (
        fit_model(training_df, SPEND, replace(config, cache_node_ids=True))
        == models.spend
    )
    assert [
        config.min_leaf_rows(PURCHASE, num_rows) for num_rows in (7, 500, 10**9)
    ] == [1, 5, 40]


def test_tuning_supports_regularised_trees(spark):
    config = replace(PENALISED, trees=2, depth=2)
    validation = tuning.CrossValidation((0.01, 0.5), folds=2)
    (tuned,) = tuning.tune_models(
        datasets.make_synthetic_training_df(spark, 300),
        config,
        validation,
        targets=[SPEND],
    )
    assert (tuned.model.learning_rate, tuned.model.base_margin) == (0.5, 0.5)


def test_defaults_match_or_beat_small_unregularised_models_and_recency_out_of_fold(
    spark, larger_sample_dir
):
    customers_df = inputs.materialized_training(spark, larger_sample_dir)

    def cross_validate(config: Boosting) -> list[float]:
        folds_df = (
            tuning.out_of_fold_predictions(customers_df, config)
            .groupBy("fold")
            .agg(F.collect_list(F.struct("*")))
        )
        fold_metrics = [
            (
                mean_error(rows, "pred_spend"),
                pairwise_auc(rows, "pred_prob"),
                pairwise_auc(rows, "recency"),
            )
            for _, rows in folds_df.collect()
        ]
        return np.mean(fold_metrics, axis=0).tolist()

    error, auc, recency_auc = cross_validate(Boosting())
    baseline_error, baseline_auc, _ = cross_validate(
        Boosting(trees=10, depth=3, learning_rate=0.3, min_leaf_weight=0)
    )
    assert error <= baseline_error and auc >= max(baseline_auc, recency_auc)


def test_invalid_config_is_rejected():
    with pytest.raises(ValueError, match="gradient or newton"):
        Boosting(steps="random")
    with pytest.raises(ValueError, match="negative"):
        Boosting(leaf_penalty=-1)

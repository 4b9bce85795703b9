"""Tests for tree model fitting, continued training and early stopping."""

import math
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from spendcast.models import boosting, growing
from spendcast.models.boosting import Boosting
from spendcast.models.scoring import with_predictions
from spendcast.models.targets import (
    PURCHASE,
    SPEND,
    TARGETS,
    NotEnoughDataError,
    count_rows,
)
from spendcast.models.trees import (
    MAX_NODES_SETTING,
    ModelsTooLargeError,
    ModelTables,
    Node,
    TreeModel,
)
from spendcast.plans import inputs, training
from spendcast.sources.tables import create_small_df
from tests import datasets
from tests.support import (
    assert_tree_covers_consistent,
    collect_as_dicts,
    log_loss,
    mean_error,
    pairwise_auc,
    reference_prediction,
)

SMALL_BOOSTING = Boosting(trees=3, depth=2)
MEDIUM_BOOSTING = Boosting(trees=10, depth=3)


@pytest.fixture(scope="module")
def planted(spark):
    return datasets.make_synthetic_training_df(spark)


@pytest.fixture(scope="module")
def planted_models(planted):
    return boosting.fit_models(planted, MEDIUM_BOOSTING)


def test_models_generalize_to_unseen_synthetic_data(spark, planted_models):
    rows = collect_as_dicts(
        with_predictions(
            datasets.make_synthetic_training_df(spark, seed=2), *planted_models
        )
    )
    assert pairwise_auc(rows, "pred_prob") > 0.85
    assert mean_error(rows, "pred_spend") < 0.6 * mean_error(
        rows, fmean(row["holdout_spend"] for row in rows)
    )


def test_signal_feature_has_highest_importance(spark, planted_models):
    importance = ModelTables.of(spark, [planted_models.purchase]).importance()
    assert importance.orderBy(F.desc("position")).first().feature == "recency"


def test_fitted_models_have_expected_tree_count_and_covers(planted, planted_models):
    for model in planted_models:
        assert len(model.trees) == MEDIUM_BOOSTING.trees
        assert_tree_covers_consistent(model, planted.count())


def test_stump_has_optimal_split_leaf_means_and_gain(spark):
    spends = {1: [0.0, 0.0, 3.0], 2: [1.0], 9: [10.0, 10.0, 16.0]}
    rows = [
        (0, -5.0, frequency, 7.0, 7.0, spend, 1)
        for frequency in spends
        for spend in spends[frequency]
    ]
    model = boosting.fit_model(
        create_small_df(spark, rows, datasets.TRAINING_SCHEMA),
        SPEND,
        Boosting(trees=1, depth=1),
    )
    ((root, left, right),) = (tree.values() for tree in model.trees)
    assert root.feature == "frequency" and 2 < root.threshold <= 9
    assert root.gain == pytest.approx(4**2 / 4 + 36**2 / 3 - 40**2 / 7)
    assert (
        left.leaf_value,
        left.cover,
        right.leaf_value,
        right.cover,
    ) == pytest.approx((1, 4, 12, 3))


def test_converted_model_matches_mllib_including_at_split_threshold(spark, planted):
    shifted_df = planted.withColumn("amount_sum", F.col("amount_sum") - 300)
    train_df = boosting.materialize_training_rows(shifted_df, 1).select(
        boosting.feature_vector(), SPEND.label, F.lit(1.0).alias("weight")
    )
    estimator = GBTRegressor(
        labelCol=SPEND.label,
        maxIter=SMALL_BOOSTING.trees,
        stepSize=SMALL_BOOSTING.learning_rate / 2,
    )
    min_leaf_rows = SMALL_BOOSTING.min_leaf_rows(SPEND, shifted_df.count())
    mllib_model = estimator.setParams(
        minInstancesPerNode=min_leaf_rows, **SMALL_BOOSTING.tree_params()
    ).fit(train_df)
    model = boosting.fit_model(shifted_df, SPEND, SMALL_BOOSTING)
    root = model.trees[0][0]
    test_df = shifted_df.unionByName(
        shifted_df.withColumn(
            root.feature, F.lit(math.nextafter(root.threshold, -math.inf))
        )
    )
    rows = with_predictions(
        mllib_model.transform(test_df.select("*", boosting.feature_vector())), model
    ).collect()
    assert [row.pred_spend for row in rows] == pytest.approx(
        [row.prediction for row in rows]
    )


@pytest.mark.parametrize("target", TARGETS, ids=lambda target: target.kind)
def test_second_tree_leaf_scales_mean_residual_by_learning_rate(spark, target):
    labels = {1: [0, 0, 0, 0], 2: [0, 0, 1, 1], 3: [0, 1, 1, 1, 1, 1]}
    rows = [
        (0, -5.0, frequency, 7.0, 7.0, float(label), label)
        for frequency in labels
        for label in labels[frequency]
    ]
    df = create_small_df(spark, rows, datasets.TRAINING_SCHEMA)
    config = Boosting(trees=2, depth=1, learning_rate=0.2)
    model = boosting.boost(df, target, count_rows(df), config)
    first_tree_model, (split, left, _) = (
        replace(model, trees=model.trees[:1]),
        model.trees[1].values(),
    )
    left_rows = [
        row for row in collect_as_dicts(df) if row[split.feature] < split.threshold
    ]
    residual = fmean(
        row[target.label] - reference_prediction(first_tree_model, row)
        for row in left_rows
    )
    hessian_at_zero_margin = 0.25 if target.is_probability else 1
    assert abs(residual) > 0.01 and left.leaf_value == pytest.approx(
        0.2 * residual / hessian_at_zero_margin
    )


def test_learns_exact_threshold_of_90_day_step_function(spark):
    rows = [
        (n, -float(n % 800), 1, 5.0, 5.0, 5.0 * (n % 800 < 90), int(n % 800 < 90))
        for n in range(4000)
    ]
    df = create_small_df(spark, rows, datasets.TRAINING_SCHEMA)
    for model in boosting.fit_models(df, Boosting(trees=1, depth=1)):
        assert (
            model.trees[0][0].feature == "recency"
            and -90 < model.trees[0][0].threshold <= -89
        )
    coarse_model = boosting.fit_model(df, SPEND, Boosting(trees=1, depth=1, bins=4))
    assert coarse_model.trees[0][0].threshold < -150


def test_calibration_converges_from_extreme_base_margin(planted):
    counts = count_rows(planted)
    miscalibrated = TreeModel(PURCHASE, -40.0, 0.3, ({0: Node()},))
    assert boosting.calibrate_base_margin(
        miscalibrated, planted, counts
    ).base_margin == pytest.approx(math.log(counts.odds))


def test_node_limit_is_enforced_before_fitting_and_across_loaded_models(
    spark, awkward_dir
):
    session = spark.newSession()
    tables = ModelTables.read(session, awkward_dir)
    session.conf.set(MAX_NODES_SETTING, tables.nodes.count() - 1)
    assert tables.current()
    with pytest.raises(ModelsTooLargeError, match=MAX_NODES_SETTING):
        tables.load()
    with pytest.raises(ModelsTooLargeError, match="12700 nodes"):
        boosting.fit_model(session.range(0), SPEND)


def test_probabilities_are_calibrated_under_class_imbalance(planted):
    imbalanced_df = planted.withColumn(
        "holdout_active",
        F.col("holdout_active") * (F.col("customer_id") % 40 == 0).cast("int"),
    )
    rows = with_predictions(
        imbalanced_df, boosting.fit_model(imbalanced_df, PURCHASE, MEDIUM_BOOSTING)
    ).collect()
    base_rate = fmean(row.holdout_active for row in rows)
    assert fmean(row.pred_prob for row in rows) == pytest.approx(base_rate, rel=0.3)
    assert mean_error(rows, "pred_prob", "holdout_active", 2) < mean_error(
        rows, base_rate, "holdout_active", 2
    )


def test_partitioning_does_not_change_the_model(planted):
    first, second = (
        boosting.fit_model(planted.repartition(num_partitions), SPEND, SMALL_BOOSTING)
        for num_partitions in (1, 5)
    )
    assert first == second


def test_fits_single_customer(spark):
    single_row_df = create_small_df(
        spark, [(1, 0.0, 1, 5.0, 5.0, -2.5, 1)], datasets.TRAINING_SCHEMA
    )
    assert (
        with_predictions(
            single_row_df, boosting.fit_model(single_row_df, SPEND, SMALL_BOOSTING)
        )
        .first()
        .pred_spend
        == -2.5
    )


def test_insufficient_data_raises_descriptive_error(spark, planted, empty_dir):
    with pytest.raises(NotEnoughDataError, match="there are 0"):
        training.fit_spend_model(spark, empty_dir)
    with pytest.raises(NotEnoughDataError, match="both classes"):
        boosting.fit_model(planted.where("holdout_active = 1"), PURCHASE)


def test_spend_model_beats_mean_baseline(spark, sample_dir):
    rows = training.fit_spend_model(spark, sample_dir, MEDIUM_BOOSTING).collect()
    mean = fmean(row.holdout_spend for row in rows)
    for power in (1, 2):
        assert mean_error(rows, "pred_spend", power=power) < mean_error(
            rows, mean, power=power
        )


def test_purchase_model_beats_base_rate_and_recency_baselines(spark, sample_dir):
    rows = training.fit_purchase_model(spark, sample_dir, MEDIUM_BOOSTING).collect()
    base_rate = fmean(row.holdout_active for row in rows)
    assert mean_error(rows, "pred_prob", "holdout_active", 2) < mean_error(
        rows, base_rate, "holdout_active", 2
    )
    assert pairwise_auc(rows, "pred_prob") > pairwise_auc(
        inputs.training(spark, sample_dir).collect(), "recency"
    )


def test_backtest_generalizes_out_of_time(spark, larger_sample_dir):
    rows = training.out_of_time_backtest(
        spark, larger_sample_dir, MEDIUM_BOOSTING
    ).collect()
    latest_rows = inputs.training(spark, larger_sample_dir).collect()
    assert {row[:3] for row in rows} == {
        (row.customer_id, row.holdout_spend, row.holdout_active) for row in latest_rows
    }
    assert mean_error(rows, "pred_spend") < mean_error(
        rows, fmean(row.holdout_spend for row in rows)
    )
    assert pairwise_auc(rows, "pred_prob") > pairwise_auc(latest_rows, "recency") - 0.01


def test_backtest_does_not_leak_holdout_amounts(spark, awkward_dir, tmp_path):
    altered_purchases = [
        (
            seq,
            customer,
            day,
            quantity,
            amount * 50 if amount and day and day > datasets.CUTOFF else amount,
            loaded_at,
        )
        for seq, customer, day, quantity, amount, loaded_at in datasets.make_edge_case_tables()[
            "purchases"
        ]
    ]
    original_scores, altered_scores = (
        sorted(
            training.out_of_time_backtest(spark, data_dir, SMALL_BOOSTING)
            .drop("holdout_spend")
            .collect()
        )
        for data_dir in (
            awkward_dir,
            datasets.write_tables(tmp_path, purchases=altered_purchases),
        )
    )
    assert original_scores == altered_scores


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_refresh_preserves_existing_trees_and_reduces_loss(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    scores = training.refresh_saved_models(spark, data_dir, tmp_path, SMALL_BOOSTING)
    rows = collect_as_dicts(
        scores.join(inputs.training(spark, data_dir), "customer_id")
    )
    assert mean_error(rows, "new_spend", power=2) < mean_error(
        rows, "old_spend", power=2
    )
    assert log_loss(rows, "new_prob") < log_loss(rows, "old_prob")

    before = ModelTables.read(spark, data_dir)
    after = ModelTables.published(spark, tmp_path)
    assert set(before.models.collect()) < set(after.models.collect())
    assert set(before.nodes.collect()) < set(after.nodes.collect())
    assert after.nodes.select("node_id").distinct().count() == after.nodes.count()
    for old, new, column in zip(
        before.current(), after.current(), ("new_spend", "new_prob")
    ):
        added_trees = new.trees[len(old.trees) :]
        assert len(added_trees) == SMALL_BOOSTING.trees and new == old.with_trees(
            added_trees
        )
        assert_tree_covers_consistent(
            TreeModel(new.target, 0.0, 0.0, added_trees), len(rows)
        )
        assert [row[column] for row in rows] == pytest.approx(
            [reference_prediction(new, row) for row in rows]
        )


def test_early_stopping_waits_five_rounds_and_publishes_best_model(
    spark, sample_dir, tmp_path
):
    curve = sorted(
        training.early_stopped_purchase_model(spark, sample_dir, tmp_path).collect()
    )
    best = min(curve, key=lambda point: point.valid_loss)
    assert [point.tree_count for point in curve] == list(range(1, best.tree_count + 6))
    assert [point for point in curve if point.is_best] == [best]

    (model,) = ModelTables.published(spark, tmp_path).load().values()
    rows = collect_as_dicts(
        with_predictions(inputs.training(spark, sample_dir), model).orderBy(
            "customer_id"
        )
    )
    valid = rows[4::5]
    train = [row for row_number, row in enumerate(rows, 1) if row_number % 5]
    assert (len(model.trees), len(train), len(valid)) == best[:3]
    assert (
        log_loss(train, "pred_prob"),
        log_loss(valid, "pred_prob"),
    ) == pytest.approx(best[3:5])
    assert best.valid_loss < log_loss(
        valid, fmean(row["holdout_active"] for row in train)
    )
    assert_tree_covers_consistent(model, len(train))


def test_early_stopping_respects_tree_limit(planted):
    assert (
        growing.fit_with_early_stopping(planted, SMALL_BOOSTING).curve.count()
        == SMALL_BOOSTING.trees
    )

"""Check logistic regression and clustering results against their optimality conditions."""

import math
from datetime import date

import numpy as np
import pytest

from spendcast.models import logistic
from spendcast.models.clustering import cluster_customers
from spendcast.operators.features import current_features
from spendcast.operators.runs import with_activity
from spendcast.plans import customers, inputs, monitoring, training
from spendcast.schema import FEATURES
from spendcast.sources.tables import create_small_df
from tests.datasets import TRAINING_SCHEMA
from tests.support import sigmoid, signed_log


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def log_transform_features(rows) -> np.ndarray:
    return np.array([[signed_log(row[name]) for name in FEATURES] for row in rows])


def test_baseline_minimizes_regularized_log_loss(spark, data_dir):
    predictions_df = training.logistic_baseline(spark, data_dir).drop("holdout_active")
    rows = (
        inputs.training(spark, data_dir)
        .join(predictions_df, "customer_id", "full")
        .collect()
    )
    design_matrix = np.column_stack([np.ones(len(rows)), log_transform_features(rows)])
    probs, labels = np.array([(row.pred_prob, row.holdout_active) for row in rows]).T
    log_odds = np.log(probs / (1 - probs))
    weights = np.linalg.lstsq(design_matrix, log_odds)[0]
    assert design_matrix @ weights == pytest.approx(log_odds, abs=1e-9)
    gradient = design_matrix.T @ (probs - labels) / len(rows) + 0.01 * np.append(
        0, weights[1:]
    )
    assert gradient == pytest.approx(0, abs=1e-10)


def test_baseline_requires_both_classes(spark, sample_dir, empty_dir):
    assert training.logistic_baseline(spark, empty_dir).collect() == []
    assert logistic.with_baseline_probability(
        inputs.training(spark, sample_dir).where("holdout_active = 1")
    ).isEmpty()


def assert_corrections_are_optimal(corrections, outcomes):
    assert {row.cutoff_date for row in corrections} == {
        row.cutoff_date for row in outcomes
    }
    for cutoff_date, customer_count, intercept, slope in corrections:
        run_outcomes = [row for row in outcomes if row.cutoff_date == cutoff_date]
        gradient = np.array([intercept, slope])
        for row in run_outcomes:
            clipped_prob = min(max(row.pred_prob, 0.0001), 0.9999)
            log_odds = math.log(clipped_prob / (1 - clipped_prob))
            gradient += (sigmoid(intercept + slope * log_odds) - row.active) * np.array(
                [1, log_odds]
            )
        assert customer_count == len(run_outcomes)
        assert gradient == pytest.approx(0, abs=1e-7)


def test_recalibration_minimizes_regularized_log_loss(spark, data_dir):
    outcomes_df = with_activity(
        inputs.scores(spark, data_dir), inputs.purchases(spark, data_dir)
    )
    assert_corrections_are_optimal(
        monitoring.recalibrate_probabilities(spark, data_dir).collect(),
        outcomes_df.collect(),
    )


def test_recalibration_converges_for_confidently_wrong_predictions(spark):
    rows = [(date(2023, 1, 1), 1.0, False)] * 3000 + [(date(2023, 1, 1), 0.0, True)] * 2
    outcomes_df = create_small_df(
        spark, rows, "cutoff_date date, pred_prob double, active boolean"
    )
    assert_corrections_are_optimal(
        logistic.fit_recalibration(outcomes_df).collect(), outcomes_df.collect()
    )


def test_recalibration_returns_empty_without_scores(spark, empty_dir):
    assert monitoring.recalibrate_probabilities(spark, empty_dir).collect() == []


def test_clusters_converge_with_inertia_no_worse_than_spend_quintiles(spark, data_dir):
    features_df = current_features(inputs.purchases(spark, data_dir))
    clustered_df = features_df.join(
        customers.customer_clusters(spark, data_dir), "customer_id", "full"
    )
    rows = sorted(
        clustered_df.collect(), key=lambda row: (row.amount_sum, row.customer_id)
    )
    log_features = log_transform_features(rows)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(5))
    distances = np.column_stack(
        [
            np.linalg.norm(points - points[labels == n].mean(axis=0), axis=1)
            for n in range(5)
        ]
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.99
    assert np.sum(assigned_distances**2) <= sum(
        np.sum((quintile - quintile.mean(axis=0)) ** 2)
        for quintile in np.array_split(points, 5)
    )


def test_clusters_do_not_depend_on_partitioning(spark, awkward_dir):
    features_df = current_features(inputs.purchases(spark, awkward_dir))
    first, second = (
        sorted(cluster_customers(features_df.repartition(num_partitions)).collect())
        for num_partitions in (1, 6)
    )
    assert first == second


@pytest.mark.parametrize(
    "recencies", [[], [-3.0] * 8, [0.0, -9.0], [0.0] * 40 + [-1.0, -2.0, -3.0, -400.0]]
)
def test_up_to_five_distinct_points_get_separate_clusters(spark, recencies):
    rows = [
        (customer_id, recency, 1, 5.0, 5.0, 0.0, 0)
        for customer_id, recency in enumerate(recencies)
    ]
    clustered_rows = cluster_customers(
        create_small_df(spark, rows, TRAINING_SCHEMA)
    ).collect()
    assert len({row.cluster for row in clustered_rows}) == len(set(recencies))
    assert [row.distance for row in clustered_rows] == pytest.approx(
        [0] * len(rows), abs=1e-9
    )


def test_clustering_raises_if_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="did not settle in 1 passes"):
        customers.customer_clusters(spark, sample_dir, max_passes=1)

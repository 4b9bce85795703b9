"""Tests that compare saved-model explanations with a row-by-row reference tree traversal."""

import math
from itertools import permutations
from statistics import fmean

import pytest

from spendcast.models import trees
from spendcast.plans import explanation, inputs
from spendcast.schema import FEATURES
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    reference_margin,
    reference_prediction,
)


@pytest.fixture(scope="module")
def training(spark, awkward_dir):
    return collect_as_dicts(inputs.training(spark, awkward_dir))


@pytest.fixture(scope="module")
def models(spark, awkward_dir):
    return inputs.current_models(spark, awkward_dir)


def test_contributions_match_brute_force_shapley_values(
    spark, awkward_dir, training, models
):
    def compute_shapley_value(model, row, feature):
        coalitions = [order[: order.index(feature)] for order in permutations(FEATURES)]
        return fmean(
            reference_margin(model, row, (*known, feature))
            - reference_margin(model, row, known)
            for known in coalitions
        )

    expected = [
        (
            row["customer_id"],
            model.target.kind,
            reference_margin(model, row, known=()),
            *(compute_shapley_value(model, row, feature) for feature in FEATURES),
            reference_margin(model, row),
        )
        for row in training
        for model in models
    ]
    assert_same_rows(
        explanation.score_contributions(spark, awkward_dir).collect(), expected
    )


def test_contributions_of_full_size_models_sum_to_margin(spark, sample_dir):
    rows_by_customer = {
        row["customer_id"]: row
        for row in collect_as_dicts(inputs.training(spark, sample_dir))
    }
    models = inputs.current_models(spark, sample_dir)._asdict()
    explanations = explanation.score_contributions(spark, sample_dir).collect()
    assert len(explanations) == 2 * len(rows_by_customer)
    for customer_id, kind, *contributions, margin in explanations:
        assert sum(contributions) == pytest.approx(margin, abs=1e-9)
        assert margin == pytest.approx(
            reference_margin(models[kind], rows_by_customer[customer_id]), abs=1e-9
        )


def test_partial_dependence_overrides_one_feature_in_every_row(
    spark, awkward_dir, training, models
):
    expected = []
    for feature in FEATURES:
        values = sorted(float(row[feature]) for row in training)
        for pct in range(10, 100, 10):
            value = values[math.ceil(len(values) * pct / 100) - 1]
            means = [
                fmean(
                    reference_prediction(model, row | {feature: value})
                    for row in training
                )
                for model in models
            ]
            expected.append((feature, pct, value, *means))
    assert_same_rows(
        explanation.partial_dependence(spark, awkward_dir).collect(), expected
    )


def test_permutation_importance_averages_error_over_all_row_pairs(
    spark, awkward_dir, training, models
):
    def compute_error(model, row):
        residual = reference_prediction(model, row) - row[model.target.label]
        return residual**2 if model.target.is_probability else abs(residual)

    expected = [
        (
            model.target.kind,
            feature,
            fmean(compute_error(model, row) for row in training),
            fmean(
                compute_error(model, row | {feature: other_row[feature]})
                for row in training
                for other_row in training
            ),
        )
        for model in models
        for feature in FEATURES
    ]
    assert_same_rows(
        explanation.permutation_importance(spark, awkward_dir).collect(), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        explanation.score_contributions,
        explanation.partial_dependence,
        explanation.permutation_importance,
    ],
)
def test_empty_training_data_produces_no_explanations(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_oversized_models_are_rejected_before_reaching_executors(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(trees, "DEFAULT_MAX_NODES", 100)
    with pytest.raises(ValueError, match="too large"):
        inputs.current_models(spark, sample_dir)

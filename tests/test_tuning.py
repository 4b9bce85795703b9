"""Tests for cross-validation, resumable hyperparameter search and out-of-fold scoring."""

from dataclasses import replace
from statistics import fmean
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spendcast.models import serving, tuning
from spendcast.models.boosting import Boosting, fit_model
from spendcast.models.scoring import with_predictions
from spendcast.models.targets import PURCHASE, SPEND, NotEnoughDataError
from spendcast.models.trees import ModelTables
from spendcast.operators.folds import with_folds, with_stratified_folds
from spendcast.plans import inputs, training
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.scratch import materialize
from tests.support import mean_error, pairwise_auc

SMALL_BOOSTING = Boosting(trees=2, depth=2, learning_rate=0.3)


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return inputs.materialized_training(spark, sample_dir)


@pytest.fixture(scope="module")
def searches(spark, sample_dir, tmp_path_factory):
    """Return the report and saved model from an uninterrupted search, keyed by target."""
    results = {}
    for target, job in {
        SPEND: training.tune_spend_model,
        PURCHASE: training.tune_purchase_model,
    }.items():
        output_dir = tmp_path_factory.mktemp(target.kind)
        report = sorted(job(spark, sample_dir, output_dir, SMALL_BOOSTING).collect())
        (model,) = ModelTables.published(spark, output_dir).load().values()
        results[target] = report, model
    return results


@pytest.mark.parametrize("target", [SPEND, PURCHASE], ids=["spend", "purchase"])
def test_search_selects_best_mean_score_and_refits_on_all_rows(searches, rows, target):
    report, model = searches[target]
    assert [trial[:2] for trial in report] == [
        (rate, fold) for rate in tuning.LEARNING_RATES for fold in range(5)
    ]
    mean_scores = {
        rate: fmean(t.score for t in report if t.learning_rate == rate)
        for rate in tuning.LEARNING_RATES
    }
    best_rate = max(mean_scores, key=mean_scores.get)
    assert all(
        (t.mean_score, t.is_best)
        == (mean_scores[t.learning_rate], t.learning_rate == best_rate)
        for t in report
    )
    assert model == fit_model(
        rows, target, replace(SMALL_BOOSTING, learning_rate=best_rate)
    )


@pytest.mark.parametrize(
    ("target", "assign"), [(SPEND, with_folds), (PURCHASE, with_stratified_folds)]
)
def test_trial_is_scored_on_its_validation_fold(searches, rows, target, assign):
    (trial,) = (
        trial
        for trial in searches[target][0]
        if trial[:2] == (SMALL_BOOSTING.learning_rate, 3)
    )
    folds_df = materialize(assign(rows))
    training_df = folds_df.where("fold <> 3")
    validation_rows = with_predictions(
        folds_df.where("fold = 3"), fit_model(training_df, target, SMALL_BOOSTING)
    ).collect()
    if target.is_probability:
        expected = pairwise_auc(validation_rows, "pred_prob"), pairwise_auc(
            validation_rows, "recency"
        )
    else:
        mean_spend = fmean(row.holdout_spend for row in training_df.collect())
        expected = -mean_error(validation_rows, "pred_spend"), -mean_error(
            validation_rows, mean_spend
        )
    assert trial.fold_rows == len(validation_rows)
    assert (trial.score, trial.baseline_score) == pytest.approx(expected, rel=1e-9)


def test_ties_are_broken_by_smaller_learning_rate(rows):
    search = tuning.HyperparameterSearch(
        rows,
        SPEND,
        SMALL_BOOSTING,
        tuning.CrossValidation(learning_rates=(0.5, 0.1), folds=2),
    )
    assert search.refit(dict.fromkeys(search.trials, -1.0)).learning_rate == 0.1


def test_search_requires_enough_rows_for_all_folds(rows):
    with pytest.raises(NotEnoughDataError, match="at least 5 training rows"):
        tuning.HyperparameterSearch(rows.limit(4), SPEND)
    with pytest.raises(NotEnoughDataError, match="4 customers are active"):
        tuning.HyperparameterSearch(
            rows.where("holdout_active = 1")
            .limit(4)
            .union(rows.where("holdout_active = 0")),
            PURCHASE,
        )


def test_crashed_search_resumes_only_missing_fits(
    spark, sample_dir, searches, tmp_path, monkeypatch
):
    original_boost = tuning.boost
    boost_calls = []
    allowed_calls = iter(range(9))

    def failing_boost(*args):
        if next(allowed_calls, None) is None:
            raise ConnectionError("the cluster went away")
        return original_boost(*args)

    def spy_boost(*args):
        boost_calls.append(args)
        return original_boost(*args)

    monkeypatch.setattr(tuning, "boost", failing_boost)
    with pytest.raises(ConnectionError):
        training.resume_model_search(spark, sample_dir, tmp_path, SMALL_BOOSTING)
    monkeypatch.setattr(tuning, "boost", spy_boost)
    report = training.resume_model_search(
        spark, sample_dir, tmp_path, SMALL_BOOSTING, fits_per_attempt=32
    ).collect()

    assert len(boost_calls) == 31
    assert sorted(trial.attempt for trial in report) == [1] * 9 + [2] * 31
    assert {(*trial[:4], trial.is_best) for trial in report} == {
        (target.kind, trial.learning_rate, trial.fold, trial.score, trial.is_best)
        for target, (trials, _) in searches.items()
        for trial in trials
    }
    assert serving.load_release(spark, tmp_path).models == (
        searches[SPEND][1],
        searches[PURCHASE][1],
    )


def test_each_fit_is_persisted_before_next_starts_and_completed_search_skips_training(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_boost = tuning.boost
    persisted_counts = []

    def spy_boost(*args):
        persisted_counts.append(len(list(tmp_path.glob("journal/*/*_fit/_PUBLISHED"))))
        return original_boost(*args)

    def run_search() -> tuple[list, dict]:
        sequential_cv = tuning.CrossValidation(
            learning_rates=(0.1, 0.3), folds=2, fits_at_once=1
        )
        report_df = training.tune_spend_model(
            spark, sample_dir, tmp_path, SMALL_BOOSTING, sequential_cv
        )
        return (
            sorted(report_df.drop("baseline_score").collect()),
            ModelTables.published(spark, tmp_path).load(),
        )

    monkeypatch.setattr(tuning, "boost", spy_boost)
    first_result = run_search()
    monkeypatch.delattr(tuning, "fit_model")
    assert run_search() == first_result and persisted_counts == [0, 1, 2, 3]
    saved_report = (
        OutputFolder(spark, tmp_path).current().read(serving.REPORT_TABLE).collect()
    )
    assert len(saved_report) == 4 and all(
        fit.fit_seconds > 0 and 2 < fit.node_count <= SMALL_BOOSTING.most_nodes
        for fit in saved_report
    )


def test_both_searches_share_one_concurrency_limit(rows, monkeypatch):
    original_boost = tuning.boost
    active_fits = []
    concurrency_samples = []

    def spy_boost(*args):
        active_fits.append(None)
        concurrency_samples.append(len(active_fits))
        model = original_boost(*args)
        active_fits.pop()
        return model

    monkeypatch.setattr(tuning, "boost", spy_boost)
    tuning.tune_models(
        rows,
        SMALL_BOOSTING,
        tuning.CrossValidation(learning_rates=(0.1, 0.3), folds=2, fits_at_once=3),
    )
    assert (len(concurrency_samples), max(concurrency_samples)) == (8, 3)


def test_fit_parallelism_decreases_with_row_count():
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=400))
    assert [
        tuning.get_fit_parallelism(fake_spark, row_count)
        for row_count in (10**4, 10**8, 10**10)
    ] == [20, 3, 2]


def test_saved_scores_are_not_reused_when_data_or_config_changes(rows, tmp_path):
    def resume_and_count_fits(df, config, max_fits):
        return tuning.resume_search(df, tmp_path, config, max_fits).finished.count()

    assert resume_and_count_fits(rows, SMALL_BOOSTING, 1) == 1
    assert resume_and_count_fits(rows.repartition(3), SMALL_BOOSTING, 0) == 1
    assert resume_and_count_fits(rows, replace(SMALL_BOOSTING, depth=1), 0) == 0
    assert (
        resume_and_count_fits(
            rows.withColumn("holdout_spend", F.col("holdout_spend") + 0.01),
            SMALL_BOOSTING,
            0,
        )
        == 0
    )


def test_out_of_fold_scores_generalize_to_unseen_customers(spark, larger_sample_dir):
    scored_rows = training.out_of_fold_scores(
        spark, larger_sample_dir, Boosting(trees=10, depth=3)
    ).collect()
    training_rows = with_folds(
        inputs.materialized_training(spark, larger_sample_dir)
    ).collect()
    assert {row[:2] for row in scored_rows} == {
        (row.customer_id, row.fold) for row in training_rows
    }
    assert mean_error(scored_rows, "pred_spend") < mean_error(
        scored_rows, fmean(row.holdout_spend for row in scored_rows)
    )
    assert (
        pairwise_auc(scored_rows, "pred_prob")
        > pairwise_auc(training_rows, "recency") - 0.01
    )


def test_out_of_fold_predictions_have_no_label_leakage(rows):
    folds_df = materialize(with_folds(rows))
    is_first_fold = F.col("fold") == 0
    corrupted_df = folds_df.withColumns(
        {
            "holdout_spend": F.when(is_first_fold, 1e6).otherwise(
                F.col("holdout_spend")
            ),
            "holdout_active": F.when(
                is_first_fold, 1 - F.col("holdout_active")
            ).otherwise(F.col("holdout_active")),
        }
    )
    before, after = (
        set(
            tuning.out_of_fold_predictions(df.drop("fold"), SMALL_BOOSTING)
            .drop("holdout_spend", "holdout_active")
            .collect()
        )
        for df in (folds_df, corrupted_df)
    )
    assert {row.fold for row in before ^ after} == {1, 2, 3, 4}

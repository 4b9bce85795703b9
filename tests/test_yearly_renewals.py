"""Model tests on annual renewals, where the purchase date determines who returns, so recency ranks customers perfectly."""

import random
from datetime import timedelta
from statistics import fmean

import pytest

from spendcast.models.boosting import Boosting
from spendcast.models.tuning import CrossValidation
from spendcast.plans import end_to_end, inputs, training
from tests.datasets import CUTOFF, purchase, write_tables
from tests.support import pairwise_auc

SMALL_BOOSTING = Boosting(trees=2, depth=2)
SINGLE_RATE_CV = CrossValidation(learning_rates=(0.3,))


def renewals(output_dir, cutoffs) -> str:
    """Write a dataset where 1,200 customers buy once before each cutoff.

    Customers whose one-year anniversary falls after the cutoff renew on that date.
    """
    rng, sales = random.Random(3), [(0, CUTOFF + timedelta(90))]
    for cutoff in cutoffs:
        sales.append((0, cutoff))
        for customer_id in range(len(sales), len(sales) + 1200):
            first_date = cutoff - timedelta(rng.randint(320, 410))
            txn_dates = (
                [first_date, first_date + timedelta(365)]
                if first_date + timedelta(365) > cutoff
                else [first_date]
            )
            sales += [(customer_id, txn_date) for txn_date in txn_dates]
    return write_tables(
        output_dir,
        purchases=[purchase(seq, *sale) for seq, sale in enumerate(sales)],
        purchase_log=[
            (seq, f"{customer_id} {txn_date:%Y%m%d} 1 1.00")
            for seq, (customer_id, txn_date) in enumerate(sales)
        ],
        form_requests=[],
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return renewals(tmp_path_factory.mktemp("renewals"), [CUTOFF])


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (training.fit_purchase_model, {}),
        (training.out_of_fold_scores, {}),
        (end_to_end.train_and_serve, {}),
        (end_to_end.customer_value_run, {"validation": SINGLE_RATE_CV}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_model_auc_matches_recency_baseline(spark, data_dir, job, options):
    scored_df = job(
        spark, data_dir, settings=SMALL_BOOSTING, **options
    ).withColumnRenamed("row_id", "customer_id")
    rows = (
        inputs.training(spark, data_dir)
        .join(scored_df.select("customer_id", "pred_prob"), "customer_id")
        .collect()
    )
    assert (
        pairwise_auc(rows, "recency") == 1 and pairwise_auc(rows, "pred_prob") >= 0.99
    )


def test_every_cv_fold_matches_recency_baseline(spark, data_dir):
    trials = training.tune_purchase_model(
        spark, data_dir, settings=SMALL_BOOSTING, validation=SINGLE_RATE_CV
    ).collect()
    assert (
        fmean(trial.baseline_score for trial in trials) == 1
        and min(trial.score for trial in trials) >= 0.99
    )


def test_renewal_pattern_generalizes_out_of_time(spark, tmp_path):
    data_dir = renewals(tmp_path, [CUTOFF - timedelta(90), CUTOFF])
    scored_df = training.out_of_time_backtest(spark, data_dir, SMALL_BOOSTING).select(
        "customer_id", "pred_prob"
    )
    rows = inputs.training(spark, data_dir).join(scored_df, "customer_id").collect()
    assert pairwise_auc(rows, "pred_prob") >= pairwise_auc(rows, "recency")
    assert (
        pairwise_auc([row for row in rows if row.frequency == 1], "pred_prob") >= 0.99
    )

"""Boundary-case tests for reports, using small inputs and hand-calculated expected results."""

from datetime import date, datetime, timedelta
from math import inf, nan

import pytest

from spendcast.plans import customers, features, ledger, monitoring, scoring
from tests.datasets import CUTOFF, LAST_DAY, purchase, write_tables
from tests.support import assert_same_rows

JAN, FEB, MAR, APR = (date(2023, month, 1) for month in (1, 2, 3, 4))


def days_before_last_day(days: int) -> date:
    return LAST_DAY - timedelta(days)


def days_after_cutoff(days: int) -> date:
    return CUTOFF + timedelta(days)


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner taking sales (customer, date, amount, quantity, days late) and scores (customer, spend, probability)."""

    def run_job(job, sales=(), scores=(), **tables) -> list:
        scores_by_cutoff = scores if isinstance(scores, dict) else {CUTOFF: scores}
        past_scores = [
            (customer_id, cutoff, *predictions, datetime(2024, 1, 1))
            for cutoff, rows in scores_by_cutoff.items()
            for customer_id, *predictions in rows
        ]
        purchases = [purchase(seq, *sale) for seq, sale in enumerate(sales)]
        return job(
            spark,
            write_tables(
                tmp_path, purchases=purchases, past_scores=past_scores, **tables
            ),
        ).collect()

    return run_job


def test_cohort_retention_uses_calendar_months_and_includes_empty_months(run):
    sales = [
        (1, date(2023, 1, 31), "10.00"),
        (2, JAN, "2.00"),
        (1, MAR, "-4.00"),
        (3, FEB, "5.00"),
    ]
    assert_same_rows(
        run(customers.cohort_retention, sales),
        [
            *[
                (JAN, 0, 2, 2, 12.0, 6.0),
                (JAN, 1, 2, 0, 0.0, 6.0),
                (JAN, 2, 2, 1, -4.0, 4.0),
            ],
            *[(FEB, 0, 1, 1, 5.0, 5.0), (FEB, 1, 1, 0, 0.0, 5.0)],
        ],
    )


def test_customer_counts_as_returning_after_one_inactive_month(run):
    sales = [
        (1, date(2023, 1, 31), "1.00"),
        (1, FEB, "2.00"),
        (1, APR, "4.00"),
        (2, JAN, "8.00"),
        (3, APR, "0.00"),
    ]
    assert_same_rows(
        run(customers.monthly_customer_flows, sales),
        [
            (JAN, 2, 0, 0, 0, 9.0, 0.0, 0.0),
            (FEB, 0, 1, 0, 1, 0.0, 2.0, 0.0),
            (MAR, 0, 0, 0, 1, 0.0, 0.0, 0.0),
            (APR, 1, 0, 1, 0, 0.0, 0.0, 4.0),
        ],
    )


def test_purchase_gaps_use_distinct_dates_and_interpolate_median(run):
    sales = [
        *((1, days_before_last_day(days)) for days in (20, 20, 10, 9, 7, 2)),
        (2, days_before_last_day(0)),
        (2, days_before_last_day(0)),
    ]
    assert_same_rows(run(customers.purchase_gaps, sales), [(1, 4, 10, 4.5, 3.5, 10, 2)])


def test_rfm_ties_share_quintile_at_cent_precision(run):
    sales = [
        (1, JAN, "0.10"),
        (1, JAN, "0.20"),
        (2, JAN, "0.30"),
        (3, FEB, "-1.00"),
        (4, MAR, "0.31"),
        (5, APR, "9"),
    ]
    expected = [(1, 1, 5, 2), (2, 1, 1, 2), (3, 3, 1, 1), (4, 4, 1, 4), (5, 5, 1, 5)]
    assert_same_rows(run(customers.rfm_quintiles, sales), expected)


def test_grid_bands_start_at_multiples_of_thirty_and_powers_of_two(run):
    history = [
        *[(1, days_after_cutoff(0))] * 2,
        *[(2, days_after_cutoff(-29))] * 3,
        *[(3, days_after_cutoff(-30))] * 4,
    ]
    expected = [(0, 2, 2, 0.5, 3.5), (30, 4, 1, 0.0, 0.0)]
    assert_same_rows(
        run(
            customers.recency_frequency_grid,
            [*history, (2, days_after_cutoff(90), "7.00")],
        ),
        expected,
    )


def test_revenue_concentration_rounds_customer_count_up_and_share_can_exceed_one(run):
    rows = sorted(
        run(
            ledger.revenue_concentration,
            [(1, JAN, "9.00"), (2, JAN, "3.00"), (3, JAN, "-2.00")],
        )
    )
    expected = [
        (33, 1, 9.0, 9.0, 0.9),
        (34, 2, 12.0, 3.0, 1.2),
        (66, 2, 12.0, 3.0, 1.2),
        (67, 3, 10.0, -2.0, 1.0),
    ]
    assert len(rows) == 100
    assert_same_rows([rows[percent - 1] for percent in (33, 34, 66, 67)], expected)


def test_row_loaded_one_day_late_or_early_restates_monthly_revenue(run):
    sales = [
        (1, date(2023, 2, 28), "5.00"),
        (1, date(2023, 2, 28), "-2.00", 1, 1),
        (2, FEB, "1.00", 1, -1),
    ]
    expected = [
        (FEB, JAN, 1, 1.0, 1.0),
        (FEB, FEB, 1, 5.0, 6.0),
        (FEB, MAR, 1, -2.0, 4.0),
    ]
    assert_same_rows(run(ledger.monthly_revenue_restatement, sales), expected)


def test_earliest_cutoff_can_equal_first_date_and_holdout_ends_at_next_cutoff(run):
    sales = [
        (1, days_before_last_day(180), "2.00"),
        (1, days_before_last_day(90), "4.00"),
        (2, days_before_last_day(180), "1.00"),
        (2, days_before_last_day(89), "8.00"),
        (3, days_before_last_day(0)),
    ]
    assert_same_rows(
        run(features.rolling_training_tables, sales),
        [
            (days_before_last_day(180), 1, 0.0, 1, 2.0, 2.0, 4.0, 1),
            (days_before_last_day(180), 2, 0.0, 1, 1.0, 1.0, 0.0, 0),
            (days_before_last_day(90), 1, 0.0, 2, 6.0, 3.0, 0.0, 0),
            (days_before_last_day(90), 2, -90.0, 1, 1.0, 1.0, 8.0, 1),
        ],
    )


def test_history_includes_cutoff_date_for_every_horizon(run):
    sales = [
        (1, days_before_last_day(90), "1.00"),
        (1, days_before_last_day(30), "2.00"),
        (1, days_before_last_day(29), "4.00"),
        (2, days_before_last_day(60)),
        (3, days_before_last_day(0)),
    ]
    assert_same_rows(
        run(features.horizon_comparison, sales),
        [
            (30, days_before_last_day(30), 2, 1, 1, 4.0),
            (60, days_before_last_day(60), 2, 1, 1, 6.0),
            (90, days_before_last_day(90), 1, 1, 2, 6.0),
            (180, days_before_last_day(180), 0, 0, 3, 0.0),
            (365, days_before_last_day(365), 0, 0, 3, 0.0),
        ],
    )


def test_row_loaded_in_last_minute_of_cutoff_date_is_not_late(run):
    sales = [
        (1, days_after_cutoff(-5), "1.00", 1, 5),
        (1, days_after_cutoff(-2), "2.00", 1, 3),
        (2, days_after_cutoff(0), "4.00", 1, 1),
        (3, days_after_cutoff(0)),
    ]
    expected = [
        (1, 2, 3.0, days_after_cutoff(-2), 1, 1.0, days_after_cutoff(-5)),
        (2, 1, 4.0, days_after_cutoff(0), 0, 0.0, None),
    ]
    assert_same_rows(
        run(features.late_row_feature_impact, [*sales, (3, days_after_cutoff(90))]),
        expected,
    )


def test_training_range_bounds_are_inclusive(run):
    sales = [
        (1, days_after_cutoff(0), "2.00"),
        (1, days_after_cutoff(0), "6.00"),
        (2, days_after_cutoff(-10), "1.00"),
        (3, days_after_cutoff(90), "99.00"),
    ]
    form_inputs = [
        (1, 1, -10.0, 2.0, 8.01, nan),
        *[(2, 1, 10.0, 0.5, 1.0, -inf)] * 2,
        (3, 0, *[None] * 4),
    ]
    requests = [
        (request_id, None, datetime(2023, 7, 1), *fields)
        for request_id, *fields in form_inputs
    ]
    assert_same_rows(
        run(scoring.request_range_audit, sales, form_requests=requests),
        [
            ("recency", -10.0, 0.0, 0, 0, 1, 1),
            ("frequency", 1.0, 2.0, 0, 1, 0, 1),
            ("amount_sum", 1.0, 8.0, 0, 0, 1, 1),
            ("amount_mean", 1.0, 4.0, 2, 0, 0, 0),
        ],
    )


def test_calibration_bands_include_lower_bound_and_last_band_includes_one(run):
    scores = [
        (1, 0.0, 0.19),
        (2, 0.0, 0.2),
        (3, 0.0, 0.9),
        (4, 0.0, 1.0),
        (4, 0.0, 1.0),
        (5, nan, 0.5),
    ]
    sales = [
        (1, days_after_cutoff(0)),
        (2, days_after_cutoff(1), "0.00"),
        (3, days_after_cutoff(90)),
        (4, days_after_cutoff(91)),
    ]
    expected = [
        (CUTOFF, 1, 1, 0.19, 0.0),
        (CUTOFF, 2, 1, 0.2, 1.0),
        (CUTOFF, 9, 2, 0.95, 0.5),
    ]
    assert_same_rows(run(monitoring.probability_calibration, sales, scores), expected)


def test_three_customers_fall_in_deciles_1_4_and_7_with_ties_broken_by_id(run):
    scores = [(3, 9.0, 0.5), (2, 5.0, 0.5), (1, 5.0, 0.5)]
    sales = [
        (3, days_after_cutoff(1), "2.00"),
        (1, days_after_cutoff(90), "6.00"),
        (2, days_after_cutoff(91), "50.00"),
    ]
    expected = [
        (CUTOFF, 1, 1, 9.0, 2.0, 0.25),
        (CUTOFF, 4, 1, 5.0, 6.0, 1.0),
        (CUTOFF, 7, 1, 5.0, 0.0, 1.0),
    ]
    assert_same_rows(run(monitoring.spend_gains_by_decile, sales, scores), expected)


def test_sweep_flags_recent_customers_strictly_below_each_threshold(run):
    scores = [(1, 0.0, 0.05), (2, 0.0, 0.1), (3, 0.0, 0.01)]
    sales = [
        (1, days_after_cutoff(-1)),
        (1, days_after_cutoff(90)),
        (2, days_after_cutoff(-90)),
        (2, days_after_cutoff(91)),
        (3, days_after_cutoff(-91)),
    ]
    higher_threshold_rows = [
        (CUTOFF, percent, 2, 1, 0.5, 1.0) for percent in range(15, 100, 5)
    ]
    expected = [
        (CUTOFF, 5, 0, 0, None, 0.0),
        (CUTOFF, 10, 1, 0, 0.0, 0.0),
        *higher_threshold_rows,
    ]
    assert_same_rows(run(monitoring.at_risk_threshold_sweep, sales, scores), expected)


def test_risk_migration_treats_threshold_as_likely_and_skips_runs_without_valid_scores(
    run,
):
    scores_by_cutoff = {
        JAN: [(1, 0.0, 0.2), (2, 0.0, 0.19)],
        FEB: [(1, None, 0.5)],
        MAR: [(1, 0.0, 0.19), (3, 0.0, 0.2)],
    }
    transitions = [
        ("likely", "unlikely"),
        ("unlikely", "unscored"),
        ("unscored", "likely"),
    ]
    assert_same_rows(
        run(monitoring.risk_migration, scores=scores_by_cutoff),
        [(JAN, *transition, MAR, 1) for transition in transitions],
    )

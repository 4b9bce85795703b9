"""Test the lifetime value models against their published formulas and on simulated customers."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from spendcast.models import lifetime
from spendcast.models.lifetime_formulas import expected_days_if_alive
from spendcast.models.targets import NotEnoughDataError
from spendcast.plans import training
from spendcast.schema import TABLE_SCHEMAS
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.tables import create_small_df
from tests.datasets import purchase

HISTORIES_SCHEMA = "repeat_days bigint, span_days int, age_days int, repeat_mean double"


def churn_odds(row, r, alpha, a, b) -> float:
    x = row.repeat_days
    return x and a / (b + x - 1) * (
        (alpha + row.age_days) / (alpha + row.span_days)
    ) ** (r + x)


def buying_likelihood(rows, r, alpha, a, b) -> float:
    def log_likelihood(row) -> float:
        x, lgamma = row.repeat_days, math.lgamma
        rate_term = (
            lgamma(r + x)
            - lgamma(r)
            + r * math.log(alpha)
            - (r + x) * math.log(alpha + row.age_days)
        )
        survival_term = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
        return rate_term + survival_term + math.log1p(churn_odds(row, r, alpha, a, b))

    return math.fsum(map(log_likelihood, rows))


def spending_likelihood(rows, p, q, gamma) -> float:
    def log_likelihood(x: int, mean: float) -> float:
        shape_terms = math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q)
        power_terms = (
            q * math.log(gamma) + (p * x - 1) * math.log(mean) + p * x * math.log(x)
        )
        return shape_terms + power_terms - (p * x + q) * math.log(gamma + mean * x)

    return math.fsum(
        log_likelihood(row.repeat_days, row.repeat_mean)
        for row in rows
        if row.repeat_days
    )


def closed_form_expected_days(x, age, horizon, r, alpha, a, b) -> float:
    z = horizon / (alpha + age + horizon)
    k = np.arange(20_000)
    term_ratios = (r + x + k) * (b + x + k) / (a + b + x - 1 + k) / (k + 1) * z
    hypergeometric = 1 + np.cumprod(term_ratios).sum()
    return (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (r + x) * hypergeometric)


def test_only_days_with_positive_total_count_as_purchase_days(spark):
    sales = [
        (1, 0, "5.00"),
        (1, 2, "0.10"),
        (1, 2, "0.20"),
        (1, 2, "-0.30"),
        (1, 3, "2.00"),
        (1, 3, "2.00"),
    ]
    sales += [(1, 7, "1.00"), (2, 4, "3.00"), (3, 10, "0.00")]
    rows = [
        purchase(seq, customer_id, date(2023, 1, 1) + timedelta(day), amount)
        for seq, (customer_id, day, amount) in enumerate(sales)
    ]
    histories_df = lifetime.summarise_purchase_histories(
        create_small_df(spark, rows, TABLE_SCHEMAS["purchases"])
    )
    assert sorted(histories_df.collect()) == [(1, 2, 7, 10, 2.5), (2, 0, 0, 6, None)]


def test_forecast_uses_maximum_likelihood_parameters(spark, sample_dir, tmp_path):
    rows = training.long_term_value_forecast(
        spark, sample_dir, tmp_path, days_ahead=200
    ).collect()
    params = dict(
        OutputFolder(spark, tmp_path)
        .current()
        .read("lifetime_parameters")
        .drop("model")
        .collect()
    )
    purchase_params, spend_params = (
        [params[name] for name in names.split()]
        for names in ("r alpha a b", "p q gamma")
    )
    for log_likelihood, mle in (
        (buying_likelihood, purchase_params),
        (spending_likelihood, spend_params),
    ):
        perturbed_params = mle * np.exp(
            1e-4 * np.random.default_rng(0).standard_normal((30, len(mle)))
        )
        assert max(
            log_likelihood(rows, *candidate) for candidate in perturbed_params
        ) < log_likelihood(rows, *mle)

    p, q, gamma = spend_params
    for row in rows:
        p_alive = 1 / (1 + churn_odds(row, *purchase_params))
        days = p_alive * closed_form_expected_days(
            row.repeat_days, row.age_days, 200, *purchase_params
        )
        individual_weight = p * row.repeat_days / (p * row.repeat_days + q - 1)
        amount = individual_weight * (row.repeat_mean or 0) + (
            1 - individual_weight
        ) * p * gamma / (q - 1)
        assert row[5:] == pytest.approx(
            (p_alive, days, amount, days * amount), abs=1e-5
        )


def test_expected_days_is_finite_at_closed_form_singularity():
    days = expected_days_if_alive(
        (0.5, 20, 1.0, 3.0), np.array([2]), np.array([100]), 365
    )
    assert days == pytest.approx(
        [closed_form_expected_days(2, 100, 365, 0.5, 20, 1 + 1e-6, 3.0)], rel=1e-5
    )


def simulate_customers(spark, q: float | None):
    """Simulate BG/NBD purchase histories with gamma-gamma spend, or constant spend if ``q`` is None."""
    rng, rows = np.random.default_rng(1), []
    for _ in range(2000):
        days = np.cumsum(
            rng.exponential(1 / rng.gamma(2, 1 / 100), rng.geometric(rng.beta(2, 6)))
        )
        days = days[days < 700]
        mean = (
            rng.gamma(4, 1 / rng.gamma(q, 1 / 20), max(len(days), 1)).mean()
            if q
            else 9.99
        )
        rows.append(
            (
                len(days),
                math.ceil(days.max(initial=0)),
                700,
                mean if len(days) else None,
            )
        )
    return create_small_df(spark, rows, HISTORIES_SCHEMA)


@pytest.mark.parametrize(
    ("q", "message"),
    [(None, "spend model has no finite maximum"), (0.7, "mean is not finite")],
)
def test_fit_raises_without_usable_likelihood_maximum(spark, q, message):
    with pytest.raises(NotEnoughDataError, match=message):
        lifetime.fit_lifetime_model(simulate_customers(spark, q))


def test_fit_requires_a_repeat_customer(spark):
    with pytest.raises(NotEnoughDataError, match="two days"):
        lifetime.fit_lifetime_model(
            create_small_df(spark, [(0, 0, 5, None)], HISTORIES_SCHEMA)
        )


def test_history_partition_count_scales_with_purchase_count(spark, monkeypatch):
    monkeypatch.setattr(lifetime, "_PURCHASES_PER_TASK", 500, raising=False)
    for num_customers in (400, 1600):
        purchases_df = spark.range(4 * num_customers).selectExpr(
            "id div 4 AS customer_id",
            "date_from_unix_date(int(id % 4 div 2 * 7)) AS txn_date",
            "2.50 AS amount",
        )
        partitions = (
            lifetime.summarise_purchase_histories(purchases_df).rdd.glom().collect()
        )
        assert sorted(row for part in partitions for row in part) == [
            (n, 1, 7, 7, 5.0) for n in range(num_customers)
        ]
        assert max(map(len, partitions)) < 160

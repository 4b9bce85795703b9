"""Vectorised formulas for the two lifetime value models, evaluated on the executors.

BG/NBD (Fader, Hardie and Lee, "Counting your customers the easy way", 2005): a customer purchases at a rate
drawn from Gamma(r, alpha), and churns after a repeat purchase with a probability drawn from Beta(a, b).
Gamma-gamma (the same authors, "RFM and CLV", 2005): amounts are Gamma(p, v), with v drawn from
Gamma(q, gamma) for each customer.
"""

import math
import sys
from itertools import count

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPSILON = 1e-12


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(value) for value in values])


def _churn_log_odds(
    buying, repeats: np.ndarray, span: np.ndarray, age: np.ndarray
) -> np.ndarray:
    r, alpha, a, b = buying
    log_odds = np.log(a / (b + np.maximum(repeats - 1, 0))) + (r + repeats) * np.log1p(
        (age - span) / (alpha + span)
    )
    return np.where(repeats > 0, log_odds, -np.inf)


def buying_log_likelihood(
    buying, repeats: np.ndarray, span: np.ndarray, age: np.ndarray
) -> np.ndarray:
    r, alpha, a, b = buying
    x, inverse_idx = np.unique(repeats, return_inverse=True)
    gamma_terms = _log_gamma(r + x) + _log_gamma(b + x) - _log_gamma(a + b + x)
    constant = math.lgamma(a + b) - math.lgamma(r) - math.lgamma(b)
    alive_term = (
        gamma_terms[inverse_idx]
        + constant
        - r * np.log1p(age / alpha)
        - repeats * np.log(alpha + age)
    )
    return alive_term + np.logaddexp(0, _churn_log_odds(buying, repeats, span, age))


def spending_log_likelihood(
    spending, repeats: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    p, q, gamma = spending
    x, inverse_idx = np.unique(repeats, return_inverse=True)
    gamma_terms = _log_gamma(p * x + q) - _log_gamma(p * x) - math.lgamma(q)
    spend = mean * repeats
    return (
        gamma_terms[inverse_idx]
        - q * np.log1p(spend / gamma)
        - p * repeats * np.log1p(gamma / spend)
        - np.log(mean)
    )


def alive_probability(
    buying, repeats: np.ndarray, span: np.ndarray, age: np.ndarray
) -> np.ndarray:
    return np.exp(-np.logaddexp(0, _churn_log_odds(buying, repeats, span, age)))


def expected_days_if_alive(
    buying, repeats: np.ndarray, age: np.ndarray, days_ahead: int
) -> np.ndarray:
    """Return the expected number of purchase days over ``days_ahead``, given that the customer has not churned.

    Sums P(more than k purchase opportunities) * P(surviving k purchases) over k. Unlike the closed form, this
    series has no poles or cancelling terms for any parameter values.
    """
    r, alpha, a, b = buying
    (repeats, age), inverse_idx = np.unique([repeats, age], axis=1, return_inverse=True)
    nbd_prob = days_ahead / (alpha + age + days_ahead)
    log_pmf = (r + repeats) * np.log1p(-nbd_prob)
    tail_prob = np.ones(len(age))
    survival = np.ones(len(age))
    expected_days = np.zeros(len(age))
    pending_idx = np.arange(len(age))
    for k in count():
        if not len(pending_idx):
            return expected_days[inverse_idx.ravel()]
        tail_prob = tail_prob - np.exp(log_pmf)
        expected_days[pending_idx] += tail_prob * survival
        pmf_ratio = (r + repeats + k) * nbd_prob / (k + 1)
        log_pmf = log_pmf + np.log(pmf_ratio)
        survival = survival * (b + repeats + k) / (a + b + repeats + k)
        unconverged = (pmf_ratio >= 1) | (log_pmf > math.log(_EPSILON))
        pending_idx = pending_idx[unconverged]
        repeats = repeats[unconverged]
        nbd_prob = nbd_prob[unconverged]
        log_pmf = log_pmf[unconverged]
        tail_prob = tail_prob[unconverged]
        survival = survival[unconverged]

"""Small L2-regularised logistic regressions: a baseline for the trees, and recalibration of stored probabilities.

Newton's method only needs sums over the rows, so each iteration is a single aggregation across all
groups, and a few iterations converge to machine precision. MLlib's estimator fits one model at a
time and cannot regularise the intercept.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import (
    add_up,
    clamp,
    logistic_loss,
    logit,
    sigmoid,
    signed_log,
)
from spendcast.operators.runs import RUN_KEY
from spendcast.schema import FEATURES
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import create_small_df

_MAX_PASSES = 100
# Newton's method converges quadratically, so the remaining error is about the square of the last step.
_STEP_TOLERANCE = 1e-6
# Clip probabilities to [epsilon, 1 - epsilon] before taking log-odds.
_PROBABILITY_EPSILON = 0.0001


@dataclass
class _OptimiserState:
    """Newton solver state for one group: the best weights so far and the step being evaluated."""

    weights: np.ndarray
    step: np.ndarray
    loss: float = math.inf

    @property
    def trial(self) -> np.ndarray:
        return self.weights + self.step

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        if loss > self.loss * (1 + 1e-12):
            self.step = self.step / 2
        else:
            self.weights, self.loss = self.trial, loss
            self.step = -np.linalg.solve(hessian, gradient)


def fit_logistic(
    df: DataFrame,
    groups: Sequence[int],
    terms: Sequence[Column],
    penalties: Sequence[float],
) -> dict[int, list[float]]:
    """Return the weights of ``terms`` that minimise log loss plus ``penalty * weight^2 / 2`` for each group.

    ``df`` is scanned once per iteration and must have the columns ``group``, ``trials`` and ``successes``.
    """
    num_terms = len(terms)
    penalty = np.array(penalties, dtype=float)
    trials = F.col("trials")
    successes = F.col("successes")
    prob = F.col("chance")
    margin = add_up(F.col("weights")[i] * term for i, term in enumerate(terms))
    curvature = trials * prob * (1 - prob)
    agg_exprs = [
        F.sum(logistic_loss(F.col("margin"), successes, trials)),
        F.array(*(F.sum((trials * prob - successes) * term) for term in terms)),
        F.array(
            *(
                F.sum(curvature * a * b)
                for a, b in combinations_with_replacement(terms, 2)
            )
        ),
    ]

    fitted_weights = {}
    states = {
        group: _OptimiserState(np.zeros(num_terms), np.zeros(num_terms))
        for group in groups
    }
    for _ in range(_MAX_PASSES):
        if not states:
            return fitted_weights
        weights_map = F.map_from_arrays(
            F.lit(list(states)), F.lit([s.trial.tolist() for s in states.values()])
        )
        totals_df = (
            df.where(F.col("group").isin(list(states)))
            .withColumn("weights", weights_map[F.col("group")])
            .withColumn("margin", margin)
            .withColumn("chance", sigmoid(F.col("margin")))
            .groupBy("group")
            .agg(*agg_exprs)
        )
        for group, loss, gradient, hessian_entries in totals_df.collect():
            state = states[group]
            upper_hessian = np.zeros((num_terms, num_terms))
            upper_hessian[np.triu_indices(num_terms)] = hessian_entries
            state.advance(
                loss + penalty @ state.trial**2 / 2,
                gradient + penalty * state.trial,
                upper_hessian + np.triu(upper_hessian, 1).T + np.diag(penalty),
            )
            if np.abs(state.step).max() < _STEP_TOLERANCE:
                fitted_weights[group] = states.pop(group).trial.tolist()
    raise ArithmeticError(f"The logistic fit did not converge in {_MAX_PASSES} passes.")


def with_baseline_probability(training: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Add ``pred_prob`` from a logistic regression on the signed logarithms of the four features.

    Minimises the mean log loss plus ``penalty / 2`` times the squared weights, with an unpenalised
    intercept. The minimum exists only if both classes are present; otherwise the result is empty.
    """
    row_count, active_count = training.agg(
        F.count("*"), F.count_if(F.col("holdout_active") == 1)
    ).first()
    if active_count in (0, row_count):
        return training.where(F.lit(False)).withColumn(
            "pred_prob", F.lit(None).cast("double")
        )
    log_cols = {f"log_{name}": signed_log(name) for name in FEATURES}
    df = training.withColumns(
        {
            **log_cols,
            "group": F.lit(0),
            "trials": F.lit(1),
            "successes": F.col("holdout_active"),
        }
    )
    terms = [F.lit(1.0), *map(F.col, log_cols)]
    weights = fit_logistic(
        df, [0], terms, [0.0] + [penalty * row_count] * len(FEATURES)
    )[0]
    margin = add_up(term * weight for term, weight in zip(terms, weights))
    return df.select(*training.columns, sigmoid(margin).alias("pred_prob"))


def fit_recalibration(outcomes: DataFrame) -> DataFrame:
    """Fit a calibration ``intercept`` and ``slope`` per run by regressing ``active`` on the predicted log-odds.

    A unit L2 penalty on both keeps them finite even for a run with only one class.
    """
    log_odds = logit(
        clamp(F.col("pred_prob"), _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    )
    counts_df = materialize(
        outcomes.groupBy(
            F.unix_date(RUN_KEY).alias("group"), log_odds.alias("log_odds")
        ).agg(F.count("*").alias("trials"), F.count_if("active").alias("successes"))
    )
    run_sizes = dict(counts_df.groupBy("group").agg(F.sum("trials")).collect())
    fitted_weights = fit_logistic(
        counts_df, list(run_sizes), [F.lit(1.0), F.col("log_odds")], [1.0, 1.0]
    )
    return create_small_df(
        outcomes.sparkSession,
        [(run, size, *fitted_weights[run]) for run, size in sorted(run_sizes.items())],
        f"{RUN_KEY} date, customer_count bigint, intercept double, slope double",
    )

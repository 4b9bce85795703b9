"""Forecast customer lifetime value over any horizon with BG/NBD (purchases and churn) and gamma-gamma (spend) models.

Both are fitted by maximum likelihood with Newton's method. Each pass sums the log-likelihood over all
customers at a few points around the current parameters, so only those sums are collected to the driver.
"""

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.models.lifetime_formulas import (
    alive_probability,
    buying_log_likelihood,
    expected_days_if_alive,
    spending_log_likelihood,
)
from spendcast.models.targets import NotEnoughDataError
from spendcast.operators.timeline import latest_date
from spendcast.session import run_concurrently
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import create_small_df

HISTORY = ("repeat_days", "span_days", "age_days")

# All in log-parameter space: the finite-difference spacing, the maximum step size, the convergence
# tolerance, and the distance from the initial value at which a parameter has diverged to 0 or infinity.
_SPACING = 1e-3
_LONGEST_STEP = 1.5
_SETTLED = 1e-5
_RUNAWAY = 15
_MAX_PASSES = 100

_PURCHASES_PER_TASK = 500_000


class LifetimeModel(NamedTuple):
    """BG/NBD parameters ``r, alpha, a, b`` (time in days) and gamma-gamma parameters ``p, q, gamma``."""

    buying: tuple[float, float, float, float]
    spending: tuple[float, float, float]

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            ("bg_nbd", *param) for param in zip(("r", "alpha", "a", "b"), self.buying)
        ]
        rows += [
            ("gamma_gamma", *param) for param in zip(("p", "q", "gamma"), self.spending)
        ]
        return create_small_df(
            spark, rows, "model string, parameter string, value double"
        )


def summarise_purchase_histories(purchases: DataFrame) -> DataFrame:
    """Compute each customer's repeat count, span, age and mean repeat spend from days with a positive total amount.

    There are nearly as many customer-days as purchases, so map-side aggregation would buffer a task's entire input
    for little benefit. Repartition first instead, using enough partitions to bound the rows per task.
    """
    num_partitions = 1 + purchases.count() // _PURCHASES_PER_TASK
    partitioned_df = purchases.repartition(num_partitions, "customer_id", "txn_date")
    daily_df = (
        partitioned_df.groupBy("customer_id", "txn_date")
        .agg(F.sum("amount").alias("amount"))
        .where(F.col("amount") > 0)
    )
    customers_df = (
        daily_df.repartition(num_partitions, "customer_id")
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).alias("repeat_days"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            (F.sum("amount") - F.min_by("amount", "txn_date"))
            .cast("double")
            .alias("repeat_total"),
        )
    )
    return customers_df.select(
        "customer_id",
        "repeat_days",
        F.datediff("last_date", "first_date").alias("span_days"),
        F.datediff(latest_date(purchases), "first_date").alias("age_days"),
        F.try_divide("repeat_total", "repeat_days").alias("repeat_mean"),
    )


def fit_lifetime_model(histories: DataFrame) -> LifetimeModel:
    """Fit both models to the stored or materialized output of ``summarise_purchase_histories``."""
    repeat_buyers_df = histories.where(F.col("repeat_days") > 0)
    mean_interval, geomean_amount = repeat_buyers_df.agg(
        F.avg(F.col("span_days") / F.col("repeat_days")),
        F.exp(F.avg(F.log("repeat_mean"))),
    ).first()
    if mean_interval is None:
        raise NotEnoughDataError(
            "The lifetime models need a customer who has bought on two days."
        )
    timings_df = histories.groupBy(*HISTORY).count()
    amounts_df = repeat_buyers_df.groupBy("repeat_days", "repeat_mean").count()
    fit_args = [
        (timings_df, buying_log_likelihood, (1, mean_interval, 1, 3), "buying"),
        (amounts_df, spending_log_likelihood, (3, 3, geomean_amount), "spend"),
    ]
    model = LifetimeModel(
        *run_concurrently(
            histories.sparkSession, lambda args: _maximise_likelihood(*args), fit_args
        )
    )
    if model.spending[1] <= 1:
        raise NotEnoughDataError(
            "Customers' amounts differ so widely that the spend model's mean is not finite."
        )
    return model


def with_lifetime_values(
    histories: DataFrame, model: LifetimeModel, days_ahead: int
) -> DataFrame:
    """Add P(alive) and the expected purchase days, spend per purchase day and total value over ``days_ahead``."""
    if days_ahead < 1:
        raise ValueError("The forecast must look at least one day ahead.")
    bg_nbd_params, (p, q, gamma) = model

    @F.arrow_udf("alive_prob double, expected_days double")
    def forecast_purchases(*history: pa.Array) -> pa.Array:
        repeats, span, age = (column.to_numpy() for column in history)
        alive_prob = alive_probability(bg_nbd_params, repeats, span, age)
        expected_days = alive_prob * expected_days_if_alive(
            bg_nbd_params, repeats, age, days_ahead
        )
        return pa.StructArray.from_arrays(
            [alive_prob, expected_days], ["alive_prob", "expected_days"]
        )

    repeats = F.col("repeat_days")
    expected_amount = (
        p * (gamma + repeats * F.zeroifnull("repeat_mean")) / (p * repeats + q - 1)
    )
    return (
        histories.withColumn("outlook", forecast_purchases(*HISTORY))
        .select(
            *histories.columns, "outlook.*", expected_amount.alias("expected_amount")
        )
        .withColumn("expected_value", F.col("expected_days") * F.col("expected_amount"))
    )


def _maximise_likelihood(
    counts_df: DataFrame, log_likelihood: Callable, start: tuple, model_name: str
) -> tuple:
    """Return maximum likelihood estimates. Each input row represents ``count`` customers with identical histories."""
    counts_df = materialize(counts_df)
    initial_point = np.log(start)
    point = initial_point
    step = np.zeros(len(start))
    best_value = -np.inf
    for _ in range(_MAX_PASSES):
        value, gradient, hessian = _derivatives(counts_df, log_likelihood, point + step)
        if not value >= best_value - 1e-13 * abs(best_value):
            step /= 2
            continue
        point, best_value = point + step, value
        eigenvalues, eigenvectors = np.linalg.eigh(-hessian)
        # Rounding error in the finite differences makes smaller curvatures indistinguishable from zero.
        min_curvature = 1e-15 * abs(value) / _SPACING**2
        step = eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), min_curvature)
        )
        if np.abs(step).max() < _SETTLED and eigenvalues.min() > 10 * min_curvature:
            return tuple(np.exp(point + step).tolist())
        if np.abs(point - initial_point).max() > _RUNAWAY:
            break
        step *= _LONGEST_STEP / max(np.abs(step).max(), _LONGEST_STEP)
    raise NotEnoughDataError(
        f"The likelihood of the {model_name} model has no finite maximum for these customers."
    )


def _derivatives(
    counts_df: DataFrame, log_likelihood: Callable, point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log-likelihood and its central-difference gradient and Hessian in a single pass."""
    num_params = len(point)
    pairs = list(combinations(range(num_params), 2))
    axis_steps = _SPACING * np.eye(num_params)
    offsets = np.array(
        [*axis_steps, *(axis_steps[i] + axis_steps[j] for i, j in pairs)]
    )
    candidates = np.exp([point, *(point + offsets), *(point - offsets)])

    def sum_log_likelihoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(candidates))
        for batch in batches:
            *history, customer_counts = (column.to_numpy() for column in batch.columns)
            totals += [
                (customer_counts * log_likelihood(parameters, *history)).sum()
                for parameters in candidates
            ]
        yield pa.record_batch({"candidate": np.arange(len(totals)), "total": totals})

    sums = (
        counts_df.mapInArrow(sum_log_likelihoods, "candidate long, total double")
        .groupBy("candidate")
        .sum("total")
        .collect()
    )
    value, *perturbed_values = (total for _, total in sorted(sums))
    forward, backward = np.reshape(perturbed_values, (2, -1))
    curvatures = (forward + backward - 2 * value) / _SPACING**2
    hessian = np.diag(curvatures[:num_params])
    for (i, j), curvature in zip(pairs, curvatures[num_params:]):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return value, (forward - backward)[:num_params] / (2 * _SPACING), hessian

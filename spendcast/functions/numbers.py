"""Arithmetic and predicate column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def add_up(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.isnotnull(value) & (F.abs(value) < float("inf"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def total(amount: Column | str) -> Column:
    """Aggregate decimal amounts into an exact sum and cast it to double. Return 0 if there are no values."""
    return F.coalesce(F.sum(amount).cast("double"), F.lit(0.0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null when ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def signed_log(value: Column | str) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)``, which compresses both positive and negative heavy tails."""
    return F.signum(value) * F.log1p(F.abs(value))


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def logistic_loss(margin: Column, successes: Column, trials: Column) -> Column:
    """Compute the total log loss of ``trials`` outcomes with the same margin. Numerically stable for any margin."""
    return (
        trials * (F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))))
        - successes * margin
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))

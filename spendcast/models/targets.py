"""The two prediction targets and their minimum training data requirements."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import sigmoid


class NotEnoughDataError(ValueError):
    """There is too little training data for the requested fit."""


@dataclass(frozen=True)
class Target:
    """A prediction target: its model kind, label column and prediction column."""

    kind: str
    label: str
    prediction: str
    is_probability: bool

    def from_margin(self, margin: Column) -> Column:
        return sigmoid(margin) if self.is_probability else margin


SPEND = Target("spend", "holdout_spend", "pred_spend", is_probability=False)
PURCHASE = Target("purchase", "holdout_active", "pred_prob", is_probability=True)
TARGETS = (SPEND, PURCHASE)


def get_target(kind: str) -> Target:
    return {target.kind: target for target in TARGETS}[kind]


class RowCounts(NamedTuple):
    rows: int
    active: int

    @property
    def odds(self) -> float:
        """The odds of a repeat purchase. An empty class is smoothed to a count of 0.5."""
        return max(self.active, 0.5) / max(self.rows - self.active, 0.5)


def count_rows(training: DataFrame) -> RowCounts:
    return RowCounts(
        *training.agg(F.count("*"), F.count_if(F.col(PURCHASE.label) == 1)).first()
    )


def require_rows(training: DataFrame, *targets: Target, at_least: int = 1) -> RowCounts:
    """Return the row counts, or raise if there are fewer than ``at_least`` rows (per class for the purchase target)."""
    row_count, active_count = counts = count_rows(training)
    requirement = "one training row" if at_least == 1 else f"{at_least} training rows"
    if row_count < at_least:
        raise NotEnoughDataError(
            f"Fitting needs at least {requirement}, but there are {row_count}. "
            "Only customers with a purchase before the holdout give one."
        )
    if PURCHASE in targets and min(active_count, row_count - active_count) < at_least:
        raise NotEnoughDataError(
            f"The purchase model needs at least {requirement} of both classes, "
            f"but {active_count} customers are active and {row_count - active_count} inactive."
        )
    return counts

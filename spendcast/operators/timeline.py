"""Transaction date lookups and the time-based history/holdout split."""

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import date_from_epoch_day
from spendcast.schema import HORIZON_DAYS


@dataclass(frozen=True)
class Timeline:
    """The distinct values of a date column in ascending order, as days since 1970-01-01.

    Its size is bounded by the date range, not the row count. Cutoffs derived from it enter query plans
    as literals, which enables predicate pushdown. Cutoffs are ``None`` for an empty table.
    """

    days: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "txn_date") -> "Timeline":
        return cls(
            tuple(
                sorted(
                    day
                    for (day,) in df.select(F.unix_date(date_col)).distinct().collect()
                )
            )
        )

    def cutoff(self, days_back: int) -> int | None:
        """Return the latest epoch day minus ``days_back``."""
        return self.days[-1] - days_back if self.days else None

    def latest_through(self, day: int | None) -> int | None:
        """Return the latest day in the timeline on or before ``day``."""
        index = 0 if day is None else bisect_right(self.days, day)
        return self.days[index - 1] if index else None

    def between(self, start_exclusive: int, end_inclusive: int) -> tuple[int, ...]:
        return self.days[
            bisect_right(self.days, start_exclusive) : bisect_right(
                self.days, end_inclusive
            )
        ]


def latest_date(df: DataFrame, date_col: str = "txn_date") -> Column:
    """Return the table's maximum date as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def split_at_cutoff(
    purchases: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add ``cutoff_date`` and ``side``, labelling the last ``horizon_days`` as holdout and the rest as history."""
    cutoff = date_from_epoch_day(Timeline.of(purchases).cutoff(horizon_days))
    split_label = F.when(F.col("txn_date") <= cutoff, "history").otherwise("holdout")
    return purchases.withColumns({"side": split_label, "cutoff_date": cutoff})


def history(purchases: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return purchases dated on or before the cutoff."""
    return purchases.where(
        F.col("txn_date")
        <= date_from_epoch_day(Timeline.of(purchases).cutoff(horizon_days))
    )


def holdout(purchases: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return purchases dated after the cutoff."""
    return purchases.where(
        F.col("txn_date")
        > date_from_epoch_day(Timeline.of(purchases).cutoff(horizon_days))
    )

"""Date and timestamp column expressions."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_epoch_day(epoch_day: int | None) -> Column:
    """Convert days since 1970-01-01 to a date literal; ``None`` gives a null date."""
    return F.date_from_unix_date(F.lit(epoch_day).cast("int"))


def moment_of(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal; ``F.lit`` would apply the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def truncate_to_month(moment: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(F.to_date(moment), "month")


def month_diff(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return F.months_between(end, start).cast("int")


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month-start dates from ``start`` to ``end`` inclusive, or null if either is null."""
    return F.transform(
        F.sequence(F.lit(0), month_diff(end, start)), lambda n: F.add_months(start, n)
    )


def date_bucket(date: Column | str, bucket_days: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``bucket_days`` days that contains the date."""
    return F.floor(F.unix_date(date) / bucket_days)

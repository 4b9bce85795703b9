"""Drop incomplete purchases and profile the data before and after cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import all_of
from spendcast.schema import PURCHASE_FIELDS


def _is_complete() -> Column:
    return all_of(F.isnotnull(name) for name in PURCHASE_FIELDS)


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows with a null in any of the four purchase fields. Duplicates, gifts and refunds are kept."""
    # Unlike dropna(), plain null checks are pushed down into the file scan.
    return raw.where(_is_complete())


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return the data type, row count and non-null count of each purchase field, before and after cleaning."""
    dtypes = dict(raw.dtypes)
    counts = raw.agg(
        F.count("*").alias("raw"),
        F.count_if(_is_complete()).alias("clean"),
        *(F.count(name).alias(name) for name in PURCHASE_FIELDS),
    )
    column_profiles = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("column_name"),
            F.lit(dtypes[name]).alias("data_type"),
            F.col(stage).alias("row_count"),
            F.col(name if stage == "raw" else stage).alias("non_null_count"),
        )
        for stage in ("raw", "clean")
        for name in PURCHASE_FIELDS
    ]
    return counts.select(F.inline(F.array(*column_profiles)))

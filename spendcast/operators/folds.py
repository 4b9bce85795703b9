"""Unshuffled cross-validation folds: contiguous blocks of customers in ID order."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import add_up, integer_divide
from spendcast.operators.ranking import with_position

FOLDS = 5
VALIDATION_EVERY = 5


def block_number(num_blocks: int, remainder_start: Column | int = 0) -> Column:
    """Assign a row to one of ``num_blocks`` near-equal contiguous blocks by ``position`` and ``group_size``.

    Remainder rows are distributed round-robin, starting at block ``remainder_start``.
    """
    group_size = F.col("group_size")
    block_sizes = [
        integer_divide(group_size, num_blocks)
        + (
            F.pmod(F.lit(block - remainder_start), num_blocks) < group_size % num_blocks
        ).cast("int")
        for block in range(num_blocks - 1)
    ]
    return add_up(
        [
            F.lit(0),
            *((F.col("position") > end).cast("int") for end in accumulate(block_sizes)),
        ]
    )


def with_folds(training: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add a ``fold`` column. Remainder rows go to the first folds."""
    numbered = with_position(training, ["customer_id"])
    return numbered.select(*training.columns, block_number(folds).alias("fold"))


def with_validation_flag(
    training: DataFrame, interval: int = VALIDATION_EVERY
) -> DataFrame:
    """Add the validation flag ``held_back``, true for every ``interval``-th customer in ID order."""
    numbered = with_position(training, ["customer_id"])
    return numbered.select(
        *training.columns, (F.col("position") % interval == 0).alias("held_back")
    )


def with_stratified_folds(training: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add a ``fold`` column stratified by ``holdout_active``.

    Remainder rows are distributed round-robin, starting with the class of the lowest customer ID and
    continuing with the other class, so overall fold sizes also differ by at most one row.
    """
    class_stats = training.groupBy("holdout_active").agg(
        F.min("customer_id").alias("lowest"), F.count("*")
    )
    first_class, _, first_class_size = class_stats.orderBy("lowest").first() or (
        0,
        None,
        0,
    )
    remainder_start = F.when(F.col("holdout_active") == first_class, 0).otherwise(
        first_class_size % folds
    )
    numbered = with_position(training, ["customer_id"], within=["holdout_active"])
    return numbered.select(
        *training.columns, block_number(folds, remainder_start).alias("fold")
    )

"""Exact row numbers, running totals and quantiles over groups too large for one task.

A plain window sends a whole group to one task. Here rows are range-partitioned on sampled sort
keys, each range is windowed separately, and the totals of preceding ranges are added as offsets.
A row's range depends only on its key, so the assignment is deterministic across task retries.
Sampling affects load balance, never the result.

The input is scanned several times; pass a stored or materialized table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spendcast.functions.numbers import integer_divide
from spendcast.session import shuffle_partitions
from spendcast.sources.scratch import materialize

# Use several ranges per shuffle partition to balance the load; small tables get fewer.
_RANGES_PER_PARTITION = 8
_MIN_ROWS_PER_RANGE = 1000
_MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 16

_SORT_KEY_COLUMN = "_sort_key"
_RANGE_COLUMN = "_range"


def _compute_range_bounds(
    keyed: DataFrame, num_ranges: int, row_count: int
) -> list[str]:
    """Return the lower bounds of roughly equal-sized ranges as JSON strings, in ascending key order."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(row_count, 1))
    sample = (
        keyed.select(_SORT_KEY_COLUMN)
        .sample(fraction, seed=0)
        .agg(F.sort_array(F.collect_list(_SORT_KEY_COLUMN)).alias("keys"))
    )

    def get_lower_bound(range_id: Column) -> Column:
        key = F.get("keys", (range_id / num_ranges * F.size("keys")).cast("int"))
        # Fall back to an all-null key for an empty sample so the query plan keeps the same structure.
        return F.coalesce(F.to_json(key), F.lit("{}"))

    return sample.select(
        F.transform(F.sequence(F.lit(0), F.lit(num_ranges - 1)), get_lower_bound)
    ).first()[0]


def _with_range_id(
    df: DataFrame, keys: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Add the ID of the key range that each row falls in."""
    num_partitions = shuffle_partitions(df.sparkSession)
    num_ranges = min(
        _RANGES_PER_PARTITION * num_partitions,
        row_count // _MIN_ROWS_PER_RANGE,
        _MAX_RANGES,
    )
    depth = (max(num_ranges, _RANGES_PER_PARTITION) - 1).bit_length()

    key_columns = [F.col(key) if isinstance(key, str) else key for key in keys]
    sort_key = F.struct(
        *(column.alias(f"k{index}") for index, column in enumerate(key_columns))
    )
    keyed = df.withColumns({_SORT_KEY_COLUMN: sort_key, _RANGE_COLUMN: F.lit(0)})
    lower_bounds = _compute_range_bounds(keyed, 2**depth, row_count)

    # Binary search with one projection per level: each level halves every range of the previous level.
    bounds_type = ArrayType(keyed.schema[_SORT_KEY_COLUMN].dataType)
    for level in reversed(range(depth)):
        midpoints_json = ",".join(lower_bounds[2**level :: 2 ** (level + 1)])
        midpoint = F.from_json(F.lit(f"[{midpoints_json}]"), bounds_type)[
            F.col(_RANGE_COLUMN)
        ]
        keyed = keyed.withColumn(
            _RANGE_COLUMN,
            F.col(_RANGE_COLUMN) * 2
            + F.when(F.col(_SORT_KEY_COLUMN) >= midpoint, 1).otherwise(0),
        )
    return keyed.drop(_SORT_KEY_COLUMN)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
    about_rows: int | None = None,
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_total`` for each measure.

    Totals are partitioned by the ``within`` columns, which must not be null. ``order_by`` is
    ascending (negate a number to reverse it) and must be unique within each group. A row count
    estimate in ``about_rows`` avoids counting the rows and has no effect on the result.
    """
    bucketed = _with_range_id(
        df, [*within, *order_by], df.count() if about_rows is None else about_rows
    )
    partition_keys = [_RANGE_COLUMN, *within]

    # A group has at most _MAX_RANGES rows here, regardless of input size. Without grouping columns,
    # partition by an always-true expression to suppress Spark's single-partition window warning.
    range_window = Window.partitionBy(*(within or [F.col(_RANGE_COLUMN) >= 0])).orderBy(
        _RANGE_COLUMN
    )
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_offsets = (
        bucketed.groupBy(partition_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *partition_keys,
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"_earlier_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )

    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        # The window has already partitioned the rows by the join keys, so they are not shuffled again.
        .join(range_offsets.hint("shuffle_hash"), partition_keys).select(
            *df.columns,
            *(
                (F.col(f"_earlier_{name}") + F.col(name)).alias(name)
                for name in measures
            ),
            *(f"{name}_total" for name in measures),
        )
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    about_rows: int | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    numbered = with_running_totals(
        df, order_by, {"position": F.lit(1)}, within, about_rows
    )
    return numbered.withColumnRenamed("position_total", "group_size")


def quantile_indices_between(
    lower_rank: Column, upper_rank: Column, row_count: Column, num_quantiles: int
) -> Column:
    """Return an array of the quantile indices whose rank is in ``(lower_rank, upper_rank]``, or null if none.

    The rank of quantile ``k`` is ``ceil(row_count * k / num_quantiles)``.
    """
    first_index = integer_divide(lower_rank * num_quantiles, row_count) + 1
    last_index = integer_divide(upper_rank * num_quantiles, row_count)
    return F.when(
        first_index <= last_index,
        F.sequence(first_index.cast("int"), last_index.cast("int")),
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_quantiles: int
) -> dict[str, list]:
    """Return each column's values at rank ``ceil(n * k / num_quantiles)`` for ``1 <= k < num_quantiles``.

    The columns must share a type and contain no nulls. Empty input yields empty lists.
    """
    value_counts = materialize(
        df.unpivot([], list(columns), "name", "value").groupBy("name", "value").count()
    )
    ranked = with_running_totals(
        value_counts, ["value"], {"rank": F.col("count")}, within=["name"]
    )
    quantile_indices = quantile_indices_between(
        F.col("rank") - F.col("count"),
        F.col("rank"),
        F.col("rank_total"),
        num_quantiles,
    )
    quantile_rows = (
        ranked.select("name", "value", F.explode(quantile_indices).alias("mark"))
        .where(F.col("mark") < num_quantiles)
        .collect()
    )
    return {
        name: sorted(row.value for row in quantile_rows if row.name == name)
        for name in columns
    }

"""Approximate aggregations that use fixed-size sketches to avoid shuffling by customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.numbers import integer_divide
from spendcast.schema import FEATURES, RECENT_DAYS
from spendcast.sources.scratch import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def active_customers(purchases: DataFrame, window_days: int = RECENT_DAYS) -> DataFrame:
    """Compute the trailing-window purchase count and approximate distinct customer count for each calendar day.

    Dates are bucketed into blocks of ``window_days``. Each window combines a prefix of one block with
    a suffix of the previous block, so each daily sketch is merged twice instead of once per window.
    """
    daily_sketches = materialize(
        purchases.groupBy(F.col("txn_date").alias("as_of_date")).agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    calendar = daily_sketches.agg(
        F.sequence(
            F.min(F.unix_date("as_of_date")), F.max(F.unix_date("as_of_date"))
        ).alias("days")
    )
    days = (
        calendar.select(F.posexplode("days").alias("place", "day"))
        .select(
            F.date_from_unix_date("day").alias("as_of_date"),
            integer_divide(F.col("place"), window_days).alias("block"),
        )
        .join(daily_sketches, "as_of_date", "left")
    )

    def accumulate_within_block(
        sort_order: Column, window_end: Column, is_prefix: bool
    ) -> DataFrame:
        window_spec = Window.partitionBy("block").orderBy(sort_order)
        window_spec = window_spec.rowsBetween(
            Window.unboundedPreceding, 0 if is_prefix else -1
        )
        return days.select(
            window_end.alias("window_end"),
            F.lit(is_prefix).alias("is_day"),
            F.sum("rows").over(window_spec).alias("rows"),
            F.hll_union_agg("sketch").over(window_spec).alias("sketch"),
        )

    block_prefixes = accumulate_within_block(
        F.asc("as_of_date"), F.col("as_of_date"), True
    )
    block_suffixes = accumulate_within_block(
        F.desc("as_of_date"), F.date_add("as_of_date", window_days), False
    )
    merged_sketch = F.hll_union_agg(F.when(F.col("rows") > 0, F.col("sketch")))
    return (
        block_prefixes.unionByName(block_suffixes)
        .groupBy(F.col("window_end").alias("as_of_date"))
        .agg(
            F.bool_or("is_day").alias("is_day"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("purchase_count"),
            F.hll_sketch_estimate(merged_sketch).alias("active_customers"),
        )
        .where("is_day")
        .drop("is_day")
    )


def feature_quantiles(training: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles for each feature. Every estimate is an observed value of that feature."""
    quantiles = [pct / 100 for pct in percentiles]
    estimates = training.agg(
        *(
            F.percentile_approx(
                F.col(name).cast("double"), quantiles, _QUANTILE_ACCURACY
            ).alias(name)
            for name in FEATURES
        )
    )
    return (
        estimates.unpivot([], list(FEATURES), "feature", "estimates")
        .select("feature", F.posexplode("estimates").alias("place", "estimate"))
        .select(
            "feature", F.lit(list(percentiles))[F.col("place")].alias("pct"), "estimate"
        )
    )


def heavy_customers(purchases: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: customers who account for at least ``min_share`` of all rows.

    A frequent-items sketch returns at most ``2 / min_share`` candidates, with no false negatives.
    A second pass counts rows per candidate and aggregates all other customers into one group.
    """
    (candidates,) = purchases.freqItems(["customer_id"], support=min_share / 2).first()
    candidate_id = F.when(F.col("customer_id").isin(candidates), F.col("customer_id"))
    counts = purchases.groupBy(candidate_id.alias("customer_id")).agg(
        F.count("*").alias("estimated_rows")
    )
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("counts"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(F.inline("counts"), "total_rows")
        .where(
            F.isnotnull("customer_id")
            & (F.col("estimated_rows") >= F.col("total_rows") * min_share)
        )
    )

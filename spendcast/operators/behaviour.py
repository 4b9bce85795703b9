"""Descriptive statistics of purchase behaviour that do not require a model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import date_bucket
from spendcast.functions.numbers import add_up, integer_divide
from spendcast.operators.features import customer_totals
from spendcast.operators.ranking import exact_quantiles
from spendcast.operators.timeline import latest_date
from spendcast.schema import MONEY_TOTAL_TYPE, RECENT_DAYS
from spendcast.sources.scratch import materialize


def rfm_scores(purchases: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each customer by recency, frequency and spend quantile, starting at 1. Ties get the same score."""
    metrics = {
        "recency_score": F.unix_date("last_date"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("amount"),
    }
    customers = materialize(
        customer_totals(purchases).select(
            "customer_id", *(value.alias(name) for name, value in metrics.items())
        )
    )
    # Count the quantile boundaries each value exceeds, which avoids a join back on the values.
    quantiles = exact_quantiles(customers, list(metrics), num_buckets)
    return customers.withColumns(
        {
            name: add_up(
                [
                    F.lit(1),
                    *((F.col(name) > bound).cast("int") for bound in quantiles[name]),
                ]
            )
            for name in metrics
        }
    )


def recency_frequency_grid(training: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Compute the repeat purchase rate and mean holdout spend per recency bucket and power-of-two frequency bucket."""
    idle_from = (
        integer_divide(-F.col("recency").cast("bigint"), bucket_days) * bucket_days
    )
    frequency_from = F.expr("shiftleft(1L, length(bin(frequency)) - 1)")
    return training.groupBy(
        idle_from.cast("int").alias("idle_days_from"),
        frequency_from.alias("frequency_from"),
    ).agg(
        F.count("*").alias("customer_count"),
        F.avg("holdout_active").alias("active_share"),
        F.avg("holdout_spend").alias("mean_holdout_spend"),
    )


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Summarize the gaps between each repeat customer's purchase dates, and the days since their last purchase."""
    # Each customer's set of days is bounded by the date range and is partially aggregated before the shuffle.
    purchase_days = (
        purchases.groupBy("customer_id")
        .agg(F.sort_array(F.collect_set(F.unix_date("txn_date"))).alias("days"))
        .where(F.size("days") > 1)
    )
    days = F.col("days")
    gap_count = F.size("days") - 1
    gaps = F.transform(
        F.slice(days, 2, gap_count), lambda day, prev_index: day - days[prev_index]
    )

    def get_gap(index: Column) -> Column:
        return F.col("gaps")[index.cast("int")]

    return purchase_days.withColumn("gaps", F.sort_array(gaps)).select(
        "customer_id",
        gap_count.cast("bigint").alias("gap_count"),
        (days[1] - days[0]).alias("first_gap"),
        ((days[gap_count] - days[0]) / gap_count).alias("mean_gap"),
        (
            (
                get_gap(integer_divide(gap_count - 1, 2))
                + get_gap(integer_divide(gap_count, 2))
            )
            / 2
        ).alias("median_gap"),
        get_gap(gap_count - 1).alias("max_gap"),
        (F.unix_date(latest_date(purchases)) - days[gap_count]).alias("idle_days"),
    )


def partial_spell_totals(
    purchases: DataFrame, max_gap_days: int = RECENT_DAYS
) -> DataFrame:
    """Pre-aggregate purchases by customer and date bucket. Buckets are too short to span two activity spells."""
    return (
        purchases.groupBy(
            "customer_id", date_bucket("txn_date", max_gap_days + 1).alias("block")
        )
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.count("*").alias("purchase_count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        )
        .drop("block")
    )


def merge_spells(pieces: DataFrame, max_gap_days: int = RECENT_DAYS) -> DataFrame:
    """Sessionize by customer, merging partial or full spells that overlap or are at most ``max_gap_days`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_date")
    previous_end = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn("silence", F.datediff("first_date", previous_end))
        .withColumn(
            "spell", F.count_if(F.col("silence") > max_gap_days).over(customer_window)
        )
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("purchase_count").alias("purchase_count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        )
        .drop("spell")
    )

"""Monthly revenue, restatements and customer concentration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import truncate_to_month, month_sequence
from spendcast.functions.numbers import integer_divide, share
from spendcast.operators.ranking import quantile_indices_between, with_running_totals
from spendcast.schema import MONEY_TOTAL_TYPE
from spendcast.sources.scratch import materialize


def fill_months(monthly: DataFrame, with_previous: Sequence[str] = ()) -> DataFrame:
    """Zero-fill gaps between the first and last month of a table with one row per ``month_start``.

    Each column in ``with_previous`` also gets ``previous_<column>``, its value in the previous month.
    """
    metric_columns = [name for name in monthly.columns if name != "month_start"]
    series = monthly.agg(
        month_sequence(F.min("month_start"), F.max("month_start")).alias("months"),
        F.map_from_entries(
            F.collect_list(F.struct("month_start", F.struct(*metric_columns)))
        ).alias("known"),
    )

    def get_metric(name: str, lag_months: int) -> Column:
        return F.coalesce(
            F.try_element_at("known", F.add_months("month_start", -lag_months))[name],
            F.lit(0),
        )

    return series.select(F.explode("months").alias("month_start"), "known").select(
        "month_start",
        *(get_metric(name, 0).alias(name) for name in metric_columns),
        *(get_metric(name, 1).alias(f"previous_{name}") for name in with_previous),
    )


def month_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase count and exact revenue for each month with purchases. Supports streaming input."""
    return purchases.groupBy(truncate_to_month("txn_date").alias("month_start")).agg(
        F.count("*").alias("purchase_count"), F.sum("amount").alias("revenue")
    )


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Return purchase count and revenue for every month from first to last, zero-filling gaps."""
    return fill_months(month_totals(purchases))


def revenue_restatements(purchases: DataFrame) -> DataFrame:
    """Return each transaction month's incremental and cumulative revenue by load month."""
    increments = purchases.groupBy(
        truncate_to_month("txn_date").alias("month_start"),
        truncate_to_month("loaded_at").alias("load_month"),
    ).agg(F.count("*").alias("added_count"), F.sum("amount").alias("amount"))
    running_window = Window.partitionBy("month_start").orderBy("load_month")
    return increments.select(
        "month_start",
        "load_month",
        "added_count",
        F.col("amount").cast("double").alias("added_revenue"),
        F.sum("amount").over(running_window).cast("double").alias("revenue_to_date"),
    )


def concentration(purchases: DataFrame) -> DataFrame:
    """Compute cumulative revenue from the top 1, 2, ... 100 percent of customers by spend."""
    spend_tiers = materialize(
        purchases.groupBy("customer_id")
        .agg(F.sum("amount").alias("spend"))
        .groupBy("spend")
        .agg(F.count("*").alias("members"), F.sum("spend").alias("tier_revenue"))
    )
    ranked = with_running_totals(
        spend_tiers,
        [-F.col("spend")],
        {"reached": F.col("members"), "earned": F.col("tier_revenue")},
    )
    running_count = F.col("reached")
    total_count = F.col("reached_total")
    percentiles = ranked.withColumn(
        "top_pct",
        F.explode(
            quantile_indices_between(
                running_count - F.col("members"), running_count, total_count, 100
            )
        ),
    )
    customer_count = integer_divide(total_count * F.col("top_pct") + 99, 100)
    # A percentile boundary can split customers tied on spend; subtract the spend of those beyond it.
    revenue = F.col("earned") - (
        (running_count - customer_count) * F.col("spend")
    ).cast(MONEY_TOTAL_TYPE)
    return percentiles.select(
        "top_pct",
        customer_count.alias("customer_count"),
        revenue.cast("double").alias("revenue"),
        F.col("spend").cast("double").alias("min_customer_total"),
        share(revenue, F.col("earned_total")).alias("revenue_share"),
    )

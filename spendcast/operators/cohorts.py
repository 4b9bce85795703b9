"""Acquisition cohorts and month-over-month customer flows.

Per-customer window partitions hold one row per active month, regardless of the number of purchases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import truncate_to_month, month_diff
from spendcast.functions.numbers import total
from spendcast.operators.revenue import fill_months
from spendcast.operators.timeline import latest_date
from spendcast.sources.scratch import materialize

FLOWS = ("new", "continuing", "returning")


def _customer_months(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(
        "customer_id", truncate_to_month("txn_date").alias("month_start")
    ).agg(F.sum("amount").alias("amount"))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute each cohort's monthly buyers, revenue and cumulative value per customer, up to the data's last month."""
    activity = materialize(
        _customer_months(purchases)
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("buyers"), F.sum("amount").alias("amount"))
    )
    # Fill gaps by expanding each active month to cover the empty months before the cohort's next active month.
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_start")
    range_end = F.coalesce(
        F.add_months(F.lead("month_start").over(cohort_window), -1), F.col("last_month")
    )
    month_ranges = activity.withColumn(
        "last_month", latest_date(activity, "month_start")
    ).withColumns(
        {
            "cohort_size": F.first("buyers").over(cohort_window),
            "earned": F.sum("amount").over(cohort_window),
            "from_offset": month_diff("month_start", "cohort_month"),
            "to_offset": month_diff(range_end, "cohort_month"),
        }
    )
    is_active = F.col("month_offset") == F.col("from_offset")
    return month_ranges.withColumn(
        "month_offset", F.explode(F.sequence("from_offset", "to_offset"))
    ).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        F.when(is_active, F.col("buyers")).otherwise(0).alias("active_customers"),
        F.when(is_active, F.col("amount").cast("double"))
        .otherwise(0.0)
        .alias("revenue"),
        (F.col("earned").cast("double") / F.col("cohort_size")).alias(
            "value_per_customer"
        ),
    )


def cohort_forecast(scored: DataFrame) -> DataFrame:
    """Aggregate scored current features into spend to date, expected buyers and predicted spend per cohort."""
    return scored.groupBy(truncate_to_month("first_date").alias("cohort_month")).agg(
        F.count("*").alias("customer_count"),
        total("amount").alias("spend_to_date"),
        F.sum("pred_prob").alias("expected_buyers"),
        F.sum("pred_spend").alias("predicted_spend"),
    )


def monthly_flows(purchases: DataFrame) -> DataFrame:
    """Break down monthly buyers and revenue into new, continuing and returning, and count buyers who paused."""
    previous_month = F.lag("month_start").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    flow = (
        F.when(F.isnull("previous"), "new")
        .when(F.add_months("previous", 1) == F.col("month_start"), "continuing")
        .otherwise("returning")
    )
    monthly_totals = (
        _customer_months(purchases)
        .withColumn("previous", previous_month)
        .withColumn("flow", flow)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("buyers"),
            *(
                F.count_if(F.col("flow") == name).alias(f"{name}_customers")
                for name in FLOWS
            ),
            *(
                total(F.when(F.col("flow") == name, F.col("amount"))).alias(
                    f"{name}_revenue"
                )
                for name in FLOWS
            ),
        )
    )
    return fill_months(monthly_totals, with_previous=["buyers"]).select(
        "month_start",
        *(f"{name}_customers" for name in FLOWS),
        (F.col("previous_buyers") - F.col("continuing_customers")).alias(
            "paused_customers"
        ),
        *(f"{name}_revenue" for name in FLOWS),
    )

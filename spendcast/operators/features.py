"""Recency, frequency and monetary (RFM) features and their training labels.

Each table needs one shuffle of partially aggregated purchases, so high-volume customers do not
cause skew. Recency is the offset in days from the latest purchase across all customers' history
(the anchor date), so it is zero or negative. The anchor date can be earlier than the cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import date_from_epoch_day
from spendcast.functions.numbers import integer_divide, total
from spendcast.operators.timeline import Timeline, latest_date
from spendcast.schema import HORIZON_DAYS, MONEY_TOTAL_TYPE
from spendcast.sources.tables import create_lookup_df


def conditional_totals(condition: Column, prefix: str = "") -> list[Column]:
    """Build ``last_date``, ``frequency`` and exact ``amount`` aggregates over rows matching ``condition``."""
    return [
        F.max(F.when(condition, F.col("txn_date"))).alias(f"{prefix}last_date"),
        F.count_if(condition).alias(f"{prefix}frequency"),
        F.sum(F.when(condition, F.col("amount"))).alias(f"{prefix}amount"),
    ]


def feature_columns(anchor_date: Column) -> list[Column]:
    """Derive the four model features from a customer's ``last_date``, ``frequency`` and ``amount``."""
    amount_sum = F.col("amount").cast("double")
    return [
        F.datediff("last_date", anchor_date).cast("double").alias("recency"),
        F.col("frequency"),
        amount_sum.alias("amount_sum"),
        (amount_sum / F.col("frequency")).alias("amount_mean"),
    ]


def purchases_as_totals(purchases: DataFrame) -> DataFrame:
    """Map each purchase to the customer totals schema, with a frequency of 1."""
    return purchases.select(
        "customer_id",
        F.col("txn_date").alias("first_date"),
        F.col("txn_date").alias("last_date"),
        F.lit(1).cast("bigint").alias("frequency"),
        "amount",
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per customer."""
    return totals.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("frequency").alias("frequency"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
    )


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate ``first_date``, ``last_date``, ``frequency`` and exact ``amount`` per customer."""
    return merge_totals(purchases_as_totals(purchases))


def features_as_of(totals: DataFrame, as_of: Column) -> DataFrame:
    """Derive features from customer totals, with recency relative to the ``as_of`` date."""
    return totals.withColumn("as_of_date", as_of).select(
        "customer_id",
        "as_of_date",
        "first_date",
        "last_date",
        "amount",
        *feature_columns(F.col("as_of_date")),
    )


def current_features(purchases: DataFrame) -> DataFrame:
    """Compute features from all purchases, for predicting the upcoming period."""
    return features_as_of(customer_totals(purchases), latest_date(purchases))


def training_table_at(
    purchases: DataFrame,
    timeline: Timeline,
    cutoff: int | None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build features from purchases through epoch day ``cutoff`` and labels from the next ``horizon_days``."""
    in_history = F.col("txn_date") <= date_from_epoch_day(cutoff)
    return (
        purchases.where(
            F.col("txn_date") <= F.date_add(date_from_epoch_day(cutoff), horizon_days)
        )
        .groupBy("customer_id")
        .agg(
            *conditional_totals(in_history),
            total(F.when(~in_history, F.col("amount"))).alias("holdout_spend"),
            F.max((~in_history).cast("int")).alias("holdout_active"),
        )
        .where(F.col("frequency") > 0)
        .select(
            "customer_id",
            *feature_columns(date_from_epoch_day(timeline.latest_through(cutoff))),
            "holdout_spend",
            "holdout_active",
        )
    )


def training_table(purchases: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Build one training row per customer with history, holding out the last ``horizon_days`` for labels."""
    timeline = Timeline.of(purchases)
    return training_table_at(
        purchases, timeline, timeline.cutoff(horizon_days), horizon_days
    )


def holdout_targets(
    purchases: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return labels for all holdout buyers, including those excluded from training for lack of history."""
    cutoff = date_from_epoch_day(Timeline.of(purchases).cutoff(horizon_days))
    in_holdout = F.col("txn_date") > cutoff
    return (
        purchases.groupBy("customer_id")
        .agg(
            total(F.when(in_holdout, F.col("amount"))).alias("holdout_spend"),
            F.max("txn_date").alias("last_date"),
            F.max(in_holdout.cast("int")).alias("holdout_active"),
            F.bool_or(~in_holdout).alias("has_history"),
        )
        .where(F.col("holdout_active") == 1)
    )


def rolling_training_tables(
    purchases: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build training rows at rolling cutoffs, stepping back by ``horizon_days`` from the last purchase date.

    Periods are numbered backwards from 0, so cutoff ``n`` has period ``n - 1`` as its holdout and
    periods ``n`` and above as its history. Purchases are aggregated once per period; running totals
    over those aggregates avoid rescanning the purchases for each cutoff.
    """
    timeline = Timeline.of(purchases)
    cutoff_count = (
        (timeline.days[-1] - timeline.days[0]) // horizon_days if timeline.days else 0
    )
    cutoff_days = {
        cutoff_no: timeline.cutoff(cutoff_no * horizon_days)
        for cutoff_no in range(1, cutoff_count + 1)
    }
    cutoffs = create_lookup_df(
        purchases.sparkSession,
        [
            (cutoff_no, day, timeline.latest_through(day))
            for cutoff_no, day in cutoff_days.items()
        ],
        "cutoff_no bigint, cutoff_date date, anchor date",
    )

    period = integer_divide(
        F.datediff(date_from_epoch_day(timeline.cutoff(0)), "txn_date"), horizon_days
    )
    period_totals = purchases.groupBy("customer_id", period.alias("period")).agg(
        F.max("txn_date").alias("last_date"),
        F.count("*").alias("rows"),
        F.sum("amount").alias("spend"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy(F.desc("period"))
    running_totals = period_totals.withColumns(
        {
            "frequency": F.sum("rows").over(customer_window),
            "amount": F.sum("spend").over(customer_window),
            "next_period": F.lead("period", default=-1).over(customer_window),
            "next_spend": F.lead("spend").over(customer_window),
        }
    )
    # Forward-fill each customer's totals across cutoffs until their next purchase.
    totals_by_cutoff = running_totals.withColumn(
        "cutoff_no", F.explode(F.sequence(F.col("next_period") + 1, "period"))
    )
    is_active = F.col("next_period") == F.col("cutoff_no") - 1
    return totals_by_cutoff.join(cutoffs, "cutoff_no").select(
        "cutoff_date",
        "customer_id",
        *feature_columns(F.col("anchor")),
        F.when(is_active, F.col("next_spend").cast("double"))
        .otherwise(0.0)
        .alias("holdout_spend"),
        is_active.cast("int").alias("holdout_active"),
    )


def compare_horizons(purchases: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Summarize training table size, customer activity and holdout spend for each horizon."""
    timeline = Timeline.of(purchases)
    cutoffs = {days: date_from_epoch_day(timeline.cutoff(days)) for days in horizons}
    customers = purchases.groupBy("customer_id").agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        *(
            F.sum(F.when(F.col("txn_date") > cutoff, F.col("amount"))).alias(
                f"spend_{days}"
            )
            for days, cutoff in cutoffs.items()
        ),
    )

    def summarize_horizon(days: int) -> Column:
        has_history = F.col("first_date") <= cutoffs[days]
        return F.struct(
            F.lit(days).alias("horizon_days"),
            cutoffs[days].alias("cutoff_date"),
            F.count_if(has_history).alias("training_customers"),
            F.count_if(has_history & (F.col("last_date") > cutoffs[days])).alias(
                "active_customers"
            ),
            F.count_if(~has_history).alias("lost_customers"),
            total(F.when(has_history, F.col(f"spend_{days}"))).alias("holdout_spend"),
        )

    return customers.agg(
        F.array(*map(summarize_horizon, cutoffs)).alias("horizons")
    ).select(F.inline("horizons"))


def late_row_impact(
    purchases: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compare affected customers' history totals with and without late-arriving rows (loaded after the cutoff)."""
    cutoff = date_from_epoch_day(Timeline.of(purchases).cutoff(horizon_days))
    return (
        purchases.where(F.col("txn_date") <= cutoff)
        .groupBy("customer_id")
        .agg(
            *conditional_totals(F.lit(True)),
            *conditional_totals(F.to_date("loaded_at") <= cutoff, "known_"),
        )
        .where(F.col("frequency") > F.col("known_frequency"))
        .select(
            "customer_id",
            "frequency",
            F.col("amount").cast("double").alias("amount_sum"),
            "last_date",
            "known_frequency",
            F.coalesce(F.col("known_amount").cast("double"), F.lit(0.0)).alias(
                "known_amount_sum"
            ),
            "known_last_date",
        )
    )

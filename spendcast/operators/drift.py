"""Feature drift between the training population and current customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import date_from_epoch_day
from spendcast.functions.numbers import integer_divide, share
from spendcast.operators.features import conditional_totals
from spendcast.operators.ranking import with_running_totals
from spendcast.operators.timeline import Timeline
from spendcast.schema import FEATURES, HORIZON_DAYS
from spendcast.sources.scratch import materialize


def _truncated_mean(amount: Column, row_count: Column) -> Column:
    """Return the exact mean of a decimal total, rounded down to whole cents."""

    def floor_divide(cents: Column) -> Column:
        return integer_divide(cents, row_count) - (cents % row_count < 0).cast("int")

    # Decimal division is slow, so fall back to it only for totals that overflow 64 bits.
    return F.coalesce(
        floor_divide((amount * 100).try_cast("bigint")), floor_divide(amount * 100)
    )


def feature_drift(purchases: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between training and current customers for each feature.

    Monetary values are compared to the cent, so that floating-point error cannot make equal values differ.
    """
    timeline = Timeline.of(purchases)
    cutoff = timeline.cutoff(horizon_days)

    def aggregate_as_of(day: int | None, is_training: bool) -> Column:
        return F.struct(
            *conditional_totals(F.col("txn_date") <= date_from_epoch_day(day)),
            date_from_epoch_day(timeline.latest_through(day)).alias("anchor"),
            F.lit(is_training).alias("is_training"),
        )

    customers = (
        purchases.groupBy("customer_id")
        .agg(
            F.array(
                aggregate_as_of(cutoff, True),
                aggregate_as_of(timeline.cutoff(0), False),
            ).alias("both")
        )
        .select(F.inline("both"))
        .where(F.col("frequency") > 0)
        .select(
            "is_training",
            F.datediff("last_date", "anchor").alias("recency"),
            "frequency",
            F.col("amount").alias("amount_sum"),
            _truncated_mean(F.col("amount"), F.col("frequency")).alias("amount_mean"),
        )
    )
    counts = materialize(
        customers.unpivot("is_training", list(FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.count_if("is_training").alias("then"),
            F.count_if(~F.col("is_training")).alias("now"),
        )
    )
    cumulative_counts = with_running_totals(
        counts,
        ["value"],
        {"training": F.col("then"), "current": F.col("now")},
        within=["feature"],
    )
    cdf_diff = share(F.col("training"), F.col("training_total")) - share(
        F.col("current"), F.col("current_total")
    )
    return (
        cumulative_counts.groupBy("feature")
        .agg(
            F.max("training_total").alias("training_count"),
            F.max("current_total").alias("current_count"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
        .where(F.col("training_count") > 0)
    )

"""Ranked customer segments: top spenders, at-risk customers and missed opportunities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.operators.ranking import with_position
from spendcast.schema import PREDICTIONS, RECENT_DAYS, AT_RISK_THRESHOLD
from spendcast.sources.scratch import materialize


def is_at_risk(
    recent_days: int = RECENT_DAYS, unlikely_below: float = AT_RISK_THRESHOLD
) -> Column:
    """Return a predicate for recent buyers with a low purchase probability. Both thresholds are exclusive."""
    return (F.col("recency") > -recent_days) & (F.col("pred_prob") < unlikely_below)


def rank_by(
    customers: DataFrame, score: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` and ``group_size``, ranking by descending score and then ascending customer ID."""
    return with_position(materialize(customers), [-score, "customer_id"], within)


def top_n_by(
    customers: DataFrame, score: Column, n: int, within: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows per group, using the same ordering as ``rank_by``."""
    # Below this threshold, Spark applies the window group limit in each task before the shuffle.
    if n < int(
        customers.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank_window = Window.partitionBy(*within).orderBy(score.desc(), "customer_id")
        ranked = customers.withColumn("position", F.row_number().over(rank_window))
    else:
        ranked = rank_by(customers, score, within).drop("group_size")
    return ranked.where(F.col("position") <= n).withColumn(
        "position", F.col("position").cast("int")
    )


def segment_lists(
    scored: DataFrame,
    recent_days: int = RECENT_DAYS,
    unlikely_below: float = AT_RISK_THRESHOLD,
) -> DataFrame:
    """Build the full ranked segment lists from scored training rows. A customer can appear in all three.

    ``top_spend`` includes all customers and ``missed_opportunity`` those with exactly zero holdout spend;
    both are ranked by predicted spend. ``at_risk`` is ranked by purchase probability, so the customers
    easiest to retain come first.
    """
    memberships = F.array(
        F.lit("top_spend"),
        F.when(is_at_risk(recent_days, unlikely_below), "at_risk"),
        F.when(F.col("holdout_spend") == 0, "missed_opportunity"),
    )
    members = scored.select(
        F.explode(memberships).alias("segment"), "customer_id", *PREDICTIONS
    )
    score = F.when(F.col("segment") == "at_risk", F.col("pred_prob")).otherwise(
        F.col("pred_spend")
    )
    ranked = rank_by(members.where(F.isnotnull("segment")), score, within=["segment"])
    return ranked.select("segment", "customer_id", "position", *PREDICTIONS)

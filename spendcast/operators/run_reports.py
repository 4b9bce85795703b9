"""Customer lists and model evaluation reports for each stored scoring run.

``scores`` arguments expect the output of ``runs.filter_valid_scores``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.numbers import clamp, integer_divide, share, total
from spendcast.operators.metrics import neg_mae
from spendcast.operators.runs import RUN_KEY, with_activity
from spendcast.operators.segments import top_n_by, is_at_risk, rank_by
from spendcast.schema import PREDICTIONS, RECENT_DAYS, AT_RISK_THRESHOLD
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import broadcast_if_small


def top_spenders(scores: DataFrame, purchases: DataFrame, count: int) -> DataFrame:
    """Return each run's top ``count`` customers by predicted spend, with their actual spend."""
    top_customers = materialize(
        top_n_by(
            scores.dropDuplicates([RUN_KEY, "customer_id"]),
            F.col("pred_spend"),
            count,
            [RUN_KEY],
        )
    )
    customer_ids = broadcast_if_small(
        top_customers.select("customer_id"), top_customers.count()
    )
    return with_activity(
        top_customers, purchases.join(customer_ids, "customer_id", "left_semi")
    ).select(
        RUN_KEY,
        "customer_id",
        "position",
        *PREDICTIONS,
        F.col("actual_spend").cast("double")
    )


def at_risk(
    scores: DataFrame,
    purchases: DataFrame,
    recent_days: int = RECENT_DAYS,
    threshold: float = AT_RISK_THRESHOLD,
) -> DataFrame:
    """Rank each run's recent buyers with a purchase probability below ``threshold``, highest first."""
    low_prob_scores = scores.where(F.col("pred_prob") < threshold)
    at_risk_customers = (
        with_activity(low_prob_scores, purchases, days_after=0, recent_days=recent_days)
        .where(is_at_risk(recent_days, threshold))
        .select(RUN_KEY, "customer_id", "recency", "pred_prob")
    )
    ranked = rank_by(at_risk_customers, F.col("pred_prob"), [RUN_KEY])
    return ranked.select(RUN_KEY, "customer_id", "position", "recency", "pred_prob")


def missed_opportunities(scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank each run's customers with zero net spend over the horizon, highest predicted spend first."""
    zero_spend_customers = (
        with_activity(scores, purchases)
        .where(F.col("actual_spend") == 0)
        .select(
            RUN_KEY,
            "customer_id",
            "pred_spend",
            F.col("active").cast("int").alias("was_active"),
        )
    )
    ranked = rank_by(zero_spend_customers, F.col("pred_spend"), [RUN_KEY])
    return ranked.select(RUN_KEY, "customer_id", "position", "pred_spend", "was_active")


def spend_errors(scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each run's negated mean absolute error, mean predicted spend and mean actual spend."""
    return (
        with_activity(scores, purchases)
        .groupBy(RUN_KEY)
        .agg(
            F.count("*").alias("customer_count"),
            neg_mae(F.col("pred_spend"), F.col("actual_spend").cast("double")).alias(
                "neg_mae"
            ),
            F.avg("pred_spend").alias("mean_predicted"),
            (total("actual_spend") / F.count("*")).alias("mean_actual"),
        )
    )


def calibration(
    scores: DataFrame, purchases: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compare each run's mean predicted probability with the observed purchase rate in equal-width bins."""
    bin_index = F.floor(clamp(F.col("pred_prob") * num_bins, 0.0, num_bins - 1.0)).cast(
        "int"
    )
    return (
        with_activity(scores, purchases)
        .groupBy(RUN_KEY, bin_index.alias("band"))
        .agg(
            F.count("*").alias("customer_count"),
            F.avg("pred_prob").alias("mean_prob"),
            F.avg(F.col("active").cast("int")).alias("active_share"),
        )
    )


def gains_by_decile(scores: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each run's predicted and actual spend by decile of predicted spend."""
    customers = with_activity(scores, purchases).select(
        RUN_KEY, "customer_id", "pred_spend", "actual_spend"
    )
    decile = 1 + integer_divide((F.col("position") - 1) * 10, F.col("group_size")).cast(
        "int"
    )
    deciles = (
        rank_by(customers, F.col("pred_spend"), [RUN_KEY])
        .groupBy(RUN_KEY, decile.alias("decile"))
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("pred_spend").alias("predicted_spend"),
            F.sum("actual_spend").alias("spend"),
        )
    )
    run_window = Window.partitionBy(RUN_KEY)
    return deciles.select(
        RUN_KEY,
        "decile",
        "customer_count",
        "predicted_spend",
        F.col("spend").cast("double").alias("actual_spend"),
        share(
            F.sum("spend").over(run_window.orderBy("decile")),
            F.sum("spend").over(run_window),
        ).alias("cumulative_share"),
    )


def threshold_sweep(
    scores: DataFrame,
    purchases: DataFrame,
    threshold_pcts: Sequence[int] = tuple(range(5, 100, 5)),
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Compute the size, hit rate (precision) and recall of each run's at-risk list at each threshold."""
    min_flagging_threshold = F.coalesce(
        *(F.when(F.col("pred_prob") < pct / 100, pct) for pct in sorted(threshold_pcts))
    )
    counts_by_threshold = (
        with_activity(scores, purchases, recent_days=recent_days)
        .where(F.isnotnull("recency"))
        .groupBy(RUN_KEY, min_flagging_threshold.alias("listed_from"))
        .agg(F.count("*").alias("buyers"), F.count_if(~F.col("active")).alias("lapsed"))
    )
    is_flagged = F.col("listed_from") <= F.col("threshold_pct")
    flagged_count = F.sum(F.when(is_flagged, F.col("buyers")).otherwise(0))
    true_positives = F.sum(F.when(is_flagged, F.col("lapsed")).otherwise(0))
    return (
        counts_by_threshold.withColumn(
            "threshold_pct", F.explode(F.lit(list(threshold_pcts)))
        )
        .groupBy(RUN_KEY, "threshold_pct")
        .agg(
            flagged_count.alias("listed_count"),
            true_positives.alias("lapsed_count"),
            share(true_positives, flagged_count).alias("hit_rate"),
            share(true_positives, F.sum("lapsed")).alias("recall"),
        )
    )

"""Stored scoring runs, enriched with customer activity before and after the cutoff.

A run is identified by its ``cutoff_date``. Purchases are mapped to runs through a small calendar
lookup of each run's relevant dates, which turns a range join into an equi-join. They are then unioned
with the scores and aggregated once, which also deduplicates the scores and avoids join skew from
high-volume customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import date_from_epoch_day
from spendcast.functions.numbers import is_finite
from spendcast.operators.timeline import Timeline
from spendcast.schema import HORIZON_DAYS, PREDICTIONS, AT_RISK_THRESHOLD
from spendcast.sources.tables import create_lookup_df

RUN_KEY = "cutoff_date"


def filter_valid_scores(past_scores: DataFrame) -> DataFrame:
    """Return score rows where both predictions are finite. Duplicates are not removed."""
    valid_scores = past_scores.where(is_finite("pred_spend") & is_finite("pred_prob"))
    return valid_scores.select(RUN_KEY, "customer_id", *PREDICTIONS)


def with_activity(
    scores: DataFrame,
    purchases: DataFrame,
    *,
    days_after: int = HORIZON_DAYS,
    recent_days: int = 0,
) -> DataFrame:
    """Return one row per run and scored customer, with their purchase activity around the cutoff.

    ``active`` and ``actual_spend`` (an exact decimal) cover the ``days_after`` days following the cutoff.
    ``recency`` is defined as in the training table, but is null unless greater than ``-recent_days``.
    """
    cutoffs = Timeline.of(scores, RUN_KEY).days
    calendar = [
        (cutoff, day, None)
        for cutoff in cutoffs
        for day in range(cutoff + 1, cutoff + days_after + 1)
    ]
    if recent_days:
        timeline = Timeline.of(purchases)
        for cutoff in cutoffs:
            anchor_day = timeline.latest_through(cutoff)
            if anchor_day is not None:
                calendar += [
                    (cutoff, day, day - anchor_day)
                    for day in timeline.between(anchor_day - recent_days, anchor_day)
                ]

    days = [day for _, day, _ in calendar]
    is_outcome = F.isnull("recency")
    activity = (
        purchases.where(
            F.col("txn_date").between(
                date_from_epoch_day(min(days, default=0)),
                date_from_epoch_day(max(days, default=0)),
            )
        )
        .join(
            create_lookup_df(
                scores.sparkSession,
                calendar,
                f"{RUN_KEY} date, txn_date date, recency int",
            ),
            "txn_date",
        )
        .select(
            RUN_KEY,
            "customer_id",
            "recency",
            is_outcome.alias("active"),
            F.when(is_outcome, F.col("amount")).alias("amount"),
        )
    )
    passthrough_columns = [
        name for name in scores.columns if name not in (RUN_KEY, "customer_id")
    ]
    return (
        scores.withColumns({"scored": F.lit(True), "active": F.lit(False)})
        .unionByName(activity, allowMissingColumns=True)
        .groupBy(RUN_KEY, "customer_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*passthrough_columns, "scored", "active")
            ),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("actual_spend"),
            F.max("recency").cast("double").alias("recency"),
        )
        .where("scored")
        .drop("scored")
    )


def risk_migration(
    scores: DataFrame, threshold: float = AT_RISK_THRESHOLD
) -> DataFrame:
    """Count customer transitions between the unlikely, likely and unscored states across consecutive runs."""
    cutoffs = Timeline.of(scores, RUN_KEY).days
    run_pairs = create_lookup_df(
        scores.sparkSession,
        [(cutoff, *pair) for pair in zip(cutoffs, cutoffs[1:]) for cutoff in pair],
        f"{RUN_KEY} date, from_cutoff date, to_cutoff date",
    )

    def classify_risk(prefix: str):
        is_unlikely = F.max(
            F.when(
                F.col(RUN_KEY) == F.col(f"{prefix}_cutoff"),
                F.col("pred_prob") < threshold,
            )
        )
        return (
            F.when(is_unlikely, "unlikely")
            .when(~is_unlikely, "likely")
            .otherwise("unscored")
            .alias(f"{prefix}_state")
        )

    return (
        scores.join(run_pairs, RUN_KEY)
        .groupBy("from_cutoff", "to_cutoff", "customer_id")
        .agg(classify_risk("from"), classify_risk("to"))
        .groupBy("from_cutoff", "from_state", "to_state", "to_cutoff")
        .agg(F.count("*").alias("customer_count"))
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each customer's scores from the latest run that scored them."""
    return scores.groupBy("customer_id").agg(
        F.max(RUN_KEY).alias(RUN_KEY),
        *(F.max_by(name, RUN_KEY).alias(name) for name in PREDICTIONS),
    )

"""Model evaluation metrics, computed per group of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.numbers import clamp, share
from spendcast.operators.ranking import with_running_totals
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import broadcast_if_small


def neg_mae(predicted: Column, actual: Column) -> Column:
    """Build a mean absolute error aggregate, negated so that higher is better."""
    return 0 - F.avg(F.abs(predicted - actual))


def _class_counts(active: Column) -> list[Column]:
    return [F.count_if(active).alias("active"), F.count_if(~active).alias("inactive")]


def _pair_fraction(pair_count: Column) -> Column:
    return share(F.sum(pair_count), F.sum("active").cast("double") * F.sum("inactive"))


def _auc_aggregates() -> list[Column]:
    """Build AUC aggregates over groups of tied scores, given the inclusive running total ``inactive_so_far``."""
    concordant_pairs = F.col("active") * (
        F.col("inactive_so_far") - F.col("inactive") / 2
    )
    return [
        F.sum("active").alias("active_count"),
        F.sum("inactive").alias("inactive_count"),
        _pair_fraction(concordant_pairs).alias("auc"),
    ]


def roc_auc(
    rows: DataFrame, score: Column, active: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``active_count``, ``inactive_count`` and the exact area under the ROC curve, ``auc``.

    AUC is the fraction of active-inactive pairs that the score ranks correctly, with ties counting
    as half. It is null unless both classes are present. Pairs are counted without enumerating them.
    """
    counts_by_score = materialize(
        rows.groupBy(*by, score.alias("score")).agg(*_class_counts(active))
    )
    ranked = with_running_totals(
        counts_by_score, ["score"], {"inactive_so_far": F.col("inactive")}, within=by
    )
    return ranked.groupBy(*by).agg(*_auc_aggregates())


def approx_roc_auc(
    rows: DataFrame,
    probability: Column,
    active: Column,
    by: Sequence[str],
    tolerance: float = 0.002,
    bins: int = 4096,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance``, using a histogram instead of a sort.

    Only pairs with different scores in the same bin can be misranked, which bounds the error.
    Groups whose error bound exceeds ``tolerance`` fall back to the exact AUC.
    """
    histogram = rows.groupBy(
        *by, F.floor(clamp(probability, 0.0, 1.0) * bins).alias("bin")
    ).agg(
        *_class_counts(active), (F.min(probability) < F.max(probability)).alias("mixed")
    )
    max_pair_error = F.when(F.col("mixed"), F.col("active") * (F.col("inactive") / 2))
    estimates = materialize(
        histogram.withColumn(
            "inactive_so_far",
            F.sum("inactive").over(Window.partitionBy(*by).orderBy("bin")),
        )
        .groupBy(*by)
        .agg(
            *_auc_aggregates(),
            F.coalesce(_pair_fraction(max_pair_error) <= tolerance, F.lit(True)).alias(
                "close"
            )
        )
    )
    accepted_estimates = estimates.where("close").drop("close")
    fallback_groups = estimates.where(~F.col("close")).select(*by)
    fallback_count = fallback_groups.count()
    if fallback_count == 0:
        return accepted_estimates
    fallback_rows = rows.join(
        broadcast_if_small(fallback_groups, fallback_count), list(by), "left_semi"
    )
    return accepted_estimates.unionByName(
        roc_auc(fallback_rows, probability, active, by)
    )

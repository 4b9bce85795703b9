"""Prediction intervals for spend forecasts, using conformal prediction within bands of predicted spend.

Errors are much larger for high spenders than for lapsed customers, so a single interval width would suit neither.
Customers with known outcomes are split into equal-frequency bands by prediction, and each forecast uses the residual
quantiles of its band. Ranks are exact, and no band is ever sorted in a single task.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import add_up, integer_divide
from spendcast.operators.ranking import exact_quantiles, with_running_totals
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import create_lookup_df

BANDS = 10
TAIL_PROBABILITY = 0.05


def with_spend_intervals(
    forecasts: DataFrame,
    calibration: DataFrame,
    miss_per_side: float = TAIL_PROBABILITY,
    bands: int = BANDS,
) -> DataFrame:
    """Add ``band, band_rows, low_spend, high_spend`` to rows with a ``pred_spend``.

    ``calibration`` must have ``pred_spend`` and ``holdout_spend``. A band's intervals are bounded by the ``k``-th
    smallest and largest of its ``m`` residuals, where ``k = floor((m + 1) * miss_per_side)``. For a new customer
    from the same distribution, the miscoverage on each side is at most ``miss_per_side``, provided that the model
    was not fitted on the calibration rows. Bands with too few rows get null bounds, and an empty calibration set
    gives an empty result.
    """
    if not 0 < miss_per_side <= 0.5 or bands < 1:
        raise ValueError(
            "miss_per_side must be above 0 and at most a half, and bands at least 1."
        )
    predicted = F.col("pred_spend")
    error = F.col("error")
    errors = materialize(
        calibration.select(
            predicted, (F.col("holdout_spend") - predicted).alias("error")
        )
    )
    edges = exact_quantiles(errors, ["pred_spend"], bands)["pred_spend"]
    band = add_up(
        [F.lit(0), *((predicted > edge).cast("int") for edge in edges)]
    ).alias("band")

    error_counts = materialize(errors.groupBy(band, error).count())
    ranked = with_running_totals(
        error_counts, [error], {"rank": F.col("count")}, within=["band"]
    )
    band_size = F.col("rank_total")
    tail_prob = Fraction(miss_per_side).limit_denominator()
    k = integer_divide(
        (band_size + 1) * tail_prob.numerator, F.lit(tail_prob.denominator)
    )
    bounds = ranked.groupBy("band").agg(
        F.max(band_size),
        F.min(F.when((k > 0) & (F.col("rank") >= k), error)),
        F.min(F.when(F.col("rank") > band_size - k, error)),
    )
    bound_rows = bounds.collect()
    band_lookup = create_lookup_df(
        calibration.sparkSession,
        bound_rows,
        "band int, band_rows long, low_error double, high_error double",
    )
    return (
        forecasts.where(F.lit(bool(bound_rows)))
        .select("*", band)
        .join(band_lookup, "band", "left")
        .select(
            *forecasts.columns,
            "band",
            F.zeroifnull("band_rows").alias("band_rows"),
            *(
                (predicted + F.col(f"{side}_error")).alias(f"{side}_spend")
                for side in ("low", "high")
            ),
        )
    )

"""Jobs that score customers and form requests with saved models.

They use the release in ``models_dir`` and its horizon, defaulting to the latest models in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from spendcast.models.ranges import BANDS, TAIL_PROBABILITY, with_spend_intervals
from spendcast.models.scoring import (
    predict_requests,
    with_predictions,
    with_formatted_predictions,
)
from spendcast.operators.cohorts import cohort_forecast
from spendcast.operators.features import current_features
from spendcast.operators.requests import range_audit
from spendcast.operators.segments import segment_lists
from spendcast.plans import inputs
from spendcast.schema import (
    FEATURES,
    HORIZON_DAYS,
    PREDICTIONS,
    RECENT_DAYS,
    AT_RISK_THRESHOLD,
)
from spendcast.sources.outputs import OutputFolder


def _score_training(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    training = inputs.training(
        spark, data_dir, inputs.get_horizon_days(spark, models_dir)
    )
    return with_predictions(
        training, *inputs.current_models(spark, data_dir, models_dir)
    )


def _score_current_features(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    features = current_features(inputs.purchases(spark, data_dir))
    return with_predictions(
        features, *inputs.current_models(spark, data_dir, models_dir)
    )


def score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write the training table with both predictions, and return the saved table."""
    return OutputFolder(spark, output_dir).publish(
        "scored_customers", _score_training(spark, data_dir, models_dir)
    )


def customer_segment_lists(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = RECENT_DAYS,
    unlikely_below: float = AT_RISK_THRESHOLD,
    models_dir: str | None = None,
) -> DataFrame:
    """Rank customers within the top-spend, at-risk and missed-opportunity segments."""
    return segment_lists(
        _score_training(spark, data_dir, models_dir), recent_days, unlikely_below
    )


def forward_scores(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Score every customer for the horizon after the last ledger date, using their full purchase history."""
    return _score_current_features(spark, data_dir, models_dir).select(
        "customer_id", "as_of_date", *FEATURES, *PREDICTIONS
    )


def forecast_spend_ranges(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    miss_per_side: float = TAIL_PROBABILITY,
    bands: int = BANDS,
) -> DataFrame:
    """Add a prediction interval to each spend forecast, using residuals of customers with similar predictions.

    Residuals come from the latest holdout, so the intervals are too narrow if the model was trained on it.
    """
    model = inputs.current_models(spark, data_dir, models_dir).spend
    holdout_scores = with_predictions(
        inputs.training(spark, data_dir, inputs.get_horizon_days(spark, models_dir)),
        model,
    )
    forecasts = with_predictions(
        current_features(inputs.purchases(spark, data_dir)), model
    )
    return with_spend_intervals(
        forecasts.select("customer_id", "pred_spend"),
        holdout_scores,
        miss_per_side,
        bands,
    )


def cohort_value_forecast(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Aggregate expected buyers and spend over the forecast horizon by acquisition month."""
    return cohort_forecast(_score_current_features(spark, data_dir, models_dir))


def score_requests(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Score each form request, returning both predictions as numbers and as formatted strings."""
    responses = predict_requests(
        inputs.requests(spark, data_dir),
        inputs.current_models(spark, data_dir, models_dir),
    )
    return with_formatted_predictions(
        responses.select("request_id", "status", *PREDICTIONS)
    )


def request_range_audit(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Count the request feature values that are invalid or outside the training range."""
    return range_audit(
        inputs.requests(spark, data_dir), inputs.training(spark, data_dir, horizon_days)
    )

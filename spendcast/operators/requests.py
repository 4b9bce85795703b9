"""Filtering, validation and monitoring of requests from the scoring form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import all_of, is_finite
from spendcast.schema import FEATURES


def is_submitted() -> Column:
    """Check whether the submit button has been clicked. Every later edit counts as another submission."""
    return F.col("n_clicks") > 0


def has_valid_features() -> Column:
    """Check whether all four features are finite numbers."""
    return all_of(is_finite(name) for name in FEATURES)


def deduplicate_submitted_requests(requests: DataFrame) -> DataFrame:
    """Return submitted requests, deduplicated by ``request_id``."""
    return requests.where(is_submitted()).dropDuplicates(["request_id"])


def hourly_health(submitted_requests: DataFrame) -> DataFrame:
    """Count requests per clock hour: total, invalid, and valid but with positive recency (the wrong sign)."""
    return submitted_requests.groupBy(
        F.to_date("sent_at").alias("sent_date"), F.hour("sent_at").alias("sent_hour")
    ).agg(
        F.count("*").alias("request_count"),
        F.count_if(~has_valid_features()).alias("invalid_count"),
        F.count_if(has_valid_features() & (F.col("recency") > 0)).alias(
            "positive_recency_count"
        ),
    )


def range_audit(submitted_requests: DataFrame, training: DataFrame) -> DataFrame:
    """For each feature, count request values that are invalid, or below, above or within the training range."""
    training_ranges = training.agg(
        F.count("*").alias("rows"),
        *(F.array(F.min(name), F.max(name)).alias(name) for name in FEATURES)
    ).first()

    def audit_feature(name: str) -> Column:
        train_min, train_max = (
            F.lit(bound).cast("double") for bound in training_ranges[name]
        )
        value, is_valid = F.col(name), is_finite(name)
        return F.struct(
            F.lit(name).alias("feature"),
            train_min.alias("train_min"),
            train_max.alias("train_max"),
            F.count_if(~is_valid).alias("unusable_count"),
            F.count_if(is_valid & (value < train_min)).alias("below_count"),
            F.count_if(is_valid & (value > train_max)).alias("above_count"),
            F.count_if(is_valid & value.between(train_min, train_max)).alias(
                "within_count"
            ),
        )

    report = submitted_requests.agg(
        F.array(*map(audit_feature, FEATURES)).alias("features")
    ).select(F.inline("features"))
    return report.where(F.lit(training_ranges["rows"] > 0))

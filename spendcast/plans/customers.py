"""Descriptive customer analytics and segmentation jobs."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.models.clustering import cluster_customers
from spendcast.operators import behaviour, cohorts, sketches
from spendcast.operators.features import current_features
from spendcast.plans import inputs
from spendcast.schema import RECENT_DAYS


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each monthly acquisition cohort."""
    return cohorts.cohort_retention(inputs.purchases(spark, data_dir))


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly buyers and revenue into new, continuing and returning, and count paused customers."""
    return cohorts.monthly_flows(inputs.purchases(spark, data_dir))


def rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return behaviour.rfm_scores(inputs.purchases(spark, data_dir))


def recency_frequency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout repurchase rate and mean spend by recency and frequency bucket."""
    return behaviour.recency_frequency_grid(inputs.training(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-purchase interval statistics and days since last purchase for each repeat customer."""
    return behaviour.purchase_gaps(inputs.purchases(spark, data_dir))


def customer_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5, max_passes: int = 200
) -> DataFrame:
    """Cluster customers with k-means on their current features."""
    return cluster_customers(
        current_features(inputs.purchases(spark, data_dir)),
        clusters,
        max_passes=max_passes,
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, window_days: int = RECENT_DAYS
) -> DataFrame:
    """Estimate the distinct customer count over a trailing window for each day."""
    return sketches.active_customers(inputs.purchases(spark, data_dir), window_days)


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters, such as shared or business accounts, whose purchase volume would skew the models."""
    return sketches.heavy_customers(inputs.purchases(spark, data_dir), min_share)

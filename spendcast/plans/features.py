"""Jobs for feature engineering, label generation, fold assignment and feature monitoring."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import drift, features, folds, sketches, timeline
from spendcast.operators.incremental import FeatureTable
from spendcast.plans import inputs
from spendcast.schema import FEATURES, HORIZON_DAYS, PURCHASE_FIELDS
from spendcast.sources.mapping import orders_as_purchases
from spendcast.sources.replay import arrival_batches
from spendcast.sources.scratch import materialize, new_scratch_path
from spendcast.sources.tables import read_table


def history_holdout_split(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Label each purchase as history or holdout, where the holdout is the last ``horizon_days`` of data."""
    split = timeline.split_at_cutoff(inputs.purchases(spark, data_dir), horizon_days)
    return split.select("seq", "side", "cutoff_date", *PURCHASE_FIELDS)


def holdout_targets(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Aggregate holdout purchases per customer and flag whether each customer has history to train on."""
    return features.holdout_targets(inputs.purchases(spark, data_dir), horizon_days)


def training_table(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build each customer's features as of the cutoff, with labels from the holdout period."""
    return features.training_table(inputs.purchases(spark, data_dir), horizon_days)


def orders_training_table(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the training table from an orders table."""
    return features.training_table(
        orders_as_purchases(read_table(spark, data_dir, "orders")), horizon_days
    )


def rolling_training_tables(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build training rows at rolling cutoffs for backtests and larger training sets."""
    return features.rolling_training_tables(
        inputs.purchases(spark, data_dir), horizon_days
    )


def horizon_comparison(
    spark: SparkSession,
    data_dir: str,
    horizons: tuple[int, ...] = (30, 60, 90, 180, 365),
) -> DataFrame:
    """Compare training set statistics across horizons to help choose a holdout length."""
    return features.compare_horizons(inputs.purchases(spark, data_dir), horizons)


def assign_folds(
    spark: SparkSession, data_dir: str, count: int = folds.FOLDS
) -> DataFrame:
    """Assign training customers to contiguous cross-validation folds."""
    return folds.with_folds(
        materialize(inputs.training(spark, data_dir).select("customer_id")), count
    )


def assign_stratified_folds(
    spark: SparkSession, data_dir: str, count: int = folds.FOLDS
) -> DataFrame:
    """Assign training customers to contiguous cross-validation folds, stratified by ``holdout_active``."""
    customers = materialize(
        inputs.training(spark, data_dir).select("customer_id", "holdout_active")
    )
    return folds.with_stratified_folds(customers, count)


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge purchase files added since the last run into the stored feature table and return the table.

    Rows are split into ``batches`` batches by load time, and committed batches survive an interruption.
    The last batch is then replayed against the reopened table to simulate a retry, which is a no-op.
    """
    table_dir = output_dir or new_scratch_path(spark)
    table = FeatureTable(spark, table_dir)
    pending = table.unconsumed(data_dir)
    *earlier_batches, last_batch = arrival_batches(pending.rows, "loaded_at", batches)
    for batch in earlier_batches:
        table.add(batch)
    table.add(last_batch, pending.files)
    reopened_table = FeatureTable(spark, table_dir)
    reopened_table.add(last_batch)
    return reopened_table.read().select("customer_id", "last_date", *FEATURES)


def late_row_feature_impact(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Find training rows with data leakage from late-arriving purchases loaded after the cutoff date."""
    return features.late_row_impact(inputs.purchases(spark, data_dir), horizon_days)


def feature_drift(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Measure each feature's distribution drift since the training cutoff."""
    return drift.feature_drift(inputs.purchases(spark, data_dir), horizon_days)


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: tuple[int, ...] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles for each training feature."""
    return sketches.feature_quantiles(inputs.training(spark, data_dir), percents)

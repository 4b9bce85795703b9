"""Jobs that build action lists and evaluate predictions from the stored scores of earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.models.logistic import fit_recalibration
from spendcast.operators import metrics, run_reports, runs
from spendcast.operators.incremental import ScoreTable
from spendcast.plans import inputs
from spendcast.schema import RECENT_DAYS, AT_RISK_THRESHOLD
from spendcast.sources.replay import arrival_batches
from spendcast.sources.tables import read_table


def _load_scores_and_purchases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.scores(spark, data_dir), inputs.purchases(spark, data_dir)


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.with_activity(*_load_scores_and_purchases(spark, data_dir))


def top_predicted_spend(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """List each run's top customers by predicted spend, with their actual spend."""
    return run_reports.top_spenders(*_load_scores_and_purchases(spark, data_dir), count)


def at_risk_customers(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = RECENT_DAYS,
    unlikely_below: float = AT_RISK_THRESHOLD,
) -> DataFrame:
    """List each run's recent buyers whose purchase probability is below the at-risk threshold."""
    return run_reports.at_risk(
        *_load_scores_and_purchases(spark, data_dir), recent_days, unlikely_below
    )


def missed_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's customers with zero actual spend, ranked by descending predicted spend."""
    return run_reports.missed_opportunities(
        *_load_scores_and_purchases(spark, data_dir)
    )


def spend_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negative mean absolute error of each run's spend predictions."""
    return run_reports.spend_errors(*_load_scores_and_purchases(spark, data_dir))


def purchase_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each run's purchase probabilities."""
    return metrics.roc_auc(
        _load_outcomes(spark, data_dir),
        F.col("pred_prob"),
        F.col("active"),
        [runs.RUN_KEY],
    )


def approx_purchase_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each run's ROC AUC to within ``tolerance``, without sorting its scores."""
    outcomes = _load_outcomes(spark, data_dir)
    auc_by_run = metrics.approx_roc_auc(
        outcomes, F.col("pred_prob"), F.col("active"), [runs.RUN_KEY], tolerance
    )
    return auc_by_run.withColumnRenamed("auc", "auc_estimate")


def probability_calibration(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Compare each run's predicted probabilities with the observed purchase rate, by probability band."""
    return run_reports.calibration(*_load_scores_and_purchases(spark, data_dir), bands)


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the intercept and slope that recalibrate each run's probabilities."""
    return fit_recalibration(_load_outcomes(spark, data_dir))


def spend_gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative share of actual spend by predicted spend decile."""
    return run_reports.gains_by_decile(*_load_scores_and_purchases(spark, data_dir))


def at_risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, precision and recall of each run's at-risk list across probability thresholds."""
    return run_reports.threshold_sweep(*_load_scores_and_purchases(spark, data_dir))


def risk_migration(
    spark: SparkSession, data_dir: str, unlikely_below: float = AT_RISK_THRESHOLD
) -> DataFrame:
    """Count customer transitions between the unlikely, likely and unscored states across consecutive runs."""
    return runs.risk_migration(inputs.scores(spark, data_dir), unlikely_below)


def latest_scores_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the stored scores in ``saved_at`` order, keeping the latest score per customer."""
    table = ScoreTable(spark, output_dir)
    for batch in arrival_batches(
        read_table(spark, data_dir, "past_scores"), "saved_at", batches
    ):
        table.add(batch)
    return table.read()

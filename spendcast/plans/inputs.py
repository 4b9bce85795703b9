"""Loaders that read job inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.models.serving import load_release, read_settings
from spendcast.models.trees import ModelPair, ModelTables
from spendcast.operators.cleaning import drop_incomplete
from spendcast.operators.features import training_table
from spendcast.operators.requests import deduplicate_submitted_requests
from spendcast.operators.runs import filter_valid_scores
from spendcast.schema import HORIZON_DAYS
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.purchase_log import (
    ingest_log,
    read_ingested_log,
    read_log_files,
    require_valid_dates,
)
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import has_table, read_table


def log_lines(spark: SparkSession, data_dir: str, text_files: str | None) -> DataFrame:
    """Read ``text_files`` (a file name or glob in ``data_dir``) if provided, otherwise the ``purchase_log`` table."""
    if text_files:
        return read_log_files(spark, f"{data_dir}/{text_files}")
    return read_table(spark, data_dir, "purchase_log")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(read_table(spark, data_dir, "purchases"))


def logged_purchases(
    spark: SparkSession, data_dir: str, text_files: str | None, strict: bool = False
) -> DataFrame:
    """Return valid purchases from ``log_lines``, falling back to a previously ingested log in ``data_dir``."""
    if text_files or has_table(spark, data_dir, "purchase_log"):
        return ingest_log(
            log_lines(spark, data_dir, text_files), strict=strict
        ).purchases
    log = read_ingested_log(spark, data_dir)
    if strict:
        require_valid_dates(log.lines)
    return log.purchases


def training(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    return training_table(purchases(spark, data_dir), horizon_days)


def materialized_training(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Materialize the training table for jobs that scan it more than once."""
    return materialize(training(spark, data_dir, horizon_days))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "past_scores"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_submitted_requests(read_table(spark, data_dir, "form_requests"))


def model_tables(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> ModelTables:
    """Read the model tables last published to ``models_dir`` if provided, otherwise those in ``data_dir``."""
    return (
        ModelTables.published(spark, models_dir)
        if models_dir
        else ModelTables.read(spark, data_dir)
    )


def current_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> ModelPair:
    """Load the released models from ``models_dir`` if provided, otherwise the latest models in ``data_dir``."""
    return (
        load_release(spark, models_dir).models
        if models_dir
        else ModelTables.read(spark, data_dir).current()
    )


def get_horizon_days(spark: SparkSession, models_dir: str | None) -> int:
    """Return the forecast horizon from the release settings, defaulting to ``HORIZON_DAYS``."""
    settings = (
        read_settings(OutputFolder(spark, models_dir).current()) if models_dir else {}
    )
    return settings.get("horizon_days", HORIZON_DAYS)

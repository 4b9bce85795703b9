"""Streaming jobs that process all available data in a stored table and return the result.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only the files
added since the last run. To read another source or run continuously, use ``spendcast.streaming``.
Scoring jobs use the release in ``models_dir``, defaulting to the latest models in ``data_dir``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendcast.plans import inputs
from spendcast.session import session_sized_for
from spendcast.sources.replay import MicroBatchConfig, stream_table
from spendcast.sources.scratch import new_scratch_path
from spendcast.sources.tables import read_table
from spendcast.streaming import log, purchases, requests


def _process_new_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str | None,
    pace: MicroBatchConfig,
    start: Callable,
) -> str:
    """Run a streaming query over the table's unprocessed files, and return the output directory."""
    result_dir = output_dir or new_scratch_path(spark)
    if output_dir is None:
        # A one-off run never reuses its state, so size the session for the current table with no headroom.
        spark = session_sized_for(read_table(spark, data_dir, table))
    start(
        stream_table(spark, data_dir, table, result_dir, pace), folder=result_dir
    ).awaitTermination()
    return result_dir


def stream_ingest_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Parse a stream of log lines into the clean purchase table with exactly-once semantics."""
    result_dir = _process_new_files(
        spark, data_dir, "purchase_log", output_dir, pace, log.start_ingest
    )
    return log.read_ingested(spark, result_dir).purchases


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Aggregate monthly revenue from a purchase stream, updating past months as late rows arrive."""
    result_dir = _process_new_files(
        spark, data_dir, "purchases", output_dir, pace, purchases.start_monthly_revenue
    )
    return purchases.read_monthly_revenue(spark, result_dir)


def stream_new_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Count new customers per day from a purchase stream, backdating them if an earlier purchase arrives late."""
    result_dir = _process_new_files(
        spark, data_dir, "purchases", output_dir, pace, purchases.start_new_customers
    )
    return purchases.read_new_customers(spark, result_dir)


def stream_at_risk_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    models_dir: str | None = None,
) -> DataFrame:
    """Maintain the at-risk list from a purchase stream, using the current purchase model."""
    model = inputs.current_models(spark, data_dir, models_dir).purchase
    start = partial(purchases.start_at_risk_list, purchase_model=model)
    return purchases.read_at_risk_list(
        spark, _process_new_files(spark, data_dir, "purchases", output_dir, pace, start)
    )


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Sessionize a purchase stream into periods of continuous activity per customer."""
    result_dir = _process_new_files(
        spark, data_dir, "purchases", output_dir, pace, purchases.start_activity_spells
    )
    return purchases.read_activity_spells(spark, result_dir)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    models_dir: str | None = None,
) -> DataFrame:
    """Score a stream of form requests, deduplicating redelivered requests."""
    start = partial(
        requests.start_answers,
        models=inputs.current_models(spark, data_dir, models_dir),
    )
    return requests.read_answers(
        spark,
        _process_new_files(spark, data_dir, "form_requests", output_dir, pace, start),
    )


def stream_session_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    models_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest response for each form session."""
    start = partial(
        requests.start_session_answers,
        models=inputs.current_models(spark, data_dir, models_dir),
    )
    return requests.read_session_answers(
        spark,
        _process_new_files(spark, data_dir, "form_requests", output_dir, pace, start),
    )


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain hourly counts of form requests and input errors."""
    result_dir = _process_new_files(
        spark, data_dir, "form_requests", output_dir, pace, requests.start_health
    )
    return requests.read_health(spark, result_dir)

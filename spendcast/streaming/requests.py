"""Streaming scoring and monitoring of form requests.

A request may be redelivered at any time, so every request ID stays in Spark's state store. For
long-running streams, keep that state off-heap with the RocksDB state store provider.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.models.scoring import predict_requests
from spendcast.models.trees import ModelPair
from spendcast.operators.requests import hourly_health, is_submitted
from spendcast.schema import FEATURES, PREDICTIONS
from spendcast.streaming import sinks

_RESPONSE_COLUMNS = ("request_id", "status", *PREDICTIONS)


def _deduplicate_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return submitted requests deduplicated by ``request_id``, with their features and ``extra_cols``."""

    # Streaming deduplication has no map-side step, so a heavily duplicated request would skew
    # one task. Deduplicate within each Arrow batch before the shuffle.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
            )

    submitted_df = requests.where(is_submitted()).select(
        "request_id", *extra_cols, *FEATURES
    )
    return submitted_df.mapInArrow(
        deduplicate_batches, submitted_df.schema
    ).dropDuplicates(["request_id"])


def start_answers(
    requests: DataFrame, models: ModelPair, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one response per request. Invalid input is reported in ``status`` instead of failing the query."""
    responses = predict_requests(_deduplicate_requests(requests), models).select(
        *_RESPONSE_COLUMNS
    )
    return sinks.start(sinks.append_to_result(responses, folder), folder, every)


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_appended(
        spark,
        folder,
        "request_id bigint, status string, pred_spend double, pred_prob double",
    )


def _get_latest_responses(sessions: DataFrame) -> DataFrame:
    """Return the latest response for each session, selected by ``request_count``, which increases with every update."""
    latest_df = sessions.groupBy("session_id").agg(
        F.max(F.struct("request_count", *_RESPONSE_COLUMNS)).alias("newest")
    )
    return latest_df.select("session_id", "newest.*")


def start_session_answers(
    requests: DataFrame, models: ModelPair, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the response to each session's latest request. Only updated sessions are scored."""
    updated_sessions = (
        _deduplicate_requests(
            requests.where(F.isnotnull("session_id")), "session_id", "sent_at"
        )
        .groupBy("session_id")
        .agg(
            F.count("*").alias("request_count"),
            F.max(F.struct("sent_at", "request_id", *FEATURES)).alias("latest"),
        )
        .select("session_id", "request_count", "latest.*")
    )
    responses = predict_requests(updated_sessions, models).select(
        "session_id", "request_count", *_RESPONSE_COLUMNS
    )
    sessions_table = sinks.merged_table(
        requests.sparkSession, folder, "sessions", _get_latest_responses
    )
    writer = responses.writeStream.outputMode("update").foreachBatch(
        lambda df, _batch_id: sessions_table.apply(df)
    )
    return sinks.start(writer, folder, every)


def read_session_answers(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.merged_table(spark, folder, "sessions", _get_latest_responses).read()


def start_health(
    requests: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of requests and invalid inputs."""
    writer = hourly_health(
        _deduplicate_requests(requests, "sent_at")
    ).writeStream.outputMode("complete")
    return sinks.start(
        writer.foreachBatch(
            sinks.make_overwrite_batch_fn(requests.sparkSession, folder)
        ),
        folder,
        every,
    )


def read_health(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_overwritten(spark, folder)

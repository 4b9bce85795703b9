"""Streaming ingestion of the raw purchase log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendcast.schema import TABLE_SCHEMAS
from spendcast.sources.purchase_log import (
    PARSED_TABLE,
    IngestedLog,
    prepare_lines_for_storage,
)
from spendcast.streaming import sinks


def start_ingest(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append valid and rejected lines in a single commit. Malformed lines never fail the query."""
    return sinks.start(
        sinks.append_to_result(prepare_lines_for_storage(lines), folder).partitionBy(
            "verdict"
        ),
        folder,
        every,
    )


def read_ingested(spark: SparkSession, folder: str) -> IngestedLog:
    return IngestedLog(sinks.read_appended(spark, folder, TABLE_SCHEMAS[PARSED_TABLE]))

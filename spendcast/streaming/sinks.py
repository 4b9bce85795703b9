"""Helpers for starting streaming queries and writing their results to sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendcast.sources.merged_table import COMPACTION_INTERVAL, MergedTable
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.tables import resolve_hadoop_path

_RESULT = "result"
_CHECKPOINT = "checkpoint"
# Number of result versions to retain, since readers may still be using older ones.
_RETAINED_VERSIONS = 3


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query, triggering every ``trigger_interval``. If unset, process the available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/{_CHECKPOINT}")
        .trigger(**trigger)
        .start()
    )


def pin_bucket_count(
    spark: SparkSession, folder: str, requested: int | None, default: int
) -> int:
    """Return the state bucket count recorded on the first run. Changing it would map keys to the wrong state."""
    if requested is not None and requested < 1:
        raise ValueError("state_buckets must be at least 1.")
    metadata = OutputFolder(spark, f"{folder}/state_buckets")
    if not metadata.versions():
        fs, checkpoint_path = resolve_hadoop_path(spark, f"{folder}/{_CHECKPOINT}")
        if fs.exists(checkpoint_path):
            raise ValueError(
                f"The state in {folder} has no record of its buckets; start anew in another folder."
            )
        with metadata.new_version(label=str(requested or default)):
            pass
    num_buckets = int(metadata.versions()[0].label)
    if requested not in (None, num_buckets):
        raise ValueError(
            f"The state in {folder} is kept in {num_buckets} buckets, which cannot change."
        )
    return num_buckets


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_to_result(rows: DataFrame, folder: str) -> DataStreamWriter:
    """Return an exactly-once Parquet append writer; Spark's file sink tracks committed files in its metadata log."""
    return rows.writeStream.format("parquet").option("path", f"{folder}/{_RESULT}")


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{_RESULT}")


def make_overwrite_batch_fn(
    spark: SparkSession, folder: str
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` function that overwrites the stored result."""
    output = OutputFolder(spark, f"{folder}/{_RESULT}")

    def overwrite_batch(rows: DataFrame, _batch_id: int) -> None:
        output.publish(_RESULT, rows)
        output.discard_own_versions(keep=_RETAINED_VERSIONS)

    return overwrite_batch


def read_overwritten(spark: SparkSession, folder: str) -> DataFrame:
    return OutputFolder(spark, f"{folder}/{_RESULT}").current().read(_RESULT)


def merged_table(
    spark: SparkSession,
    folder: str,
    name: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> MergedTable:
    """Return a table that micro-batches append to, with periodic compaction."""
    return MergedTable(spark, f"{folder}/{name}", merge_fn, COMPACTION_INTERVAL)

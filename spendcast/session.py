"""SparkSession setup and tuning, and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Lets Spark delete a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Arrow buffers grow by doubling, so keep the batch size just below a power of two.
ARROW_BATCH_BYTES = 4_000_000


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and on the configured master otherwise."""
    builder = SparkSession.builder.appName("spendcast").config(map=SPARK_CONF)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at a few megabytes, unless a limit is already configured.

    Spark's defaults let a batch of strings reach 64 MB, and every task holds several off-heap copies of it.
    The setting is read at execution time, so it is not restored. A row larger than the limit is never split.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, ARROW_BATCH_BYTES)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def session_sized_for(df: DataFrame) -> SparkSession:
    """Return the session of ``df``, or a copy with fewer shuffle partitions if it has more than ``df`` needs.

    Adaptive query execution coalesces partitions for batch queries, but not for stateful streaming queries.
    """
    spark = df.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    if shuffle_partitions(spark) <= max_partitions:
        return spark
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": max_partitions}
    ).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 10,
) -> list[Result]:
    """Call ``func`` on each item in a thread pool, so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)

"""Materialization of intermediate results in the shared checkpoint folder, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendcast.sources.tables import broadcast_if_small, resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="spendcast-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/spendcast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint to avoid recomputation when they are reused."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as a Parquet table under the scratch root, and clean up the upstream shuffle files.

    Unlike a checkpoint, the table is compressed and supports column pruning, which benefits wide rows.
    It is deleted when the application exits. Any ``partition_by`` columns come last in the result.
    """
    return _materialize_at(rows, new_scratch_path(rows.sparkSession), partition_by)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, but delete the table when the block exits. Intended for large, short-lived tables."""
    path = new_scratch_path(rows.sparkSession)
    try:
        yield _materialize_at(rows, path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for a join, adding a broadcast hint if its row count is small enough.

    Larger tables feed a shuffle join directly from their files, so that Spark can split skewed partitions.
    """
    lookup_df = stored(rows)
    return broadcast_if_small(lookup_df, lookup_df.count())


def _materialize_at(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.partitionBy(*partition_by).parquet(path)
    finally:
        # With concurrent writes, only the one that enabled shuffle cleanup disables it again.
        if previous_value == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)

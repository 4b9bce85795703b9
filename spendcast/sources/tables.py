"""Helpers for reading tables from a data folder and building small DataFrames from Python values."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.schema import TABLE_SCHEMAS

MAX_BROADCAST_ROWS = 500_000


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, table_path(folder, name))
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, using the table's declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(folder, name))


def to_arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    """Convert tuples to an Arrow table. Dates may be given as days since 1970-01-01."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so the optimizer knows its size and no Python worker is needed."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count``, an upper bound, is within ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a lookup DataFrame from tuples, with a broadcast hint if it is small enough."""
    return broadcast_if_small(create_small_df(spark, rows, schema), len(rows))

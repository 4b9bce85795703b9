"""Manifest-based discovery of the files in a table that a job has not processed yet."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.sources.tables import (
    resolve_hadoop_path,
    read_table,
    create_small_df,
    table_path,
)

# Size and modification time are part of the key, so a file overwritten in place counts as new.
MANIFEST_SCHEMA = "path string, bytes bigint, modified_millis bigint"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class FileBatch(NamedTuple):
    """The rows read from a set of files, and the manifest entries for those files."""

    rows: DataFrame
    files: DataFrame


def unconsumed(folder: str, name: str, manifest: DataFrame) -> FileBatch:
    """Read the table's files that are not listed in ``manifest``. No other file is opened.

    Their paths are collected to the driver, which uses no more memory than Spark's file listing for any table scan.
    """
    spark = manifest.sparkSession
    path = table_path(folder, name)
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", F.unix_millis("modificationTime"))
    )
    new_files = (
        listing.toDF(*manifest.columns)
        .join(manifest, manifest.columns, "left_anti")
        .collect()
    )
    df = read_table(spark, folder, name)
    new_entries = create_small_df(spark, new_files, MANIFEST_SCHEMA)
    if not new_files:
        return FileBatch(df.limit(0), new_entries)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.getFileStatus(hadoop_path).isDirectory():
        return FileBatch(df, new_entries)
    # Set basePath to preserve the partition columns encoded in directory names.
    reader = spark.read.schema(df.schema).option("basePath", path)
    return FileBatch(
        reader.parquet(
            *(_GLOB_CHARACTER.sub(r"\\\g<0>", file.path) for file in new_files)
        ),
        new_entries,
    )

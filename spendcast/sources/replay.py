"""Replay of a stored table in batches for incremental jobs, as in a backfill."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.dates import moment_of
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.tables import read_table, table_path


def compute_period_ends(
    df: DataFrame, arrival_col: str, num_periods: int
) -> list[datetime]:
    """Split the arrival time range into equal periods and return the end timestamp of each."""
    start, end, null_count = df.agg(
        F.min(arrival_col), F.max(arrival_col), F.count_if(F.isnull(arrival_col))
    ).first()
    if null_count:
        raise ValueError(
            f"{null_count} rows have no {arrival_col}, and would fall into no period."
        )
    if start is None:
        return [datetime.min]
    return [
        start + (end - start) * period / num_periods
        for period in range(1, num_periods + 1)
    ]


def arrival_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Yield one batch per arrival period, oldest first. Each is a range filter, which allows file skipping."""
    for period_end in map(moment_of, compute_period_ends(df, arrival_col, num_batches)):
        yield df.where(F.col(arrival_col) <= period_end)
        df = df.where(F.col(arrival_col) > period_end)


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch sizing: ``files_per_batch`` files each, or fewer if needed to produce ``min_batches`` batches."""

    files_per_batch: int = 1000
    min_batches: int = 3

    def __post_init__(self):
        if min(self.files_per_batch, self.min_batches) < 1:
            raise ValueError(
                "A stream needs at least one batch, and a batch at least one file."
            )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    job_dir: str,
    config: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Read a table, and the files added to it later, as a stream that can be resumed from ``job_dir``.

    Micro-batches consume whole files. If the table has fewer than ``config.min_batches`` files on the
    job's first run, they are split into smaller files, which are saved in ``job_dir`` and streamed instead.
    """
    df = read_table(spark, folder, name)

    def read_stream(path: str) -> DataFrame:
        file_count = len(spark.read.schema(df.schema).parquet(path).inputFiles())
        files_per_batch = min(
            config.files_per_batch, max(1, file_count // config.min_batches)
        )
        return (
            spark.readStream.schema(df.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )

    staging_folder = OutputFolder(spark, f"{job_dir}/first_files")
    file_name = F.col("_metadata.file_name")
    if not staging_folder.versions():
        with staging_folder.new_version() as version:
            if len(df.inputFiles()) < config.min_batches:
                version.write("cut_files", df.select(file_name).distinct())
                writer = df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / config.min_batches)
                )
                writer.parquet(table_path(version.path, "pieces"))

    # Use a glob pattern so that the path is also accepted when the table is a single file.
    source_df, version = (
        read_stream(table_path(folder, f"{{{name}}}")),
        staging_folder.current(),
    )
    if not version.has("pieces"):
        return source_df
    replaced_files = [row.file_name for row in version.read("cut_files").collect()]
    return read_stream(table_path(version.path, "pieces")).unionByName(
        source_df.where(~file_name.isin(replaced_files))
    )

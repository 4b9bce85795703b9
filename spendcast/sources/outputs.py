"""Versioned output folders whose tables are replaced atomically.

Overwriting a Parquet table in place deletes it before its replacement is complete. Instead, every
write goes to a new numbered subfolder that becomes visible to readers once its commit marker exists::

    <folder>/00000001/scores.parquet
    <folder>/00000001/_PUBLISHED
    <folder>/00000002/scores.parquet      (still being written, or left by a killed job)

Concurrent readers and writers are supported. Each writer reserves a unique version number, and the
highest published number is the current version.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from spendcast.sources.scratch import new_scratch_path
from spendcast.sources.tables import (
    has_table,
    resolve_hadoop_path,
    read_table,
    table_path,
)

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_DIGITS = 8


@dataclass(frozen=True)
class Version:
    """A set of tables published together. Its ``path`` has the same layout as a data folder."""

    spark: SparkSession
    path: str
    number: int
    label: str

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        path = table_path(self.path, name)
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def has(self, name: str) -> bool:
        return has_table(self.spark, self.path, name)


class OutputFolder:
    """Manages the versions under ``path`` on any Hadoop file system. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark)).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, _ = resolve_hadoop_path(spark, self.path)
        self._written: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return [
            self._version(marker.getParent().getName())
            for marker in self._find(f"/{_COMMIT_MARKER}")
        ]

    def current(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return versions[-1]

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the paths of all published versions except the latest ``keep``, for a retention job to delete."""
        return [version.path for version in self.versions()[: -max(keep, 1)]]

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[Version]:
        """Yield an empty version. Publish it if the block succeeds, and roll it back if the block raises."""
        version = self._reserve(label)
        try:
            yield version
        except Exception:
            self._files.delete(self._hadoop_path(version.path), True)
            raise
        self._files.create(
            self._hadoop_path(f"{version.path}/{_COMMIT_MARKER}"), False
        ).close()
        self._written.append(version)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a new version containing a single table, and return a DataFrame backed by its files."""
        with self.new_version() as version:
            return version.write(name, df)

    def discard_own_versions(self, keep: int) -> None:
        """Delete the versions written by this instance, except the latest ``keep``.

        Versions from earlier runs are never deleted.
        """
        while len(self._written) > max(keep, 1):
            path = self._written.pop(0).path
            self._files.delete(self._hadoop_path(f"{path}/{_COMMIT_MARKER}"), False)
            self._files.delete(self._hadoop_path(path), True)

    def _reserve(self, label: str) -> Version:
        """Create the folder for the next unused version number while holding an exclusive lock file for it."""
        for number in count(max(self._numbers(), default=0) + 1):
            name = f"{number:0{_VERSION_DIGITS}d}"
            lock_path = self._hadoop_path(f"{self.path}/_claim_{name}")
            if not self._create_exclusively(lock_path):
                continue
            try:
                if number not in self._numbers():
                    version = self._version(f"{name}_{label}" if label else name)
                    self._files.mkdirs(self._hadoop_path(version.path))
                    return version
            finally:
                self._files.delete(lock_path, False)

    def _create_exclusively(self, path) -> bool:
        self._files.mkdirs(path.getParent())
        if (
            parent_uri := self._files.resolvePath(path.getParent()).toUri()
        ).getScheme() == "file":
            # Hadoop's local file system uses a non-atomic check-then-create, so two writers could both succeed.
            return self.spark._jvm.java.io.File(
                parent_uri.getPath(), path.getName()
            ).createNewFile()
        try:
            self._files.create(path, False).close()
        except Py4JJavaError as error:
            if "Already" in error.java_exception.toString() or self._files.exists(path):
                return False
            raise
        return True

    def _numbers(self) -> set[int]:
        return {self._version(folder.getName()).number for folder in self._find("")}

    def _find(self, suffix: str) -> list:
        pattern = self._hadoop_path(f"{self.path}/{'[0-9]' * _VERSION_DIGITS}*{suffix}")
        return sorted(
            (status.getPath() for status in self._files.globStatus(pattern) or ()),
            key=str,
        )

    def _version(self, name: str) -> Version:
        return Version(
            self.spark,
            f"{self.path}/{name}",
            int(name[:_VERSION_DIGITS]),
            name[_VERSION_DIGITS + 1 :],
        )

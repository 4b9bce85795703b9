"""A merge-on-read table with periodic compaction."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendcast.sources.outputs import OutputFolder, Version
from spendcast.sources.tables import table_path

# Number of batches between compactions of per-customer and per-session tables.
COMPACTION_INTERVAL = 16

_TABLE = "rows"
_SNAPSHOT = "whole"
_CHANGES = "changes"

MergeFn = Callable[[DataFrame], DataFrame]


class ConcurrentMergeError(RuntimeError):
    """Another writer committed a batch concurrently. This batch was not applied and can be retried."""


class MergedTable:
    """Maintains ``merge_fn(all batches so far)`` in an output folder, without retaining the batch history.

    ``merge_fn`` reduces rows to one per key and preserves the schema. It must be associative and
    commutative, like sum, min and max. ``side_tables`` maps the names of additional tables to their
    merge functions. They are committed atomically with the main table.

    Every ``rewrite_every``-th batch compacts the table into a full snapshot. Other batches are written as
    deltas and merged on read, so frequent small batches stay cheap. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        merge_fn: MergeFn,
        rewrite_every: int = 1,
        side_tables: Mapping[str, MergeFn] | None = None,
    ):
        self.folder = OutputFolder(spark, path)
        self._merges = {_TABLE: merge_fn, **(side_tables or {})}
        self._rewrite_every = rewrite_every
        self._schemas = {}

    def apply(
        self,
        batch_df: DataFrame,
        batch_id: int | None = None,
        **side_batches: DataFrame,
    ) -> None:
        """Atomically merge ``batch_df`` into the main table and ``side_batches`` into the side tables.

        If the merge is not idempotent, pass increasing batch IDs to avoid double counting: a batch
        whose ID is not greater than the last one applied is skipped.
        """
        active_versions = self._parts()
        last_batch_id = self.last_batch_no()
        if batch_id is not None and batch_id <= last_batch_id:
            return
        should_compact = (
            not active_versions or len(active_versions) >= self._rewrite_every
        )
        label = f"{_SNAPSHOT if should_compact else _CHANGES}_{last_batch_id if batch_id is None else batch_id}"
        with self.folder.new_version(label) as version:
            for name, merge_fn in self._merges.items():
                df = batch_df if name == _TABLE else side_batches[name]
                if should_compact:
                    df = merge_fn(
                        self._read(active_versions, name).unionByName(df)
                        if active_versions
                        else df
                    )
                self._schemas[name] = version.write(name, df).schema
            if self._parts() != active_versions:
                raise ConcurrentMergeError(
                    f"Another writer has changed {self.folder.path}; apply this batch again."
                )
        if should_compact:
            # Retain the previous snapshot and its deltas for in-flight readers.
            self.folder.discard_own_versions(keep=len(active_versions) + 1)

    def last_batch_no(self) -> int:
        """Return the highest batch ID applied so far, or -1 if there is none."""
        versions = self.folder.versions()
        return int(versions[-1].label.split("_")[1]) if versions else -1

    def read(self) -> DataFrame:
        versions = self._parts()
        return (
            self._read(versions)
            if len(versions) == 1
            else self._merges[_TABLE](self._read(versions))
        )

    def read_unmerged(self, name: str = _TABLE) -> DataFrame:
        """Return the unmerged rows, possibly several per key, for callers that filter or aggregate them anyway."""
        return self._read(self._parts(), name)

    def _parts(self) -> list[Version]:
        versions = self.folder.versions()
        snapshot_indices = [
            index
            for index, version in enumerate(versions)
            if version.label.startswith(_SNAPSHOT)
        ]
        return versions[snapshot_indices[-1] :] if snapshot_indices else []

    def _read(self, versions: list[Version], name: str = _TABLE) -> DataFrame:
        if not versions:
            raise FileNotFoundError(
                f"No batch has been merged into {self.folder.path}."
            )
        reader = self.folder.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(*(table_path(version.path, name) for version in versions))

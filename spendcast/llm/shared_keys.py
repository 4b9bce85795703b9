"""Find hash keys shared by multiple items when the vast majority of keys are unique.

Entries are shuffled as packed arrays rather than as individual rows. A key that a task already sees on two
items is resolved map-side and sends only one entry to its own bucket, so hot keys do not cause skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import Ragged, run_offsets, iter_sorted_groups
from spendcast.llm.tokens import mix64
from spendcast.session import shuffle_partitions

ENTRY_DTYPE = np.dtype([("key", np.uint64), ("id", np.uint64)])

_ENTRIES_AT_ONCE = 2**20
_BUCKETS_PER_PARTITION = 4
_SETTLED_PER_ROW = 1024


def entries(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Pair 64-bit keys with their 64-bit item ids. The keys must be uniformly distributed hashes."""
    return (
        np.column_stack([keys.view(np.uint64), ids.view(np.uint64)])
        .view(ENTRY_DTYPE)
        .ravel()
    )


def find_shared_keys(
    df: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    entry_count: int,
) -> DataFrame:
    """Return ``key, id`` for every entry whose key also occurs with another id. The result may contain duplicates.

    ``extract_entries`` converts a task's batches into ``entries`` arrays. ``entry_count`` is the estimated
    total across all tasks.
    """
    min_partitions = math.ceil(
        entry_count / (_BUCKETS_PER_PARTITION * _ENTRIES_AT_ONCE)
    )
    num_partitions = max(shuffle_partitions(df.sparkSession), min_partitions)
    num_buckets = _BUCKETS_PER_PARTITION * num_partitions

    def build_batch(
        bucket_ids: np.ndarray, is_resolved: bool, packed: Ragged
    ) -> pa.RecordBatch:
        flags = np.full(len(bucket_ids), is_resolved)
        return pa.record_batch(
            {
                "bucket": bucket_ids.view(np.int64),
                "settled": flags,
                "entries": packed.to_binary(),
            }
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_arrays(extract_entries(batches)):
            first_entries, shared = _find_first_and_shared_entries(chunk)
            bucket_ids = (first_entries["key"] >> 32) * num_buckets >> 32
            offsets = run_offsets(bucket_ids)
            yield build_batch(
                bucket_ids[offsets[:-1]], False, Ragged(first_entries, offsets)
            )
            offsets = np.append(
                np.arange(0, len(shared), _SETTLED_PER_ROW), len(shared)
            )
            row_heads = shared[offsets[:-1]]
            yield build_batch(
                mix64(row_heads["key"] + row_heads["id"]) % num_buckets,
                True,
                Ragged(shared, offsets),
            )

    def match_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in iter_sorted_groups(batches, "bucket"):
            packed = Ragged.of_bytes(bucket["entries"])
            bucket_entries = packed.values.view(ENTRY_DTYPE)
            is_resolved = np.repeat(
                bucket["settled"].to_numpy(zero_copy_only=False),
                packed.lengths // ENTRY_DTYPE.itemsize,
            )
            shared = np.concatenate(
                [
                    bucket_entries[is_resolved],
                    _find_first_and_shared_entries(bucket_entries[~is_resolved])[1],
                ]
            )
            yield pa.record_batch(
                {name: shared[name].astype(np.int64) for name in ENTRY_DTYPE.names}
            )

    bucketed_df = df.mapInArrow(
        assign_buckets, "bucket long, settled boolean, entries binary"
    )
    # Assign partition ids directly, since hash partitioning so few buckets would cause skew.
    partitioned_df = bucketed_df.repartitionById(
        num_partitions, (F.col("bucket") % num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("bucket").mapInArrow(
        match_keys, "key long, id long"
    )


def _coalesce_arrays(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= _ENTRIES_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _find_first_and_shared_entries(
    unsorted_entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per key, sorted by key, and the distinct entries of keys that have multiple ids."""
    sorted_entries = unsorted_entries.take(np.argsort(unsorted_entries["key"]))
    offsets = run_offsets(sorted_entries["key"])
    first_entries = sorted_entries.take(offsets[:-1])
    lengths = np.diff(offsets)
    id_differs = Ragged(
        sorted_entries["id"] != np.repeat(first_entries["id"], lengths), offsets
    )
    shared = sorted_entries[np.repeat(id_differs.sums() > 0, lengths)]
    shared = shared.take(np.lexsort([shared["id"], shared["key"]]))
    return first_entries, shared.take(run_offsets(shared)[:-1])

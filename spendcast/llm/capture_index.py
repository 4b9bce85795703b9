"""Build a capture index ordered by URL key and timestamp using an external merge sort.

Each task sorts its captures into runs. The runs are range partitioned on keys sampled from all captures, and the
segments of each range are merged with a loser tree. If the number of ranges exceeds the fan-out, this takes multiple
passes: coarse ranges are merged into new runs, which are then split further. The sampled boundaries stay in a table,
and each run is joined only to those it needs. Boundaries use the full sort key, so a hot URL spans multiple ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import integer_divide
from spendcast.llm.arrays import run_offsets, expand_spans
from spendcast.operators.ranking import with_position, with_running_totals
from spendcast.session import shuffle_partitions
from spendcast.sources.scratch import stored, stored_briefly, materialize_lookup
from spendcast.sources.tables import broadcast_if_small

# The record id breaks ties independently of storage location; file and offset guarantee a total order.
ORDER = ("url_key", "timestamp", "record_id", "file", "offset")
RUN_ROWS = 100_000
FAN_OUT = 1024

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16


class LoserTree:
    """K-way merge of sorted runs, with one comparison per item per level. Internal nodes store the losing run."""

    def __init__(self, runs: Sequence[Iterable]):
        self._runs = [iter(run) for run in runs] or [iter(())]
        self._heads = [next(run, None) for run in self._runs]
        num_runs = len(self._runs)
        winners = [*[0] * num_runs, *range(num_runs)]
        self._losers = [0] * num_runs
        for node in range(num_runs - 1, 0, -1):
            left = winners[2 * node]
            right = winners[2 * node + 1]
            winners[node], self._losers[node] = (
                (right, left) if self._beats(right, left) else (left, right)
            )
        self._winner = winners[1]

    def __iter__(self) -> Iterator:
        while (item := self._heads[self._winner]) is not None:
            yield item
            winner = self._winner
            self._heads[winner] = next(self._runs[winner], None)
            node = (len(self._runs) + winner) // 2
            while node:
                if self._beats(self._losers[node], winner):
                    winner, self._losers[node] = self._losers[node], winner
                node //= 2
            self._winner = winner

    def _beats(self, left: int, right: int) -> bool:
        left_head = self._heads[left]
        right_head = self._heads[right]
        return left_head is not None and (right_head is None or left_head < right_head)


def build_capture_index(
    captures_df: DataFrame, run_rows: int = RUN_ROWS, fan_out: int = FAN_OUT
) -> DataFrame:
    """Add a global row number ``position`` and a per-URL row number ``capture_no`` to ``read_archives`` output.

    Both are 1-based and ordered by URL key, timestamp, record id (if the column exists), file and offset.
    A task buffers about ``run_rows`` captures and splits a run into at most ``fan_out`` segments; neither setting
    affects the result. Null keys and timestamps sort first, as empty strings, and duplicate rows get consecutive
    positions. Existing ``position`` and ``capture_no`` columns are replaced; all others are preserved. Empty input
    produces empty output.
    """
    if run_rows < 1 or fan_out < 2:
        raise ValueError("run_rows must be at least 1, and fan_out at least 2.")
    columns = captures_df.drop("position", "capture_no").columns
    key_cols = {name: F.col(name) for name in ORDER} | (
        {} if "record_id" in columns else {"record_id": F.lit("")}
    )
    sort_keys = (
        F.coalesce(col, F.lit(0 if name == "offset" else "")).alias(name)
        for name, col in key_cols.items()
    )
    capture = F.struct(*(f"`{name}`" for name in columns)).alias("capture")
    with stored_briefly(captures_df.select(*sort_keys, capture)) as keyed_df:
        merged_df = stored(_merge_sort_captures(keyed_df, run_rows, fan_out))
    is_first_url_in_range = F.col("line") == F.col("capture_no")
    return merged_df.join(_compute_range_offsets(merged_df), "range").select(
        "capture.*",
        (F.col("lines_before") + F.col("line")).alias("position"),
        (
            F.when(is_first_url_in_range, F.col("captures_before")).otherwise(0)
            + F.col("capture_no")
        ).alias("capture_no"),
    )


def _merge_sort_captures(keyed_df: DataFrame, run_rows: int, fan_out: int) -> DataFrame:
    """Sort captures and assign each a ``range``, with ``line`` and ``capture_no`` numbered within that range."""
    row_count = keyed_df.count()
    min_ranges = min(
        _RANGES_PER_PARTITION * shuffle_partitions(keyed_df.sparkSession), fan_out
    )
    num_ranges = max(min_ranges, math.ceil(row_count / run_rows))
    boundaries_df = _sample_range_boundaries(keyed_df, row_count, num_ranges)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, run_rows):
            yield _split_run_by_range(
                batch.sort_by([(name, "ascending") for name in ORDER]),
                np.zeros(len(batch), int),
            )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            run = pa.RecordBatch.from_struct_array(row["run"].values)
            bounds = sorted(
                tuple(bound.values()) for bound in row["bounds"].as_py() or ()
            )
            subrange_ids = np.array(
                [bisect_right(bounds, key) for key in _sort_keys(run)]
            )
            yield _split_run_by_range(
                run, row["range"].as_py() * fan_out + subrange_ids
            )

    def merge_bucket(pieces: pa.Table) -> pa.Table:
        run = _merge_sorted_runs(pieces)
        return pa.table(
            _split_run_by_range(run, np.full(len(run), pieces["range"][0].as_py()))
        )

    def partition_runs(runs_df: DataFrame, width: int) -> DataFrame:
        """Split each run into ranges that each cover ``width`` final ranges."""
        range_id = F.col("number")
        parent_width = width * fan_out
        split_points_df = boundaries_df.where(
            (range_id % width == 0) & (range_id % parent_width != 0)
        )
        bounds_df = split_points_df.groupBy(
            integer_divide(range_id, F.lit(parent_width)).alias("range")
        ).agg(F.collect_list("key").alias("bounds"))
        return runs_df.join(
            broadcast_if_small(bounds_df, num_ranges // width), "range", "left"
        ).mapInArrow(split_runs, run_schema)

    run_schema = f"range long, run array<struct<{keyed_df.schema.toDDL()}>>"
    runs_df = keyed_df.mapInArrow(build_sorted_runs, run_schema)
    for width in reversed(
        [
            fan_out**level
            for level in range(1, num_ranges.bit_length())
            if fan_out**level < num_ranges
        ]
    ):
        salt = F.pmod(F.xxhash64(F.col("run")[0].dropFields("capture")), width)
        runs_df = (
            partition_runs(runs_df, width)
            .withColumn("lane", salt)
            .groupBy("range", "lane")
            .applyInArrow(merge_bucket, run_schema)
        )
    output_schema = f"range long, line long, capture_no long, url_key string, {keyed_df.select('capture').schema.toDDL()}"
    return (
        partition_runs(runs_df, 1)
        .groupBy("range")
        .applyInArrow(_number_range_rows, output_schema)
    )


def _sort_keys(captures: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(captures[name].to_pylist() for name in ORDER))


def _sample_range_boundaries(
    keyed_df: DataFrame, row_count: int, num_ranges: int
) -> DataFrame:
    """Return the lower-bound ``key`` of each range, starting at ``number`` 1. Sampling only affects range balance."""
    sample_size = _SAMPLES_PER_RANGE * num_ranges
    key = F.struct(*ORDER).alias("key")
    sample_df = stored(
        keyed_df.where(F.pmod(F.xxhash64(*ORDER), max(row_count, 1)) < sample_size)
        .select(key)
        .distinct()
    )
    # Spread the sampled keys across all ranges, or use one range per key if there are fewer keys than ranges.
    num_buckets = F.least(F.lit(num_ranges), F.col("group_size"))
    range_id, prev_range_id = (
        integer_divide((F.col("position") - offset) * num_buckets, F.col("group_size"))
        for offset in (1, 2)
    )
    boundaries_df = with_position(sample_df, ["key"], about_rows=sample_size).where(
        (F.col("position") > 1) & (range_id > prev_range_id)
    )
    return stored(boundaries_df.select(range_id.alias("number"), "key"))


def _split_run_by_range(run: pa.RecordBatch, range_ids: np.ndarray) -> pa.RecordBatch:
    offsets = run_offsets(range_ids)
    segments = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), run.to_struct_array()
    )
    return pa.record_batch({"range": range_ids[offsets[:-1]], "run": segments})


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for chunk in (
        batch.slice(start, target_rows)
        for batch in batches
        for start in range(0, len(batch), target_rows)
    ):
        buffer.append(chunk)
        row_count += len(chunk)
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_sorted_runs(pieces: pa.Table) -> pa.RecordBatch:
    runs = pieces["run"].combine_chunks()
    captures = pa.RecordBatch.from_struct_array(runs.flatten())
    entries = [(*key, row_index) for row_index, key in enumerate(_sort_keys(captures))]
    ends = np.cumsum(runs.value_lengths()).tolist()
    return captures.take(
        [
            entry[-1]
            for entry in LoserTree(
                [entries[start:end] for start, end in zip([0, *ends], ends)]
            )
        ]
    )


def _number_range_rows(pieces: pa.Table) -> pa.Table:
    merged = _merge_sorted_runs(pieces)
    captures_per_url = np.diff(
        run_offsets(merged["url_key"].to_numpy(zero_copy_only=False))
    )
    index_cols = {
        "range": np.full(len(merged), pieces["range"][0].as_py()),
        "line": np.arange(1, len(merged) + 1),
        "capture_no": expand_spans(np.ones_like(captures_per_url), captures_per_url),
    }
    return pa.table(
        index_cols | {"url_key": merged["url_key"], "capture": merged["capture"]}
    )


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Count the captures preceding each range, both overall and for the range's first URL key."""
    range_stats_df = merged_df.groupBy("range").agg(
        F.max("line").alias("lines"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        F.max_by("capture_no", "line").alias("last_captures"),
    )
    ranges_df = stored(
        with_running_totals(
            stored(range_stats_df), ["range"], {"through": F.col("lines")}
        )
    )
    # A URL that continues into a range is the last key of an earlier one; the first such range gives its start offset.
    url_offset = F.min(F.col("through") - F.col("last_captures")).alias("began_after")
    url_offsets_df = ranges_df.groupBy(F.col("last_key").alias("first_key")).agg(
        url_offset
    )
    lines_before = (F.col("through") - F.col("lines")).alias("lines_before")
    captures_before = F.greatest(lines_before - F.col("began_after"), F.lit(0)).alias(
        "captures_before"
    )
    return materialize_lookup(
        ranges_df.join(url_offsets_df, "first_key", "left").select(
            "range", lines_before, captures_before
        )
    )

"""Tests for the serialization and caching overhead of a fit, which runs one Spark job per tree level."""

from contextlib import closing

import pytest
from pyspark import cloudpickle

from spendcast.models import binned
from spendcast.models.histograms import spend_residuals
from spendcast.sources.tables import create_small_df
from tests.test_cells import SCHEMA


def test_task_function_is_pickled_once_across_jobs():
    pickle_calls = []

    class PickleSpy:
        def __reduce__(self):
            pickle_calls.append(self)
            return (lambda: sum), ()

    function = PickleSpy()
    tasks = [
        cloudpickle.loads(
            cloudpickle.dumps(binned._pickled_partial(function, start=start))
        )
        for start in range(3)
    ]
    assert [task([1, 2]) for task in tasks] == [3, 4, 5] and len(pickle_calls) == 1


def test_binning_lineage_is_truncated_after_first_job(spark):
    df = create_small_df(
        spark,
        [(-float(n), 1.0, 2.0, 2.0, 1.0, False, -float(n)) for n in range(10)],
        SCHEMA,
    )
    with closing(binned.BinnedRows(df, 8, 1, 2)) as binned_rows:
        (root,) = binned_rows.grow(spend_residuals, binned.TreeLimits(1, 1, 0.0))
        assert (
            root.sums == pytest.approx([10, 10, 45])
            and binned_rows._blocks.isCheckpointed()
        )


def test_blocks_are_cached_deserialized_and_can_spill_to_disk(spark):
    df = create_small_df(
        spark,
        [(-float(n), 1.0, 2.0, 2.0, 1.0, False, -float(n)) for n in range(10)],
        SCHEMA,
    )
    with closing(binned.BinnedRows(df, 8, 1, 2)) as binned_rows:
        storage_level = binned_rows._blocks.getStorageLevel()
        assert (
            storage_level.deserialized
            and storage_level.useMemory
            and storage_level.useDisk
        )

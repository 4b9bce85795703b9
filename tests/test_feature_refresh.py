"""Tests that incremental refresh counts each purchase exactly once, regardless of how or when files arrive."""

import os
import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from spendcast.operators.incremental import FeatureTable
from spendcast.plans.features import incremental_feature_refresh
from spendcast.schema import TABLE_SCHEMAS
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.tables import to_arrow_table, create_small_df
from tests.datasets import purchase


def deliver(data_dir, name: str, days: list[int]):
    """Write a Parquet file with one purchase per day, using the day number as both customer ID and seq."""
    path = data_dir / "purchases.parquet" / f"{name}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(
            [purchase(day, day, date(2023, 3, day)) for day in days],
            TABLE_SCHEMAS["purchases"],
        ),
        path,
    )
    return path


def get_refreshed_frequencies(spark, data_dir, batches: int = 1) -> dict[int, int]:
    features = incremental_feature_refresh(spark, data_dir, data_dir / "out", batches)
    return dict(features.select("customer_id", "frequency").collect())


def test_late_arriving_file_with_earlier_load_times_is_counted_once(spark, tmp_path):
    deliver(tmp_path, "first", [1, 5])
    assert get_refreshed_frequencies(spark, tmp_path) == {1: 1, 5: 1}
    deliver(tmp_path, "late [2] {a,b} 50%", [4, 6])
    assert get_refreshed_frequencies(spark, tmp_path, batches=3) == {
        1: 1,
        4: 1,
        5: 1,
        6: 1,
    }
    versions_before = OutputFolder(spark, tmp_path / "out").versions()
    assert get_refreshed_frequencies(spark, tmp_path) == {1: 1, 4: 1, 5: 1, 6: 1}
    assert OutputFolder(spark, tmp_path / "out").versions() == versions_before


def test_skips_consumed_files_and_deduplicates_redelivered_rows(spark, tmp_path):
    first_file = deliver(tmp_path, "first", [1, 2])
    get_refreshed_frequencies(spark, tmp_path)
    # Corrupt the file, preserving its size and mtime, so that any attempt to reread it fails.
    file_stat = first_file.stat()
    first_file.write_bytes(bytes(file_stat.st_size))
    os.utime(first_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    deliver(tmp_path, "compacted", [1, 2, 3])
    deliver(tmp_path, "sent twice", [3])
    assert get_refreshed_frequencies(spark, tmp_path) == {1: 1, 2: 1, 3: 1}


def test_refresh_resumes_partially_processed_file_after_failure(
    spark, tmp_path, monkeypatch
):
    deliver(tmp_path, "only", [1, 5, 9])
    original_add = FeatureTable.add

    def fail_on_last_batch(table, batch, consumed_files=None):
        if consumed_files is not None:
            raise ConnectionError("the cluster went away")
        original_add(table, batch)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FeatureTable, "add", fail_on_last_batch)
        get_refreshed_frequencies(spark, tmp_path, batches=2)
    assert FeatureTable(spark, tmp_path / "out").read().count() == 2
    assert get_refreshed_frequencies(spark, tmp_path) == {1: 1, 5: 1, 9: 1}


def test_supports_date_partitioned_purchases(spark, tmp_path):
    for days in ([2], [1]):
        df = create_small_df(
            spark,
            [purchase(day, 7, date(2023, 3, day)) for day in days],
            TABLE_SCHEMAS["purchases"],
        )
        df.write.partitionBy("txn_date").parquet(
            str(tmp_path / "purchases.parquet"), mode="append"
        )
        features = incremental_feature_refresh(
            spark, tmp_path, tmp_path / "out", batches=1
        )
    assert features.select("last_date", "frequency").collect() == [
        (date(2023, 3, 2), 2)
    ]


def test_overlapping_unordered_batches_are_deduplicated_by_seq_across_rewrites(
    spark, tmp_path
):
    rng, seen = random.Random(0), set()
    seqs = [*range(-70, 140), -(2**63), 2**63 - 1]
    for _ in range(5):
        batch = [*rng.choices(seqs, k=80), *seqs[-2:]]
        rows = [
            purchase(seq, seq % 5, date(2023, 3, 1), days_late=seq % 9) for seq in batch
        ]
        FeatureTable(spark, tmp_path, rewrite_every=2).add(
            create_small_df(spark, rows, TABLE_SCHEMAS["purchases"])
        )
        seen.update(batch)
    frequencies = (
        FeatureTable(spark, tmp_path).read().select("customer_id", "frequency")
    )
    assert dict(frequencies.collect()) == Counter(seq % 5 for seq in seen)


def test_rejects_purchases_with_null_seq(spark):
    with pytest.raises(ValueError, match="no seq"):
        FeatureTable(spark).add(
            create_small_df(
                spark, [purchase(None, 1, date(2023, 3, 1))], TABLE_SCHEMAS["purchases"]
            )
        )

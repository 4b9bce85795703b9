"""Tests for persisted outputs: overwrites, incremental merges and failure recovery."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from spendcast.operators.incremental import FeatureTable, ScoreTable
from spendcast.plans import (
    explanation,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    scoring,
)
from spendcast.schema import TABLE_SCHEMAS
from spendcast.session import run_concurrently
from spendcast.sources.merged_table import ConcurrentMergeError, MergedTable
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.scratch import scratch_root, stored_briefly
from spendcast.sources.tables import read_table, create_small_df
from tests.datasets import purchase, write_tables
from tests.support import assert_matches_sql, assert_same_rows


def inject_task_failure(df, column):
    """Return a copy of ``df`` whose tasks fail when they evaluate ``column``."""
    return df.repartition(2).withColumn(
        column, F.when(F.rand() < 2, F.raise_error("lost")).otherwise(F.col(column))
    )


def test_readers_see_only_complete_versions(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        folder.current()
    folder.publish("numbers", spark.range(1))
    with pytest.raises(RuntimeError), folder.new_version() as version:
        version.write("numbers", spark.range(2))
        raise RuntimeError("stopped before publishing")
    assert (
        folder.current().read("numbers").count() == 1
        and len(list(tmp_path.iterdir())) == 1
    )
    folder.publish("numbers", spark.range(3))
    assert (folder.superseded(keep=1), folder.superseded(keep=2)) == (
        [f"{tmp_path}/00000001"],
        [],
    )
    assert OutputFolder(spark, tmp_path).current().read("numbers").count() == 3


def test_failed_writer_rolls_back_only_its_own_version(spark, tmp_path):
    with pytest.raises(RuntimeError), OutputFolder(spark, tmp_path).new_version():
        OutputFolder(spark, tmp_path).publish("numbers", spark.range(2))
        raise RuntimeError("stopped before writing anything")
    assert OutputFolder(spark, tmp_path).current().read("numbers").count() == 2


@pytest.mark.parametrize("mounted", [False, True], ids=["local", "mounted"])
def test_concurrent_writers_get_unique_version_numbers(spark, tmp_path, mounted):
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.writers{mounted:d}.link./out", tmp_path.as_uri()
    )
    (tmp_path / "scores").mkdir()
    (tmp_path / "scores" / "_claim_00000002").touch()

    def write_version(writer_id: int) -> int:
        folder = OutputFolder(
            spark, "viewfs://writers1/out/scores" if mounted else tmp_path / "scores"
        )
        with folder.new_version(f"by{writer_id}") as version:
            return version.number

    version_numbers = set(run_concurrently(spark, write_version, range(16), at_once=16))
    assert len(version_numbers) == 16 and 2 not in version_numbers


def test_merge_is_rolled_back_on_write_conflict(spark, tmp_path):
    def merge_with_concurrent_write(df):
        MergedTable(spark, tmp_path, lambda other_df: other_df).apply(spark.range(3))
        return df

    with pytest.raises(ConcurrentMergeError):
        MergedTable(spark, tmp_path, merge_with_concurrent_write).apply(spark.range(1))
    assert MergedTable(spark, tmp_path, lambda df: df).read().count() == 3


def test_cleanup_deletes_only_versions_from_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    OutputFolder(spark, tmp_path).publish("numbers", spark.range(1))
    folder = OutputFolder(spark, tmp_path)
    for _ in range(3):
        folder.publish("numbers", spark.range(1))
    folder.discard_own_versions(keep=1)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "00000001",
        "00000004",
        "notes.txt",
    ]


@pytest.mark.parametrize("rewrite_every", [1, 3])
def test_merged_table_applies_each_batch_id_once(spark, tmp_path, rewrite_every):
    table = MergedTable(
        spark,
        tmp_path,
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        rewrite_every,
    )
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        table.apply(
            spark.range(batch_id + 1).withColumn("n", F.lit(1).cast("bigint")), batch_id
        )
    assert dict(table.read().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}


def test_incremental_refresh_counts_only_newly_loaded_rows(spark, tmp_path):
    earlier = [
        purchase(1, 1, date(2023, 3, 1), "4.00"),
        purchase(2, 2, date(2023, 3, 1)),
    ]
    later = [
        purchase(3, 1, date(2023, 1, 1), "2.00", days_late=65),
        purchase(4, 3, date(2023, 3, 11)),
    ]
    for rows in (earlier, earlier + later, earlier + later):
        features_df = features.incremental_feature_refresh(
            spark, write_tables(tmp_path, purchases=rows), tmp_path / "out"
        )
    features_df = features_df.select(
        "customer_id", "recency", "frequency", "amount_mean"
    )
    assert sorted(features_df.collect()) == [
        (1, -10, 2, 3),
        (2, -10, 1, 1),
        (3, 0, 1, 1),
    ]


def test_batches_with_same_load_time_are_each_counted_once(spark, tmp_path):
    day = date(2023, 3, 1)
    table = FeatureTable(spark, tmp_path)
    rows = [
        purchase(seq, customer_id, day)
        for seq, customer_id in [(5, 1), (6, 2), (2, 3), (3, 1), (9, 3)]
    ]
    for batch in (rows[:2], rows[:4], rows[:4], rows[4:], rows):
        FeatureTable(spark, tmp_path).add(
            create_small_df(spark, batch, TABLE_SCHEMAS["purchases"])
        )
    assert dict(table.read().select("customer_id", "frequency").collect()) == {
        1: 2,
        2: 1,
        3: 2,
    }


def test_failed_refresh_can_be_retried(spark, tmp_path):
    purchases_df = create_small_df(
        spark,
        [purchase(seq, 1, date(2023, 3, seq)) for seq in (1, 2)],
        TABLE_SCHEMAS["purchases"],
    )
    table = FeatureTable(spark, tmp_path)
    table.add(purchases_df.where("seq = 1"))
    with pytest.raises(Exception, match="lost"):
        table.add(inject_task_failure(purchases_df, "amount"))
    assert table.read().first().frequency == 1
    FeatureTable(spark, tmp_path).add(purchases_df)
    assert table.read().first().frequency == 2


def test_refresh_rejects_purchases_without_load_time(spark, tmp_path):
    purchases_df = create_small_df(
        spark, [purchase(1, 1, date(2023, 3, 1))], TABLE_SCHEMAS["purchases"]
    )
    purchases_df.drop("loaded_at").write.parquet(str(tmp_path / "purchases.parquet"))
    with pytest.raises(ValueError, match="no loaded_at"):
        features.incremental_feature_refresh(spark, tmp_path)


def test_small_batch_does_not_read_or_rewrite_stored_table(
    spark, sample_dir, tmp_path, monkeypatch
):
    totals = FeatureTable(spark, tmp_path / "totals")
    scores = ScoreTable(spark, tmp_path / "scores")
    totals.add(read_table(spark, sample_dir, "purchases"))
    scores.add(read_table(spark, sample_dir, "past_scores"))
    original_read = MergedTable._read

    def read_metadata_only(table, parts, name="rows"):
        assert name != "rows"
        return original_read(table, parts, name)

    monkeypatch.setattr(MergedTable, "_read", read_metadata_only)
    totals.add(
        create_small_df(
            spark, [purchase(-1, 1, date(2030, 1, 1))], TABLE_SCHEMAS["purchases"]
        )
    )
    scores.add(
        create_small_df(
            spark,
            [(1, date(2030, 1, 1), 1.0, 0.5, datetime(2030, 1, 1))] * 2,
            TABLE_SCHEMAS["past_scores"],
        )
    )
    for name in ("totals", "scores"):
        assert OutputFolder(spark, tmp_path / name).current().read("rows").count() == 1


def test_failed_merge_leaves_scores_readable_and_can_be_retried(spark, tmp_path):
    def make_batch(month, spend):
        return create_small_df(
            spark,
            [(1, date(2023, month, 1), spend, 0.5, datetime(2024, 1, 1))],
            TABLE_SCHEMAS["past_scores"],
        )

    table = ScoreTable(spark, tmp_path)
    table.add(make_batch(4, 10.0))
    with pytest.raises(Exception, match="lost"):
        table.add(inject_task_failure(make_batch(7, 20.0), "pred_spend"))
    assert table.read().collect() == [(1, date(2023, 4, 1), 10.0, 0.5)]
    for batch_df in (
        make_batch(7, 20.0),
        make_batch(7, 20.0),
        make_batch(1, 30.0),
        make_batch(10, None),
    ):
        ScoreTable(spark, tmp_path).add(batch_df)
    assert table.read().collect() == [(1, date(2023, 7, 1), 20.0, 0.5)]


def test_results_are_independent_of_batch_boundaries(spark, awkward_dir):
    refreshed_df = features.incremental_feature_refresh(spark, awkward_dir, batches=5)
    assert_matches_sql(
        refreshed_df, features_sql.INCREMENTAL_FEATURE_REFRESH, awkward_dir
    )
    upserted_df = monitoring.latest_scores_upsert(spark, awkward_dir, batches=5)
    assert_matches_sql(upserted_df, monitoring_sql.LATEST_SCORES_UPSERT, awkward_dir)


def test_scored_customers_replace_previous_table(
    spark, sample_dir, awkward_dir, tmp_path
):
    scoring.score_customers(spark, sample_dir, tmp_path)
    scored_df = scoring.score_customers(spark, awkward_dir, tmp_path)
    assert_same_rows(
        OutputFolder(spark, tmp_path).current().read("scored_customers").collect(),
        scored_df.collect(),
    )


def test_feature_importance_is_sorted_by_model_and_gain(spark, sample_dir):
    rows = explanation.saved_model_importance(spark, sample_dir).collect()
    assert rows == sorted(rows, key=lambda row: (row.model_id, row.gain))


def test_scratch_table_deletes_files_and_restores_config(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with stored_briefly(spark.range(5).repartition(2)) as df:
        files = [Path(urlsplit(uri).path) for uri in df.inputFiles()]
        assert df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.parent.exists() for file in files)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_root_uses_checkpoint_dir_from_session_config():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/app"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_root(session) == "hdfs:///shared"

"""Cluster-scale behavior: query plans, data skew, fault tolerance and externally configured sessions."""

import re
import subprocess
import sys
from datetime import date

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from spendcast.models import boosting
from spendcast.models.leaves import extract_leaves
from spendcast.models.targets import SPEND
from spendcast.models.tuning import HyperparameterSearch
from spendcast.operators import exploration, features, runs
from spendcast.operators.ranking import with_position
from spendcast.plans import inputs, ledger, scoring
from spendcast.schema import MONEY_TYPE
from spendcast.session import session_sized_for
from spendcast.sources import purchase_log, tables
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    create_small_df,
)
from tests.datasets import SMALL_LOG, make_synthetic_training_df
from tests.support import assert_matches_sql, executed_plan, discover_jobs_with_sql


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def steps(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def create_session(spark, **sql_conf):
    session = spark.newSession()
    for key, value in sql_conf.items():
        session.conf.set(f"spark.sql.{key.replace('_', '.')}", value)
    return session


def count_shuffled_rows(df) -> int:
    """Run a query and return the total shuffle records written. Requires AQE to be disabled."""
    df.collect()
    total, nodes = 0, [executed_plan(df)]
    for node in nodes:
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_training_table_shuffles_once_and_prunes_columns(spark, sample_dir, capsys):
    plan = get_explain_output(inputs.training(spark, sample_dir), capsys)
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)
    assert "Join" not in plan and "Python" not in plan and "loaded_at" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(amount\)", plan)


def test_scoring_adds_one_arrow_eval_and_no_shuffle(spark, sample_dir, capsys):
    plan = get_explain_output(scoring.score_requests(spark, sample_dir), capsys)
    assert (
        steps(plan, "ArrowEvalPython"),
        steps(plan, "BatchEvalPython"),
        steps(plan, "Exchange"),
    ) == (1, 0, 1)


def test_first_customers_daily_avoids_global_sort(spark, sample_dir, capsys):
    plan = get_explain_output(ledger.first_customers_daily(spark, sample_dir), capsys)
    assert steps(plan, "TakeOrderedAndProject") == 1 and "rangepartitioning" not in plan


def test_broadcast_if_small_respects_row_limit(spark, capsys):
    df = create_session(spark, autoBroadcastJoinThreshold=-1).range(10)
    assert "Broadcast" in get_explain_output(
        df.join(broadcast_if_small(df, MAX_BROADCAST_ROWS), "id"), capsys
    )
    assert "Broadcast" not in get_explain_output(
        df.join(broadcast_if_small(df, MAX_BROADCAST_ROWS + 1), "id"), capsys
    )


def test_shuffle_partitions_are_reduced_only_for_small_tables(spark):
    base_session = create_session(
        spark, shuffle_partitions=200, session_timeZone="Asia/Tokyo"
    )
    assert (
        session_sized_for(base_session.range(0, 500, numPartitions=500)) is base_session
    )
    sized_session = session_sized_for(base_session.range(0, 500, numPartitions=20))
    assert sized_session.conf.get("spark.sql.shuffle.partitions") == "20"
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert base_session.conf.get("spark.sql.shuffle.partitions") == "200"


def test_skewed_key_is_preaggregated_before_every_shuffle(spark):
    session = create_session(
        spark, adaptive_enabled=False, autoBroadcastJoinThreshold=-1
    )
    skewed_df = session.range(0, 300_000, numPartitions=3).select(
        F.col("id").alias("seq"),
        (F.col("id") / 299_990).cast("bigint").alias("customer_id"),
        F.date_add(F.lit(date(2023, 1, 1)), (F.col("id") % 200).cast("int")).alias(
            "txn_date"
        ),
        F.lit(1).alias("quantity"),
        F.lit(1).cast(MONEY_TYPE).alias("amount"),
    )
    customers_df = create_small_df(
        session, [(date(2023, 2, 1), 0)], "cutoff_date date, customer_id bigint"
    )
    for result_df in (
        features.training_table(skewed_df),
        features.rolling_training_tables(skewed_df),
        exploration.first_purchases(skewed_df),
        exploration.daily_totals_for_customers(skewed_df, customers_df),
        runs.with_activity(customers_df, skewed_df, recent_days=90),
    ):
        assert 0 < count_shuffled_rows(result_df) < 1000


def test_large_customer_list_uses_aqe_skew_join(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 1)
    session = create_session(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=8,
        adaptive_advisoryPartitionSizeInBytes="10k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
    )
    skewed_df = session.range(0, 90_000, numPartitions=6).withColumn(
        "customer_id", F.greatest(100 - F.col("id"), F.lit(0))
    )
    filtered_df = exploration.filter_by_customers(
        skewed_df,
        create_small_df(session, [(0,), (0,), (5,), (None,)], "customer_id bigint"),
    )
    assert len(filtered_df.collect()) == 89_901
    assert "skew=true" in executed_plan(filtered_df).toString()


def test_large_watchlist_is_semi_joined_before_aggregation(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    session = create_session(spark, autoBroadcastJoinThreshold=-1)
    plan = executed_plan(ledger.watchlist_daily_totals(session, sample_dir)).toString()
    assert "Broadcast" not in plan and plan.rindex("HashAggregate") < plan.index(
        "LeftSemi"
    )


def test_raw_log_lines_are_not_materialized_or_shuffled(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "log.txt").write_text(SMALL_LOG)
    materialized_cols = []
    monkeypatch.setattr(
        purchase_log,
        "materialize",
        lambda df: materialized_cols.extend(df.columns) or materialize(df),
    )
    lines_df = purchase_log.read_log_files(
        create_session(spark, autoBroadcastJoinThreshold=-1), str(tmp_path)
    )
    plan = get_explain_output(purchase_log.prepare_lines_for_storage(lines_df), capsys)
    assert materialized_cols and "raw_line" not in materialized_cols
    assert (steps(plan, "Exchange"), steps(plan, "BroadcastExchange")) == (0, 1)


def test_training_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 400)
    training_df = boosting.materialize_training_rows(
        make_synthetic_training_df(spark, 1500), 1500
    )
    partition_sizes = [
        size
        for _, size in training_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 4
        and sum(partition_sizes) == 1500
        and max(partition_sizes) < 450
    )


def test_fold_filter_uses_partition_pruning(spark, capsys):
    search = HyperparameterSearch(make_synthetic_training_df(spark, 100), SPEND)
    assert re.search(
        r"PartitionFilters: .*fold#\d+ = 3",
        get_explain_output(search._folded.where("fold = 3"), capsys),
    )


def test_positions_are_stable_after_shuffle_output_loss(spark):
    session = create_session(spark, adaptive_enabled=False)
    customers_df = materialize(
        session.range(5000).groupBy((F.col("id") % 1000).alias("customer_id")).count()
    )
    ranked_df = with_position(customers_df, [-F.col("customer_id")])
    initial_rows = sorted(ranked_df.collect())

    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert (
        sorted(ranked_df.collect())
        == initial_rows
        == [(n, 5, 1000 - n, 1000) for n in range(1000)]
    )


def test_executors_can_score_without_package_installed(spark, sample_dir, tmp_path):
    leaves = extract_leaves(inputs.current_models(spark, sample_dir).spend)
    feature_matrix = np.array([[-12.0, 3, 45, 15]])
    script = "import pickle, sys; leaves, rows = pickle.load(sys.stdin.buffer); print(leaves.margins(rows)[0])"
    payload = cloudpickle.dumps((leaves, feature_matrix))
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert float(stdout) == leaves.margins(feature_matrix)[0]


CONFIG_SENSITIVE_JOBS = (
    "ingest_purchase_log",
    "map_purchase_sources",
    "monthly_revenue_restatement",
    "late_row_feature_impact",
    "incremental_feature_refresh",
    "cohort_retention",
    "ordered_purchases",
    "at_risk_customers",
    "stream_request_health",
)


@pytest.mark.parametrize("name", CONFIG_SENSITIVE_JOBS)
def test_results_do_not_depend_on_session_config(spark, awkward_dir, name):
    job, sql = discover_jobs_with_sql()[name]
    session = create_session(
        spark,
        session_timeZone="Europe/Berlin",
        ansi_enabled=False,
        adaptive_enabled=False,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=3,
    )
    assert_matches_sql(job(session, awkward_dir), sql, awkward_dir)

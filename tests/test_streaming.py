"""Streaming results are unaffected by restarts, replayed micro-batches and out-of-order data."""

import random
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendcast.models.targets import PURCHASE
from spendcast.models.trees import Node, TreeModel
from spendcast.plans import inputs, streams, streams_sql
from spendcast.schema import TABLE_SCHEMAS
from spendcast.sources.merged_table import MergedTable
from spendcast.sources.replay import MicroBatchConfig, stream_table
from spendcast.sources.tables import to_arrow_table, create_small_df
from spendcast.streaming import log, purchases, requests, sinks
from tests.datasets import make_edge_case_tables, purchase
from tests.support import assert_matches_sql


class StreamSourceFolder:
    """A streaming file source that tests feed by writing Parquet files to a directory."""

    def __init__(self, spark, folder, table_name):
        self._folder = folder / "inbox"
        self._layout = TABLE_SCHEMAS[table_name]
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._layout).parquet(str(self._folder))

    def deliver(self, rows):
        # Spark ignores underscore-prefixed files, so the stream never reads a partially written file.
        staging_path = self._folder / "_unfinished"
        pq.write_table(to_arrow_table(rows, self._layout), staging_path)
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


class Case(NamedTuple):
    table: str
    start: Callable
    read: Callable
    sql: str
    models_needed: Callable = lambda models: []


CASES = {
    "log": Case(
        "purchase_log",
        log.start_ingest,
        lambda spark, folder: log.read_ingested(spark, folder).purchases,
        streams_sql.STREAM_INGEST_LOG,
    ),
    "revenue": Case(
        "purchases",
        purchases.start_monthly_revenue,
        purchases.read_monthly_revenue,
        streams_sql.STREAM_MONTHLY_REVENUE,
    ),
    "new_customers": Case(
        "purchases",
        purchases.start_new_customers,
        purchases.read_new_customers,
        streams_sql.STREAM_NEW_CUSTOMERS,
    ),
    "at_risk": Case(
        "purchases",
        purchases.start_at_risk_list,
        purchases.read_at_risk_list,
        streams_sql.STREAM_AT_RISK_CUSTOMERS,
        lambda models: [models.purchase],
    ),
    "spells": Case(
        "purchases",
        purchases.start_activity_spells,
        purchases.read_activity_spells,
        streams_sql.STREAM_ACTIVITY_SPELLS,
    ),
    "answers": Case(
        "form_requests",
        requests.start_answers,
        requests.read_answers,
        streams_sql.STREAM_SCORE_REQUESTS,
        lambda models: [models],
    ),
    "sessions": Case(
        "form_requests",
        requests.start_session_answers,
        requests.read_session_answers,
        streams_sql.STREAM_SESSION_ANSWERS,
        lambda models: [models],
    ),
    "health": Case(
        "form_requests",
        requests.start_health,
        requests.read_health,
        streams_sql.STREAM_REQUEST_HEALTH,
    ),
}


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_batch_replay_after_restart_is_idempotent(spark, awkward_dir, tmp_path, case):
    source = StreamSourceFolder(spark, tmp_path, case.table)
    folder = tmp_path / "job"
    model_args = case.models_needed(inputs.current_models(spark, awkward_dir))
    rows = make_edge_case_tables()[case.table]
    random.Random(5).shuffle(rows)

    for batch_id in range(3):
        source.deliver(rows[batch_id::3])
        case.start(source.stream, *model_args, folder).awaitTermination()
        if batch_id == 1:
            # Simulate a failure after the batch is written but before it is committed to the checkpoint.
            for commit_file in (folder / "checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()
    assert_matches_sql(case.read(spark, folder), case.sql, awkward_dir)


def test_late_purchase_updates_first_purchase_date_after_crash(
    spark, tmp_path, monkeypatch
):
    source = StreamSourceFolder(spark, tmp_path, "purchases")
    original_apply = MergedTable.apply
    source.deliver([purchase(1, 7, date(2023, 5, 2), "9.00")])
    purchases.start_new_customers(source.stream, tmp_path).awaitTermination()

    def fail_after_first_merge(*args):
        original_apply(*args)
        raise ConnectionError("the cluster went away")

    source.deliver([purchase(2, 7, date(2023, 1, 1), "4.00")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "apply", fail_after_first_merge)
        purchases.start_new_customers(source.stream, tmp_path).awaitTermination()
    purchases.start_new_customers(source.stream, tmp_path).awaitTermination()
    assert purchases.read_new_customers(spark, tmp_path).collect() == [
        (date(2023, 1, 1), 1, 4.0)
    ]


def test_small_batch_updates_only_affected_first_purchase_state(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, "purchases")
    for rows in (
        [purchase(n, n * 10**6, date(2023, 5, 2)) for n in range(40)],
        [purchase(99, 0, date(2023, 1, 1))],
    ):
        source.deliver(rows)
        query = purchases.start_new_customers(
            source.stream, tmp_path, state_buckets=2**20
        )
        query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (40, 1)


def test_sparse_customer_ids_share_state_buckets_fixed_at_first_start(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, "purchases")
    customer_ids = [n * 10**15 + 1 for n in range(3000)]
    january, may, june = (date(2023, month, 1) for month in (1, 5, 6))

    def process_batch(rows, **options):
        source.deliver(rows)
        query = purchases.start_new_customers(source.stream, tmp_path, **options)
        query.awaitTermination()
        (state_metrics,) = query.lastProgress.stateOperators
        return state_metrics.numRowsTotal, state_metrics.numRowsUpdated

    assert process_batch(
        [purchase(n, customer_id, may) for n, customer_id in enumerate(customer_ids)],
        state_buckets=16,
    ) == (16, 16)
    repeat_purchases = [
        purchase(3000 + n, customer_id, june)
        for n, customer_id in enumerate(customer_ids)
    ]
    assert process_batch(
        [*repeat_purchases, purchase(6000, customer_ids[-1], january)]
    ) == (16, 1)
    daily_counts_df = purchases.read_new_customers(spark, tmp_path).select(
        "first_date", "new_customers"
    )
    assert dict(daily_counts_df.collect()) == {january: 1, may: 2999}
    with pytest.raises(ValueError, match="16 buckets"):
        purchases.start_new_customers(source.stream, tmp_path, state_buckets=32)


def test_rejects_checkpoint_with_unknown_bucket_count(spark, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(ValueError, match="no record"):
        purchases.start_new_customers(
            StreamSourceFolder(spark, tmp_path, "purchases").stream, tmp_path
        )


def test_late_row_merges_two_activity_spells(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, "purchases")
    first_date = date(2023, 1, 1)
    middle_date = first_date + timedelta(90)
    last_date = first_date + timedelta(180)

    def process_batch(*txn_dates):
        source.deliver(
            [purchase(txn_date.toordinal(), 7, txn_date) for txn_date in txn_dates]
        )
        purchases.start_activity_spells(source.stream, tmp_path).awaitTermination()
        return sorted(purchases.read_activity_spells(spark, tmp_path).collect())

    assert process_batch(first_date, last_date) == [
        (7, first_date, first_date, 1, 1.0, True),
        (7, last_date, last_date, 1, 1.0, False),
    ]
    assert process_batch(middle_date) == [(7, first_date, last_date, 3, 3.0, False)]


def test_inactive_customer_enters_and_leaves_at_risk_list(spark, tmp_path):
    recency_stump = {
        0: Node("recency", -30.0, 1, 2, cover=2),
        1: Node(leaf_value=-3.0),
        2: Node(leaf_value=3.0),
    }
    source = StreamSourceFolder(spark, tmp_path, "purchases")
    model = TreeModel(PURCHASE, 0.0, 0.1, (recency_stump,))

    def process_purchase(customer_id, day_offset):
        source.deliver(
            [
                purchase(
                    day_offset, customer_id, date(2023, 1, 1) + timedelta(day_offset)
                )
            ]
        )
        purchases.start_at_risk_list(source.stream, model, tmp_path).awaitTermination()
        return [
            row.customer_id
            for row in purchases.read_at_risk_list(spark, tmp_path).collect()
        ]

    assert [
        process_purchase(1, 0),
        process_purchase(2, 89),
        process_purchase(2, 90),
    ] == [[], [1], []]


def test_running_stream_updates_results_and_cleans_up_old_versions(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, "purchases")
    query = purchases.start_monthly_revenue(
        source.stream, tmp_path, every="100 milliseconds"
    )
    try:
        for count in range(1, 6):
            source.deliver([purchase(count, 7, date(2023, 1, count))])
            query.processAllAvailable()
            assert purchases.read_monthly_revenue(spark, tmp_path).collect() == [
                (date(2023, 1, 1), count, count)
            ]
    finally:
        query.stop()
    assert len(list((tmp_path / "result").iterdir())) == 3


def test_job_with_output_folder_reads_only_new_files(spark, tmp_path):
    for seq in (1, 2):
        purchases_df = create_small_df(
            spark, [purchase(seq, 7, date(2023, 1, seq))], TABLE_SCHEMAS["purchases"]
        )
        purchases_df.write.mode("append").parquet(str(tmp_path / "purchases.parquet"))
        revenue_df = streams.stream_monthly_revenue(spark, tmp_path, tmp_path / "out")
        assert revenue_df.collect() == [(date(2023, 1, 1), seq, seq)]


def test_rerun_on_single_file_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ingested_df = streams.stream_ingest_log(spark, awkward_dir, tmp_path)
        assert_matches_sql(ingested_df, streams_sql.STREAM_INGEST_LOG, awkward_dir)


@pytest.mark.parametrize(
    ("files", "pace", "batches"),
    [
        (1, MicroBatchConfig(), 3),
        (9, MicroBatchConfig(), 3),
        (9, MicroBatchConfig(files_per_batch=2), 5),
        (1, MicroBatchConfig(min_batches=1), 1),
    ],
)
def test_table_is_replayed_in_configured_batches_then_read_incrementally(
    spark, tmp_path, files, pace, batches
):
    def append_and_get_batch_sizes(df) -> list[int]:
        df.write.mode("append").parquet(str(tmp_path / "numbers.parquet"))
        batch_sizes = []
        stream_df = stream_table(spark, tmp_path, "numbers", tmp_path / "job", pace)
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        sinks.start(writer, tmp_path / "job", None).awaitTermination()
        return batch_sizes

    batch_sizes = append_and_get_batch_sizes(spark.range(0, 100, numPartitions=files))
    assert len(batch_sizes) == batches and sum(batch_sizes) == 100 and all(batch_sizes)
    assert append_and_get_batch_sizes(spark.range(0, 7, numPartitions=1)) == [7]

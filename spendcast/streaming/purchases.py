"""Streaming aggregations over raw purchases.

Rows may arrive months late and must still be counted, so no query uses a watermark. State is one row per
month, activity spell, customer or customer bucket, and every micro-batch is pre-aggregated before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from spendcast.models.scoring import with_predictions
from spendcast.models.trees import TreeModel
from spendcast.operators.behaviour import merge_spells, partial_spell_totals
from spendcast.operators.cleaning import drop_incomplete
from spendcast.operators.features import customer_totals, features_as_of
from spendcast.operators.revenue import month_totals
from spendcast.operators.segments import is_at_risk
from spendcast.operators.timeline import latest_date
from spendcast.schema import FEATURES, MONEY_TOTAL_TYPE, RECENT_DAYS
from spendcast.session import shuffle_partitions
from spendcast.sources.merged_table import MergedTable
from spendcast.streaming import sinks

# Customers in a bucket share one state row, so the Python state function is called once per bucket.
_BUCKETS_PER_PARTITION = 32


def start_monthly_revenue(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly row counts and revenue. A late row updates the month of its transaction date."""
    writer = month_totals(drop_incomplete(raw)).writeStream.outputMode("complete")
    return sinks.start(
        writer.foreachBatch(sinks.make_overwrite_batch_fn(raw.sparkSession, folder)),
        folder,
        every,
    )


def read_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_overwritten(spark, folder).withColumn(
        "revenue", F.col("revenue").cast("double")
    )


def _aggregate_new_customers(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("first_date").agg(
        F.sum("new_customers").alias("new_customers"),
        F.sum("first_amount").cast(MONEY_TOTAL_TYPE).alias("first_amount"),
    )


def _new_customer_deltas(purchases: DataFrame, num_buckets: int) -> DataFrame:
    """Return a stream of deltas to the daily totals, adding new first purchases and retracting superseded ones."""
    columns = ["customer_id", "day", "seq", "cents"]

    def is_first_purchase(rows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of each customer's earliest row. Among duplicates, only the first is selected."""
        sort_order = np.lexsort(rows.T[::-1])
        is_first = np.zeros(len(rows), dtype=bool)
        is_first[sort_order[np.unique(rows[sort_order, 0], return_index=True)[1]]] = (
            True
        )
        return is_first

    def filter_first_purchases(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        return (batch[is_first_purchase(batch.to_numpy(np.int64))] for batch in batches)

    def update_state(
        _bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        first_purchases = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, len(columns))
        deltas = []
        for batch in batches:
            rows = np.concatenate([first_purchases, batch[columns].to_numpy(np.int64)])
            is_first = is_first_purchase(rows)
            signs = is_first.astype(np.int64) - (
                np.arange(len(rows)) < len(first_purchases)
            )
            deltas.append(np.column_stack([rows, signs])[signs != 0])
            first_purchases = rows[is_first]
        if any(map(len, deltas)):
            state.update((first_purchases.tobytes(),))
            yield pd.DataFrame(np.concatenate(deltas), columns=[*columns, "sign"])[
                ["day", "cents", "sign"]
            ]

    encoded_df = purchases.select(
        "customer_id",
        F.unix_date("txn_date").cast("long").alias("day"),
        "seq",
        (F.col("amount") * 100).cast("long").alias("cents"),
    )
    deltas_df = (
        encoded_df.mapInPandas(filter_first_purchases, encoded_df.schema)
        .withColumn("bucket", F.pmod(F.xxhash64("customer_id"), num_buckets))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            "day long, cents long, sign long",
            "firsts binary",
            "update",
            "NoTimeout",
        )
    )
    return deltas_df.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("first_date"),
        F.col("sign").alias("new_customers"),
        ((F.col("cents") * F.col("sign")).cast("decimal(20,0)") / 100).alias(
            "first_amount"
        ),
    )


def start_new_customers(
    raw: DataFrame,
    folder: str,
    every: str | None = None,
    state_buckets: int | None = None,
) -> StreamingQuery:
    """Track each customer's first purchase in Spark's state store and maintain daily new-customer totals.

    Customers are hashed into ``state_buckets`` to avoid skew regardless of how their IDs are distributed. A
    micro-batch rewrites only the buckets in which a first purchase changed, at 32 bytes per customer. The bucket
    count is fixed permanently on the first run and defaults to 32 per shuffle partition.
    """
    default_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(raw.sparkSession)
    num_buckets = sinks.pin_bucket_count(
        raw.sparkSession, folder, state_buckets, default_buckets
    )
    daily_table = sinks.merged_table(
        raw.sparkSession, folder, "days", _aggregate_new_customers
    )

    def process_batch(deltas_df: DataFrame, batch_id: int) -> None:
        with sinks.cached(_aggregate_new_customers(deltas_df)) as daily_deltas:
            # Force evaluation so that the state store advances even if the table already has this batch.
            daily_deltas.count()
            daily_table.apply(daily_deltas, batch_id)

    writer = _new_customer_deltas(
        drop_incomplete(raw), num_buckets
    ).writeStream.outputMode("update")
    return sinks.start(writer.foreachBatch(process_batch), folder, every)


def read_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    daily_df = sinks.merged_table(
        spark, folder, "days", _aggregate_new_customers
    ).read()
    return daily_df.where(F.col("new_customers") > 0).withColumn(
        "first_amount", F.col("first_amount").cast("double")
    )


def _get_recent_buyer_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals for each recent buyer, selected by ``frequency``, which increases with every update."""
    recent_df = totals.where(
        F.datediff(latest_date(totals, "last_date"), "last_date") < RECENT_DAYS
    )
    value_cols = [name for name in totals.columns if name != "customer_id"]
    return recent_df.groupBy("customer_id").agg(
        *(F.max_by(name, "frequency").alias(name) for name in value_cols)
    )


def start_at_risk_list(
    raw: DataFrame, purchase_model: TreeModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the list of recent buyers who are at risk of churning.

    Totals for all customers are held in Spark's state store. Recent buyers' totals are also written to a table
    and rescored after each micro-batch, because their recency changes whenever the latest date advances.
    """
    recent_buyers = MergedTable(
        raw.sparkSession, f"{folder}/recent_buyers", _get_recent_buyer_totals
    )
    overwrite_result = sinks.make_overwrite_batch_fn(raw.sparkSession, folder)

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        with sinks.cached(updated_totals):
            recent_buyers.apply(updated_totals)
        totals = recent_buyers.read()
        features = features_as_of(totals, latest_date(totals, "last_date"))
        scored_df = with_predictions(
            features.select("customer_id", *FEATURES), purchase_model
        )
        overwrite_result(scored_df.where(is_at_risk()), batch_id)

    writer = customer_totals(drop_incomplete(raw)).writeStream.outputMode("update")
    return sinks.start(writer.foreachBatch(process_batch), folder, every)


def read_at_risk_list(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_overwritten(spark, folder)


def start_activity_spells(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each customer's purchases into activity spells. A late row can merge two spells."""
    spells_table = sinks.merged_table(raw.sparkSession, folder, "spells", merge_spells)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spells_table.apply(partial_spell_totals(batch_df), batch_id)

    return sinks.start(
        drop_incomplete(raw).writeStream.foreachBatch(process_batch), folder, every
    )


def read_activity_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return all spells, flagged as ``lapsed`` if they ended over ``RECENT_DAYS`` days before the latest date seen."""
    spells_table = sinks.merged_table(spark, folder, "spells", merge_spells)
    gap_days = F.datediff(
        latest_date(spells_table.read_unmerged(), "last_date"), "last_date"
    )
    return spells_table.read().withColumns(
        {"amount": F.col("amount").cast("double"), "lapsed": gap_days > RECENT_DAYS}
    )

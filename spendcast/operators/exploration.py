"""Exploratory queries on purchases: customer acquisition and daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.operators.ranking import with_position
from spendcast.schema import PURCHASE_FIELDS
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import broadcast_if_small


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Return each customer's earliest purchase, breaking same-day ties by ``seq``."""
    earliest = F.min(F.struct("txn_date", "seq", "quantity", "amount"))
    return (
        purchases.groupBy("customer_id")
        .agg(earliest.alias("first"))
        .select(
            "customer_id",
            "first.seq",
            "first.txn_date",
            "first.quantity",
            "first.amount",
        )
    )


def acquisition_range(purchases: DataFrame) -> DataFrame:
    """Return one row with the customer count and the earliest and latest first-purchase dates."""
    return (
        purchases.groupBy("customer_id")
        .agg(F.min("txn_date").alias("first_date"))
        .agg(
            F.count("*").alias("customer_count"),
            F.min("first_date").alias("earliest_first_purchase"),
            F.max("first_date").alias("latest_first_purchase"),
        )
    )


def ordered_purchases(purchases: DataFrame, about_rows: int | None = None) -> DataFrame:
    """Number purchases by customer, date and ``seq``. An ``about_rows`` estimate avoids counting the rows."""
    sort_columns = ["customer_id", "txn_date", "seq"]
    numbered = with_position(
        purchases.select("seq", *PURCHASE_FIELDS), sort_columns, about_rows=about_rows
    )
    return numbered.select("seq", "position", *PURCHASE_FIELDS)


def _first_seq_per_customer(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.min("seq").alias("first_seq"))


def distinct_customers(purchases: DataFrame) -> DataFrame:
    """Return distinct customers, numbered in order of first appearance."""
    return with_position(
        materialize(_first_seq_per_customer(purchases)), ["first_seq"]
    ).drop("group_size")


def first_customers(purchases: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows of ``distinct_customers`` without a full sort."""
    selected_customers = (
        _first_seq_per_customer(purchases).orderBy("first_seq").limit(count)
    )
    return (
        selected_customers.agg(
            F.sort_array(F.collect_list(F.struct("first_seq", "customer_id"))).alias(
                "in_order"
            )
        )
        .select(F.posexplode("in_order").alias("place", "seen"))
        .select(
            "seen.customer_id", "seen.first_seq", (F.col("place") + 1).alias("position")
        )
    )


def daily_totals(purchases: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate purchase count, quantity and exact amount by customer, date and any ``extra_keys``."""
    return purchases.groupBy("customer_id", "txn_date", *extra_keys).agg(
        F.count("*").alias("purchase_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
    )


def first_customers_daily(purchases: DataFrame, count: int) -> DataFrame:
    """Return daily quantity and amount for the first ``count`` customers seen, with their position."""
    selected_customers = broadcast_if_small(first_customers(purchases, count), count)
    return daily_totals(
        purchases.join(selected_customers, "customer_id"), "position"
    ).drop("purchase_count")


def filter_by_customers(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter purchases to the IDs in ``customers``, which may be any size and contain duplicates."""
    # Materialize the IDs so they feed a shuffle join directly. Otherwise adaptive query execution
    # cannot split a skewed customer's rows across tasks.
    customer_ids = materialize(customers.select("customer_id").distinct())
    return purchases.join(
        broadcast_if_small(customer_ids, customer_ids.count()),
        "customer_id",
        "left_semi",
    ).select(purchases.columns)


def daily_totals_for_customers(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return daily totals for the IDs in ``customers``, which may be any size and contain duplicates."""
    return daily_totals(filter_by_customers(purchases, customers))

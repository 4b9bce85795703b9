"""Mappings from source tables to the common purchase schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import all_of
from spendcast.schema import MONEY_TYPE

_MAX_SAFE_AMOUNT = 1e15


def to_purchases(
    df: DataFrame,
    *,
    seq: str,
    customer_id: str,
    txn_date: str,
    amount: str,
    quantity: str | None = None
) -> DataFrame:
    """Map the named source columns to the purchase schema.

    Timestamps are truncated to dates, and amounts are rounded to the nearest cent, with ties away from zero.
    Quantity defaults to 1 if no ``quantity`` column is given. Rows with a null field, or with an
    amount that cannot be cast to ``MONEY_TYPE``, are dropped.
    """
    decimal_amount = F.col(amount).try_cast(MONEY_TYPE)
    is_valid_amount = decimal_amount.isNotNull()
    if df.select(amount).dtypes[0][1] == "double":
        # Casting doubles to decimals is slow, so the filter only attempts it for very large values.
        is_valid_amount = (F.abs(amount) < _MAX_SAFE_AMOUNT) | is_valid_amount
    columns = {
        "seq": F.col(seq).cast("bigint"),
        "customer_id": F.col(customer_id).cast("bigint"),
        "txn_date": F.col(txn_date).cast("date"),
        "quantity": (F.col(quantity) if quantity else F.lit(1)).cast("bigint"),
    }
    valid_df = df.where(all_of(map(F.isnotnull, columns.values())) & is_valid_amount)
    return valid_df.select(
        *(column.alias(name) for name, column in columns.items()),
        decimal_amount.alias("amount")
    )


def orders_as_purchases(orders: DataFrame) -> DataFrame:
    return to_purchases(
        orders,
        seq="o_orderkey",
        customer_id="o_custkey",
        txn_date="o_orderdate",
        amount="o_totalprice",
    )


def events_as_purchases(events: DataFrame) -> DataFrame:
    purchase_events = events.where(F.col("event_type") == "purchase")
    return to_purchases(
        purchase_events,
        seq="event_id",
        customer_id="user_id",
        txn_date="ts",
        amount="value",
    )

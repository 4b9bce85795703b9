"""Exploratory jobs on the purchase ledger: customers, first purchases and revenue."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.numbers import total
from spendcast.operators import exploration, revenue
from spendcast.plans import inputs
from spendcast.schema import PURCHASE_FIELDS
from spendcast.session import run_concurrently
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import has_table, read_table

FIRST_CUSTOMERS = 10


def _cast_amount_to_double(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", F.col("amount").cast("double"))


def explore_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customers: int = FIRST_CUSTOMERS,
    text_files: str | None = None,
) -> DataFrame:
    """Write first purchases, monthly revenue and the first customers' daily totals, and return a one-row summary.

    If ``text_files`` is given or there is no ``purchases`` table, read the raw log as ``explore_purchase_log`` does.
    """
    if text_files or not has_table(spark, data_dir, "purchases"):
        purchases = inputs.logged_purchases(spark, data_dir, text_files)
    else:
        purchases = inputs.purchases(spark, data_dir)
    tables = {
        "first_purchases": exploration.first_purchases(purchases),
        "monthly_revenue": revenue.monthly_revenue(purchases),
        "first_customers_daily": _cast_amount_to_double(
            exploration.first_customers_daily(purchases, customers)
        ),
    }
    with OutputFolder(spark, output_dir).new_version() as version:
        first_purchases_df, monthly_df, _ = run_concurrently(
            spark, lambda name: version.write(name, tables[name]), tables
        )

    acquisition = exploration.acquisition_range(first_purchases_df).select(
        F.struct("*")
    )
    summary = monthly_df.agg(
        F.coalesce(F.sum("purchase_count"), F.lit(0)).alias("purchase_count"),
        F.count("*").alias("month_count"),
        F.count_if(F.col("purchase_count") == 0).alias("empty_month_count"),
        total("revenue").alias("total_amount"),
    )
    return summary.withColumn("acquisition", acquisition.scalar()).select(
        "purchase_count",
        "acquisition.*",
        "month_count",
        "empty_month_count",
        "total_amount",
    )


def explore_purchase_log(
    spark: SparkSession,
    data_dir: str,
    text_files: str | None = None,
    customers: int = FIRST_CUSTOMERS,
    strict: bool = False,
) -> DataFrame:
    """Union the raw log's first purchases, acquisition range, monthly revenue and first customers' daily totals.

    The log is read from the ``purchase_log`` table, ``text_files``, or ``ingest_purchase_log`` output in ``data_dir``.
    """
    purchases = inputs.logged_purchases(spark, data_dir, text_files, strict)
    first_purchases_df = materialize(exploration.first_purchases(purchases))
    acquisition = first_purchases_df.agg(
        F.min("txn_date").alias("start"), F.max("txn_date").alias("end")
    ).dropna()
    monthly_df = revenue.monthly_revenue(purchases)
    sections = {
        "first_purchase": first_purchases_df,
        "acquisition_start": acquisition.select(F.col("start").alias("txn_date")),
        "acquisition_end": acquisition.select(F.col("end").alias("txn_date")),
        "month": monthly_df.select(
            F.col("month_start").alias("txn_date"), F.col("revenue").alias("amount")
        ),
        "daily": exploration.first_customers_daily(purchases, customers),
    }
    section_dfs = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    ).select(
        *("section", "customer_id"),
        F.col("txn_date").alias("report_date"),
        "quantity",
        F.col("amount").cast("decimal(38,2)"),
    )


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first purchase."""
    return exploration.first_purchases(inputs.purchases(spark, data_dir))


def acquisition_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer acquisition date range, which shows whether the ledger covers one cohort or many."""
    return exploration.acquisition_range(inputs.purchases(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customers, numbered by first appearance in the ledger."""
    return exploration.distinct_customers(inputs.purchases(spark, data_dir))


def ordered_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase a global row number, ordered by customer, date and ledger sequence."""
    # Count before cleaning so that only the Parquet footers are read.
    raw_row_count = read_table(spark, data_dir, "purchases").count()
    return exploration.ordered_purchases(
        inputs.purchases(spark, data_dir), about_rows=raw_row_count
    )


def first_customers_daily(
    spark: SparkSession, data_dir: str, customers: int = FIRST_CUSTOMERS
) -> DataFrame:
    """Return daily totals for the first customers in the ledger."""
    return _cast_amount_to_double(
        exploration.first_customers_daily(inputs.purchases(spark, data_dir), customers)
    )


def customer_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases by customers on the watchlist."""
    subset = exploration.filter_by_customers(
        inputs.purchases(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )
    return subset.select("seq", *PURCHASE_FIELDS)


def watchlist_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for each customer on the watchlist."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return _cast_amount_to_double(
        exploration.daily_totals_for_customers(
            inputs.purchases(spark, data_dir), watchlist
        )
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month, with 0 for months without purchases."""
    monthly_df = revenue.monthly_revenue(inputs.purchases(spark, data_dir))
    return monthly_df.select("month_start", F.col("revenue").cast("double"))


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving rows changed each month's revenue after it was first reported."""
    return revenue.revenue_restatements(inputs.purchases(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share by customer percentile, highest spenders first."""
    return revenue.concentration(inputs.purchases(spark, data_dir))

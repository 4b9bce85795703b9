"""Jobs that ingest purchases into the common schema and validate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import cleaning
from spendcast.plans import inputs
from spendcast.sources import mapping, purchase_log
from spendcast.sources.tables import read_table


def ingest_purchase_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the raw log as a clean, typed table, quarantine rejected lines and return the clean table."""
    return purchase_log.ingest_log(
        inputs.log_lines(spark, data_dir, text_files), output_dir, strict
    ).purchases


def validate_purchase_log(
    spark: SparkSession, data_dir: str, text_files: str | None = None
) -> DataFrame:
    """Report counts and line ranges of valid, incomplete and malformed log lines before a long run."""
    return purchase_log.count_verdicts(inputs.log_lines(spark, data_dir, text_files))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each purchase column's data type and completeness before and after cleaning."""
    return cleaning.profile_columns(read_table(spark, data_dir, "purchases"))


def map_purchase_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map orders and purchase events to the common schema and union them with a ``source`` column."""
    orders = mapping.orders_as_purchases(read_table(spark, data_dir, "orders"))
    events = mapping.events_as_purchases(read_table(spark, data_dir, "events"))
    return orders.select(F.lit("orders").alias("source"), "*").unionByName(
        events.select(F.lit("events").alias("source"), "*")
    )

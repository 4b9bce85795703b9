"""Ingestion of the raw purchase log: headerless lines of ``customer id, YYYYMMDD date, quantity, amount``."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.numbers import all_of
from spendcast.operators.ranking import with_running_totals
from spendcast.schema import MONEY_TYPE, PURCHASE_FIELDS
from spendcast.sources.outputs import OutputFolder, Version
from spendcast.sources.scratch import materialize

# Log format: the field tokenizer, the missing-value markers, and a validation pattern for each field.
FIELD_PATTERN = r"[^ \t\r]+"
MISSING_MARKERS = ("NA", "N/A", "NaN", "nan", "NULL", "null")
ID_PATTERN = r"\A[0-9]{1,18}\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
QUANTITY_PATTERN = r"\A-?[0-9]{1,18}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"

# Bounds the broadcast of two numbers per file split. At 128 MB per split, this allows over a petabyte.
MAX_SPLITS = 10_000_000

PARSED_TABLE = "parsed_log"


class MalformedLogError(ValueError):
    """A log line failed validation during strict ingestion."""


class IngestedLog(NamedTuple):
    """A stored, parsed log. It is partitioned by ``verdict``, so each view scans only the partitions it needs."""

    lines: DataFrame

    @property
    def purchases(self) -> DataFrame:
        return self.lines.where(F.col("verdict") == "ok").select(
            F.col("line_no").alias("seq"), *PURCHASE_FIELDS
        )

    @property
    def quarantine(self) -> DataFrame:
        rejected_df = self.lines.where(F.col("verdict") != "ok")
        return rejected_df.select(
            "line_no", F.col("verdict").alias("reason"), "raw_line"
        )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no, raw_line``, numbering lines from 1 across all files in path order.

    The first pass counts the lines in each file split. The returned DataFrame is a second pass that adds a
    per-split offset to each line's ID, so the text is neither copied nor shuffled.
    """
    split_cols = ["file_path", "file_block_start"]
    scan = spark.read.text(path, lineSep="\n").select(
        *(f"_metadata.{name}" for name in split_cols),
        F.monotonically_increasing_id().alias("read_id"),
        F.col("value").alias("raw_line"),
    )
    # IDs are consecutive within a split, but depend on how splits are packed into partitions, which
    # varies with cluster size. Planning the scan once gives both passes the same partitioning.
    lines = DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )
    splits = materialize(
        lines.groupBy(split_cols).agg(
            F.count("*").alias("lines"), F.max("read_id").alias("last_id")
        )
    )
    if splits.count() > MAX_SPLITS:
        raise ValueError(
            f"The log has over {MAX_SPLITS} file splits; ingest it in parts, or use larger splits."
        )
    split_id = F.xxhash64(*split_cols).alias("split_id")
    offsets = with_running_totals(
        splits, split_cols, {"last_line_no": F.col("lines")}
    ).select(split_id, (F.col("last_line_no") - F.col("last_id")).alias("shift"))
    joined_df = lines.select(split_id, "read_id", "raw_line").join(
        F.broadcast(materialize(offsets)), "split_id"
    )
    return joined_df.select(
        (F.col("read_id") + F.col("shift")).alias("line_no"), "raw_line"
    )


def parse_date(text: Column) -> Column:
    """Parse a ``YYYYMMDD`` string as a date, returning null if it is invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(DATE_PATTERN), iso_date.try_cast("date"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into four typed fields, null where missing or invalid, and a validation ``verdict``.

    The verdict is the first match among ``blank``, ``extra_fields``, ``bad_date``,
    ``bad_number``, ``incomplete`` and ``ok``. Only ``ok`` lines have all four fields.
    """
    field_count = F.size("fields")
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(PURCHASE_FIELDS)
    }

    def parse_number(name: str, pattern: str, data_type: str) -> Column:
        return F.when(raw_fields[name].rlike(pattern), raw_fields[name].cast(data_type))

    def is_malformed(name: str) -> Column:
        return F.isnull(name) & ~raw_fields[name].isin(*MISSING_MARKERS)

    parsed_fields = {
        "customer_id": parse_number("customer_id", ID_PATTERN, "bigint"),
        "txn_date": parse_date(raw_fields["txn_date"]),
        "quantity": parse_number("quantity", QUANTITY_PATTERN, "bigint"),
        "amount": parse_number("amount", AMOUNT_PATTERN, MONEY_TYPE),
    }
    has_extra_fields = field_count > len(PURCHASE_FIELDS)
    verdict = (
        F.when(all_of(F.isnotnull(name) for name in PURCHASE_FIELDS), "ok")
        .when(field_count == 0, "blank")
        .when(has_extra_fields, "extra_fields")
        .when(is_malformed("txn_date"), "bad_date")
        .when(
            is_malformed("customer_id")
            | is_malformed("quantity")
            | is_malformed("amount"),
            "bad_number",
        )
        .otherwise("incomplete")
    )
    return (
        lines.withColumn(
            "fields", F.regexp_extract_all("raw_line", F.lit(FIELD_PATTERN), 0)
        )
        .withColumns(
            {
                name: F.when(~has_extra_fields, value)
                for name, value in parsed_fields.items()
            }
        )
        .select("line_no", *PURCHASE_FIELDS, "raw_line", verdict.alias("verdict"))
    )


def count_verdicts(lines: DataFrame) -> DataFrame:
    """Return the line count and the first and last line numbers for each verdict."""
    return (
        parse_lines(lines)
        .groupBy("verdict")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def prepare_lines_for_storage(lines: DataFrame) -> DataFrame:
    """Parse the non-blank lines, retaining ``raw_line`` only for rejected ones."""
    parsed_df = parse_lines(lines.where(F.col("raw_line").rlike(FIELD_PATTERN)))
    return parsed_df.withColumn(
        "raw_line", F.when(F.col("verdict") != "ok", F.col("raw_line"))
    )


def require_valid_dates(parsed_df: DataFrame) -> None:
    """Raise for the first line with an invalid date, which suggests that the file is not a purchase log."""
    (first_bad_line_no,) = parsed_df.agg(
        F.min(F.when(F.col("verdict") == "bad_date", F.col("line_no")))
    ).first()
    if first_bad_line_no is not None:
        raise MalformedLogError(
            f"Line {first_bad_line_no} of the log has an invalid date."
        )


def store_log(lines: DataFrame, version: Version, strict: bool = False) -> IngestedLog:
    """Write valid purchases and quarantined lines in a single pass over the log.

    With ``strict``, an invalid date raises before anything is written.
    """
    if strict:
        require_valid_dates(parse_lines(lines))
    return IngestedLog(
        version.write(
            PARSED_TABLE, prepare_lines_for_storage(lines), partition_by=["verdict"]
        )
    )


def ingest_log(
    lines: DataFrame, output_dir: str | None = None, strict: bool = False
) -> IngestedLog:
    """Parse a log and publish it to ``output_dir``, superseding the previous version."""
    with OutputFolder(lines.sparkSession, output_dir).new_version() as version:
        return store_log(lines, version, strict)


def read_ingested_log(spark: SparkSession, output_dir: str) -> IngestedLog:
    return IngestedLog(OutputFolder(spark, output_dir).current().read(PARSED_TABLE))

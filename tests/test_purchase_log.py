from datetime import date
from decimal import Decimal

import pytest

from spendcast.plans.ingestion import ingest_purchase_log
from spendcast.schema import TABLE_SCHEMAS
from spendcast.sources import purchase_log
from spendcast.sources.mapping import to_purchases
from spendcast.sources.tables import create_small_df
from tests.datasets import LINES_BY_PARSE_STATUS, SMALL_LOG


def make_log_df(spark, lines):
    return create_small_df(
        spark, list(enumerate(lines, 1)), TABLE_SCHEMAS["purchase_log"]
    )


def test_each_line_gets_first_matching_parse_status(spark):
    expected = {
        line: status
        for status, lines in LINES_BY_PARSE_STATUS.items()
        for line in lines
    }
    parsed_df = purchase_log.parse_lines(make_log_df(spark, expected))
    assert dict(parsed_df.select("raw_line", "verdict").collect()) == expected


def test_extreme_values_are_parsed_exactly(spark):
    ingested = purchase_log.ingest_log(make_log_df(spark, LINES_BY_PARSE_STATUS["ok"]))
    assert sorted(ingested.purchases.collect()) == [
        (1, 7, date(2024, 2, 29), -3, Decimal("-0.50")),
        (2, 10**18 - 1, date(9999, 12, 31), 10**18 - 1, Decimal("9999999999999999.99")),
        (3, 0, date(1582, 10, 10), 0, Decimal(0)),
    ]


def test_rejected_lines_are_quarantined_and_blank_lines_are_dropped(spark):
    ingested = purchase_log.ingest_log(
        make_log_df(spark, ["1 20230101 1 2", " ", "1 20230230 1 2", "1 20230101"])
    )
    assert [row.seq for row in ingested.purchases.collect()] == [1]
    assert sorted(ingested.quarantine.collect()) == [
        (3, "bad_date", "1 20230230 1 2"),
        (4, "incomplete", "1 20230101"),
    ]


def test_new_log_replaces_previously_ingested_log(spark, tmp_path):
    purchase_log.ingest_log(make_log_df(spark, ["1 20230101 1 2", "1 x"]), tmp_path)
    purchase_log.ingest_log(make_log_df(spark, ["2 20230101 1 2"]), tmp_path)
    ingested = purchase_log.read_ingested_log(spark, tmp_path)
    assert [row.customer_id for row in ingested.purchases.collect()] == [2]
    assert ingested.quarantine.isEmpty()


@pytest.mark.parametrize(
    "line", ["1 19970230 1 2", "1 1997011 1 2", "id date quantity amount"]
)
def test_strict_ingestion_raises_on_malformed_line_and_writes_nothing(
    spark, tmp_path, line
):
    with pytest.raises(purchase_log.MalformedLogError, match="Line 2"):
        purchase_log.ingest_log(
            make_log_df(spark, ["1 20230101 1 2", line]), tmp_path, strict=True
        )
    assert not list(tmp_path.iterdir())


def test_strict_ingestion_quarantines_lines_with_extra_fields(spark):
    ingested = purchase_log.ingest_log(
        make_log_df(spark, ["1 20230101 1 2", "1 19970101 1 2 3"]), strict=True
    )
    assert ingested.quarantine.collect() == [(2, "extra_fields", "1 19970101 1 2 3")]


def test_strict_ingestion_skips_incomplete_lines(spark, tmp_path):
    (tmp_path / "log.txt").write_text(SMALL_LOG)
    purchases_df = ingest_purchase_log(
        spark, tmp_path, text_files="log.txt", strict=True
    )
    assert sorted(row.seq for row in purchases_df.collect()) == [*range(1, 12), 13, 14]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [f"{i} 20230101\r1 {i}.50\r" if i % 9 else "" for i in range(600)]
    for name, file_lines in {
        "b.txt": lines[100:550],
        "a.txt": lines[:100],
        "c.txt": lines[550:],
    }.items():
        (tmp_path / name).write_bytes(
            "".join(f"{line}\n" for line in file_lines).encode()
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    assert sorted(
        purchase_log.read_log_files(session, str(tmp_path)).collect()
    ) == list(enumerate(lines, 1))


def test_source_columns_map_to_purchases_schema(spark):
    day = date(2023, 1, 2)
    rows = [(1, 5, day, 3, 1.005), (2, 5, day, 3, -2.675), (3, 5, day, None, 1.0)]
    source_df = create_small_df(
        spark, rows, "receipt int, card int, day date, items int, paid double"
    )
    mapped_df = to_purchases(
        source_df,
        seq="receipt",
        customer_id="card",
        txn_date="day",
        amount="paid",
        quantity="items",
    )
    assert sorted(mapped_df.collect()) == [
        (1, 5, day, 3, Decimal("1.01")),
        (2, 5, day, 3, Decimal("-2.68")),
    ]

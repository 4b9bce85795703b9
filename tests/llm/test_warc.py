import gzip
import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from spendcast.llm.capture_index import LoserTree, build_capture_index
from spendcast.llm.warc import read_archives, write_archives
from spendcast.llm.warc_format import (
    MalformedArchiveError,
    message,
    pack_record,
    iter_records,
    url_key,
)
from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path):
    pages = [
        (1, "http://example.com/a", AT_LIMIT, 9),
        (1, "http://example.com/a", AT_LIMIT, 9),
        (9, "http://example.com/b", AT_LIMIT, None),
        (-4, None, AT_LIMIT, 9),
        (None, "", AT_LIMIT, None),
        (2, "http://example.com/c", BELOW_LIMIT, None),
        (3, "http://example.com/c", BELOW_LIMIT, None),
        (0, "http://example.com/\r\nWARC-Type: revisit", FAKE_WARC_HEADER, None),
        (5, "http://[", None, None),
        (6, "http://example.com/é", "", None),
        (7, "http://example.com/long", generate_text(7, 200_000), None),
    ]
    archive_dir = tmp_path / "archives"
    capture_time = F.timestamp_seconds(F.col("page_id") + 86_400)
    write_archives(
        table(spark, [page[:3] for page in pages], PAGES_SCHEMA).coalesce(2),
        str(archive_dir),
        capture_time,
        file_bytes=900,
    )
    rows = read_archives(spark, str(archive_dir), with_payloads=True).collect()

    def build_expected_row(page_id, _url, html, refers_to):
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            refers_to,
            *type_and_payload,
        )

    actual = [
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.refers_to,
            r.record_type,
            r.payload,
        )
        for r in rows
    ]
    assert_same_rows(actual, [build_expected_row(*page) for page in pages])
    assert {row.timestamp for row in rows if row.page_id == 9} == {"19700102000009"}
    assert len(list(archive_dir.glob("*.warc.gz"))) > 2
    for row in rows:
        record_bytes = (archive_dir / row.file.rpartition("/")[2]).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(record_bytes).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_capture_numbers_for_tied_timestamps_are_independent_of_write_order(
    spark, tmp_path
):
    pages = [
        (page_id, "http://example.com/", f"page {page_id}") for page_id in range(1, 10)
    ]
    for name, rows in (("forwards", pages), ("backwards", pages[::-1])):
        write_archives(
            table(spark, rows, PAGES_SCHEMA), str(tmp_path / name), rename=False
        )
        index = build_capture_index(
            read_archives(spark, str(tmp_path / name))
        ).collect()
        assert len(index) == 9 and all(row.capture_no == row.page_id for row in index)


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert (
        build_capture_index(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        pack_record({"WARC-Type": "response"}, b"abc")[:-5]
    )
    with pytest.raises(PythonException, match="cut.warc.gz: .* cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_reads_format_variants_from_other_crawlers_and_legacy_servers(spark, tmp_path):
    url = "http://example.com/a"
    payload = b"one\r\n\r\ntwo"

    def build_record(
        target_uri: str, line_ending: bytes, padding: bytes = b""
    ) -> bytes:
        block = line_ending.join(
            [b"HTTP/1.0 200 OK", b"Content-Type: text/plain", b"", payload]
        )
        fields = {
            "WARC-Type": "response",
            "WARC-Target-URI": target_uri,
            "Content-Length": len(block),
        }
        return message("WARC/1.0", fields, block) + b"\r\n\r\n" + padding

    records = [
        build_record(url, b"\n"),
        build_record(f"<{url}>", b"\r\n", padding=b"\r\n\r\n\n"),
        build_record(f"\r\n\t{url}", b"\r\n"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = read_archives(spark, str(tmp_path), with_payloads=True).collect()

    assert [(row.url, row.url_key, row.payload) for row in rows] == [
        (url, "com,example)/a", payload)
    ] * 6
    for row in rows:
        record_bytes = (tmp_path / row.file.rpartition("/")[2]).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert len(list(iter_records(record_bytes))) == 1


def test_reads_uncompressed_and_gzipped_records():
    blocks = [b"", b"a" * 2**24, b"\r\n\r\n"]
    records = [pack_record({"WARC-Type": "resource"}, block) for block in blocks]
    uncompressed = gzip.decompress(b"".join(records))
    assert all(record.endswith(b"\0") for record in records)
    for archive in (b"".join(records), uncompressed, gzip.compress(uncompressed, 1)):
        assert [record.block for record in iter_records(archive)] == blocks
    with pytest.raises(MalformedArchiveError):
        list(iter_records(uncompressed[:-6]))


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.com:443/A?y=1&x=2#top", "com,example)/a?x=2&y=1"),
        ("http://user@shop.example.org:8080", "org,example,shop:8080)/"),
        ("Not a URL", "not a url"),
        ("http://example.com:port/", "http://example.com:port/"),
        (None, ""),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(LoserTree(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    "run_rows, fan_out", [(25, 1024), (10, 4)], ids=["one level", "three levels"]
)
def test_capture_numbering_continues_across_range_partitions(
    spark, monkeypatch, run_rows, fan_out
):
    rng = random.Random(1)
    urls = ["hot", "hot", "hot", "é", "z", "😀", "￮", None, *"abc"]
    rows = [
        (rng.choice(urls), f"2024{rng.randrange(30):02}", f"f{n % 7}", n)
        for n in range(600)
    ]
    rows += [rows[0], ("hot", None, None, None)]
    captures = table(
        spark, rows, "url_key string, timestamp string, file string, offset bigint"
    )
    collected = []
    original_collect = type(captures).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(captures),
            "collect",
            lambda df: collected.extend(result := original_collect(df)) or result,
        )
        patch.setattr(type(captures), "toArrow", None)
        index = build_capture_index(captures, run_rows, fan_out)
    assert len(collected) <= 2 and len(repr(collected)) < 2000
    index = index.orderBy("position").collect()

    capture_counts, expected = Counter(), []
    for position, row in enumerate(
        sorted(rows, key=lambda row: ([value or "" for value in row[:3]], row[3])), 1
    ):
        capture_counts[row[0]] += 1
        expected.append((*row, position, capture_counts[row[0]]))
    assert [(*row[:4], row.position, row.capture_no) for row in index] == expected

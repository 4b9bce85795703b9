"""Read and write WARC archives on any file system that Spark supports."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.llm.arrays import SLICE_BYTES, rebatch_by_text_size
from spendcast.llm.documents import text_or_empty
from spendcast.llm.warc_format import (
    MalformedArchiveError,
    WarcRecord,
    message,
    pack_record,
    iter_records,
    split_message,
    url_key,
)
from spendcast.session import run_concurrently
from spendcast.sources.scratch import stored
from spendcast.sources.tables import broadcast_if_small

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 2**25

# The standard WARC profile for a revisit whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RENAME_BATCH_SIZE = 1000
_PAGE_URN = "urn:spendcast:page"
_PAGE_ID = re.compile(rf"<{_PAGE_URN}:(-?\d+):")
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f<>]")
_CAPTURE_SCHEMA = (
    "page_id long, url string, url_key string, timestamp string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, record_id string, file string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    rename: bool = True,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as
    the response and the others as revisits. Records are compressed individually, and files roll over once they
    reach ``file_bytes``. A missing ``captured_at`` defaults to the current time. Spark commits the files as
    ``part-*.txt``; if ``rename`` is set, each is then renamed to ``.warc.gz``. On an object store, renaming
    copies the data. ``read_archives`` accepts either name.

    Null HTML becomes an empty payload, and a null URL is omitted from the record. Spaces, control characters
    and angle brackets in URLs are percent-encoded. Duplicate rows produce duplicate records, and a page with a
    null ID is always a response. Other columns are ignored, and empty input produces no records.
    """
    spark = pages.sparkSession
    now = F.lit(int(datetime.now(UTC).timestamp()))
    epoch_seconds = (
        now
        if captured_at is None
        else F.coalesce(F.unix_seconds(captured_at.cast("timestamp")), now)
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        epoch_seconds.alias("second"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    eligible = captures.where(
        (F.length("payload") >= min_revisit_bytes) & F.isnotnull("page_id")
    )
    eligible = stored(eligible.select("content", "page_id", "second"))
    canonical_page = F.max(F.struct("page_id", "second"))
    payload_groups = eligible.groupBy("content").agg(
        canonical_page.alias("original"), F.min("page_id").alias("least")
    )
    originals = stored(payload_groups.where(F.col("least") < F.col("original.page_id")))
    revisits = eligible.join(originals, "content").where(
        F.col("page_id") < F.col("original.page_id")
    )
    revisits = stored(revisits.select("page_id", "content", "original").distinct())

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_text_size(batches, "payload")
            for row in batch.to_pylist()
        )
        for archive in _pack_archives(
            (_build_page_record(**row) for row in rows), file_bytes
        ):
            yield pa.record_batch({"archive": pa.array([archive[:-1]], pa.binary())})

    # Spark's text writer commits each file exactly once, even if tasks fail. It appends a separator to every
    # row, so each row holds a whole archive minus its trailing NUL byte, which the separator restores.
    joined = captures.join(
        broadcast_if_small(revisits, revisits.count()), ["page_id", "content"], "left"
    )
    archives = (
        joined.drop("content")
        .mapInArrow(serialize, "archive binary")
        .select(F.col("archive").cast("string"))
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\0"
    )
    if rename:
        _rename_archive_files(spark, output_dir)


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = False
) -> DataFrame:
    """Read one row per response or revisit from the ``.warc`` and ``.warc.gz`` files under ``path``.

    ``file, offset, length`` locate the record. ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are
    computed from the payload for responses and read from the headers for revisits. ``page_id`` and
    ``refers_to`` are null for records not written by ``write_archives``. ``with_payloads`` adds the
    ``payload`` column, which is null for revisits.

    Each file must be smaller than 2 GB. A malformed archive fails the job with an error that names the file.
    """
    schema = StructType.fromDDL(
        f"{_CAPTURE_SCHEMA}, payload binary" if with_payloads else _CAPTURE_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in _iter_captures(file_path, content.as_py()):
                    rows.append(row)
                    buffered_bytes += row["length"] + len(row["payload"] or b"")
                    if buffered_bytes > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "{*.warc,*.warc.gz,part-*.txt}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(parse_archives, schema)


def _format_warc_date(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")


def _build_page_record(
    page_id: int | None,
    url: str | None,
    second: int,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{_PAGE_URN}:{page_id}:{second}:{digest}>",
        "WARC-Date": _format_warc_date(second),
        "WARC-Target-URI": url
        and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD
        fields["WARC-Refers-To"] = (
            f"<{_PAGE_URN}:{original['page_id']}:{original['second']}:{digest}>"
        )
        fields["WARC-Refers-To-Date"] = _format_warc_date(original["second"])
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return pack_record(
        fields, message("HTTP/1.1 200 OK", headers, b"" if original else payload)
    )


def _pack_archives(records: Iterator[bytes], file_bytes: int) -> Iterator[bytearray]:
    """Pack records into archives of about ``file_bytes``, each starting with a ``warcinfo`` record."""
    archive = bytearray()
    for record in records:
        if not archive:
            fields = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                "WARC-Date": _format_warc_date(int(datetime.now(UTC).timestamp())),
                "Content-Type": "application/warc-fields",
            }
            archive += pack_record(
                fields, b"software: spendcast\r\nformat: WARC File Format 1.1\r\n"
            )
        archive += record
        if len(archive) >= file_bytes:
            yield archive
            archive = bytearray()
    if archive:
        yield archive


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the text writer's ``.txt`` files in the newly created ``output_dir`` to ``.warc.gz``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())

    def rename_file(status) -> None:
        stem, _, suffix = status.getPath().toString().rpartition(".")
        if suffix == "txt" and not fs.rename(
            status.getPath(), hadoop_path(f"{stem}.warc.gz")
        ):
            raise OSError(f"Could not rename {stem}.txt.")

    def iter_file_statuses() -> Iterator:
        listing = fs.listStatusIterator(hadoop_path(output_dir))
        while listing.hasNext():
            yield listing.next()

    statuses = iter_file_statuses()
    while batch := list(islice(statuses, _RENAME_BATCH_SIZE)):
        run_concurrently(spark, rename_file, batch)


def _iter_captures(file_path: str, archive: bytes) -> Iterator[dict]:
    try:
        for record in iter_records(archive):
            if record.fields.get("warc-type") in ("response", "revisit"):
                yield _parse_capture(file_path, record)
    except (ValueError, zlib.error) as error:
        raise MalformedArchiveError(f"{file_path}: {error}") from error


def _parse_capture(file_path: str, record: WarcRecord) -> dict:
    fields = record.fields
    headers, body_offset = (
        split_message(record.block) if record.block.startswith(b"HTTP/") else ({}, 0)
    )
    if fields["warc-type"] == "response":
        payload = record.block[body_offset:]
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    else:
        digest_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
        )
        payload = None
        digest = digest_match and base64.b32decode(digest_match[1]).hex()
        size = (
            int(headers["content-length"])
            if headers.get("content-length", "").isdecimal()
            else None
        )
    id_match, refers_to_match = (
        _PAGE_ID.match(fields.get(name, ""))
        for name in ("warc-record-id", "warc-refers-to")
    )
    # WARC 1.0 encloses the URL in angle brackets.
    if (url := fields.get("warc-target-uri")) and url.startswith("<"):
        url = url[1:].removesuffix(">")
    return {
        "page_id": id_match and int(id_match[1]),
        "url": url,
        "url_key": url_key(url),
        "timestamp": re.sub(r"\D", "", fields.get("warc-date", ""))[:14],
        "record_type": fields["warc-type"],
        "refers_to": refers_to_match and int(refers_to_match[1]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_id": fields.get("warc-record-id"),
        "file": file_path,
        "offset": record.offset,
        "length": record.length,
        "payload": payload,
    }

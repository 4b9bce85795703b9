"""Shared helpers for document keys, text splitting, and applying keep/drop decisions to a table."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.sources.scratch import stored
from spendcast.sources.tables import broadcast_if_small

# Composite key: rows are the same document only if both their id and their text match.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Word characters used when splitting on punctuation, as UTF-8 bytes and as a regex character class.
ALPHANUMERIC_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit("")).alias(col_name)


def alphanumeric_words(text: Column | str = "text") -> Column:
    """Extract runs of digits, letters and non-ASCII characters, lowercasing only A-Z. Null gives an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"{_ALPHANUMERIC}+"), 0)


def split_text_chunks(chunk_size: int, col_name: str = "text") -> Column:
    """Split text into ``chunk_size``-character chunks, extended to word boundaries. Null or empty text gives none."""
    # Possessive quantifiers don't backtrack, so long matches cannot overflow the stack.
    return F.regexp_extract_all(
        text_or_empty(col_name), F.lit(f"(?s).{{1,{chunk_size}}}+{_ALPHANUMERIC}*+"), 0
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text_hash, text`` for rows with a non-null id."""
    text = text_or_empty()
    valid_df = docs.where(F.isnotnull("doc_id"))
    return valid_df.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text
    )


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each document marked ``kept``.

    ``decisions_df`` has one row per document key, with the ``kept`` flag and the key's row count ``n_rows``.
    """
    affected_keys_df = stored(
        decisions_df.where(~F.col("kept") | (F.col("n_rows") > 1)).select(
            *DOCUMENT_KEY, "kept"
        )
    )
    affected_count, duplicate_count = affected_keys_df.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    keyed_df = docs.where(F.isnotnull("doc_id")).select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    result_df = keyed_df.join(
        broadcast_if_small(affected_keys_df, affected_count), DOCUMENT_KEY, "left_anti"
    )
    if duplicate_count:
        duplicates_df = keyed_df.join(
            broadcast_if_small(affected_keys_df.where("kept"), duplicate_count),
            DOCUMENT_KEY,
            "left_semi",
        )
        result_df = result_df.unionByName(
            duplicates_df.groupBy(DOCUMENT_KEY).agg(
                F.max_by("row", F.to_json("row")).alias("row")
            )
        )
    return result_df.select("row.*")

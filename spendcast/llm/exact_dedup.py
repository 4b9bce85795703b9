"""Exact deduplication using composable polynomial fingerprints.

A text's fingerprint is the sum of ``byte[i] * BASE**i`` modulo a prime. Each chunk contributes its own
fingerprint multiplied by ``BASE`` to the power of its byte offset, so the chunks of a very large text
can be hashed in separate tasks and summed. Texts with matching fingerprints are then compared chunk
by chunk, so the result is exact even when fingerprints collide.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import Ragged, expand_spans
from spendcast.llm.documents import (
    DOCUMENT_KEY,
    filter_kept_documents,
    select_keyed_texts,
)
from spendcast.session import limit_arrow_batch_size, shuffle_partitions
from spendcast.sources.scratch import stored, materialize_lookup
from spendcast.sources.tables import broadcast_if_small

CHUNK_BYTES = 2**16
MODULUS = 2**61 - 1
BASE = 0x1B873593CC9E2D51

# Up to this chunk size, the dot product of the bytes and the 32-bit halves of the powers cannot overflow.
_MAX_CHUNK_BYTES = 2**22
# Large groups are salted to avoid skew, with up to one salt per this many copies. The original is replicated per salt.
_COPIES_PER_SALT = 64


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Group documents with byte-identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id, text_hash, n_rows, n_bytes, fingerprint, keep_id, group_size, kept`` per document.
    Null text is treated as empty. Rows with the same id and text count as one document with ``n_rows`` rows,
    and rows with a null id are dropped. Other columns are ignored. Empty input returns an empty result.
    """
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus <= MODULUS):
        raise ValueError(
            f"chunk_bytes must be from 1 to {_MAX_CHUNK_BYTES} and modulus from 2 to {MODULUS}."
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs)
    pending = stored(compute_fingerprints(texts, chunk_bytes, modulus))
    resolved = []
    while True:
        candidates = stored(_with_candidate_original(pending))
        collisions = stored(
            _find_fingerprint_collisions(texts, candidates, chunk_bytes)
        )
        if collisions.isEmpty():
            resolved.append(candidates)
            break
        collision_counts = collisions.groupBy("original").count()
        confirmed = candidates.join(collisions, DOCUMENT_KEY, "left_anti").join(
            collision_counts, "original", "left"
        )
        resolved.append(
            confirmed.withColumn(
                "group_size", F.col("group_size") - F.zeroifnull("count")
            ).drop("count")
        )
        pending = stored(pending.join(collisions, DOCUMENT_KEY, "left_semi"))
    return reduce(DataFrame.unionByName, resolved).select(
        *pending.columns,
        F.col("original.doc_id").alias("keep_id"),
        "group_size",
        _is_original().alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each document kept by ``find_exact_duplicates``."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Compute ``n_rows, n_bytes, fingerprint`` per ``select_keyed_texts`` key, independent of ``chunk_bytes``."""
    is_short = F.octet_length("text") <= chunk_bytes
    short_text_chunks = texts.where(is_short).select(
        *DOCUMENT_KEY,
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("chunk"),
    )
    long_text_chunks = _chunks(texts.where(~is_short), chunk_bytes).repartition(
        *DOCUMENT_KEY, "start"
    )
    chunk_hashes = short_text_chunks.unionByName(long_text_chunks).select(
        *DOCUMENT_KEY,
        "start",
        F.length("chunk").alias("n_bytes"),
        _chunk_fingerprint(chunk_bytes, modulus).alias("share"),
    )
    return (
        chunk_hashes.groupBy(chunk_hashes.columns)
        .count()
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.max("count").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
            (F.sum(F.col("share").cast("decimal(20,0)")) % modulus)
            .cast("long")
            .alias("fingerprint"),
        )
    )


def _chunk_fingerprint(chunk_bytes: int, modulus: int) -> Column:
    """Return the contribution of ``chunk``, at byte offset ``start``, to its text's fingerprint."""

    @F.arrow_udf("long")
    def hash_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        powers = [1]
        power_halves = np.zeros((2, 0), np.int64)
        for chunks, starts in batches:
            chunks, hashes = Ragged.of_bytes(chunks), []
            max_length = min(chunk_bytes, chunks.lengths.max(initial=0))
            if max_length > power_halves.shape[1]:
                while len(powers) < max_length:
                    powers.append(powers[-1] * BASE % modulus)
                power_halves = np.stack(np.divmod(np.array(powers), 2**32))
            for chunk, start in zip(chunks, starts.to_pylist()):
                high, low = (
                    power_halves[:, : len(chunk)] @ chunk.astype(np.int64)
                ).tolist()
                hashes.append(
                    ((high << 32) + low) * pow(BASE, start, modulus) % modulus
                )
            yield pa.array(hashes, pa.int64())

    return hash_chunks("chunk", "start")


def _chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one ``start, chunk`` row per chunk. Empty text produces a single empty chunk."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = Ragged.of_bytes(batch["text"])
            chunk_counts = np.maximum(-(-text.lengths // chunk_bytes), 1)
            row_indices = np.repeat(np.arange(len(text)), chunk_counts)
            starts = chunk_bytes * expand_spans(
                np.zeros_like(chunk_counts), chunk_counts
            )
            chunks = Ragged(
                text.values,
                np.append(text.offsets[row_indices] + starts, len(text.values)),
            )
            rows = batch.drop_columns("text").take(row_indices)
            yield rows.append_column("start", pa.array(starts)).append_column(
                "chunk", chunks.to_binary()
            )

    return texts.mapInArrow(
        split_into_chunks,
        f"{texts.drop('text').schema.toDDL()}, start long, chunk binary",
    )


def _is_original() -> Column:
    return F.struct(*DOCUMENT_KEY) == F.col("original")


def _with_candidate_original(fingerprints: DataFrame) -> DataFrame:
    """Add each document's candidate ``original`` key and ``group_size``, matching on length and fingerprint."""
    doc_key = F.struct(*DOCUMENT_KEY)
    groups = fingerprints.groupBy("n_bytes", "fingerprint").agg(
        F.max(doc_key).alias("original"), F.count("*").alias("size")
    )
    return fingerprints.join(
        materialize_lookup(groups.where(F.col("size") > 1)),
        ["n_bytes", "fingerprint"],
        "left",
    ).select(
        *fingerprints.columns,
        F.coalesce("original", doc_key).alias("original"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _find_fingerprint_collisions(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the key and ``original`` of each document that differs from its candidate original in any chunk."""
    num_salts = F.least(
        F.ceil(F.col("group_size") / _COPIES_PER_SALT),
        F.lit(shuffle_partitions(texts.sparkSession)),
    )
    to_verify = candidates.where(F.col("group_size") > 1).select(
        *DOCUMENT_KEY, "original", num_salts.alias("lanes")
    )
    chunks = stored(
        _chunks(
            texts.join(broadcast_if_small(to_verify, to_verify.count()), DOCUMENT_KEY),
            chunk_bytes,
        )
    )
    originals = chunks.where(_is_original()).select(
        "original", "start", F.col("chunk").alias("expected"), "lanes"
    )
    originals = originals.distinct().withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    copies = chunks.where(~_is_original()).withColumn(
        "lane", F.pmod(F.xxhash64(*DOCUMENT_KEY), "lanes")
    )
    chunk_pairs = copies.join(originals, ["original", "start", "lane"])
    return (
        chunk_pairs.where(F.col("chunk") != F.col("expected"))
        .select(*DOCUMENT_KEY, "original")
        .distinct()
    )

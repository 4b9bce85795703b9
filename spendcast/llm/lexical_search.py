"""Exact BM25 ranking using K²-treaps over the term-document matrix.

Each task indexes its input documents in shards of bounded size, so no texts or postings are shuffled.
A shard's matrix has one row per term and one column per document, and each entry is the term's impact score in
the document. Queries run against all shards in blocks. Only document frequencies and per-task top-k results are shuffled.

Scores are integers, so they do not depend on summation order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_offsets,
    rebatch_by_text_size,
)
from spendcast.llm.documents import (
    ALPHANUMERIC_BYTES,
    alphanumeric_words,
    text_or_empty,
)
from spendcast.llm.k2_treap import K2Treap, pack_treap
from spendcast.llm.tokens import Words, chunk_on_word_boundaries
from spendcast.sources.scratch import stored, stored_briefly

SHARD_POSTINGS = 2**20
BLOCK_TERMS = 250_000

_PIECE_BYTES = 2**21
_SHARD = "n_docs long, doc_ids array<long>, terms array<binary>, doc_counts array<long>, treap binary"
_FOLDED = np.frombuffer(
    bytes(byte if byte in ALPHANUMERIC_BYTES else 0x20 for byte in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` in tenths, and length normalisation ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100."
            )

    def length_factors(
        self, lengths: np.ndarray, doc_count: int, term_count: int
    ) -> np.ndarray:
        """Return each document's length normalisation in percent. Intermediate products exceed 64 bits on large corpora."""
        scaled = (
            self.b_percent * length * doc_count // term_count
            for length in lengths.tolist()
        )
        return 100 - self.b_percent + np.fromiter(scaled, np.int64, len(lengths))

    def impacts(
        self, occurrences: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Convert term frequencies to impact scores, in millionths."""
        return (
            10**9
            * occurrences
            // (1000 * occurrences + self.k1_tenths * length_factors)
        )


class _Postings(NamedTuple):
    """A batch of documents with at least one term, their vocabulary, and one posting per (document, term) pair."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array
    docs: np.ndarray
    terms: np.ndarray
    occurrences: np.ndarray


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Build a temporary index of ``docs``, run ``search_index`` on it, and delete the index."""
    with stored_briefly(build_index(docs, bm25)) as index:
        return search_index(index, queries, k)


def build_index(
    docs: DataFrame, bm25: Bm25 = Bm25(), shard_postings: int = SHARD_POSTINGS
) -> DataFrame:
    """Build a full-text index for the caller to persist, with one row per shard of about ``shard_postings`` postings.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Rows with a null id
    or no terms, such as null and empty texts, are skipped. Duplicate rows are indexed as separate documents.
    A long text is indexed in full, two megabytes at a time, using about twice its size in memory plus its
    distinct terms. Other columns are ignored. Empty input returns an empty result.
    """

    def count_docs_and_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            lengths = sum(
                np.diff(words.offsets) for words in _tokenize_terms(batch["text"])
            )
            yield pa.record_batch(
                {"docs": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}
            )

    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), text_or_empty()
    )
    totals = tuple(
        texts.select("text")
        .mapInArrow(count_docs_and_terms, "docs long, terms long")
        .groupBy()
        .sum()
        .first()
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_text_size(batches, max_bytes=shard_postings):
            if len((postings := _build_postings(batch)).docs):
                buffer.append(postings)
            if sum(len(postings.docs) for postings in buffer) >= shard_postings:
                yield _build_shard(_merge_postings(buffer), bm25, *totals)
                buffer = []
        if buffer:
            yield _build_shard(_merge_postings(buffer), bm25, *totals)

    return texts.mapInArrow(build_shards, _SHARD)


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Return the top ``k`` documents in a persisted index per ``item_id, text`` query, as ``item_id, rank, doc_id, score``.

    The score is the sum, over the query's distinct terms, of the term's impact in the document times its IDF weight,
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. Only positive scores are returned, and ties go to the smaller id.
    The index is scanned once per block of about ``block_terms`` query terms; block size does not affect the result.

    Rows with the same id are merged into one query. Queries with a null id or no indexed terms
    return no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    tokens = queries.where(F.isnotnull("item_id")).select(
        "item_id", F.explode(alphanumeric_words()).alias("term")
    )
    query_terms = stored(
        tokens.withColumn("term", F.col("term").cast("binary")).distinct()
    )
    num_blocks = max(1, math.ceil(query_terms.count() / block_terms))
    doc_count = index.agg(F.zeroifnull(F.sum("n_docs"))).first()[0]
    block_id = F.pmod(F.xxhash64("item_id"), num_blocks)
    results = (
        stored(_search_block(index, query_terms.where(block_id == i), doc_count, k))
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, results)


def _tokenize_terms(texts: pa.Array) -> Iterator[Words]:
    text = Ragged.of_bytes(texts)
    return map(
        Words,
        chunk_on_word_boundaries(
            text.holding(_FOLDED[text.values]).to_binary(), _PIECE_BYTES
        ),
    )


def _build_postings(batch: pa.RecordBatch) -> _Postings:
    vocabulary, (pairs, occurrences) = pa.array([], pa.binary()), np.zeros(
        (2, 0), np.int64
    )
    lengths = np.zeros(len(batch), np.int64)
    for words in _tokenize_terms(batch["text"]):
        # Term ids are assigned in order of first occurrence, so ids from earlier chunks stay stable.
        encoded = pa.concat_arrays(
            [vocabulary, words.spellings().to_binary()]
        ).dictionary_encode()
        terms = words.by_text(encoded.indices.to_numpy()[len(vocabulary) :])
        vocabulary = encoded.dictionary
        lengths += terms.lengths
        chunk_pairs, chunk_occurrences = np.unique(
            terms.owners << 32 | terms.values, return_counts=True
        )
        pairs, occurrences = np.append(pairs, chunk_pairs), np.append(
            occurrences, chunk_occurrences
        )
        order = np.argsort(pairs, kind="stable")
        offsets = run_offsets(pairs[order])
        pairs, occurrences = (
            pairs[order[offsets[:-1]]],
            Ragged(occurrences[order], offsets).sums(),
        )
    doc_indices = (np.cumsum(lengths > 0) - 1)[pairs >> 32]
    int32_columns = (
        column.astype(np.int32)
        for column in (doc_indices, pairs & (2**32 - 1), occurrences)
    )
    return _Postings(
        batch["doc_id"].to_numpy()[lengths > 0],
        lengths[lengths > 0],
        vocabulary,
        *int32_columns,
    )


def _merge_postings(parts: list[_Postings]) -> _Postings:
    doc_ids, lengths, vocabularies, doc_indices, terms, occurrences = zip(*parts)

    def rebase_indices(indices: Iterable[np.ndarray], arrays: Iterable) -> np.ndarray:
        return np.concatenate(
            [
                idx + offset
                for idx, offset in zip(
                    indices, lengths_to_offsets([*map(len, arrays)]).tolist()
                )
            ]
        )

    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    return _Postings(
        np.concatenate(doc_ids),
        np.concatenate(lengths),
        encoded.dictionary,
        rebase_indices(doc_indices, doc_ids),
        encoded.indices.to_numpy()[rebase_indices(terms, vocabularies)],
        np.concatenate(occurrences, dtype=np.int64),
    )


def _build_shard(
    postings: _Postings, bm25: Bm25, doc_count: int, term_count: int
) -> pa.RecordBatch:
    """Build a shard, clustering similar weights in the matrix so that each cell's maximum is a tight upper bound.

    Documents are sorted by length. Terms are sorted by document frequency and then by first document, which
    clusters rare terms along diagonals and leaves most of their cells empty.
    """
    doc_order = np.argsort(postings.lengths, kind="stable")
    columns = np.argsort(doc_order).astype(np.int32)[postings.docs]
    doc_freqs = np.bincount(postings.terms)
    first_columns = np.full(len(doc_freqs), len(doc_order), np.int32)
    np.minimum.at(first_columns, postings.terms, columns)
    term_order = np.lexsort([first_columns, -doc_freqs])
    rows = np.argsort(term_order).astype(np.int32)[postings.terms]

    length_factors = bm25.length_factors(postings.lengths, doc_count, term_count)
    impacts = bm25.impacts(postings.occurrences, length_factors[postings.docs])
    return pa.record_batch(
        {
            "n_docs": [len(doc_order)],
            "doc_ids": [postings.doc_ids[doc_order]],
            "terms": pa.ListArray.from_arrays(
                [0, len(term_order)], postings.vocabulary.take(term_order)
            ),
            "doc_counts": [doc_freqs[term_order]],
            "treap": [pack_treap(rows, columns, impacts)],
        }
    )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (shard for batch in batches for shard in batch.to_struct_array())


def _lookup_term_rows(shard: pa.StructScalar, terms: pa.Array) -> np.ndarray:
    """Return each term's row index in the shard's matrix, or -1 if the term is absent."""
    return (
        pc.index_in(terms, shard["terms"].values)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _compute_term_weights(
    index: DataFrame, terms: Broadcast, doc_count: int
) -> np.ndarray:
    """Compute each term's IDF weight from its document frequency across all shards. Unindexed terms get 0."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms.value), np.int64)
        for shard in _iter_shards(batches):
            rows = _lookup_term_rows(shard, terms.value)
            doc_freqs += shard["doc_counts"].values.to_numpy()[rows] * (rows >= 0)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = index.select("terms", "doc_counts").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    idf = F.floor(1000 * F.log((2 * doc_count + 2) / (2 * F.sum("holders") + 1)))
    idf_table = partial_counts.groupBy("term").agg(idf.alias("weight")).toArrow()
    weights = np.zeros(len(terms.value), np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _search_block(
    index: DataFrame, query_terms: DataFrame, doc_count: int, k: int
) -> DataFrame:
    sc = index.sparkSession.sparkContext
    block = query_terms.toArrow().sort_by("item_id")
    encoded_ids, encoded_terms = (
        block[name].combine_chunks().dictionary_encode() for name in ("item_id", "term")
    )
    vocabulary = sc.broadcast(encoded_terms.dictionary)
    term_indices = encoded_terms.indices.to_numpy()
    weights = _compute_term_weights(index, vocabulary, doc_count)[term_indices]
    queries = sc.broadcast(
        (
            encoded_ids.dictionary,
            run_offsets(encoded_ids.indices.to_numpy()),
            term_indices,
            weights,
        )
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, offsets, term_ids, term_weights = queries.value
        empty_hits = np.zeros((2, 0), np.int64)
        top_k = [empty_hits] * len(query_ids)
        for shard in _iter_shards(batches):
            treap = K2Treap(shard["treap"].as_py())
            doc_ids = shard["doc_ids"].values.to_numpy()
            term_rows = Ragged(
                _lookup_term_rows(shard, vocabulary.value)[term_ids], offsets
            )
            is_scoring_term = (term_rows.values >= 0) & (term_weights > 0)
            rows = term_rows.where(is_scoring_term)
            row_weights = term_rows.holding(term_weights).where(is_scoring_term)
            for query_idx in np.flatnonzero(rows.lengths).tolist():
                top_k[query_idx] = _update_top_k(
                    top_k[query_idx],
                    treap,
                    doc_ids,
                    rows[query_idx],
                    row_weights[query_idx],
                    k,
                )
        hit_query_ids = query_ids.take(
            np.repeat(np.arange(len(top_k)), [hits.shape[1] for hits in top_k])
        )
        yield pa.record_batch(
            [hit_query_ids, *np.hstack([empty_hits, *top_k])],
            ["item_id", "doc_id", "score"],
        )

    schema = f"item_id {dict(query_terms.dtypes)['item_id']}, doc_id long, score long"
    hits = index.select("doc_ids", "terms", "treap").mapInArrow(search_shards, schema)
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def _update_top_k(
    top_k: np.ndarray,
    treap: K2Treap,
    doc_ids: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> np.ndarray:
    """Merge a shard's hits into a query's top-k ids and scores, using the current k-th score to prune the search."""
    columns, scores = treap.best_columns(
        rows, weights, k, at_least=top_k[1, -1] if top_k.shape[1] == k else 1
    )
    candidates = np.hstack([top_k, [doc_ids[columns], scores]])
    return candidates[:, np.lexsort([candidates[0], -candidates[1]])[:k]]

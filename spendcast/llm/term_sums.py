"""Count the terms in a corpus and sum per-term values for each document.

A language model's vocabulary is too large to broadcast, and a corpus has too many term occurrences to shuffle.
The most frequent terms, up to a fixed limit, are therefore broadcast for a map-side lookup, and only the
remaining occurrences go through a join. Those terms are rare, so the join has no hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import Ragged, run_offsets, rebatch_by_text_size
from spendcast.llm.documents import text_or_empty
from spendcast.sources.scratch import stored
from spendcast.sources.tables import MAX_BROADCAST_ROWS

# Tokenizes texts into terms, which are either 64-bit integers or bytes. Yields chunks of bounded size,
# each with one list per text.
TermTokenizer = Callable[[pa.Array], Iterator[pa.ListArray]]

# Emitting one term per byte expands a text many times over, so tokenize in small batches.
_TEXT_BYTES = 2**19
_MAX_BUFFERED_COUNTS = 2**20
_MAX_BROADCAST_TERM_LENGTH = 64


class TermValues(NamedTuple):
    """A tokenizer and its per-term values.

    ``table`` holds every ``term`` that the tokenizer ``cut`` finds in the corpus, with its ``occurrences``
    and value columns.
    """

    cut: TermTokenizer
    table: DataFrame

    @property
    def names(self) -> list[str]:
        return self.table.drop("term", "occurrences").columns


def count_terms(
    docs: DataFrame, is_training: Column, tokenize: TermTokenizer, term_type: str
) -> DataFrame:
    """Count each ``term`` across all documents (``occurrences``) and across training documents (``learned``)."""

    def iter_chunk_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, max_bytes=_TEXT_BYTES):
            for in_training in (True, False):
                for chunk in tokenize(
                    batch["text"].filter(pc.equal(batch["learn"], in_training))
                ):
                    terms, counts = _count_occurrences(chunk.values)
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "occurrences": counts,
                            "learned": counts * in_training,
                        }
                    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk_counts in iter_chunk_counts(batches):
            buffer.append(chunk_counts)
            if sum(map(len, buffer[1:])) > _MAX_BUFFERED_COUNTS // 2:
                buffer = [_merge_term_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                    yield buffer.pop()
        if buffer:
            yield _merge_term_counts(buffer)

    texts = docs.select(
        text_or_empty(), F.coalesce(is_training, F.lit(False)).alias("learn")
    )
    partials = texts.mapInArrow(
        count_partition, f"term {term_type}, occurrences long, learned long"
    )
    return stored(
        partials.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in ("occurrences", "learned"))
        )
    )


def _count_occurrences(terms: pa.Array) -> tuple[pa.Array, np.ndarray]:
    if pa.types.is_integer(terms.type):
        distinct, counts = np.unique(terms.to_numpy(), return_counts=True)
        return pa.array(distinct), counts
    distinct, counts = terms.value_counts().flatten()
    return distinct, counts.to_numpy()


def _merge_term_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge partial counts into one row per term.

    Integer terms arrive in sorted runs, so merging them uses far less memory than a hash table.
    """
    terms = pa.concat_arrays([batch["term"] for batch in batches])
    keys = (
        terms if pa.types.is_integer(terms.type) else terms.dictionary_encode().indices
    ).to_numpy()
    order = np.argsort(keys, kind="stable")
    starts = run_offsets(keys[order])[:-1]
    totals = {"term": terms.take(order[starts])}
    for name in ("occurrences", "learned"):
        totals[name] = np.add.reduceat(
            np.concatenate([batch[name] for batch in batches])[order], starts
        )
    # Arrow's allocator would otherwise retain unused memory.
    pa.default_memory_pool().release_unused()
    return pa.record_batch(totals)


def sum_term_values(
    docs: DataFrame,
    models: Sequence[TermValues],
    max_broadcast_terms: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the sum of every value column over the terms in its text.

    ``max_broadcast_terms`` limits the number of terms broadcast per model and does not affect the result.
    """
    conditions = [
        _frequent_term_filter(model.table, max_broadcast_terms) for model in models
    ]
    frequent_terms_bc = docs.sparkSession.sparkContext.broadcast(
        [
            model.table.where(condition).drop("occurrences").toArrow()
            for model, condition in zip(models, conditions)
        ]
    )
    tokenizers = [model.cut for model in models]

    def sum_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = None
        for batch in rebatch_by_text_size(batches, max_bytes=_TEXT_BYTES):
            lookups = lookups or [
                _FrequentTermLookup(table) for table in frequent_terms_bc.value
            ]
            for chunks in zip_longest(
                *(tokenize(batch["text"]) for tokenize in tokenizers)
            ):
                columns = {"row": batch["row"], "doc_id": batch["doc_id"]}
                for i, (chunk, lookup) in enumerate(zip(chunks, lookups)):
                    sums, rare_terms = lookup.add_up(
                        lookup.no_terms(len(batch)) if chunk is None else chunk
                    )
                    columns |= sums | {f"rare_{i}": rare_terms}
                yield pa.record_batch(columns)

    schema_fields = ["row long", "doc_id long"]
    for i, model in enumerate(models):
        types = dict(model.table.dtypes)
        schema_fields += [
            *(f"{name} {types[name]}" for name in model.names),
            f"rare_{i} array<{types['term']}>",
        ]
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        text_or_empty(),
    )
    lookup_results = stored(
        texts.mapInArrow(sum_frequent_terms, ", ".join(schema_fields))
    )

    value_columns = [name for model in models for name in model.names]
    partial_sums = lookup_results.select("row", "doc_id", *value_columns)
    for i, (model, condition) in enumerate(zip(models, conditions)):
        rare_terms = lookup_results.select("row", F.explode(f"rare_{i}").alias("term"))
        rare_values = rare_terms.join(model.table.where(~condition), "term").select(
            "row", *model.names
        )
        partial_sums = partial_sums.unionByName(rare_values, allowMissingColumns=True)
    sum_exprs = (F.sum(name).alias(name) for name in value_columns)
    return (
        partial_sums.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *sum_exprs)
        .drop("row")
    )


def _frequent_term_filter(table: DataFrame, limit: int) -> Column:
    """Build a filter condition that selects at most ``limit`` of the most frequent short terms."""
    # Eight histogram bins per doubling of a 64-bit count, so at most 512 rows are collected.
    frequency_bin = F.floor(8 * F.log2("occurrences"))
    is_short = (
        F.lit(True)
        if dict(table.dtypes)["term"] == "bigint"
        else F.length("term") <= _MAX_BROADCAST_TERM_LENGTH
    )
    for bin_idx, num_terms in sorted(
        table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= num_terms
        if limit < 0:
            return is_short & (frequency_bin > bin_idx)
    return is_short


class _FrequentTermLookup:
    """Task-local lookup table for one model's frequent terms."""

    def __init__(self, table: pa.Table):
        self._index = pd.Index(table["term"].to_numpy())
        self._term_type = table["term"].type
        # Missing terms get index -1, which selects the appended zero.
        self._values = {
            name: np.append(table[name].to_numpy(), 0)
            for name in table.drop_columns("term").column_names
        }

    def no_terms(self, num_texts: int) -> pa.ListArray:
        return pa.array([[]] * num_texts, pa.list_(self._term_type))

    def add_up(self, terms: pa.ListArray) -> tuple[dict[str, np.ndarray], pa.ListArray]:
        """Return each text's value sums over matched terms and its list of unmatched terms."""
        indices = self._index.get_indexer(terms.values.to_numpy(zero_copy_only=False))
        offsets = terms.offsets.to_numpy()
        missing = np.flatnonzero(indices < 0)
        sums = {
            name: Ragged(values[indices], offsets).sums()
            for name, values in self._values.items()
        }
        rare_offsets = pa.array(np.searchsorted(missing, offsets), pa.int32())
        return sums, pa.ListArray.from_arrays(rare_offsets, terms.values.take(missing))

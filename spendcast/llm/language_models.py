"""Text scoring using prediction by partial matching (PPM), with a word unigram model as the baseline.

PPM (Cleary and Witten 1984) predicts each byte from the longest context seen in training. If the
byte never followed that context, it encodes an escape and backs off to the next shorter context,
excluding the bytes already ruled out. Escapes use method C (Moffat 1990): the escape count is the number
of distinct candidate bytes in the context. Below the empty context, all remaining bytes are equally likely.

The trie is stored as a table with one row per context, so it scales with the corpus. Each distinct
(context, byte) pair traverses it once, and a text is scored by summing the code lengths of its pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import Ragged, lengths_to_offsets, expand_spans
from spendcast.llm.term_sums import TermValues, count_terms, sum_term_values
from spendcast.llm.tokens import Words, chunk_on_word_boundaries
from spendcast.sources.scratch import stored
from spendcast.sources.tables import MAX_BROADCAST_ROWS

ORDER = 5
ALPHABET = 256
# This byte never occurs in UTF-8. It pads the context before the start of a text and marks its end.
BOUNDARY = 0xFF

# A context and the byte after it are packed into one positive 64-bit integer, called a window.
_MAX_ORDER = 6
_PIECE_BYTES = 2**20


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    order: int = ORDER,
    max_broadcast_terms: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Train both models on the rows where ``learn_from`` is true, and score every row. A-Z are lower-cased.

    ``score`` is the PPM log10 probability of the text's bytes and end marker, and ``bits_per_byte`` is their
    mean code length. ``base_score`` is the log10 probability of its words and end marker under a unigram
    model with add-one smoothing. Of these ``n_tokens`` tokens, ``n_known`` occur among the ``train_tokens``.

    Null text is treated as empty, and empty text still has an end marker. Rows are scored and trained on in full,
    including duplicates and rows with a null ``doc_id``. With no training data, each byte costs 8 bits and
    ``base_score`` is 0. A long text is tokenized one megabyte at a time, using less than four times its size
    in memory. Other columns are ignored. Empty input returns an empty result.
    """
    windows = _count_windows(docs, learn_from, order)
    unigrams, train_tokens = _train_unigram_model(docs, learn_from)
    scores = sum_term_values(
        docs,
        [unigrams, _compute_code_lengths(windows, _build_trie(windows, order), order)],
        max_broadcast_terms,
    )
    train_tokens_col = F.lit(train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        train_tokens_col,
        "base_score",
        "score",
        _bits_per_byte(),
    )


def train_trie(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Train a reusable PPM model, returning the next-byte ``counts`` per ``depth`` and ``context``."""
    return _build_trie(_count_windows(docs, F.lit(True), order), order)


def score_with_trie(docs: DataFrame, trie: DataFrame) -> DataFrame:
    """Return ``doc_id, score, bits_per_byte`` as in ``score_texts``, using a model from ``train_trie``."""
    order = trie.agg(F.max("depth")).first()[0] or 0
    model = _compute_code_lengths(
        _count_windows(docs, F.lit(False), order), trie, order
    )
    return sum_term_values(docs, [model]).select("doc_id", "score", _bits_per_byte())


def _bits_per_byte() -> Column:
    return (-F.col("score") / F.log10(F.lit(2)) / F.col("n_symbols")).alias(
        "bits_per_byte"
    )


def _iter_byte_windows(texts: pa.Array, order: int) -> Iterator[pa.ListArray]:
    """Yield the window ending at each byte of each text, plus one for its end marker."""
    text = Ragged.of_bytes(pc.ascii_lower(texts))
    padded = np.insert(text.values, np.repeat(text.offsets, 8), BOUNDARY)
    sliding_view = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    first_positions = text.offsets[:-1] + 8 * np.arange(len(text)) + 1
    offsets = lengths_to_offsets(text.lengths + 1)
    for start in range(0, offsets[-1], _PIECE_BYTES):
        chunk_offsets = np.clip(offsets, start, start + _PIECE_BYTES)
        positions = expand_spans(
            first_positions + chunk_offsets[:-1] - offsets[:-1], np.diff(chunk_offsets)
        )
        windows = sliding_view[positions[0] : positions[-1] + 1] & (
            ALPHABET ** (order + 1) - 1
        )
        yield Ragged(
            windows[positions - positions[0]], chunk_offsets - start
        ).to_lists()


def _count_windows(docs: DataFrame, learn_from: Column, order: int) -> DataFrame:
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}.")
    return count_terms(
        docs, learn_from, partial(_iter_byte_windows, order=order), "long"
    )


def _symbol() -> Column:
    return (F.col("term") % ALPHABET).cast("int")


def _context(depth: int) -> Column:
    return (F.shiftright("term", 8) % ALPHABET**depth).alias("context")


def _build_trie(windows: DataFrame, order: int) -> DataFrame:
    contexts = F.posexplode(F.array(*map(_context, range(order + 1)))).alias(
        "depth", "context"
    )
    edges = (
        windows.where(F.col("learned") > 0)
        .select(contexts, _symbol().alias("symbol"), "learned")
        .groupBy("depth", "context", "symbol")
        .agg(F.sum("learned").alias("count"))
    )
    counts = F.map_from_entries(F.collect_list(F.struct("symbol", "count")))
    return stored(edges.groupBy("depth", "context").agg(counts.alias("counts")))


def _compute_code_lengths(
    windows: DataFrame, trie: DataFrame, order: int
) -> TermValues:
    """Score windows by backing off from the longest context to the shortest. Only escaped windows reach the next level."""
    candidates = F.map_filter(
        "counts", lambda symbol, _: ~F.array_contains("excluded", symbol)
    )
    symbol_count = F.try_element_at("offered", _symbol())
    escape_count = F.size("offered")
    total = F.aggregate(
        F.map_values("offered"), escape_count.cast("long"), lambda acc, x: acc + x
    )
    log_prob = F.when(
        escape_count > 0, F.log10(F.coalesce(symbol_count, escape_count) / total)
    ).otherwise(0.0)

    escaped = windows.withColumns(
        {"score": F.lit(0.0), "excluded": F.array().cast("array<int>")}
    )
    scored = []
    for depth in range(order, -1, -1):
        nodes = trie.where(F.col("depth") == depth)
        # Broadcast the top two levels: they have at most ALPHABET nodes, each of which would be a hot join key.
        nodes = F.broadcast(nodes) if depth < 2 else nodes
        joined = escaped.select("*", _context(depth)).join(nodes, "context", "left")
        level_scores = stored(
            joined.withColumn("offered", candidates).select(
                "term",
                "occurrences",
                (F.col("score") + log_prob).alias("score"),
                F.when(
                    F.isnull(symbol_count), F.coalesce(F.map_keys("counts"), "excluded")
                ).alias("excluded"),
            )
        )
        scored.append(level_scores.where(F.isnull("excluded")))
        escaped = level_scores.where(F.isnotnull("excluded"))
    scored.append(
        escaped.withColumn(
            "score", F.col("score") - F.log10(ALPHABET - F.size("excluded"))
        )
    )
    term_scores = (
        reduce(DataFrame.unionByName, scored)
        .drop("excluded")
        .withColumn("n_symbols", F.lit(1).cast("long"))
    )
    return TermValues(partial(_iter_byte_windows, order=order), term_scores)


def _tokenize_with_end_marker(texts: pa.Array) -> Iterator[pa.ListArray]:
    """Yield each text's words, plus a single empty token as its end marker."""
    for chunk_index, chunk in enumerate(chunk_on_word_boundaries(texts, _PIECE_BYTES)):
        words = Words(pc.ascii_lower(chunk))
        tokens, offsets = words.spellings(), words.offsets
        if chunk_index == 0:
            tokens = Ragged(
                tokens.values,
                lengths_to_offsets(np.insert(tokens.lengths, offsets[1:], 0)),
            )
            offsets = offsets + np.arange(len(texts) + 1)
        yield pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.to_binary()
        )


def _train_unigram_model(docs: DataFrame, learn_from: Column) -> tuple[TermValues, int]:
    word_counts = count_terms(docs, learn_from, _tokenize_with_end_marker, "binary")
    is_known = F.col("learned") > 0
    train_tokens, vocabulary_size = word_counts.agg(
        F.zeroifnull(F.sum("learned")), F.count_if(is_known)
    ).first()
    term_scores = word_counts.select(
        "term",
        "occurrences",
        F.lit(1).cast("long").alias("n_tokens"),
        is_known.cast("long").alias("n_known"),
        F.log10((F.col("learned") + 1) / (train_tokens + vocabulary_size + 1)).alias(
            "base_score"
        ),
    )
    return TermValues(_tokenize_with_end_marker, term_scores), train_tokens

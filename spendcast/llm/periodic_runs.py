"""Detect and collapse periodic runs of words, such as keyword stuffing, scraped tickers and looping generated text.

Runs never cross document boundaries, so no shuffle is needed. Each task dictionary-encodes the words in a batch
of texts (exact ids rather than hashes), and ``suffixes`` finds the runs for the whole batch at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import Ragged, lengths_to_offsets, rebatch_by_text_size
from spendcast.llm.documents import text_or_empty
from spendcast.llm.suffixes import find_maximal_repetitions
from spendcast.llm.tokens import Words, chunk_on_word_boundaries

RUN_FIELDS = ["start", "length", "period"]

_LAYOUT = "doc_id long, n_words long, n_dropped long, runs array<struct<start long, length long, period long>>, text binary"
# Sorting is fastest when a batch's words fit in the CPU cache.
_TEXT_BYTES = 2**18
_PIECE_BYTES = 2**21


@dataclass(frozen=True)
class Periodicity:
    """Run thresholds: a run must span at least ``min_words`` words and ``min_repeats`` times its smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if min(self.min_words, self.min_repeats) < 2:
            raise ValueError("min_words and min_repeats must be at least 2.")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)

    @property
    def least_overlap(self) -> int:
        """The minimum number of words after the first period of any qualifying run."""
        periods = np.arange(1, self.min_words)
        return int((self.shortest(periods) - periods).min())


def find_runs(docs: DataFrame, periodicity: Periodicity = Periodicity()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, and ``text`` with ``n_dropped`` repeated words removed.

    A run is a maximal span in which words ``period`` positions apart are identical, using the smallest such
    period. Runs may overlap or nest. Each has a ``start`` (zero-based word index), ``length`` and ``period``,
    and they are sorted by start, then period. Words that fall after the first period within any run are dropped;
    the remaining words are joined with single spaces.

    Null, empty and blank texts have no words and no runs. A period can span much of a text, so a very long text
    is tokenized and sorted in chunks but still uses a single suffix array. This takes extra memory equal to the
    text size plus about 50 bytes per word, even if the text is one long run. Null ids and duplicate rows pass
    through. Other columns are ignored, and empty input produces empty output.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, max_bytes=_TEXT_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | _collapse_runs(batch["text"], periodicity)
            )

    runs_df = docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        process_batches, _LAYOUT
    )
    return runs_df.withColumn("text", F.col("text").cast("string"))


def longest_run(runs: Column | str = "runs") -> Column:
    """Return the longest run in an array (the first on ties), or null if there are no runs."""
    return F.get(
        runs,
        F.array_position(_run_lengths(runs), F.array_max(_run_lengths(runs))).cast(
            "int"
        )
        - 1,
    )


def _run_lengths(runs: Column | str) -> Column:
    return F.transform(runs, lambda run: run["length"])


def _split_words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the flattened words of all texts and each text's offset into them."""
    word_chunks, offsets = [], 0
    for words in map(Words, chunk_on_word_boundaries(texts, _PIECE_BYTES)):
        word_chunks.append(words.spellings().to_binary())
        offsets += words.offsets
    return pa.chunked_array(word_chunks), offsets


def _encode_symbols(words: pa.ChunkedArray, offsets: np.ndarray) -> np.ndarray:
    """Encode each text with its own symbol range and a unique end sentinel, so no suffix class spans two texts."""
    word_ids = pa.chunked_array(
        [chunk.indices for chunk in words.dictionary_encode().chunks], pa.int32()
    ).to_numpy()
    text_count = len(offsets) - 1
    vocab_size = int(word_ids.max(initial=0)) + 1
    text_indices = np.arange(
        text_count, dtype=np.int32 if text_count * vocab_size < 2**31 else np.int64
    )
    return np.insert(
        np.repeat(text_indices * vocab_size, np.diff(offsets)) + word_ids,
        offsets[1:],
        -1 - text_indices,
    )


def _mask_outside_spans(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at positions not covered by any span."""
    coverage_deltas = np.zeros(size + 1, np.int32)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, ends, -1)
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0


def _collapse_runs(
    texts: pa.Array, periodicity: Periodicity
) -> dict[str, pa.Array | np.ndarray]:
    words, offsets = _split_words(texts)
    runs = find_maximal_repetitions(
        _encode_symbols(words, offsets), periodicity.least_overlap
    )
    starts, lengths, periods = runs[runs[:, 1] >= periodicity.shortest(runs[:, 2])].T
    symbol_offsets = offsets + np.arange(len(texts) + 1)
    text_indices = np.searchsorted(symbol_offsets, starts, side="right") - 1

    keep_mask = _mask_outside_spans(
        starts - text_indices + periods, starts - text_indices + lengths, len(words)
    )
    kept_counts = Ragged(keep_mask, offsets).sums()
    words = words.filter(keep_mask)
    words = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(kept_counts), pa.int32()), words.combine_chunks()
    )

    run_structs = pa.StructArray.from_arrays(
        [starts - symbol_offsets[text_indices], lengths, periods], RUN_FIELDS
    )
    return {
        "n_words": np.diff(offsets),
        "n_dropped": np.diff(offsets) - kept_counts,
        "runs": pa.ListArray.from_arrays(
            pa.array(np.searchsorted(starts, symbol_offsets), pa.int32()), run_structs
        ),
        "text": pc.binary_join(words, b" "),
    }

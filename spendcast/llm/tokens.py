"""Tokenize batches of text into words and n-grams, and compute their 64-bit hashes."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spendcast.llm.arrays import Ragged, lengths_to_offsets, expand_spans

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_WHITE_SPACE_OR_END = re.compile(rb"[\x20\x09-\x0D]|\Z")
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(tokens: Ragged, n: int) -> Ragged:
    """Hash each window of ``n`` consecutive tokens. A shorter row yields one n-gram, and an empty row yields none."""
    lengths = tokens.lengths
    padding = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
    values = (
        np.insert(tokens.values, np.repeat(tokens.offsets[1:], padding), 0)
        if padding.any()
        else tokens.values
    )
    hashes = values[: max(len(values) - n + 1, 0)].copy()
    for step in range(1, n):
        hashes *= _GOLDEN_GAMMA
        hashes += values[step : step + len(hashes)]
    counts = np.maximum(lengths + padding - n + 1, 0)
    return Ragged(
        mix64(hashes[expand_spans(lengths_to_offsets(lengths + padding)[:-1], counts)]),
        lengths_to_offsets(counts),
    )


class Words:
    """The words in a batch of texts, delimited by ASCII whitespace (space, tab, LF, VT, FF and CR)."""

    def __init__(self, texts: pa.Array):
        text_bytes = Ragged.of_bytes(texts)
        self.data = text_bytes.values
        self._in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(self.data) + 1, dtype=bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[text_bytes.offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_bytes.offsets)

    def by_text(self, values: np.ndarray) -> Ragged:
        """Group per-word values by their source text."""
        return Ragged(values, self.offsets)

    def spellings(self) -> Ragged:
        """Return the bytes of each word."""
        return Ragged(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> Ragged:
        """Return the word hashes for each text, reading each word eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        num_lanes = (lengths + 7) >> 3
        lane_offsets = 8 * expand_spans(np.zeros_like(num_lanes), num_lanes)
        remaining = np.repeat(lengths, num_lanes) - lane_offsets
        lanes = (
            windows[np.repeat(self.starts, num_lanes) + lane_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return self.by_text(
            Ragged(
                mix64(mix64(lanes) + remaining.view(np.uint64)),
                lengths_to_offsets(num_lanes),
            ).sums()
        )


def chunk_on_word_boundaries(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split texts at word boundaries into one or more chunks of about ``max_bytes``, each with one row per text."""
    text, start = Ragged.of_bytes(texts), 0
    while True:
        end = _WHITE_SPACE_OR_END.search(text.values, start + max_bytes).start()
        yield Ragged(
            text.values[start:end], np.clip(text.offsets, start, end) - start
        ).to_binary().view(pa.string())
        if (start := end) == len(text.values):
            return


def repeats_previous(tokens: Ragged) -> np.ndarray:
    """Return a mask of the tokens that equal the previous token in the same row."""
    is_repeat = np.zeros(len(tokens.values) + 1, dtype=bool)
    is_repeat[1:-1] = tokens.values[1:] == tokens.values[:-1]
    is_repeat[tokens.offsets] = False
    return is_repeat[:-1]

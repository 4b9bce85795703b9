"""Corpus-wide exact and near-duplicate line removal using MinHash LSH.

Each distinct line gets a MinHash signature over its character shingles, and lines that match on an entire
band become candidate pairs. Candidates are verified by the exact Jaccard similarity of their shingle
hashes, verified pairs are clustered with union-find, and the first line of each connected component is kept.
Lines whose bands collide only because they share a template are first separated by ``templated_lines``.
Most lines have no exact duplicate or band collision and are never materialized as individual rows.

Signatures use densified one-permutation hashing (Shrivastava 2017), so each shingle is hashed once
regardless of the signature length.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import (
    Ragged,
    split_ranges_by_size,
    lengths_to_offsets,
    run_offsets,
    expand_spans,
    rebatch_by_text_size,
)
from spendcast.llm.blocks import BLOCK_WEIGHT, Blocks, Tile
from spendcast.llm.documents import DOCUMENT_KEY, select_keyed_texts
from spendcast.llm.shared_keys import entries, find_shared_keys
from spendcast.llm.templated_lines import bitmaps, may_be_similar, build_blocking_keys
from spendcast.llm.tokens import mix64, ngram_hashes
from spendcast.sources.scratch import stored, stored_briefly
from spendcast.sources.tables import broadcast_if_small

_LINE_KEY = ["digest", "digest_low"]
_PLACE = [*DOCUMENT_KEY, "line_no"]
_EMPTY_BIN = 2**32 - 1
# Odd multipliers for the 32-bit signature hash: the golden ratio and the MurmurHash3 finalizer constants.
_ROLLING = np.uint32(0x9E3779B1)
_FINISHING = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
# Small enough for a chunk of characters and its hashes to fit in the CPU cache.
_CHARACTERS_AT_ONCE = 2**16
_SIGNED_AT_ONCE = 2**19
# Bits per line and maximum size of the Bloom filters that select which lines the tasks emit.
_FILTER_BITS_PER_LINE = 32
_MOST_FILTER_BITS = 2**27
_ALWAYS_COUNTED_BYTES = 2**18
_FEW_HOSTS = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters: shingle width in characters, similarity threshold, bands and rows per band.

    A pair with similarity ``s`` becomes a candidate with probability of about ``1 - (1 - s**rows)**bands``.
    With the defaults, this is 0.998 at the threshold and above 0.9999 for similarities of 0.85 or more.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 21
    rows: int = 6

    def __post_init__(self):
        if min(self.width, self.bands, self.rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width, bands and rows must be at least 1, and threshold above 0 and at most 1."
            )

    @property
    def similarity(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _pieces(self, lines: list[bytes]) -> Iterator[tuple[np.ndarray, Ragged]]:
        """Yield line indices and code points in bounded chunks. Long lines are split into overlapping chunks."""
        for start, end in split_ranges_by_size(
            np.fromiter(map(len, lines), np.int64) + self.width, _CHARACTERS_AT_ONCE
        ):
            # Lines are already stripped, so padding a short line with line feeds cannot make it match another.
            texts = [
                line.decode("utf-8", "replace").ljust(self.width, "\n")
                for line in lines[start:end]
            ]
            if len(texts[0]) > _CHARACTERS_AT_ONCE:
                text = texts.pop(0)
                for pos in range(0, len(text) - self.width + 1, _CHARACTERS_AT_ONCE):
                    yield np.array([start]), _to_code_points(
                        [text[pos : pos + _CHARACTERS_AT_ONCE + self.width - 1]]
                    )
            if texts:
                yield np.arange(end - len(texts), end), _to_code_points(texts)

    def _short_hashes(self, code_points: Ragged) -> np.ndarray:
        """Return the 32-bit hash of the shingle starting at each character, or ``_EMPTY_BIN`` if none starts there."""
        hashes = code_points.values.copy()
        for step in range(1, self.width):
            hashes *= _ROLLING
            hashes[:-step] += code_points.values[step:]
        for multiplier in _FINISHING:
            hashes ^= hashes >> 15
            hashes *= multiplier
        hashes[code_points.offsets[1:, None] - np.arange(1, self.width)] = _EMPTY_BIN
        return hashes

    def shingle_sets(self, lines: list[bytes]) -> Ragged:
        """Return each line's distinct shingle hashes in ascending order."""
        shingles, sizes = [], []
        for _, chunks in groupby(self._pieces(lines), lambda chunk: chunk[0][0]):
            parts = []
            for _, code_points in chunks:
                sets = ngram_hashes(
                    code_points.holding(code_points.values.astype(np.uint64)),
                    self.width,
                ).distinct()
                parts.append(sets.values)
                if sum(map(len, parts)) > 2 * len(parts[0]):
                    parts = [_union(parts)]
            shingles.append(_union(parts))
            sizes.append(sets.lengths if len(sets) > 1 else [len(shingles[-1])])
        return Ragged(
            np.concatenate(shingles), lengths_to_offsets(np.concatenate(sizes))
        )

    def donors(self) -> np.ndarray:
        """Return the densification donor for each attempt and bin. Each bin probes all others in its own order."""
        num_bins = self.bands * self.rows
        return np.argsort(
            mix64(np.arange(num_bins**2, dtype=np.uint64)).reshape(num_bins, num_bins),
            axis=0,
        )

    def band_keys(self, lines: list[bytes], donors: np.ndarray) -> np.ndarray:
        """Return one hash per line and band. The lines must not be empty."""
        num_bins = len(donors)
        minima = np.full(len(lines) * num_bins, _EMPTY_BIN, dtype=np.uint32)
        for line_indices, code_points in self._pieces(lines):
            hashes = self._short_hashes(code_points)
            slots = np.repeat(num_bins * line_indices, code_points.lengths)
            slots += (hashes >> 16) * num_bins >> 16
            np.minimum.at(minima, slots, hashes)

        signatures = minima.copy()
        empty_slots = np.flatnonzero(minima == _EMPTY_BIN)
        bin_indices = empty_slots % num_bins
        for shifts in donors - np.arange(num_bins):
            if not len(empty_slots):
                break
            signatures[empty_slots] = donor_values = minima.take(
                empty_slots + shifts.take(bin_indices)
            )
            still_empty = np.flatnonzero(donor_values == _EMPTY_BIN)
            empty_slots = empty_slots.take(still_empty)
            bin_indices = bin_indices.take(still_empty)
        factors = (mix64(np.arange(num_bins, dtype=np.uint64)) | 1).reshape(
            self.bands, self.rows
        )
        return mix64(
            np.einsum(
                "lbr,br->lb",
                signatures.reshape(-1, *factors.shape).astype(np.uint64),
                factors,
            )
        )


def dedup_lines(
    docs: DataFrame, minhash: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and the ``removed`` line numbers.

    Lines are split on line feeds, numbered from 0, and compared without surrounding whitespace. In each
    connected component of equal or similar lines, the first by ``doc_id`` and position is kept. Blank lines
    are always kept, and a line shorter than a shingle only matches its exact duplicates.
    ``block_weight`` is the number of line bytes a task verifies at once and does not affect the result.

    Null text is treated as empty. Texts and lines of any length are fully shingled in chunks, using less than six
    times their size in memory; verifying a line takes eight more bytes per distinct shingle. Rows with the same id
    and text count as one document and each receive its result. Rows with a null id are dropped, other columns are
    ignored, and empty input produces empty output.
    """
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    repeats = stored(_find_duplicate_candidates(texts, minhash))
    banded = repeats.where(F.size("bands") > 0)
    with stored_briefly(_occurrences(texts, repeats, banded)) as occurrences:
        first_seen = stored(
            occurrences.groupBy(_LINE_KEY).agg(F.min(F.struct(*_PLACE)).alias("place"))
        )
        exact_duplicates = stored(
            occurrences.select(_PLACE).join(
                first_seen.select("place.*").hint("shuffle_hash"), _PLACE, "left_anti"
            )
        )
        candidates = banded.join(first_seen.hint("shuffle_hash"), "digest")
        candidates = stored(
            candidates.withColumn("id", F.monotonically_increasing_id())
        )
        blocks = _build_candidate_blocks(candidates, occurrences, minhash, block_weight)

    clustered = stored(
        candidates.join(blocks.components(), "id").select("component", "place")
    )
    canonical = clustered.groupBy("component").agg(F.min("place").alias("place"))
    removed = exact_duplicates.union(
        clustered.join(canonical, "place", "left_anti").select("place.*")
    )
    return _remove_lines(
        texts,
        stored(
            removed.groupBy(DOCUMENT_KEY).agg(F.collect_set("line_no").alias("removed"))
        ),
    )


def _build_candidate_blocks(
    candidates: DataFrame, occurrences: DataFrame, minhash: MinHash, block_weight: int
) -> Blocks:
    line_texts = (
        occurrences.where(F.isnotnull("line"))
        .select(*_LINE_KEY, "line")
        .dropDuplicates(_LINE_KEY)
    )
    with stored_briefly(
        line_texts.join(candidates.hint("shuffle_hash"), _LINE_KEY).select("id", "line")
    ) as lines:
        expected_bands = minhash.bands * minhash.threshold**minhash.rows
        keys = build_blocking_keys(
            candidates, lines, minhash.shingle_sets, minhash.similarity, expected_bands
        )
        keyed_lines = lines.join(
            keys.groupBy("id").agg(F.collect_list("key").alias("keys")), "id"
        )
        find_links = partial(_find_links_in_tile, minhash=minhash)
        return Blocks(
            keys,
            keyed_lines.withColumn("weight", F.length("line")),
            find_links,
            block_weight,
        )


def _to_code_points(texts: list[str]) -> Ragged:
    return Ragged(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
        lengths_to_offsets([*map(len, texts)]),
    )


def _union(sorted_sets: list[np.ndarray]) -> np.ndarray:
    if len(sorted_sets) == 1:
        return sorted_sets[0]
    values = np.sort(np.concatenate(sorted_sets))
    return values[run_offsets(values)[:-1]]


def _hash_lines(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the high halves (forced odd) and low halves of the lines' 128-bit digests."""
    high, low = (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, lines)), np.int64)
        .reshape(-1, 2)
        .T
    )
    return high | 1, low


def _estimate_line_count(texts: DataFrame) -> int:
    """Estimate the line count by sampling. The estimate only affects parallelism, never the result."""
    size = F.octet_length("text")
    without_newlines = F.replace(F.col("text").cast("string"), F.lit("\n"))
    sample_rate = F.least(size / _ALWAYS_COUNTED_BYTES, F.lit(1.0))
    num_newlines = F.when(
        F.rand(0) < sample_rate, (size - F.octet_length(without_newlines)) / sample_rate
    ).otherwise(0)
    return int(
        texts.select((1 + num_newlines).alias("lines")).agg(F.sum("lines")).first()[0]
        or 0
    )


def _find_duplicate_candidates(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``digest`` and shared ``bands`` keys of each line with an exact duplicate or a band collision.

    One shared-key search finds both: band keys are even and map to digests, while digests are odd and map to locations.
    """

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        donors = minhash.donors()
        for batch in rebatch_by_text_size(batches):
            counts = Counter(
                map(bytes.strip, b"\n".join(batch["text"].to_pylist()).split(b"\n"))
            )
            del counts[b""]
            lines = list(counts)
            batch_id = batch["row"][0].as_py()
            digests, _ = _hash_lines(lines)
            repeated = digests[np.fromiter(counts.values(), np.int64) > 1]
            yield entries(
                np.append(digests, repeated),
                np.repeat([batch_id, ~batch_id], [len(digests), len(repeated)]),
            )
            for start, end in split_ranges_by_size(
                np.fromiter(map(len, lines), np.int64) + len(donors), _SIGNED_AT_ONCE
            ):
                keys = minhash.band_keys(lines[start:end], donors) << 1
                yield entries(
                    keys.ravel(), np.repeat(digests[start:end], minhash.bands)
                )

    indexed_texts = texts.select("text", F.monotonically_increasing_id().alias("row"))
    collisions = find_shared_keys(
        indexed_texts,
        generate_entries,
        _estimate_line_count(texts) * (minhash.bands + 1),
    )
    key, is_band = F.col("key"), F.col("key") % 2 == 0
    digest = F.when(is_band, F.col("id")).otherwise(key).alias("digest")
    return collisions.groupBy(digest).agg(
        F.collect_set(F.when(is_band, key)).alias("bands")
    )


def _build_bloom_filter(lines: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter over a materialized table's ``digest`` column and return its membership test."""
    num_bits = min(
        2 ** (_FILTER_BITS_PER_LINE * (lines.count() + 1)).bit_length(),
        _MOST_FILTER_BITS,
    )
    positions = lines.selectExpr(f"shiftright(digest, 1) & {num_bits - 1} AS spot")
    words = (
        positions.groupBy(F.shiftright("spot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(spot & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[words[0].to_numpy()] = words[1].to_numpy()
    broadcast_bitset = lines.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(digests: np.ndarray) -> np.ndarray:
        position = digests >> 1 & num_bits - 1
        return (broadcast_bitset.value[position >> 6] >> (position & 63) & 1).astype(
            bool
        )

    return might_contain


def _occurrences(texts: DataFrame, repeats: DataFrame, banded: DataFrame) -> DataFrame:
    """Return the location and digest of each occurrence of ``repeats``, with ``line`` set for those in ``banded``.

    Bloom filter false positives are also returned, with all of their occurrences. Blank lines are never returned.
    """
    may_repeat = _build_bloom_filter(repeats)
    may_be_banded = _build_bloom_filter(banded)

    def filter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            doc_lines = [text.split(b"\n") for text in batch["text"].to_pylist()]
            lines, counts = [
                *map(bytes.strip, chain.from_iterable(doc_lines))
            ], np.array([*map(len, doc_lines)])
            doc_indices, line_nos = np.repeat(
                np.arange(len(doc_lines)), counts
            ), expand_spans(np.zeros_like(counts), counts)
            high, low = _hash_lines(lines)
            hits = np.flatnonzero(
                may_repeat(high) & np.fromiter(map(bool, lines), bool)
            )
            banded_flags = zip(hits.tolist(), may_be_banded(high[hits]).tolist())
            line_texts = pa.array(
                [lines[i] if is_banded else None for i, is_banded in banded_flags],
                pa.binary(),
            )
            location = *(
                batch[name].take(doc_indices[hits]) for name in DOCUMENT_KEY
            ), line_nos[hits].astype(np.int32)
            yield pa.record_batch(
                [*location, high[hits], low[hits], line_texts],
                [*_PLACE, *_LINE_KEY, "line"],
            )

    return texts.mapInArrow(
        filter_lines,
        "doc_id long, text_hash long, line_no int, digest long, digest_low long, line binary",
    )


def _find_links_in_tile(
    tile: Tile, minhash: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Verify each probe row against earlier host rows that share a blocking key and are not yet in its component."""
    sets = minhash.shingle_sets(tile.rows["line"].to_pylist())
    threshold = minhash.similarity
    sizes, get_bitmaps, (numerator, denominator) = (
        sets.lengths,
        cache(partial(bitmaps, sets)),
        threshold.as_integer_ratio(),
    )

    def filter_by_jaccard(row: int, hosts: np.ndarray) -> np.ndarray:
        probe_shingles = sets[row]
        host_shingles = sets[hosts[0]] if len(hosts) == 1 else sets.take(hosts).values
        is_shared = (
            probe_shingles.take(probe_shingles.searchsorted(host_shingles), mode="clip")
            == host_shingles
        )
        lengths = sizes[hosts]
        overlaps = np.add.reduceat(is_shared, lengths.cumsum() - lengths)
        return hosts[
            overlaps * (denominator + numerator)
            >= (len(probe_shingles) + lengths) * numerator
        ]

    # Store each key's host rows as an integer bitmask so that unions across keys are cheap.
    hosts_by_key = defaultdict(int)
    for row, keys in enumerate(Ragged.of_lists(tile.rows["keys"])):
        candidate_mask = 0
        row_bit = (row < tile.hosts) << row
        for key in keys.tolist():
            candidate_mask |= (host_mask := hosts_by_key[key])
            hosts_by_key[key] = host_mask | row_bit
        if not candidate_mask or row < tile.first_probe:
            continue
        packed = np.frombuffer(
            candidate_mask.to_bytes(row // 8 + 1, "little"), np.uint8
        )
        is_candidate = np.unpackbits(packed, count=row, bitorder="little")
        pending = np.flatnonzero(is_candidate & (tile.groups[:row] != tile.groups[row]))
        # One match covers a whole group of near-duplicates, so start with a single host and double the batch size.
        batch_size = 1
        while len(pending):
            matches = filter_by_jaccard(row, pending[:batch_size])
            pending = pending[batch_size:]
            if len(matches):
                yield row, matches
                pending = pending[tile.groups[pending] != tile.groups[row]]
            if batch_size == 1 and len(pending) > _FEW_HOSTS:
                host_bitmaps = get_bitmaps().take(pending, axis=0)
                pending = pending[
                    may_be_similar(
                        get_bitmaps()[row],
                        host_bitmaps,
                        sizes[row] + sizes[pending],
                        threshold,
                    )
                ]
            batch_size *= 2


def _remove_lines(texts: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop each document's ``removed`` lines, as listed in the materialized ``removals`` table."""

    def rebuild_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            new_texts, line_counts = [], []
            for text, line_nos in zip(
                batch["text"].to_pylist(), Ragged.of_lists(batch["removed"])
            ):
                lines = text.split(b"\n")
                line_counts.append(len(lines) if text else 0)
                if to_remove := set(line_nos.tolist()):
                    text = b"\n".join(
                        [
                            line
                            for line_no, line in enumerate(lines)
                            if line_no not in to_remove
                        ]
                    )
                new_texts.append(text)
            columns = (
                batch["doc_id"],
                pa.array(new_texts, pa.binary()),
                pa.array(line_counts),
                batch["removed"],
            )
            yield pa.record_batch([*columns], ["doc_id", "text", "n_lines", "removed"])

    joined = texts.join(
        broadcast_if_small(removals.hint("shuffle_hash"), removals.count()),
        DOCUMENT_KEY,
        "left",
    )
    removed = F.coalesce(F.sort_array("removed"), F.array().cast("array<int>"))
    joined = joined.select("doc_id", "text", removed.alias("removed"))
    rebuilt = joined.mapInArrow(
        rebuild_texts, "doc_id long, text binary, n_lines long, removed array<int>"
    )
    return rebuilt.withColumn("text", F.col("text").cast("string"))

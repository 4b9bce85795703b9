"""Prune MinHash LSH candidate pairs for lines that share only a template or frequent words.

Such lines collide in MinHash bands without meeting the similarity threshold. Their pair count grows quadratically with
the corpus, and they connect unrelated near-duplicate clusters. Each band bucket is therefore first split into connected
components using a bitmap filter (Sandes et al. 2020), and singletons are dropped. Oversized buckets are not split.

Large buckets that still share lines form a cluster (the ``crowd`` column). If a cluster's typical pair is below the
threshold, an exact prefix filter (Xiao et al. 2008) replaces its band keys: with shingles ordered rarest first, two
similar lines share a prefix shingle, and prefix shingles come from the template's variable fields. A line keeps such a
shingle as a blocking key only if the bitmap filter cannot rule out every other line with that key.

Neither filter produces false negatives. The counts and limits here only determine which strategy handles a line.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.arrays import Ragged, run_offsets, expand_spans, rebatch_by_text_size
from spendcast.llm.components import connected_components, union_find
from spendcast.llm.tokens import mix64
from spendcast.session import shuffle_partitions
from spendcast.sources.scratch import stored, stored_briefly, materialize_lookup
from spendcast.sources.tables import broadcast_if_small

_CROWDED_FROM = 32
# If no bucket reaches this size, comparing a cluster's lines directly is faster than filtering them.
_OVERCROWDED_FROM = 4096
_BITMAP_WORDS = 16
# A bitmap XOR-folded to this many words is faster to compare and still prunes most pairs.
_FOLDED_WORDS = 2
_COUNTER_BITS = 20
_LARGEST_SCREENED = 4096
_LINE_BYTES = 2**19
_SKETCHED_BYTES = 2**17
_ENTRIES_AT_ONCE = 2**16

ShingleSets = Callable[[list[bytes]], Ragged]


def bitmaps(sets: Ragged) -> np.ndarray:
    """Build an XOR bitmap per set. The Hamming distance is a lower bound on the size of the symmetric difference."""
    num_bits = 64 * _BITMAP_WORDS
    flips = np.zeros(num_bits * len(sets), np.uint8)
    indices = np.repeat(num_bits * np.arange(len(sets)), sets.lengths)
    indices += (sets.values & num_bits - 1).view(np.int64)
    np.add.at(flips, indices, np.uint8(1))
    return (
        np.packbits(flips & 1, bitorder="little")
        .view(np.uint64)
        .reshape(-1, _BITMAP_WORDS)
    )


def may_be_similar(
    left: np.ndarray, right: np.ndarray, size_sums: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return a mask over pairs of ``bitmaps`` that is False where the sets cannot reach the similarity threshold."""
    hamming_distances = np.einsum(
        "ij->i", np.bitwise_count(left ^ right), dtype=np.int64
    )
    numer, denom = similarity.as_integer_ratio()
    return hamming_distances * (denom + numer) <= size_sums * (denom - numer)


def build_blocking_keys(
    candidates: DataFrame,
    lines: DataFrame,
    shingle_fn: ShingleSets,
    similarity: Fraction,
    expected_bands: float,
) -> DataFrame:
    """Return ``id, key`` blocking keys from materialized ``id, bands`` and ``id, line`` tables.

    Similar lines that share a band are guaranteed to share a key. ``expected_bands`` is the mean number of bands
    shared by a pair exactly at the ``similarity`` threshold.
    """
    bands = stored(_split_band_buckets(candidates, lines, shingle_fn, similarity))
    bucket_sizes = bands.groupBy("key").agg(
        F.count("*").alias("size"), F.min("id").alias("pivot")
    )
    large_buckets = stored(bucket_sizes.where(F.col("size") >= _CROWDED_FROM))
    num_large, max_bucket_size = large_buckets.agg(
        F.count("*"), F.zeroifnull(F.max("size"))
    ).first()
    if max_bucket_size < _OVERCROWDED_FROM:
        return bands
    members = stored(
        _find_template_clusters(bands, large_buckets, num_large, expected_bands)
    )
    if not (num_members := members.count()):
        return bands

    members = broadcast_if_small(members, num_members)
    with stored_briefly(
        _build_prefix_entries(lines.join(members, "id"), shingle_fn, similarity)
    ) as entries:
        joined = bands.join(members, "id", "left").join(
            broadcast_if_small(large_buckets, num_large), "key", "left"
        )
        # Keep a small bucket unless all its lines belong to the same template cluster.
        w = Window.partitionBy("key")
        cluster = F.struct(F.isnull("crowd"), F.coalesce("crowd", "id"))
        small = joined.where(F.isnull("size")).withColumn(
            "needed", F.min(cluster).over(w) < F.max(cluster).over(w)
        )
        band_keys = (
            small.where("needed")
            .drop("needed")
            .union(joined.where(F.isnotnull("size") & F.isnull("crowd")))
        )
        return stored(
            band_keys.select("id", "key").union(
                _filter_candidate_entries(entries, similarity)
            )
        )


def _split_band_buckets(
    candidates: DataFrame,
    lines: DataFrame,
    shingle_fn: ShingleSets,
    similarity: Fraction,
) -> DataFrame:
    """Return ``id, key`` with one key per connected component of each band bucket, leaving oversized buckets intact."""

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "line", _SKETCHED_BYTES):
            sets = shingle_fn(batch["line"].to_pylist())
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": sets.lengths,
                    "bitmap": _to_binary(bitmaps(sets)),
                }
            )

    def split_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_on_key_boundaries(batches):
            roots = _find_group_representatives(batch, similarity)
            ids, keys = (
                batch[name].to_numpy().view(np.uint64) for name in ("id", "key")
            )
            rekeyed = pa.record_batch(
                {"id": batch["id"], "key": (keys + mix64(ids[roots])).view(np.int64)}
            )
            yield rekeyed.filter(np.bincount(roots)[roots] > 1)

    key = F.explode("bands").alias("key")
    bands = candidates.select("id", key)
    hot_keys = materialize_lookup(
        bands.groupBy("key").count().where(F.col("count") >= _OVERCROWDED_FROM)
    )
    sketches = lines.mapInArrow(build_sketches, "id long, size long, bitmap binary")
    entries = (
        sketches.join(candidates, "id")
        .select(*sketches.columns, key)
        .join(hot_keys, "key", "left_anti")
    )
    partitioned = entries.repartition(
        shuffle_partitions(lines.sparkSession), "key"
    ).sortWithinPartitions("key")
    unsplit = bands.join(hot_keys, "key", "left_semi")
    return partitioned.mapInArrow(split_buckets, "id long, key long").unionByName(
        unsplit
    )


def _find_group_representatives(
    entries: pa.RecordBatch, similarity: Fraction
) -> np.ndarray:
    """Map each entry to the first index in its connected component, linking candidate pairs within each key."""
    buckets = Ragged(np.arange(len(entries)), run_offsets(entries["key"].to_numpy()))
    sizes, words = entries["size"].to_numpy(), Ragged.of_bytes(
        entries["bitmap"]
    ).values.view(np.uint64)
    words, (numer, denom) = (
        words.reshape(-1, _BITMAP_WORDS),
        similarity.as_integer_ratio(),
    )

    def is_candidate_pair(left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        left_sizes = sizes[left]
        right_sizes = sizes[right]
        size_ok = (
            np.minimum(left_sizes, right_sizes) * denom
            >= np.maximum(left_sizes, right_sizes) * numer
        )
        return size_ok & may_be_similar(
            words[left], words.take(right, axis=0), left_sizes + right_sizes, similarity
        )

    is_large = buckets.lengths >= _CROWDED_FROM
    ends = np.where(is_large, 0, buckets.offsets[1:])[buckets.owners]
    indices = buckets.values
    edges = []
    for step in range(1, _CROWDED_FROM):
        indices = indices[indices + step < ends[indices]]
        matched = indices[is_candidate_pair(indices, indices + step)]
        edges.append([matched, matched + step])
    roots = union_find(len(entries), *np.hstack(edges))

    # Use breadth-first search in large buckets to skip lines already assigned to a component.
    for unvisited in buckets.take(np.flatnonzero(is_large)):
        while len(unvisited):
            component = [unvisited[0]]
            unvisited = unvisited[1:]
            for member in component:
                if (
                    len(unvisited)
                    and (is_neighbor := is_candidate_pair(member, unvisited)).any()
                ):
                    component += unvisited[is_neighbor].tolist()
                    unvisited = unvisited[~is_neighbor]
            roots[component] = component[0]
    return roots


def _to_binary(words: np.ndarray) -> pa.BinaryArray:
    return Ragged(words.ravel(), _BITMAP_WORDS * np.arange(len(words) + 1)).to_binary()


def _find_template_clusters(
    bands: DataFrame, large_buckets: DataFrame, num_large: int, expected_bands: float
) -> DataFrame:
    """Return ``id, crowd`` for large clusters whose line pairs share fewer than ``expected_bands`` bands on average.

    The other large clusters hold near duplicates, which take only a few comparisons per line to resolve.
    """
    collisions = bands.join(broadcast_if_small(large_buckets, num_large), "key")
    line_aggs = (
        F.collect_set("pivot").alias("pivots"),
        F.min("pivot").alias("pivot"),
        F.max("size").alias("largest"),
    )
    pivots = stored(
        collisions.groupBy("id").agg(*line_aggs, F.sum(F.col("size") - 1).alias("met"))
    )
    clusters = connected_components(
        stored(pivots.select("pivot", F.explode("pivots")).distinct())
    )
    members = pivots.join(
        broadcast_if_small(clusters.toDF("pivot", "crowd"), num_large), "pivot"
    )
    is_template = (F.max("largest") >= _OVERCROWDED_FROM) & (
        F.avg("met") < expected_bands * (F.count("*") - 1)
    )
    template_clusters = (
        members.groupBy("crowd").agg(is_template.alias("is_loose")).where("is_loose")
    )
    return members.join(
        broadcast_if_small(template_clusters, num_large), "crowd"
    ).select("id", "crowd")


def _build_prefix_entries(
    members: DataFrame, shingle_fn: ShingleSets, similarity: Fraction
) -> DataFrame:
    """Return one row per ``key`` in each line's prefix.

    Any two similar lines share a key that is flagged ``rarest`` in the line with fewer shingles.
    """
    spark, (numer, denom) = members.sparkSession, similarity.as_integer_ratio()
    members = members.select("id", "crowd", "line").repartition(
        shuffle_partitions(spark), "id"
    )

    def hash_shingles(batch: pa.RecordBatch) -> Ragged:
        """Salt shingle hashes with the cluster ID so that keys stay rare regardless of the number of clusters."""
        sets = shingle_fn(batch["line"].to_pylist())
        return sets.holding(
            mix64(
                sets.values
                + np.repeat(batch["crowd"].to_numpy().view(np.uint64), sets.lengths)
            )
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_COUNTER_BITS, np.int64)
        for batch in rebatch_by_text_size(batches, "line", _LINE_BYTES):
            np.add.at(
                counts,
                (hash_shingles(batch).values >> 64 - _COUNTER_BITS).view(np.int64),
                1,
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    # Prefix filtering is correct for any fixed ordering, so counter collisions are harmless.
    totals = (
        members.mapInArrow(count_shingles, "counter long, count long")
        .groupBy("counter")
        .sum("count")
        .toArrow()
    )
    log_counts = np.zeros(2**_COUNTER_BITS, np.uint8)
    log_counts[totals[0].to_numpy()] = 4 * np.log2(totals[1].to_numpy())
    log_counts_bc = spark.sparkContext.broadcast(log_counts)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "line", _LINE_BYTES):
            tokens = hash_shingles(batch)
            frequency = log_counts_bc.value[tokens.values >> 64 - _COUNTER_BITS].astype(
                np.uint64
            )
            sorted_tokens = tokens.holding(frequency << 56 | tokens.values >> 8)
            for row in sorted_tokens:
                row.sort()
            lengths = tokens.lengths * (denom - numer) // denom + 1
            row_idx = np.repeat(np.arange(len(batch)), lengths)
            ranks = expand_spans(np.zeros_like(lengths), lengths)
            sizes = tokens.lengths[row_idx]
            words = bitmaps(tokens)[row_idx]
            columns = {
                "id": batch["id"].take(row_idx),
                "key": sorted_tokens.values[
                    sorted_tokens.offsets[row_idx] + ranks
                ].view(np.int64),
                "size": sizes,
                "rarest": ranks <= sizes * (denom - numer) // (denom + numer),
                "bitmap": _to_binary(words),
            }
            yield pa.record_batch(columns)

    return members.mapInArrow(
        extract_prefixes, "id long, key long, size long, rarest boolean, bitmap binary"
    )


def _filter_candidate_entries(entries: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``id, key`` for entries that may have a match. Keys too frequent for one task skip the bitmap filter."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_on_key_boundaries(batches):
            yield batch.select(["id", "key"]).filter(
                _has_candidate_match(batch, similarity)
            )

    key_stats = entries.groupBy("key").agg(
        F.count("*").alias("count"), F.bool_or("rarest").alias("is_needed")
    )
    joined = entries.join(
        materialize_lookup(key_stats.where(F.col("count") > _LARGEST_SCREENED)),
        "key",
        "left",
    )
    partitioned = joined.where(F.isnull("count")).repartition(
        shuffle_partitions(entries.sparkSession), "key"
    )
    filtered = partitioned.sortWithinPartitions("key", F.desc("rarest")).mapInArrow(
        prune, "id long, key long"
    )
    return filtered.union(joined.where("is_needed").select("id", "key"))


def _rebatch_on_key_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine key-sorted batches into larger ones without splitting a key across batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > _ENTRIES_AT_ONCE:
            combined = pa.concat_batches(buffer)
            last_key_start = run_offsets(combined["key"].to_numpy())[-2]
            yield combined.slice(0, last_key_start)
            buffer = [combined.slice(last_key_start)]
    if buffer:
        yield pa.concat_batches(buffer)


def _has_candidate_match(entries: pa.RecordBatch, similarity: Fraction) -> np.ndarray:
    """Return a mask of the entries that pass the bitmap filter against another entry with the same key.

    The scan is vectorized across entries, and each stops at its first match. Within a key, ``rarest`` entries
    must come first, and the remaining entries only need to be compared with those.
    """
    buckets = Ragged(
        entries["rarest"].to_numpy(zero_copy_only=False),
        run_offsets(entries["key"].to_numpy()),
    )
    sizes = entries["size"].to_numpy()
    words = Ragged.of_bytes(entries["bitmap"]).values.view(np.uint64)
    words = words.reshape(-1, _BITMAP_WORDS)
    bucket_starts = buckets.offsets[buckets.owners]
    folded = np.bitwise_xor.reduce(words.reshape(len(words), -1, _FOLDED_WORDS), axis=1)
    num_probes = np.where(
        buckets.values, buckets.lengths[buckets.owners], buckets.sums()[buckets.owners]
    )

    has_match = np.zeros(len(entries), dtype=bool)
    active = np.flatnonzero(num_probes > buckets.values)
    step = 0
    while len(active):
        step += 1
        left = active
        right = bucket_starts[active] + (active + step) % num_probes[active]
        for bits in (folded, words):
            left_bits = bits.take(left, axis=0)
            right_bits = bits.take(right, axis=0)
            is_match = may_be_similar(
                left_bits, right_bits, sizes[left] + sizes[right], similarity
            ) & (left != right)
            left, right = left[is_match], right[is_match]
        has_match[left] = True
        active = active[~has_match[active] & (step < num_probes[active])]
    return has_match

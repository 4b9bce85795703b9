"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Deduplicate identical shingle sets.
2. Prune sets that have too many unique shingles (found in no other set) to reach the threshold.
3. Sort the shingles of each remaining set in one global order, rarest first. Two similar sets must then
   share a shingle in their prefixes, which determines where each set is indexed and where it probes.
4. Each task indexes its sets in a trie and traverses it with all its probes, accumulating overlaps
   and pruning a subtree as soon as the remaining lengths cannot reach the required overlap.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.numbers import integer_divide
from spendcast.llm.arrays import Ragged, rebatch_by_text_size
from spendcast.llm.blocks import BLOCK_WEIGHT, Blocks, Tile
from spendcast.llm.documents import (
    DOCUMENT_KEY,
    filter_kept_documents,
    select_keyed_texts,
)
from spendcast.llm.set_trie import SetTrie
from spendcast.llm.shared_keys import entries, find_shared_keys
from spendcast.llm.tokens import Words, ngram_hashes
from spendcast.session import limit_arrow_batch_size
from spendcast.sources.scratch import stored, stored_briefly, materialize_lookup
from spendcast.sources.tables import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8

_SET_KEY = ["digest", "digest_low"]
# Step 2 samples shingles at this multiple of the largest fraction of unique shingles that a matching set can have.
_SCREEN_MARGIN = 1.5


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY,
    count_links: bool = False,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id, text_hash, n_rows, n_shingles`` and ``component_id``, the smallest id in the connected
    component, per document. ``count_links`` adds ``n_links``, the number of directly linked documents;
    unlike finding components, this takes time proportional to the number of links. ``block_weight`` is the
    number of shingles per trie and does not affect the result.

    A-Z are lower-cased. A text with fewer than ``width`` words is one shingle; null or blank text has no
    shingles and no links. Rows with the same id and text count as one document with ``n_rows`` rows, and rows
    with a null id are dropped. Other columns are ignored. Empty input returns an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1."
        )
    similarity = Fraction(threshold).limit_denominator()
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs)
    with stored_briefly(
        _build_shingle_profiles(
            texts, width, screened_share=_SCREEN_MARGIN * (1 - threshold)
        )
    ) as profiles:
        set_columns = [*_SET_KEY, "size", "screened"]
        members = stored(
            profiles.groupBy(*DOCUMENT_KEY, *set_columns).agg(
                F.count("*").alias("n_rows")
            )
        )
        sets = stored(
            members.where(F.col("size") > 0)
            .groupBy(set_columns)
            .agg(
                F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
                F.count("*").alias("copies"),
            )
            .withColumn("id", F.monotonically_increasing_id())
        )
        candidates = stored(_filter_candidate_sets(sets, profiles, similarity))

    sorted_sets = _sort_shingles_by_frequency(texts, candidates, width, similarity)
    prefixes = sorted_sets.select(
        "id",
        F.explode(F.slice("shingles", 1, F.col("prefix").cast("int"))).alias("key"),
    )
    items = sorted_sets.withColumn("weight", F.size("shingles")).drop("prefix")
    blocks = Blocks(
        prefixes,
        items,
        partial(_find_links_in_tile, similarity=similarity),
        block_weight,
    )

    set_components = sets.drop("size", "screened").join(
        blocks.components(), "id", "left"
    )
    labels = (
        set_components.where(F.isnotnull("component"))
        .groupBy("component")
        .agg(F.min("first.doc_id").alias("smallest"))
    )
    matched_sets = set_components.where(
        F.isnotnull("component") | (F.col("copies") > 1)
    )
    labeled_sets = matched_sets.join(materialize_lookup(labels), "component", "left")
    extra_columns = []
    if count_links:
        labeled_sets = labeled_sets.join(blocks.linked_totals(), "id", "left")
        extra_columns = [
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("total")).alias("n_links")
        ]
    component_id = F.coalesce("smallest", "first.doc_id", "doc_id").alias(
        "component_id"
    )
    return members.join(materialize_lookup(labeled_sets), _SET_KEY, "left").select(
        *DOCUMENT_KEY,
        "n_rows",
        F.col("size").alias("n_shingles"),
        component_id,
        *extra_columns
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = SIMILARITY
) -> DataFrame:
    """Return one row of ``docs``, with all columns, for the smallest ``doc_id`` in each ``jaccard_join`` component."""
    groups = jaccard_join(docs, width, threshold)
    return filter_kept_documents(
        docs, groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    return ngram_hashes(Words(pc.ascii_lower(texts)).hashes(), width).distinct()


def _max_missing_shingles(similarity: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return integer_divide(
        F.col("size") * (similarity.denominator - similarity.numerator),
        F.lit(similarity.denominator),
    )


def _build_shingle_profiles(
    texts: DataFrame, width: int, screened_share: float
) -> DataFrame:
    """Return each row's 128-bit set digest, set size and shingles in the lowest ``screened_share`` of the hash space."""
    hash_cutoff = min(int(screened_share * 2**64), 2**64 - 1)

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], width)
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            ).reshape(-1, 2)
            sampled = sets.where(sets.values < hash_cutoff)
            key_columns = {name: batch[name] for name in DOCUMENT_KEY} | dict(
                zip(_SET_KEY, digests.T)
            )
            sizes = {"size": sets.lengths, "screened": sampled.lengths}
            yield pa.record_batch(
                key_columns | sizes | {"shingles": sampled.to_binary()}
            )

    schema = "doc_id long, text_hash long, digest long, digest_low long, size long, screened long, shingles binary"
    return texts.mapInArrow(build_profiles, schema)


def _filter_candidate_sets(
    sets: DataFrame, profiles: DataFrame, similarity: Fraction
) -> DataFrame:
    """Keep the sets that may have a link. A set's sampled unique shingles give a lower bound on its unique shingles."""

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in rebatch_by_text_size(batches, "shingles"):
            packed = Ragged.of_bytes(batch["shingles"])
            yield entries(
                packed.values,
                np.repeat(batch["digest"].to_numpy(), packed.lengths // 8),
            )

    entry_count = profiles.agg(F.sum("screened")).first()[0] or 0
    shared = find_shared_keys(
        profiles.select("digest", "shingles"), iter_entries, entry_count
    )
    shared_counts = sets.join(
        shared.groupBy(F.col("id").alias("digest")).count(), "digest", "left"
    )
    candidates = shared_counts.where(
        F.col("screened") - F.zeroifnull("count") <= _max_missing_shingles(similarity)
    )
    return candidates.select("id", "first.*", "size", "copies")


def _sort_shingles_by_frequency(
    texts: DataFrame, sets: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Return each set's shared shingles, rarest first, and the number of them in its ``prefix``."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles = shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(shingles.owners),
                    "shingle": shingles.values.view(np.int64),
                }
            )

    doc_keys = broadcast_if_small(sets.select("id", *DOCUMENT_KEY), sets.count())
    candidate_texts = texts.join(doc_keys, DOCUMENT_KEY).select("id", "text").distinct()
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    prefix_len = (
        _max_missing_shingles(similarity) + 1 - (F.col("size") - F.size("shared"))
    )
    arrays = F.col("shared.count").alias("frequencies"), F.col("shared.shingle").alias(
        "shingles"
    )
    with stored_briefly(
        candidate_texts.mapInArrow(explode_shingles, "id long, shingle long")
    ) as postings:
        frequencies = stored(
            postings.groupBy("shingle").count().where(F.col("count") > 1)
        )
        sorted_sets = (
            postings.join(frequencies, "shingle")
            .groupBy("id")
            .agg(by_frequency.alias("shared"))
            .join(sets, "id")
        )
        return stored(
            sorted_sets.where(prefix_len > 0).select(
                "id", "size", "copies", *arrays, prefix_len.alias("prefix")
            )
        )


def _find_links_in_tile(
    tile: Tile, similarity: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    shingles = Ragged.of_lists(tile.rows["shingles"])
    frequencies = tile.rows["frequencies"].flatten().to_numpy()
    _, first_indices, shingle_ids = np.unique(
        shingles.values, return_index=True, return_inverse=True
    )
    ranks = np.argsort(np.argsort(frequencies[first_indices], kind="stable"))
    trie = SetTrie(
        shingles.holding(ranks[shingle_ids]), tile.rows["size"].to_numpy(), tile.hosts
    )
    return trie.similar(
        np.arange(tile.first_probe, len(shingles)), similarity, tile.groups
    )

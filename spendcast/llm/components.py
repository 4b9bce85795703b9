"""Connected components by distributed union-find.

Each task runs union-find on a bounded partition of the edges. A node that appears in several partitions
connects its local roots, which gives a smaller graph on the roots. This contraction repeats until the
remaining edges fit in one partition.
Roots are chosen by a reseeded hash in each iteration, so that long chains also shrink by a constant factor
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.sources.scratch import stored, materialize_lookup

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``id, component`` for every node in a materialized two-column edge list.

    Each component is labelled with its smallest node id.
    """
    edges = edges.toDF("one", "other")
    parent_levels = []
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        local_roots = stored(
            _find_local_roots(
                _partition_links(edges, num_partitions, seed=len(parent_levels))
            )
        )
        parent_levels.append(
            stored(local_roots.groupBy("id").agg(F.min("component").alias("parent")))
        )
        root_edges = local_roots.join(parent_levels[-1], "id").where(
            F.col("component") != F.col("parent")
        )
        edges = stored(
            root_edges.select(
                F.col("component").alias("one"), F.col("parent").alias("other")
            ).distinct()
        )

    remaining_edges = edges.withColumns(
        {"one_rank": F.col("one"), "other_rank": F.col("other")}
    ).coalesce(1)
    roots = stored(_find_local_roots(remaining_edges))
    if not parent_levels:
        return roots
    for level in reversed(parent_levels):
        resolved = level.join(roots.withColumnRenamed("id", "parent"), "parent", "left")
        roots = stored(
            resolved.select("id", F.coalesce("component", "parent").alias("component"))
        )
    labels = materialize_lookup(
        roots.groupBy("component").agg(F.min("id").alias("smallest"))
    )
    return stored(
        roots.join(labels, "component").select(
            "id", F.col("smallest").alias("component")
        )
    )


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _partition_links(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Range-partition the edges evenly, co-locating each node's edges to its lower-ranked neighbours.

    Only a node with very many such edges has them split across partitions.
    """
    endpoints = [
        F.struct(F.xxhash64(c, F.lit(seed)).alias("rank"), F.col(c).alias("id"))
        for c in edges.columns
    ]
    ranked = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).select("high.*", "low.*")
    return ranked.toDF("one_rank", "one", "other_rank", "other").repartitionByRange(
        num_partitions, "one_rank", "other_rank"
    )


def _find_local_roots(edges: DataFrame) -> DataFrame:
    """Within each partition, map every node to the lowest-ranked node reachable from it."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        endpoints = np.concatenate(
            [batch[name] for name in ("one", "other") for batch in batches]
        )
        ranks = np.concatenate(
            [batch[name] for name in ("one_rank", "other_rank") for batch in batches]
        )
        ids, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices], kind="stable")
        ids = ids[rank_order]
        node_indices = np.argsort(rank_order)[node_indices]
        yield pa.record_batch(
            {
                "id": ids,
                "component": ids[union_find(len(ids), *node_indices.reshape(2, -1))],
            }
        )

    return edges.mapInArrow(find_roots, "id long, component long")

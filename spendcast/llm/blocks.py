"""Blocked comparison of items that share a blocking key, without materializing the candidate pairs.

Items transitively connected by shared keys form a cluster. Clusters too large for one task are hash
partitioned into blocks, while smaller ones are packed into shared blocks. A task processes one tile at
a time: a block's own items (hosts), plus up to a block's worth of items replicated from other blocks
(guests). An item is shuffled once per tile, regardless of how many keys it shares with the hosts.

To find connected components, each block is first joined to the pivot (smallest id) of each of its keys.
This resolves a large group of near-duplicates in linear time. Only items still outside the largest
component of one of their keys are then replicated to that key's other blocks, so no match is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import iter_sorted_groups
from spendcast.llm.components import connected_components
from spendcast.session import shuffle_partitions
from spendcast.sources.scratch import stored, materialize_lookup
from spendcast.sources.tables import broadcast_if_small

BLOCK_WEIGHT = 2**20

# Minimum weight per item, which bounds the number of items in a block.
_MIN_WEIGHT = 256
# Blocks shrink by up to this factor when needed to spread work across all shuffle partitions.
_MAX_SHRINK_FACTOR = 32
_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class Tile:
    """A batch of items to compare within one task.

    Each row from ``first_probe`` onward is compared with the preceding rows among the first ``hosts`` rows.
    Rows with the same ``groups`` label are already connected and need no comparison. The labels are updated
    in place as matches are reported.
    """

    rows: pa.RecordBatch
    hosts: int
    first_probe: int
    groups: np.ndarray


# Yields (row index, matching row indices) for a tile, reporting each matching pair once.
LinkFinder = Callable[[Tile], Iterable[tuple[int, np.ndarray]]]


class Blocks:
    """Similarity search candidates, partitioned into blocks with a soft weight limit of ``block_weight``.

    ``keys_df`` has columns ``key, id`` and is scanned multiple times. ``items_df`` has one row per ``id``,
    with its ``weight`` and the columns required by ``find_links``.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        items_df: DataFrame,
        find_links: LinkFinder,
        block_weight: int = BLOCK_WEIGHT,
    ):
        self._keys, self._find_links = keys_df, find_links
        id_bounds_df = keys_df.groupBy("key").agg(
            F.min("id").alias("pivot"), F.max("id").alias("last")
        )
        pivots_df = materialize_lookup(
            id_bounds_df.where(F.col("pivot") != F.col("last")).drop("last")
        )
        self._pivots = stored(
            keys_df.join(pivots_df, "key").select("id", "pivot").distinct()
        )
        clusters_df = connected_components(self._pivots).withColumnRenamed(
            "component", "cluster"
        )
        self._item_count = clusters_df.count()
        weighted_df = items_df.withColumn(
            "weight", F.greatest("weight", F.lit(_MIN_WEIGHT))
        )
        clustered_df = stored(weighted_df.join(self._per_item(clusters_df), "id"))

        total_weight = clustered_df.agg(F.sum("weight")).first()[0] or 0
        weight_per_partition = total_weight // shuffle_partitions(keys_df.sparkSession)
        self._block_weight = min(
            block_weight,
            max(weight_per_partition, block_weight // _MAX_SHRINK_FACTOR, 1),
        )
        oversized_df = materialize_lookup(self._overweight(clustered_df, "cluster"))
        self._any_split = not oversized_df.isEmpty()
        shared_block = F.pmod(
            F.xxhash64("cluster"), 1 + _MAX_SHRINK_FACTOR * total_weight // block_weight
        )
        salted_block = F.xxhash64("cluster", F.pmod(F.xxhash64("id"), "parts"))
        is_split = F.isnotnull("parts")
        block = F.when(is_split, salted_block).otherwise(shared_block)
        joined_df = clustered_df.join(oversized_df, "cluster", "left")
        self._items = joined_df.select(
            *weighted_df.columns, block.alias("block"), is_split.alias("is_split")
        )

    def components(self) -> DataFrame:
        """Return ``id, component`` for items with at least one match."""
        pivot_routes_df = self._in_split_blocks(self._pivots).select(
            F.col("pivot").alias("id"), "block"
        )
        edges_df = stored(self._compare(pivot_routes_df, _find_spanning_links))
        components_df = self._per_item(connected_components(edges_df))
        if not self._any_split:
            return components_df

        keys_df = stored(
            _with_components(self._in_split_blocks(self._keys), components_df)
        )
        sizes_df = keys_df.groupBy("key", "component").count()
        key_stats_df = sizes_df.groupBy("key").agg(
            F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("n")
        )
        largest_df = materialize_lookup(
            key_stats_df.where(F.col("n") > 1).select(
                "key", F.col("top.component").alias("largest")
            )
        )
        routes_df = _route_to_other_blocks(
            keys_df.join(largest_df, "key").withColumn(
                "travels", F.col("component") != F.col("largest")
            )
        )
        return self._per_item(
            connected_components(
                edges_df.union(
                    stored(
                        self._compare(routes_df, _find_spanning_links, components_df)
                    )
                )
            )
        )

    def linked_totals(self) -> DataFrame:
        """Return ``id, total`` for matched items, where ``total`` sums ``copies`` over the item's matches.

        This enumerates every matching pair, so runtime is quadratic in the size of the largest group.
        """
        routes_df = _route_to_other_blocks(
            self._in_split_blocks(self._keys).withColumn("travels", F.lit(True))
        )
        return (
            self._compare(routes_df, _compute_match_totals)
            .groupBy("id")
            .agg(F.sum("value").alias("total"))
        )

    def _per_item(self, lookup_df: DataFrame) -> DataFrame:
        return broadcast_if_small(lookup_df, self._item_count)

    def _overweight(self, df: DataFrame, group_col: str) -> DataFrame:
        """Return the groups that exceed the block weight limit, with the number of ``parts`` each needs."""
        num_parts = F.ceil(F.sum("weight") / self._block_weight)
        return (
            df.groupBy(group_col)
            .agg(num_parts.alias("parts"))
            .where(F.col("parts") > 1)
        )

    def _in_split_blocks(self, df: DataFrame) -> DataFrame:
        return df.join(
            self._per_item(self._items.where("is_split").select("id", "block")), "id"
        )

    def _compare(
        self,
        routes_df: DataFrame,
        reduce_tile: Callable,
        components_df: DataFrame | None = None,
    ) -> DataFrame:
        """Replicate items to the blocks in ``routes_df``, split them into tiles, and apply ``reduce_tile`` to each.

        If ``components_df`` from an earlier pass is given, a block's hosts are not compared with each other again.
        """
        items_df = _with_components(self._items, components_df)
        source_blocks_df = self._per_item(
            self._items.where("is_split").select(
                "id", "weight", F.col("block").alias("home")
            )
        )
        cross_block_df = stored(
            routes_df.join(source_blocks_df, "id")
            .where(F.col("block") != F.col("home"))
            .distinct()
        )
        oversized_df = materialize_lookup(self._overweight(cross_block_df, "block"))
        route_lookup_df = broadcast_if_small(cross_block_df, cross_block_df.count())

        num_parts = F.coalesce("parts", F.lit(1))
        guests_df = (
            items_df.where("is_split")
            .drop("block", "weight")
            .join(route_lookup_df, "id")
            .join(oversized_df, "block", "left")
        )
        guests_df = guests_df.withColumn(
            "part", F.pmod(F.xxhash64("id", "block"), num_parts)
        )
        hosts_df = items_df if components_df is None else items_df.where("is_split")
        hosts_df = hosts_df.join(oversized_df, "block", "left").withColumn(
            "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
        )

        def assign_tiles(df: DataFrame, is_guest: bool, is_probe: Column) -> DataFrame:
            flag_cols = F.lit(is_guest).alias("is_guest"), is_probe.alias("probes")
            payload_cols = items_df.drop("block", "weight", "is_split").columns
            return df.select(
                F.xxhash64("block", "part").alias("tile"), *flag_cols, *payload_cols
            )

        host_is_probe = F.lit(components_df is None) & (F.col("part") == 0)
        tiles_df = assign_tiles(hosts_df, False, host_is_probe).union(
            assign_tiles(guests_df, True, F.lit(True))
        )
        return _process_tiles(
            tiles_df, partial(reduce_tile, find_links=self._find_links)
        )


def _with_components(df: DataFrame, components_df: DataFrame | None) -> DataFrame:
    if components_df is None:
        return df.withColumn("component", F.col("id"))
    return df.join(components_df, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _route_to_other_blocks(keys_df: DataFrame) -> DataFrame:
    """Route items flagged ``travels`` to their key's other blocks. Flagged pairs only need routing one way."""
    blocks_df = keys_df.groupBy("key", F.col("block").alias("visited")).agg(
        F.bool_and("travels").alias("all_travel")
    )
    candidates_df = keys_df.where("travels").join(materialize_lookup(blocks_df), "key")
    routes_df = candidates_df.where(
        ~F.col("all_travel") | (F.col("visited") < F.col("block"))
    )
    return routes_df.select("id", F.col("visited").alias("block"))


def _process_tiles(
    tiles_df: DataFrame, reduce_tile: Callable[[Tile], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            reduce_tile(_build_tile(batch))
            for batch in iter_sorted_groups(batches, "tile")
            if batch["probes"].true_count
        )
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*chunk)], ["id", "value"]
            )

    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    partitioned_df = tiles_df.repartition(
        shuffle_partitions(tiles_df.sparkSession), "tile"
    )
    return partitioned_df.sortWithinPartitions("tile", "is_guest", "id").mapInArrow(
        process_partition, "id long, value long"
    )


def _build_tile(batch: pa.RecordBatch) -> Tile:
    _, first_indices, inverse = np.unique(
        batch["component"].to_numpy(), return_index=True, return_inverse=True
    )
    return Tile(
        batch,
        batch["is_guest"].false_count,
        batch["probes"].false_count,
        first_indices[inverse],
    )


def _find_spanning_links(
    tile: Tile, find_links: LinkFinder
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the tile's matches: at most one edge per row, with the same connectivity."""
    labels = tile.groups
    initial_roots = np.flatnonzero(labels == np.arange(len(labels)))
    for row, matches in find_links(tile):
        should_merge = np.zeros(len(labels), dtype=bool)
        should_merge[labels[matches]] = True
        labels[should_merge[labels]] = labels[row]
    components = tile.rows["component"].to_numpy()
    merged_roots = initial_roots[labels[initial_roots] != initial_roots]
    return components[merged_roots], components[labels[merged_roots]]


def _compute_match_totals(
    tile: Tile, find_links: LinkFinder
) -> tuple[np.ndarray, np.ndarray]:
    copy_counts = tile.rows["copies"].to_numpy()
    totals = np.zeros_like(copy_counts)
    for row, matches in find_links(tile):
        totals[row] += copy_counts[matches].sum()
        totals[matches] += copy_counts[row]
    return tile.rows["id"].to_numpy()[totals > 0], totals[totals > 0]

"""Approximate nearest neighbour search by cosine similarity, using low-dimensional stable projections.

All projections are indexed in one kd-tree. Its top levels are fitted on a bounded sample and partition the vectors
into cells, and each task builds the subtree for one cell. The task scans leaves at increasing projected distance,
verifies candidates against the full vectors, and terminates a query early once a chi-square test shows that a
better neighbour is unlikely to be found.

Each query searches its home cell first and is then routed only to cells within the resulting stopping radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.numbers import is_finite
from spendcast.llm.arrays import Ragged, lengths_to_offsets
from spendcast.llm.projected_search import (
    Cells,
    KdTree,
    Shard,
    Vectors,
    chi_square_quantile,
    stopping_radius,
)
from spendcast.session import shuffle_partitions
from spendcast.sources.scratch import stored, stored_briefly, materialize_lookup

_LEAST_DEPTH = 4
_SAMPLES_PER_CELL = 32
_ROUTED_AT_ONCE = 512
_PLACE = ["cell", "length"]
_TASK = [*_PLACE, "shard", "block"]


@dataclass(frozen=True)
class ProjectedSearch:
    """Search parameters. Each true neighbour is found with probability at least ``confidence``; 1 means exact search.

    A task holds about ``shard_values`` vector components from a cell and as many query components; larger cells are
    split across tasks. There are at most ``2**max_depth`` cells, fitted on 32 sampled vectors per cell.
    """

    projections: int = 12
    confidence: float = 0.95
    shard_values: int = 2**22
    seed: int = 0
    max_depth: int = 14

    def __post_init__(self):
        if min(self.projections, self.shard_values) < 1 or not 0 < self.confidence <= 1:
            raise ValueError(
                "projections and shard_values must be at least 1, and confidence above 0 and at most 1."
            )

    @property
    def stretch(self) -> float:
        return chi_square_quantile(self.confidence, self.projections)

    def projection(self, length: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (length, self.projections)
        )

    def project(self, embeddings: pa.ListArray) -> np.ndarray:
        vectors = Ragged.of_lists(embeddings)
        projected = np.empty((len(embeddings), self.projections))
        for length in np.unique(vectors.lengths).tolist():
            indices = np.flatnonzero(vectors.lengths == length)
            values = vectors.take(indices).values.astype(float).reshape(-1, length)
            projected[indices] = Vectors(
                indices, values, self.projection(length)
            ).projected
        return projected


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: ProjectedSearch = ProjectedSearch(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` vectors by cosine similarity.

    Both inputs have ``vec_id, embedding``. A query never matches its own id, ties are broken by the smaller id,
    and scores are exact in double precision. If there are fewer than ``k`` candidates, all are returned.

    Rows are dropped if the id or vector is null, or if the vector is zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows with the same id are deduplicated by
    keeping the greatest vector. Other columns are ignored, and empty input produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    with stored_briefly(
        _with_projection(
            _limit_duplicate_vectors(_select_valid_vectors(vectors), k + 1), search
        )
    ) as candidates:
        cell = _assign_cell(candidates, search)
        indexed = stored(candidates.withColumn("cell", cell))
    home_queries = stored(
        _with_projection(_select_valid_vectors(queries), search).withColumn(
            "cell", cell
        )
    )

    home_matches = stored(
        _select_top_k(
            _search_cells(
                indexed, home_queries.withColumn("to_beat", F.lit(-math.inf)), k, search
            ),
            k,
        )
    )
    kth_scores = home_matches.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("to_beat")
    )
    bounded_queries = home_queries.join(kth_scores, "vec_id", "left").fillna(
        -math.inf, "to_beat"
    )
    routed = stored(
        bounded_queries.withColumn(
            "cell", _other_cells_within_radius(indexed, search)
        ).drop("projected")
    )
    cross_cell_matches = _search_cells(
        indexed, routed.withColumn("cell", F.explode("cell")), k, search
    )
    return _select_top_k(home_matches.drop("rank").union(cross_cell_matches), k)


def recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approx``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        approx.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite_nonzero = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda component: component != 0
    )
    valid_df = df.where(F.isnotnull("vec_id") & is_finite_nonzero).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` smallest ids for each distinct vector.

    Ties are broken by the smaller id, so further duplicates can never be returned. Most are dropped before the shuffle.
    """
    copy_no = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("copy_no", copy_no)
        .where(F.col("copy_no") <= count)
        .drop("copy_no")
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(float).reshape(-1, width)


def _with_projection(df: DataFrame, search: ProjectedSearch) -> DataFrame:
    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = search.project(embeddings)
        return Ragged(
            points.ravel(), search.projections * np.arange(len(points) + 1)
        ).to_lists()

    return df.withColumns(
        {"length": F.size("embedding"), "projected": project("embedding")}
    )


def _assign_cell(vectors: DataFrame, search: ProjectedSearch) -> Column:
    """Return the cell id of each ``projected`` point. Sampling only affects cell balance, never what is indexed."""
    count, num_components = vectors.agg(
        F.count("*"), F.zeroifnull(F.sum("length"))
    ).first()
    depth = min(
        max(_LEAST_DEPTH, (2 * num_components // search.shard_values).bit_length()),
        search.max_depth,
    )
    sample_size = _SAMPLES_PER_CELL * 2**depth
    sample = (
        vectors.where(F.pmod(F.xxhash64("vec_id"), max(count, 1)) < sample_size)
        .select("projected")
        .limit(2 * sample_size)
    )
    cells = Cells.fitted(
        _to_matrix(sample.toArrow()["projected"], search.projections), depth
    )

    @F.arrow_udf("long")
    def find_cell(projected: pa.Array) -> pa.Array:
        return pa.array(cells.of(_to_matrix(projected, search.projections)))

    return find_cell("projected")


def _other_cells_within_radius(placed: DataFrame, search: ProjectedSearch) -> Column:
    """Return the cells whose bounding boxes are within a query's stopping radius, excluding its home cell."""
    coords = [F.col("projected")[axis] for axis in range(search.projections)]
    bounds = F.array(*map(F.min, coords)).alias("low"), F.array(
        *map(F.max, coords)
    ).alias("high")
    boxes = placed.groupBy("cell").agg(*bounds).toArrow()
    if not len(boxes):
        return F.array().cast("array<long>")
    boxes_bc = placed.sparkSession.sparkContext.broadcast(boxes)
    chi2_quantile = search.stretch

    @F.arrow_udf("array<long>")
    def route_queries(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cells, (lows, highs) = boxes_bc.value["cell"].to_numpy(), (
            boxes_bc.value[name] for name in ("low", "high")
        )
        lows = _to_matrix(lows, search.projections)
        highs = _to_matrix(highs, search.projections)
        tree = KdTree.over(lows, highs, np.arange(len(cells)), leaf_size=1)
        for projected, home_cells, min_scores in batches:
            points = _to_matrix(projected, search.projections)
            radii = stopping_radius(min_scores.to_numpy(), chi2_quantile)
            for chunk in np.array_split(
                np.arange(len(points)), math.ceil(len(points) / _ROUTED_AT_ONCE)
            ):
                probe_mask = np.zeros((len(chunk), len(cells)), dtype=bool)
                for (cell_idx,), query_idx, _ in tree.leaves_near(points, chunk, radii):
                    probe_mask[query_idx - chunk[0], cell_idx] = (
                        home_cells.to_numpy()[query_idx] != cells[cell_idx]
                    )
                yield Ragged(
                    cells[np.nonzero(probe_mask)[1]],
                    lengths_to_offsets(probe_mask.sum(axis=1)),
                ).to_lists()

    return route_queries("projected", "cell", "to_beat")


def _search_cells(
    placed: DataFrame, visits: DataFrame, k: int, search: ProjectedSearch
) -> DataFrame:
    """Return each query's top matches in each ``cell`` it probes. Only vectors in probed cells are shuffled."""
    chi2_quantile = search.stretch

    def search_shard(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        length = table["length"][0].as_py()
        is_query = table["to_beat"].is_valid().to_numpy()
        if is_query.all() or not is_query.any():
            return pa.table(
                {"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)}
            )
        values = _to_matrix(table["embedding"], length)
        min_scores = table["to_beat"].to_numpy()[is_query]
        shard = Shard(ids[~is_query], values[~is_query], search.projection(length), k)
        return pa.concat_tables(
            map(
                pa.table,
                shard.search(
                    ids[is_query], values[is_query], chi2_quantile, min_scores
                ),
            )
        )

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(_PLACE).agg(
            F.ceil(F.sum("length") / search.shard_values).alias(output_col)
        )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64("vec_id"), salt_col)
        replicas = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        return (
            df.drop("projected")
            .join(split_counts, _PLACE)
            .withColumns({salt_col: salt, replica_col: replicas})
        )

    split_counts = materialize_lookup(
        count_splits(placed, "shard").join(count_splits(visits, "block"), _PLACE)
    )
    salted = salt_and_replicate(placed, "shard", "block").unionByName(
        salt_and_replicate(visits, "block", "shard"), allowMissingColumns=True
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    task_groups = salted.repartition(
        shuffle_partitions(placed.sparkSession), *_TASK
    ).groupBy(_TASK)
    return task_groups.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )

import math

import numpy as np
import pytest

from spendcast.llm import neighbours
from spendcast.llm.neighbours import ProjectedSearch, find_nearest_neighbours, recall
from spendcast.llm.projected_search import KdTree, Shard, Vectors, chi_square_quantile
from tests.llm.corpus import table
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def brute_force_knn(embeddings: np.ndarray, query_ids, k: int) -> list[tuple]:
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    results = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    "probability, degrees, value",
    [(0.95, 1, 3.841), (0.95, 12, 21.026), (0.5, 2, 1.386)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


@pytest.mark.parametrize("dimensions, most_verified", [(3, 0.1), (48, 0.95)])
def test_shard_search_stops_early_and_meets_recall_target(
    monkeypatch, dimensions, most_verified
):
    rng = np.random.default_rng(0)
    embeddings = rng.standard_normal((6000, dimensions))
    ids = np.arange(6000)
    pair_batches, cosines = [], Vectors.cosines
    monkeypatch.setattr(
        Vectors,
        "cosines",
        lambda *args: pair_batches.append(args[1] * 6000 + args[3]) or cosines(*args),
    )
    shard = Shard(ids, embeddings, rng.standard_normal((dimensions, 12)), k=5)
    (result,) = shard.search(
        ids[:200],
        embeddings[:200],
        chi_square_quantile(0.95, 12),
        np.full(200, -np.inf),
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(embeddings, range(200), 5)
    }
    assert len(expected & set(zip(result["query_id"], result["vec_id"]))) >= 0.9 * len(
        expected
    )
    scored_pairs = np.concatenate(pair_batches)
    assert (
        len(np.unique(scored_pairs)) == len(scored_pairs) < most_verified * 200 * 6000
    )


def test_kd_tree_prunes_distant_leaves_without_missing_points_in_radius():
    points = np.random.default_rng(1).random((5000, 2))
    leaves = KdTree.over(points, points, np.arange(5000)).leaves_near(
        points, np.array([0]), np.array([0.01])
    )
    visited = {row for rows, *_ in leaves for row in rows}
    assert (
        visited >= set(np.flatnonzero(((points - points[0]) ** 2).sum(axis=1) <= 0.01))
        and len(visited) < 1500
    )


def test_full_confidence_search_is_exact_with_many_ties(spark):
    embeddings = np.random.default_rng(2).standard_normal((900, 8))
    embeddings[::3] = embeddings[0]
    vectors_df = table(spark, list(enumerate(embeddings.tolist())), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    expected = brute_force_knn(embeddings, range(0, 900, 10), 5)
    result_df = find_nearest_neighbours(
        vectors_df, queries_df, search=ProjectedSearch(confidence=1, shard_values=400)
    )
    assert_same_rows(result_df.collect(), expected)
    assert (
        recall(
            find_nearest_neighbours(vectors_df, queries_df),
            table(spark, expected, NEIGHBOURS_SCHEMA),
        )
        >= 0.9
    )


def test_queries_probe_few_cells_on_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    embeddings = rng.standard_normal((40, 32))[
        rng.integers(40, size=8000)
    ] + 0.1 * rng.standard_normal((8000, 32))
    probe_stats = []
    search_cells = neighbours._search_cells

    def record_probes(indexed_df, probes_df, *args):
        probe_stats.append(
            (indexed_df.select("cell").distinct().count(), probes_df.count())
        )
        return search_cells(indexed_df, probes_df, *args)

    monkeypatch.setattr(neighbours, "_search_cells", record_probes)
    vectors_df = table(spark, list(enumerate(embeddings.tolist())), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 50 = 0"),
        search=ProjectedSearch(shard_values=10_000),
    )
    assert (
        recall(
            result_df,
            table(
                spark,
                brute_force_knn(embeddings, range(0, 8000, 50), 5),
                NEIGHBOURS_SCHEMA,
            ),
        )
        >= 0.9
    )
    (n_cells, own_cell_probes), (_, other_cell_probes) = probe_stats
    assert (n_cells, own_cell_probes) == (
        64,
        160,
    ) and other_cell_probes < 0.1 * n_cells * own_cell_probes


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (3, [-1e-320, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, *enumerate(invalid_embeddings, 5), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    cos45 = math.sqrt(0.5)
    expected = [
        (1, 1, 2, cos45),
        (1, 2, 3, -1.0),
        (2, 1, 1, cos45),
        (2, 2, 3, -cos45),
        (3, 1, 2, -cos45),
        (3, 2, 1, -1.0),
    ]
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df).collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_nearest_neighbours(
            table(spark, [], VECTORS_SCHEMA), table(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm import k2_treap
from spendcast.llm.k2_treap import K2Treap, pack_treap
from spendcast.llm.lexical_search import Bm25, build_index, ranked_search, search_index
from tests.llm.corpus import generate_text, table, extract_terms
from tests.support import executed_plan

ITEMS_SCHEMA = "item_id bigint, text string"
GRIDS = st.dictionaries(
    st.tuples(st.integers(0, 20), st.integers(0, 40)),
    st.integers(0, 5),
    min_size=1,
    max_size=200,
)

DOCS = [
    *((doc_id, generate_text(doc_id, 5 + doc_id % 60)) for doc_id in range(200)),
    *((doc_id, "the very same words") for doc_id in range(400, 300, -1)),
    (500, None),
    (501, ""),
    (502, "?! -- _"),
    (None, "no id, rare"),
    (-3, "Rare-TERM; 42nd_street É é"),
    *[(503, "twice here")] * 2,
    (2**40, f"{generate_text(7, 100_000)} needle"),
]
QUERY_ITEMS = [
    *((item_id, generate_text(1000 + item_id, 3 * item_id)) for item_id in range(12)),
    (20, "same SAME words"),
    *[(21, "rare, É")] * 2,
    (21, "twice"),
    (22, "needle 42nd"),
    (23, "unheard"),
    (24, None),
    (None, "rare"),
    (25, generate_text(8, 20_000)),
]


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None and extract_terms(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def score(terms: set, term_freqs: Counter) -> int:
        length_factor = 100 - b + b * term_freqs.total() * len(doc_terms) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + k1 * length_factor)
            )
            for term in terms & term_freqs.keys()
        )

    results = []
    for item_id in query_terms.keys() - {None}:
        top_k = sorted(
            (-score(query_terms[item_id], term_freqs), doc_id)
            for doc_id, term_freqs in doc_terms
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(results)


def build_treap(points: dict) -> K2Treap:
    return K2Treap(
        pack_treap(
            *np.array([(*coords, weight) for coords, weight in points.items()]).T
        )
    )


def track_visited_cells(monkeypatch) -> list[int]:
    cell_counts, original_enter = [], K2Treap._enter
    monkeypatch.setattr(
        K2Treap,
        "_enter",
        lambda *args: cell_counts.append(args[3].size) or original_enter(*args),
    )
    return cell_counts


@given(GRIDS)
@settings(deadline=None)
def test_packed_treap_stores_each_point_once_with_max_weight_at_root(points):
    treap = build_treap(points)
    assert sorted(
        zip(zip(treap.rows[1:], treap.columns[1:]), treap.weights[1:])
    ) == sorted(points.items())
    assert treap.weights[1] == max(points.values())


@given(GRIDS, st.data(), st.integers(1, 5), st.integers(1, 12))
@settings(max_examples=200, deadline=None)
def test_treap_search_returns_top_k_columns_including_ties(points, data, k, min_score):
    row_weights = data.draw(
        st.dictionaries(st.integers(0, max(points)[0]), st.integers(1, 3), min_size=1)
    )
    scores = Counter()
    for (row, column), weight in points.items():
        scores[column] += row_weights.get(row, 0) * weight
    threshold = max(min_score, sorted([*scores.values(), *[0] * k])[-k])
    actual = build_treap(points).best_columns(
        *np.array([*row_weights.items()]).T, k, min_score
    )
    assert sorted(zip(*actual)) == sorted(
        entry for entry in scores.items() if entry[1] >= threshold
    )


def test_treap_prunes_most_ranges_and_stores_points_compactly(monkeypatch):
    rng = np.random.default_rng(0)
    grid = rng.integers(1, 50, (64, 2**15)) * (rng.random((64, 2**15)) < 0.1)
    grid[:, [5, 20_000, 30_000]] = 100
    packed = pack_treap(*np.nonzero(grid), grid[grid > 0])
    cell_counts = track_visited_cells(monkeypatch)
    columns, _ = K2Treap(packed).best_columns(
        np.arange(0, 64, 8), np.ones(8, np.int64), 3
    )
    assert sorted(columns) == [5, 20_000, 30_000] and sum(cell_counts) < 0.1 * 8 * 2**16
    assert len(packed) < 2 * np.count_nonzero(grid)


def test_treap_searches_many_rows_correctly_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(k2_treap, "_QUEUE_CELLS", 5000)
    grid = np.random.default_rng(1).integers(0, 1000, (300, 500))
    cell_counts = track_visited_cells(monkeypatch)
    treap = K2Treap(pack_treap(*np.nonzero(grid), grid[grid > 0]))
    _, scores = treap.best_columns(np.arange(300), np.ones(300, np.int64), 4)
    assert sorted(scores) == sorted(grid.sum(axis=0))[-4:] and max(cell_counts) <= 600


def test_rankings_match_brute_force_bm25(spark):
    result_df = ranked_search(
        table(spark, DOCS), table(spark, QUERY_ITEMS, ITEMS_SCHEMA)
    )
    assert sorted(result_df.collect()) == brute_force_bm25(DOCS, QUERY_ITEMS)
    assert [
        row.doc_id for row in result_df.where("item_id = 20").orderBy("rank").collect()
    ] == list(range(301, 311))


def test_searches_saved_sharded_index_in_blocks(spark, tmp_path):
    index_df = build_index(
        table(spark, DOCS).coalesce(2),
        Bm25(k1_tenths=12, b_percent=75),
        shard_postings=500,
    )
    assert "Exchange" not in executed_plan(index_df).toString()
    index_df.write.parquet(str(tmp_path / "index"))
    saved_df = spark.read.parquet(str(tmp_path / "index"))
    queries = [(f"q{item_id}", text) for item_id, text in QUERY_ITEMS[:-1]]
    result_df = search_index(
        saved_df,
        table(spark, queries, "item_id string, text string"),
        k=3,
        block_terms=80,
    )
    assert saved_df.count() > 8 and sorted(result_df.collect()) == brute_force_bm25(
        DOCS, queries, 3, 12, 75
    )


def test_length_factors_do_not_overflow_on_large_corpus():
    assert Bm25().length_factors(np.array([10**8]), 10**11, 10**14).tolist() == [
        10 + 9 * 10**6
    ]


@pytest.mark.parametrize(
    "docs, items",
    [([], QUERY_ITEMS[:3]), ([(1, None), (2, "...")], QUERY_ITEMS[:3]), (DOCS[:3], [])],
)
def test_empty_corpus_or_query_set_returns_no_rows(spark, docs, items):
    assert (
        ranked_search(table(spark, docs), table(spark, items, ITEMS_SCHEMA)).collect()
        == []
    )


def test_term_in_every_document_scores_zero(spark):
    docs = [(doc_id, "all" if doc_id else "all one") for doc_id in range(600)]
    result_df = ranked_search(
        table(spark, docs), table(spark, [(1, "all"), (2, "all one")], ITEMS_SCHEMA)
    )
    assert [row[:3] for row in result_df.collect()] == [(2, 1, 0)]

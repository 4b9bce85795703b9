"""Tests for the LLM data queries, run against the sample data."""

import html
import re
import subprocess
import sys
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from spendcast.llm import queries, queries_sql
from spendcast.llm.jaccard_join import shingle_sets
from spendcast.sources.tables import read_table
from tests.llm.corpus import table
from tests.llm.test_line_dedup import brute_force_dedup as lines_by_brute_force
from tests.llm.test_neighbours import brute_force_knn
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archived_captures, queries_sql.ARCHIVED_CAPTURES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.benchmark_matches, queries_sql.BENCHMARK_MATCHES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql(spark, larger_sample_dir, query, sql):
    result = query(spark, larger_sample_dir).drop("url_key", "position", "capture_no")
    assert_matches_sql(result, sql, larger_sample_dir)


def test_key_phrases_match_sql_and_base_labels_are_preserved(spark, larger_sample_dir):
    result = queries.license_labels(spark, larger_sample_dir)
    assert_matches_sql(
        result.drop("labels", "score"),
        queries_sql.KEY_PHRASE_POSITIONS,
        larger_sample_dir,
    )
    rows = result.collect()
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc-4.0"} <= {row.labels for row in rows}


def test_near_duplicate_groups_count_direct_links(spark, tmp_path):
    # Texts offset by 8 words have a shingle Jaccard similarity of 92/108; at 16 words it is only 84/116.
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 104))
        for start in (0, 0, 8, 16, 500)
    ]
    docs = table(spark, list(enumerate([*texts, "", ""])), "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        queries.near_duplicate_groups(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 0, 0, 4, 5, 6]
    assert [row.n_links for row in rows] == [2, 2, 3, 1, 0, 0, 0]


def test_ppm_compresses_held_out_documents(spark, sample_dir):
    rows = queries.ppm_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    train_bpb, held_out_bpb = (
        fmean(row.bits_per_byte for row in rows if row.held_out == held_out)
        for held_out in (False, True)
    )
    assert train_bpb < held_out_bpb < 3.5


def test_page_texts_match_article_content(spark, larger_sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, larger_sample_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text
        for row in queries.page_texts(spark, larger_sample_dir).collect()
    } == expected


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, larger_sample_dir):
    rows = (
        read_table(spark, larger_sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    query_indices = [i for i, row in enumerate(rows) if row.vec_id % 50 == 0]
    exact = brute_force_knn(np.array([row.embedding for row in rows]), query_indices, 5)
    retrieved = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, larger_sample_dir).collect()
    }
    assert len(retrieved) == len(exact)
    assert (
        fmean(
            (rows[query].vec_id, rows[neighbour].vec_id) in retrieved
            for query, _, neighbour, _ in exact
        )
        >= 0.9
    )


def test_quality_scores_predict_held_out_labels(spark, larger_sample_dir):
    scores = queries.quality_scores(spark, larger_sample_dir).where("held_out")
    rows = scores.join(
        read_table(spark, larger_sample_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            fmean(row.predicted == label for row in rows if row.quality == label) >= 0.9
        )


def test_piece_encodings_round_trip_for_every_document(spark, sample_dir):
    rows = (
        queries.piece_encodings(spark, sample_dir)
        .select("doc_id", "round_trips")
        .collect()
    )
    assert sorted(rows) == [
        (row.doc_id, True)
        for row in read_table(spark, sample_dir, "documents").collect()
    ]


def test_source_mix_upsamples_by_50_percent_and_meets_source_targets(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_deduplicated_lines_match_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert sorted(
        map(tuple, queries.deduplicated_lines(spark, sample_dir).collect())
    ) == lines_by_brute_force(docs)


def test_executors_do_not_need_package_installed(tmp_path):
    script = "import pickle, sys; work, texts = pickle.load(sys.stdin.buffer); print(*work(texts, 2).lengths)"
    task = cloudpickle.dumps((shingle_sets, pa.array(["a b c", ""])))
    assert (
        subprocess.check_output(
            [sys.executable, "-E", "-c", script], input=task, cwd=tmp_path
        )
        == b"2 0\n"
    )

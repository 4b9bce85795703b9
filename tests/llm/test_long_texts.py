"""Tests that chunked text processing preserves results and stays within the documented memory limits."""

import tracemalloc
from collections import Counter, deque
from functools import partial
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm import language_models, lexical_search, line_dedup, quality
from tests.llm.corpus import generate_text

TEXTS = st.lists(st.text("aA1é. \n", max_size=40), min_size=1, max_size=4)
MINHASH = line_dedup.MinHash()


def terms(cut, texts: list[str]) -> list[Counter]:
    chunks = [chunk.to_pylist() for chunk in cut(pa.array(texts))]
    return [
        Counter(term for chunk_terms in doc_chunks for term in chunk_terms)
        for doc_chunks in zip(*chunks)
    ]


def postings(texts: list[str] | pa.Array) -> list[list]:
    columns = lexical_search._build_postings(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    return [column.tolist() for column in columns]


def encode_lines(texts: list[str]) -> list[bytes]:
    return [f"x{text}".encode() for text in texts]


@pytest.mark.parametrize(
    "module, size, work",
    [
        (
            language_models,
            "_PIECE_BYTES",
            partial(terms, partial(language_models._iter_byte_windows, order=3)),
        ),
        (
            language_models,
            "_PIECE_BYTES",
            partial(terms, language_models._tokenize_with_end_marker),
        ),
        (
            quality,
            "_PIECE_BYTES",
            lambda texts: quality.extract_ngram_sets(pa.array(texts), 2**20).to_lists(),
        ),
        (
            line_dedup,
            "_CHARACTERS_AT_ONCE",
            lambda texts: MINHASH.shingle_sets(encode_lines(texts)).to_lists(),
        ),
        (
            line_dedup,
            "_CHARACTERS_AT_ONCE",
            lambda texts: bytes(
                MINHASH.band_keys(encode_lines(texts), MINHASH.donors())
            ),
        ),
        (lexical_search, "_PIECE_BYTES", postings),
    ],
    ids=["windows", "words", "n-grams", "shingles", "bands", "postings"],
)
@given(texts=TEXTS, piece=st.integers(1, 9))
@settings(deadline=None)
def test_result_is_independent_of_chunk_size(module, size, work, texts, piece):
    unchunked = work(texts)
    with patch.object(module, size, piece):
        assert work(texts) == unchunked


@pytest.fixture(scope="module")
def hundred_megabytes() -> pa.Array:
    base_text = generate_text(1, 100_000) + " "
    return pa.array([base_text * (1 + 10**8 // len(base_text.encode()))])


@pytest.mark.parametrize(
    "work, megabytes",
    [
        (lambda text: deque(language_models._iter_byte_windows(text, 5), 0), 300),
        (lambda text: deque(language_models._tokenize_with_end_marker(text), 0), 50),
        (lambda text: quality.extract_ngram_sets(text, 2**20), 100),
        (
            lambda text: MINHASH.band_keys(
                text.cast(pa.binary()).to_pylist(), MINHASH.donors()
            ),
            400,
        ),
        (lambda text: MINHASH.shingle_sets(text.cast(pa.binary()).to_pylist()), 400),
        (postings, 200),
    ],
    ids=["windows", "words", "n-grams", "bands", "shingles", "postings"],
)
def test_100mb_text_stays_within_memory_budget(hundred_megabytes, work, megabytes):
    tracemalloc.start()
    try:
        work(hundred_megabytes)
        assert tracemalloc.get_traced_memory()[1] < megabytes * 10**6
    finally:
        tracemalloc.stop()

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm.arrays import Ragged, iter_sorted_groups, rebatch_by_text_size
from spendcast.llm.tokens import Words, ngram_hashes
from tests.llm.corpus import ngrams, split_words

TEXTS = st.lists(st.text("ab\x00é\xa0 \t\n\x0b\x0c\r\x08\x0e", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    decoded_words = words.by_text(
        [word.tobytes().decode() for word in words.spellings()]
    )
    assert list(decoded_words) == [split_words(text) for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_preserve_intersection_sizes(texts, ngram_size):
    hash_sets = [
        set(row)
        for row in ngram_hashes(
            Words(pa.array(texts, pa.string())).hashes(), ngram_size
        ).distinct()
    ]
    ngram_sets = [ngrams(split_words(text), ngram_size) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in ngram_sets for b in ngram_sets
    ]


@given(st.lists(st.lists(st.integers(-3, 3), max_size=5), max_size=5))
@settings(deadline=None)
def test_ragged_sums_and_distinct_are_row_wise(rows):
    ragged = Ragged.of_lists(pa.array(rows, pa.list_(pa.int64())))
    assert ragged.sums().tolist() == [sum(row) for row in rows]
    assert ragged.distinct().to_lists().to_pylist() == [
        sorted(set(row)) for row in rows
    ]


def test_rebatching_does_not_split_texts():
    texts = ["a" * size for size in (10, 0, 5000, 300, 300, 300, 300)]
    batches = list(
        rebatch_by_text_size([pa.record_batch({"text": texts})], max_bytes=1000)
    )
    assert (
        len(batches) > 2
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


def test_sorted_groups_can_span_batches():
    batches = [
        pa.record_batch({"key": np.array(keys, dtype=int)})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, "key")
    ] == [[1], [2, 2, 2], [3]]

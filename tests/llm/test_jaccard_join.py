from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm.arrays import Ragged
from spendcast.llm.jaccard_join import jaccard_join
from spendcast.llm.set_trie import SetTrie
from tests.llm.corpus import (
    apply_random_edits,
    ngrams,
    generate_text,
    find_similar_pairs,
    label_connected_components,
    table,
    split_words,
)

TEMPLATE = generate_text(0, 120)
STORY = generate_text(1, 400).split()
LONG = generate_text(2, 20_000)
ROWS = [
    *(
        (doc_id, apply_random_edits(TEMPLATE, doc_id, doc_id % 4))
        for doc_id in range(100, 180)
    ),
    *((300 - step, " ".join(STORY[8 * step : 8 * step + 100])) for step in range(30)),
    *((400 + i, f"{TEMPLATE} {generate_text(50 + i, 10 * i)}") for i in range(8)),
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two Words"),
    (5, "two\t\twords "),
    (6, "words two"),
    (7, "É"),
    (8, "é"),
    # Documents 9 and 10 share 4 of 5 shingles, exactly at the threshold; 11 and 12 share only 3 of 4.
    (9, "a b c d e f g h"),
    (10, "a b c d e f g h i"),
    (11, "j k l m n o p"),
    (12, "j k l m n o p q"),
    (13, LONG),
    (-14, apply_random_edits(LONG, 1, 100)),
]


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=12),
    st.sampled_from([30, 50, 80, 100]),
)
@settings(deadline=None, max_examples=200)
def test_trie_finds_each_similar_pair_once(sets, percent):
    rows = np.arange(len(sets))
    num_indexed = len(sets) - 1
    sorted_sets = Ragged.of_lists(pa.array([sorted(members) for members in sets]))
    matches = SetTrie(sorted_sets, sorted_sets.lengths, num_indexed).similar(
        rows, Fraction(percent, 100), groups=rows
    )
    pairs = sorted(
        (row, neighbor) for row, neighbors in matches for neighbor in neighbors
    )
    assert pairs == find_similar_pairs(dict(enumerate(sets)), percent)


@pytest.mark.parametrize(
    "width, percent, block_weight", [(5, 80, 2000), (2, 55, 2**25)]
)
def test_components_and_degrees_match_brute_force(spark, width, percent, block_weight):
    shingles = {doc_id: ngrams(split_words(text), width) for doc_id, text in ROWS}
    edges = find_similar_pairs(shingles, percent)
    components = label_connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    docs_df = table(spark, [*ROWS, ROWS[1], (None, TEMPLATE)])
    result_df = jaccard_join(
        docs_df, width, percent / 100, count_links=True, block_weight=block_weight
    ).drop("text_hash")
    expected = [
        (
            key,
            1 + (key == ROWS[1][0]),
            len(shingles[key]),
            components[key],
            degrees[key],
        )
        for key in sorted(shingles)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(table(spark, ROWS), threshold=0)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [])).collect() == []

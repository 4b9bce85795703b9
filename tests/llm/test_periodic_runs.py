import random
import re
import time
import tracemalloc
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm import periodic_runs, queries, suffixes
from spendcast.llm.periodic_runs import Periodicity, find_runs, longest_run
from spendcast.llm.suffixes import (
    PositionSet,
    find_maximal_repetitions,
    find_seed_suffix_pairs,
    build_suffix_array,
)
from spendcast.sources.tables import read_table
from tests.llm.corpus import generate_text, table
from tests.support import executed_plan

# Repeating short patterns a few times each produces many nested and overlapping runs.
REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 5)), max_size=6
).map(
    lambda parts: [symbol for pattern, repeats in parts for symbol in pattern * repeats]
)


def brute_force_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) for each run by trying every period and keeping the smallest."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_result(doc_id: int | None, text: str | None, *bounds: int) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_runs(words, *bounds)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return doc_id, len(words), len(dropped_positions), runs, collapsed_text


@given(REPETITIVE_SEQUENCES)
def test_suffix_array_is_sorted(symbols):
    terminated = [*symbols, -1]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@given(REPETITIVE_SEQUENCES, st.integers(1, 3), st.integers(1, 6))
@settings(max_examples=400, deadline=None)
def test_finds_each_run_exactly_once(symbols, repeats, min_overlap):
    expected = [
        run
        for run in brute_force_runs(symbols * repeats, 2, 2)
        if run[1] - run[2] >= min_overlap
    ]
    assert [
        *map(
            tuple,
            find_maximal_repetitions(
                np.array([*symbols * repeats, -1]), min_overlap
            ).tolist(),
        )
    ] == expected


@given(st.lists(REPETITIVE_SEQUENCES, min_size=1, max_size=3), st.integers(1, 9))
@settings(max_examples=200, deadline=None)
def test_matches_brute_force_for_any_split_and_sort_chunk_size(sequences, chunk_size):
    texts = [
        " ".join("aé"[: 1 + symbol % 2] * (1 + symbol) for symbol in symbols)
        for symbols in sequences
    ]
    with patch.object(periodic_runs, "_PIECE_BYTES", chunk_size), patch.object(
        suffixes, "_SUFFIXES_AT_ONCE", chunk_size
    ):
        results = pa.table(
            periodic_runs._collapse_runs(pa.array(texts), Periodicity(3, 2))
        ).to_pylist()
    for text, row in zip(texts, results, strict=True):
        runs = [tuple(run.values()) for run in row["runs"]]
        assert (
            0,
            row["n_words"],
            row["n_dropped"],
            runs,
            row["text"].decode(),
        ) == brute_force_result(0, text, 3, 2)


def test_seed_pairs_include_only_start_positions_of_repeated_passage():
    left_starts, right_starts, _ = find_seed_suffix_pairs(
        np.array([*range(1000)] * 4 + [-1]), at_least=5
    )
    assert {*left_starts, *right_starts} == {0, 1000, 2000, 3000}


@pytest.mark.parametrize("period, times", [(1_000_000, 1), (250_000, 4), (1000, 1000)])
def test_long_text_stays_within_memory_budget(period, times):
    text = pa.array(["".join(f"w{i} " for i in range(period)) * times])
    tracemalloc.start()
    try:
        result = periodic_runs._collapse_runs(text, Periodicity())
        assert tracemalloc.get_traced_memory()[1] < text.nbytes + 50 * period * times
    finally:
        tracemalloc.stop()
    assert result["n_dropped"].tolist() == [period * (times - 1)]


def test_large_position_set_returns_predecessor_and_successor_on_add():
    first, *remaining = random.Random(0).sample(range(4000), 4000)
    positions, seen = PositionSet(first), {first}
    for position in remaining:
        predecessor = next(
            (candidate for candidate in range(position, -1, -1) if candidate in seen),
            -1,
        )
        successor = next(
            (candidate for candidate in range(position, 4000) if candidate in seen), -1
        )
        assert positions.add(position) == (predecessor, successor)
        seen.add(position)
    assert list(positions) == list(range(4000))


@pytest.mark.parametrize(
    "word, times, run_count", [([0], 200_000, 1), ([0] * 399 + [1], 500, 501)]
)
def test_highly_repetitive_input_takes_near_linear_time(word, times, run_count):
    start_time = time.process_time()
    assert len(find_maximal_repetitions(np.array([*word * times, -1]))) == run_count
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("bounds", [(6, 4), (2, 2), (12, 3)])
def test_returns_runs_and_collapsed_text_for_every_row(spark, bounds):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        # Two rows one word below the default minimum (runs must not span rows), then one exactly at the minimum.
        *[(4, "a a a a a")] * 2,
        (None, "a a\ta\na\x0ba  a"),
        (5, "a A a a a a é é é é é é\xa0é"),
        (6, "x y x y x y x"),
        (7, "go " + "ha ha ha ha ha ha ho " * 4 + "ha ha stop"),
        (8, "a b a b a b a b b b b b b"),
        (
            9,
            f"{generate_text(1, 300)} {(generate_text(2, 70) + ' ') * 5}{generate_text(3, 300)}",
        ),
    ]
    result_df = find_runs(table(spark, rows).coalesce(1), Periodicity(*bounds))
    assert [tuple(row) for row in result_df.collect()] == [
        brute_force_result(*row, *bounds) for row in rows
    ]


def test_finds_run_with_very_long_period(spark):
    passage = " ".join(f"w{i}" for i in range(60_000))
    (row,) = find_runs(
        table(spark, [(1, f"first {f'{passage} ' * 4}w0 last")])
    ).collect()
    assert (row.runs, row.text) == ([(1, 240_001, 60_000)], f"first {passage} last")


def test_longest_run_breaks_ties_by_earliest_start(spark):
    rows = [(1, "a " * 6 + "b c " * 4 + "d " * 8), (2, "a b")]
    assert [
        row[0] for row in find_runs(table(spark, rows)).select(longest_run()).collect()
    ] == [(6, 8, 2), None]


def test_sample_documents_match_brute_force_without_shuffle(spark, sample_dir):
    result_df = queries.collapsed_runs(spark, sample_dir)
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_result(*row) for row in docs
    )
    assert "Exchange" not in executed_plan(result_df).toString()


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert find_runs(table(spark, [])).collect() == []
    assert find_runs(table(spark, [(1, None)])).collect() == [(1, 0, 0, [], "")]
    with pytest.raises(ValueError, match="at least 2"):
        Periodicity(min_repeats=1)

import random

import numpy as np
import pytest

from spendcast.llm import line_dedup, templated_lines
from spendcast.llm.line_dedup import MinHash, dedup_lines
from tests.llm.corpus import (
    apply_random_edits,
    ngrams,
    generate_text,
    find_similar_pairs,
    label_connected_components,
    table,
)

BANNER = generate_text(0, 45)
LONG = generate_text(1, 30_000)
ROWS = [
    *(
        (
            n,
            f"{apply_random_edits(BANNER, n, n % 6)}\n{generate_text(100 + n, 12)}\n\nAccept all",
        )
        for n in range(10, 70)
    ),
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "ab\n  ab\r\nabc\nab"),
    # The first two lines share 4 of 5 shingles (at the threshold); the last two share 4 of 6 (below it).
    (5, "αβγδεζηθ\nαβγδεζηθι\n01234567\n0123456789"),
    (6, LONG),
    (7, f"own line\n{apply_random_edits(LONG, 1, 20)}"),
    (8, "twice the same row"),
    (8, "twice the same row"),
    (None, "no id"),
]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    docs = {
        doc_id: (text or "").split("\n") for doc_id, text in rows if doc_id is not None
    }
    shingles = {
        (doc_id, n): ngrams(line.strip(), 5)
        for doc_id, lines in docs.items()
        for n, line in enumerate(lines)
    }
    components = label_connected_components(shingles, find_similar_pairs(shingles))

    def build_expected_row(doc_id: int) -> tuple:
        lines = docs[doc_id]
        removed = [
            line_no
            for line_no in range(len(lines))
            if components[doc_id, line_no] != (doc_id, line_no)
        ]
        text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        return doc_id, text, 0 if lines == [""] else len(lines), removed

    return sorted(
        build_expected_row(doc_id) for doc_id, _ in rows if doc_id is not None
    )


@pytest.mark.parametrize("block_weight", [2**25, 1500])
def test_keeps_first_line_of_each_component(spark, block_weight):
    result = sorted(
        map(tuple, dedup_lines(table(spark, ROWS), block_weight=block_weight).collect())
    )
    assert result == brute_force_dedup(ROWS)
    assert [row[3] for row in result[3:7]] == [[1, 3], [1], [], [1]]


def make_templated_docs(
    num_docs: int, member_digits: int, reference_digits: int
) -> list[tuple]:
    rng = random.Random(num_docs)
    return [
        (
            doc_id,
            f"This entry was posted in the general news section by member {rng.randrange(10**member_digits):06} "
            f"and has reference {rng.randrange(10**reference_digits):08}.",
        )
        for doc_id in range(num_docs)
    ]


@pytest.mark.parametrize("largest_screened", [4096, 3])
def test_templated_line_filter_has_no_false_negatives(
    spark, monkeypatch, largest_screened
):
    monkeypatch.setattr(templated_lines, "_LARGEST_SCREENED", largest_screened)
    monkeypatch.setattr(templated_lines, "_ENTRIES_AT_ONCE", 500)
    monkeypatch.setattr(templated_lines, "_OVERCROWDED_FROM", 64)
    rows = make_templated_docs(700, 4, 5)
    rows += [(1000 + doc_id, f"{text[:-3]}xx") for doc_id, text in rows[:50]]
    expected = brute_force_dedup(rows)
    assert 100 < sum(bool(row[3]) for row in expected) < 500
    assert (
        sorted(map(tuple, dedup_lines(table(spark, rows), MinHash(bands=30)).collect()))
        == expected
    )


def test_prunes_most_templated_lines_before_verification(spark, monkeypatch):
    key_counts = []
    original_blocks = line_dedup.Blocks
    monkeypatch.setattr(
        line_dedup,
        "Blocks",
        lambda keys_df, *args: key_counts.append(keys_df.count())
        or original_blocks(keys_df, *args),
    )
    assert (
        dedup_lines(table(spark, make_templated_docs(20_000, 6, 8)))
        .where("text <> ''")
        .count()
        > 19_500
    )
    assert key_counts[0] < 0.02 * 20_000 * MinHash().bands


def test_skips_verification_for_lines_sharing_only_frequent_words(spark, monkeypatch):
    # Synthetic data: lines of shuffled words from a small vocabulary, plus near-duplicates of some of them.
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(30)]
    rows = [(doc_id, " ".join(rng.sample(words, 28))) for doc_id in range(600)]
    rows += [(1000 + doc_id, f"{text} more") for doc_id, text in rows[:20]]
    candidate_counts = []
    original_blocks = line_dedup.Blocks

    def blocks_spy(keys_df, *args):
        candidate_counts.append(keys_df.select("id").distinct().count())
        return original_blocks(keys_df, *args)

    monkeypatch.setattr(line_dedup, "Blocks", blocks_spy)
    assert sorted(
        map(tuple, dedup_lines(table(spark, rows)).collect())
    ) == brute_force_dedup(rows)
    assert candidate_counts == [40]


def test_unique_lines_are_not_exploded_into_rows(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        (doc_id, "\n".join(rng.randbytes(20).hex() for _ in range(20)))
        for doc_id in range(200)
    ]
    rows += [
        (1000 + doc_id, f"{text[:40]}\n\n{text[41:80]}!") for doc_id, text in rows[:10]
    ]
    row_counts = []
    original_occurrences = line_dedup._occurrences

    def occurrences_spy(*dfs):
        row_counts.append((occurrences_df := original_occurrences(*dfs)).count())
        return occurrences_df

    monkeypatch.setattr(line_dedup, "_occurrences", occurrences_spy)
    removed = {
        row.doc_id: row.removed for row in dedup_lines(table(spark, rows)).collect()
    }
    assert removed == {doc_id: [0, 2] if doc_id >= 1000 else [] for doc_id, _ in rows}
    assert 40 <= row_counts[0] < 400


@pytest.mark.parametrize("length", [13, 94, 904])
def test_lsh_bands_have_high_recall_at_threshold_and_few_false_positives(length):
    minhash = MinHash()
    rng = np.random.default_rng(length)
    lines = [rng.integers(33, 127, 2 * length, np.uint8).tobytes() for _ in range(1000)]
    shift = (length - 4) // 9
    donors = minhash.donors()
    keys = [
        minhash.band_keys([line[offset : offset + length] for line in lines], donors)
        for offset in (0, shift, 8 * shift)
    ]
    assert (keys[0] == keys[1]).any(axis=1).mean() >= 0.99
    assert (keys[0] == keys[2]).any(axis=1).mean() <= 0.01


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []

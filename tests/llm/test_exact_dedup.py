from collections import Counter

import pytest

from spendcast.llm.exact_dedup import (
    BASE,
    MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import generate_text, table

LONG_TEXT = generate_text(0, 30_000)
ROWS = [
    *((doc_id, "a large group of copies") for doc_id in range(100, 300)),
    *((doc_id, f"same length {doc_id % 5}") for doc_id in range(20, 32)),
    (1, None),
    (2, ""),
    (3, " "),
    (4, "Case"),
    (5, "case"),
    (6, f"{LONG_TEXT}é"),
    (7, f"{LONG_TEXT}é"),
    (8, f"{LONG_TEXT}ë"),
    (9, "repeated row"),
    (9, "repeated row"),
    (9, "same id, other text"),
    (None, "no id"),
]


def polynomial_hash(text: str, modulus: int) -> int:
    value = 0
    for byte in reversed(text.encode()):
        value = (value * BASE + byte) % modulus
    return value


@pytest.mark.parametrize(
    "chunk_bytes, modulus", [(2**16, MODULUS), (7, MODULUS), (1000, 2)]
)
def test_groups_are_exact_regardless_of_chunk_size_and_hash_collisions(
    spark, chunk_bytes, modulus
):
    doc_counts = Counter(
        (doc_id, text or "") for doc_id, text in ROWS if doc_id is not None
    )

    def build_expected_row(doc_id: int, text: str) -> tuple:
        group_ids = [
            other_id for other_id, other_text in doc_counts if other_text == text
        ]
        stats = (
            doc_counts[doc_id, text],
            len(text.encode()),
            polynomial_hash(text, modulus),
        )
        return doc_id, *stats, max(group_ids), len(group_ids), doc_id == max(group_ids)

    result_df = find_exact_duplicates(table(spark, ROWS), chunk_bytes, modulus).drop(
        "text_hash"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        build_expected_row(*doc) for doc in doc_counts
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = table(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        9,
        27,
        28,
        29,
        30,
        31,
        299,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendcast.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import generate_text, table, split_words

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
MIX = MixConfig(weights=(5, 2, 1), volume=1.5)
# Sources are listed in code point order, so their weights are 5, 2, 1, 5, 2 and 1.
WORD_COUNTS_BY_SOURCE = {
    "B": 1000,
    "a": 3000,
    "hot": 6000,
    "silent": 0,
    "é": 500,
    None: 5500,
}
DOCS = [
    *(
        (f"{source}{i}", 20, source)
        for source, n_words in WORD_COUNTS_BY_SOURCE.items()
        for i in range(n_words // 20)
    ),
    ("blank", 0, "silent"),
]
ROWS = [
    (doc_id, generate_text(seed, n_words), source)
    for doc_id, (seed, n_words, source) in enumerate(DOCS)
]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(table(spark, ROWS, SOURCE_DOCS_SCHEMA), MIX).collect()


def test_redistributes_excess_budget_from_capped_sources(plan):
    # Of the 24,000-word budget, three capped sources use 9,000; the two with weight 1 split the remainder equally.
    targets = {"B": 2000, "a": 6000, "hot": 7500, "silent": 0, "é": 1000, None: 7500}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan} == WORD_COUNTS_BY_SOURCE
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan if row.source == source) - target) <= 10
        )


def test_allocates_full_epochs_before_partial_epoch(plan):
    assert {row.copies for row in plan if row.source == "hot"} == {1, 2}
    assert {row.copies for row in plan if row.source == "a"} == {2}


def test_mixed_rows_match_plan_regardless_of_partitioning(spark, plan):
    docs_df = table(spark, ROWS[::-1], SOURCE_DOCS_SCHEMA).repartition(3, "doc_id")
    mixed_df = mix_sources(docs_df, MIX)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        row.doc_id: row.copies for row in plan if row.copies
    }


def test_higher_weight_documents_are_sampled_more_often(spark):
    docs_df = table(
        spark,
        [(i, "word", "web" if i < 9000 else "other") for i in range(10_000)],
        SOURCE_DOCS_SCHEMA,
    )
    quality = F.array(F.lit(1.0), F.lit(3.0), F.lit(None))[F.col("doc_id") % 3]
    sampled = [
        row
        for row in plan_mix(
            docs_df, MixConfig({"web": 1}, volume=0.1), quality
        ).collect()
        if row.taken
    ]
    assert len(sampled) == 1000 and {row.source for row in sampled} == {"web"}
    low_rate, high_rate, null_rate = (
        sum(row.doc_id % 3 == group for row in sampled) / 3000 for group in range(3)
    )
    assert null_rate == 0 and high_rate == pytest.approx(
        1 - (1 - low_rate) ** 3, abs=0.04
    )


def test_sampling_matches_sort_and_cumulative_sum_reference(spark):
    rows = [
        (n, generate_text(n, 1 + n % 37), "abbccc"[n % 6], 0.5 + n % 5)
        for n in range(600)
    ]
    docs_df = table(spark, rows, f"{SOURCE_DOCS_SCHEMA}, grade double")
    config = MixConfig({"a": 1, "b": 3, "c": 1}, volume=0.9, seed=7)
    hashes = dict(
        docs_df.select(
            "doc_id", F.xxhash64(F.lit(config.seed), "doc_id", "text")
        ).collect()
    )
    sizes = {doc_id: len(split_words(text)) for doc_id, text, _, _ in rows}
    sort_keys = {
        doc_id: -math.log(hashes[doc_id] % 2**64 / 2**64) / grade
        for doc_id, _, _, grade in rows
    }

    expected = {}
    for source, weight in config.weights.items():
        sorted_ids = sorted(
            (row[0] for row in rows if row[2] == source), key=sort_keys.get
        )
        epochs, remainder = divmod(
            config.volume * sum(sizes.values()) * weight / 5,
            sum(map(sizes.get, sorted_ids)),
        )
        cutoff = min(
            range(len(sorted_ids) + 1),
            key=lambda n: abs(sum(map(sizes.get, sorted_ids[:n])) - remainder),
        )
        expected |= {
            doc_id: sizes[doc_id] * (epochs + (rank < cutoff))
            for rank, doc_id in enumerate(sorted_ids)
        }
    assert (
        dict(
            plan_mix(docs_df, config, F.col("grade"))
            .select("doc_id", "taken")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_rejects_negative_weights(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (None, "x\xa0y\x0bz", None),
        (3, generate_text(3, 80_000), "a"),
    ]
    rows += [(4, "x", "b")] * 2
    plan = plan_mix(
        table(spark, rows, SOURCE_DOCS_SCHEMA), MixConfig(volume=5)
    ).collect()
    expected = Counter(
        (doc_id, len(split_words(text)), 2 * len(split_words(text)))
        for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size, row.taken) for row in plan) == expected
    assert plan_mix(table(spark, [], SOURCE_DOCS_SCHEMA), MIX).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        MixConfig(weights=(1, -1))

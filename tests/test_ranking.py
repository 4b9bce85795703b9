"""Test row positions, running totals, quantiles, folds and ROC AUC against pure-Python references."""

import math
import random
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendcast.operators import folds, metrics, ranking, segments
from spendcast.sources.tables import create_small_df
from tests.support import collect_as_dicts, pairwise_auc

GROUPS = st.sampled_from(["plain", 'quote" and slash\\', "café"])


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(GROUPS, st.floats(allow_nan=False), st.integers(-9, 9)), min_size=30
    )
)
def test_running_totals_follow_sort_order(spark, records):
    rows = [
        (group, score, row_id, amount)
        for row_id, (group, score, amount) in enumerate(records)
    ]
    df = create_small_df(spark, rows, "group string, score double, id int, amount int")
    result_df = ranking.with_running_totals(
        df, [-F.col("score"), "id"], {"sum": F.col("amount")}, ["group"]
    )

    expected, totals = {}, Counter()
    for group, _, row_id, amount in sorted(rows, key=lambda row: (-row[1], row[2])):
        totals[group] += amount
        expected[row_id] = totals[group]
    assert {row.id: (row.sum, row.sum_total) for row in result_df.collect()} == {
        row_id: (expected[row_id], totals[group]) for group, _, row_id, _ in rows
    }


def test_skewed_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 16)
    df = session.range(60_000).select(
        "id",
        F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("key"),
        F.lit(date(2023, 1, 1)).alias("day"),
    )
    ranked_rows = (
        ranking.with_position(df, ["key", "day", "id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in ranked_rows).values()) < 60_000 / 6
    assert [
        row.position for row in sorted(ranked_rows, key=lambda row: (row.key, row.id))
    ] == list(range(1, 60_001))


@pytest.mark.parametrize("about_rows", [0, 10**12])
def test_inaccurate_row_count_estimate_does_not_affect_positions(spark, about_rows):
    ranked_df = ranking.with_position(
        spark.range(500), [-F.col("id")], about_rows=about_rows
    )
    assert sorted(map(tuple, ranked_df.collect())) == [
        (row_id, 500 - row_id, 500) for row_id in range(500)
    ]


@pytest.mark.parametrize("values", [[], [4], [2, 1, 2], [0] * 40 + list(range(-5, 18))])
def test_exact_quantiles(spark, values):
    df = create_small_df(
        spark, [(value, -value) for value in values], "up int, down int"
    )
    quantiles = ranking.exact_quantiles(df, ["up", "down"], 10)
    for column, sorted_values in {
        "up": sorted(values),
        "down": sorted(-value for value in values),
    }.items():
        assert quantiles[column] == [
            sorted_values[math.ceil(len(values) * k / 10) - 1]
            for k in range(1, 10)
            if values
        ]


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_by_handles_small_and_large_n(spark, count):
    df = spark.range(3000).select(
        F.col("id").alias("customer_id"), (F.col("id") % 2).alias("run")
    )
    top_df = (
        segments.top_n_by(df, F.col("customer_id") % 7, count, ["run"])
        .where("run = 1")
        .orderBy("position")
    )
    assert [row.customer_id for row in top_df.collect()] == sorted(
        range(1, 3000, 2), key=lambda n: -(n % 7)
    )[:count]


@pytest.mark.parametrize(
    ("customers", "expected"), [(3, [0, 1, 2]), (7, [0, 0, 1, 1, 2, 3, 4])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, customers, expected):
    folds_df = folds.with_folds(spark.range(customers).toDF("customer_id"))
    assert [row.fold for row in sorted(folds_df.collect())] == expected


@pytest.mark.parametrize("leading", [0, 1])
def test_stratified_folds_assign_remainders_round_robin_across_classes(spark, leading):
    rows = list(enumerate([leading] + [1 - leading] * 9 + [leading] * 6))
    folds_df = folds.with_stratified_folds(
        create_small_df(spark, rows, "customer_id int, holdout_active int")
    )
    sizes = Counter((row.holdout_active, row.fold) for row in folds_df.collect())
    assert [sizes[leading, fold] for fold in range(5)] == [2, 2, 1, 1, 1]
    assert [sizes[1 - leading, fold] for fold in range(5)] == [2, 1, 2, 2, 2]


@pytest.fixture(scope="module")
def scored_groups(spark):
    """Return four groups: uniform scores, heavily tied scores, scores in a single bin, and a single class."""
    rng, rows = random.Random(3), []
    for _ in range(400):
        prob = rng.random()
        active = rng.random() < prob
        rows += [
            ("spread", prob, active),
            ("tied", round(prob, 1), active),
            ("crowded", prob * 1e-9, active),
        ]
    return create_small_df(
        spark,
        [*rows, ("one class", 0.5, True)],
        "group string, chance double, active boolean",
    )


@pytest.mark.parametrize(
    ("measure", "tolerance"),
    [(metrics.roc_auc, 1e-12), (metrics.approx_roc_auc, 0.002)],
)
def test_roc_auc_matches_pairwise_auc(scored_groups, measure, tolerance):
    aucs = dict(
        measure(scored_groups, F.col("chance"), F.col("active"), ["group"])
        .select("group", "auc")
        .collect()
    )
    rows = collect_as_dicts(scored_groups)
    assert aucs.pop("one class") is None
    for group in ("spread", "tied", "crowded"):
        expected = pairwise_auc(
            [row for row in rows if row["group"] == group], "chance", "active"
        )
        assert aucs[group] == pytest.approx(expected, abs=tolerance)

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from spendcast.operators.sketches import heavy_customers
from spendcast.plans import (
    customers,
    customers_sql,
    features,
    monitoring,
    monitoring_sql,
)
from spendcast.schema import FEATURES
from tests.support import run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_are_within_tolerance_and_purchase_counts_exact(
    spark, data_dir
):
    estimated = sorted(customers.approx_active_customers(spark, data_dir).collect())
    _, exact = run_sql(customers_sql.EXACT_ACTIVE_CUSTOMERS, data_dir)
    assert estimated == [
        (day, purchase_count, pytest.approx(active_count, rel=0.05, abs=2))
        for day, purchase_count, active_count in sorted(exact)
    ]


def test_window_without_purchases_has_no_active_customers(spark, awkward_dir):
    daily_counts = customers.approx_active_customers(
        spark, awkward_dir, window_days=7
    ).collect()
    assert {
        row.active_customers for row in daily_counts if row.purchase_count == 0
    } == {0}


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    training_rows = features.training_table(spark, data_dir).collect()
    sorted_values = {
        name: sorted(row[name] for row in training_rows) for name in FEATURES
    }
    estimates = features.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == (28 if training_rows else 0)
    rank_tolerance = 0.001 * len(training_rows) + 1
    for name, pct, estimate in estimates:
        min_rank = bisect_left(sorted_values[name], estimate) + 1
        max_rank = bisect_right(sorted_values[name], estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= len(training_rows) * pct / 100
            <= max_rank + rank_tolerance
        )


def test_approx_auc_is_within_tolerance(spark, data_dir):
    _, exact = run_sql(monitoring_sql.PURCHASE_AUC, data_dir)
    estimated = sorted(monitoring.approx_purchase_auc(spark, data_dir).collect())
    assert estimated == [
        (*counts, pytest.approx(auc, abs=0.002)) for *counts, auc in sorted(exact)
    ]


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    row_id = F.col("id")
    customer_id = (
        F.when(row_id % 499 == 0, -1)
        .when(row_id < 300, -2)
        .when(row_id % 1001 == 1, -3)
        .otherwise(row_id)
    )
    purchases_df = spark.range(0, 100_000, numPartitions=7).select(
        customer_id.alias("customer_id")
    )
    assert sorted(heavy_customers(purchases_df, 0.002).collect()) == [
        (-2, 299, 100_000),
        (-1, 201, 100_000),
    ]

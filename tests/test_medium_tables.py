"""Tests for tables that fit in one task but are too large to scan as row objects at every tree level."""

from pyspark.sql import functions as F

from spendcast.models import boosting, tuning
from spendcast.models.boosting import Boosting
from spendcast.models.targets import SPEND
from tests.support import assert_tree_covers_consistent


def test_single_task_tuning_uses_binned_rows(spark, monkeypatch):
    row_id = F.col("id")
    amount = (F.col("id") % 97).cast("double")
    columns = {"recency": -(row_id % 300).cast("double"), "frequency": 1 + row_id % 3}
    columns |= {
        "amount_sum": amount,
        "amount_mean": amount,
        "holdout_active": (row_id % 300 < 90).cast("int"),
    }
    customers_df = spark.range(120_000).withColumns({"customer_id": row_id, **columns})
    customers_df = customers_df.withColumn(
        "holdout_spend", 5.0 * F.col("holdout_active")
    )
    monkeypatch.delattr(boosting, "GBTRegressor")

    validation = tuning.CrossValidation((0.1, 0.5), folds=2)
    (tuned,) = tuning.tune_models(
        customers_df, Boosting(trees=2, depth=2), validation, targets=[SPEND]
    )
    assert [fit.score for fit in tuned.fits] == [0] * 4
    assert_tree_covers_consistent(tuned.model, 120_000)

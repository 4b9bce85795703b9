import random
from statistics import fmean

import pytest

from spendcast.models.ranges import with_spend_intervals
from spendcast.sources.tables import create_small_df

SCORED_SCHEMA = "pred_spend double, holdout_spend double"


def test_ties_use_lower_band_and_small_or_empty_bands_have_null_intervals(spark):
    calibration_rows = [
        *((1.0, 1.0 + residual) for residual in range(-19, 20)),
        *[(5.0, 7.0)] * 18,
    ]
    predictions_df = create_small_df(
        spark, [(0.0,), (1.0,), (5.0,), (6.0,)], "pred_spend double"
    )
    assert sorted(
        with_spend_intervals(
            predictions_df, create_small_df(spark, calibration_rows, SCORED_SCHEMA)
        ).collect()
    ) == [
        (0.0, 0, 39, -18.0, 18.0),
        (1.0, 0, 39, -17.0, 19.0),
        (5.0, 6, 18, None, None),
        (6.0, 9, 0, None, None),
    ]


def test_intervals_widen_with_residuals_and_reach_nominal_coverage_on_unseen_data(
    spark,
):
    rng = random.Random(0)
    samples = [
        (pred_spend := rng.uniform(1, 100), pred_spend * rng.expovariate(1))
        for _ in range(8000)
    ]
    calibration_df, test_df = (
        create_small_df(spark, split, SCORED_SCHEMA)
        for split in (samples[:4000], samples[4000:])
    )
    rows = with_spend_intervals(
        test_df, calibration_df, miss_per_side=0.1, bands=4
    ).collect()
    assert fmean(row.holdout_spend < row.low_spend for row in rows) == pytest.approx(
        0.1, abs=0.02
    )
    assert fmean(row.holdout_spend > row.high_spend for row in rows) == pytest.approx(
        0.1, abs=0.02
    )
    width_by_band = {row.band: row.high_spend - row.low_spend for row in rows}
    assert sorted(width_by_band, key=width_by_band.get) == [0, 1, 2, 3]
    with pytest.raises(ValueError, match="at most a half"):
        with_spend_intervals(test_df, calibration_df, miss_per_side=0.9)

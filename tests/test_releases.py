"""Tests for training with custom settings and serving the released models."""

import shutil
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from spendcast import cli
from spendcast.models import promotion, serving
from spendcast.models.boosting import Boosting
from spendcast.models.targets import PURCHASE, SPEND, NotEnoughDataError
from spendcast.models.trees import ModelPair, Node, TreeModel
from spendcast.models.tuning import CrossValidation
from spendcast.plans import (
    end_to_end,
    explanation,
    ingestion,
    inputs,
    ledger,
    scoring,
    streams,
    training,
)
from spendcast.schema import FEATURES
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.purchase_log import MalformedLogError
from tests import datasets
from tests.datasets import LAST_DAY, SMALL_LOG, purchase
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    mean_error,
    pairwise_auc,
    reference_prediction,
)

SMALL_BOOSTING = Boosting(trees=2, depth=2)
FAST_CV = CrossValidation(learning_rates=(0.05, 0.2), folds=2)

# (customer_id, days before LAST_DAY, amount). With a 60-day horizon, day 60 is history and day 59 is holdout.
SALES = [
    *[(1, 60, "10.00"), (1, 59, "4.00")],
    *[(2, 75, "6.00"), (2, 61, "2.00")],
    *[(3, 120, "8.00"), (3, 0, "0.00")],
    *[(4, 119, "1.00")],
    *[(5, 30, "9.00")],
]
SIXTY_DAY_TRAINING = [
    (1, 0.0, 1, 10.0, 10.0, 4.0, 1),
    (2, -1.0, 2, 8.0, 4.0, 0.0, 0),
    (3, -60.0, 1, 8.0, 8.0, 0.0, 1),
    (4, -59.0, 1, 1.0, 1.0, 0.0, 0),
]


def run_command(spark, *args) -> None:
    cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))


@pytest.fixture(scope="module")
def sales_dir(spark, tmp_path_factory):
    rows = [
        purchase(seq, customer_id, LAST_DAY - timedelta(days_ago), amount)
        for seq, (customer_id, days_ago, amount) in enumerate(SALES)
    ]
    return datasets.write_tables(tmp_path_factory.mktemp("sales"), purchases=rows)


@pytest.fixture(scope="module")
def release_dir(spark, tmp_path_factory):
    """Run the CLI on ``SALES`` written as a text log and return the output directory."""
    run_dir = tmp_path_factory.mktemp("run")
    lines = (
        f"{customer_id} {LAST_DAY - timedelta(days_ago):%Y%m%d} 1 {amount}\n"
        for customer_id, days_ago, amount in SALES
    )
    (run_dir / "log.txt").write_text("".join(lines))
    options = "--text-files *.txt --trees 2 --depth 2 --horizon-days 60 --learning-rates 0.05 0.2 --folds 2 --strict"
    thresholds = "--recent-days 60 --unlikely-below 1.0"
    run_command(
        spark,
        "customer_value_run",
        run_dir,
        "--output-dir",
        run_dir / "out",
        *f"{options} {thresholds}".split(),
    )
    return run_dir / "out"


def test_cli_defaults_to_full_size_models():
    args = cli.parse_arguments(["customer_value_run", "data"])
    assert (args.trees, args.depth, args.folds, args.horizon_days) == (100, 6, 5, 90)


def test_run_applies_and_records_its_settings(spark, release_dir):
    version = OutputFolder(spark, release_dir).current()
    assert (
        sorted(row[:-2] for row in version.read("scored_customers").collect())
        == SIXTY_DAY_TRAINING
    )
    assert {row[1:3] for row in version.read("tuning_report").collect()} == {
        (0.05, 0),
        (0.05, 1),
        (0.2, 0),
        (0.2, 1),
    }
    assert {
        row.customer_id
        for row in version.read("segment_lists").where("segment = 'at_risk'").collect()
    } == {1, 2, 4}
    expected = {
        "horizon_days": 60,
        "trees": 2,
        "folds": 2,
        "learning_rates": [0.05, 0.2],
        "recent_days": 60,
    }
    assert serving.read_settings(version).items() >= expected.items()


def test_form_requests_are_scored_using_only_the_release(spark, release_dir, tmp_path):
    requests_dir = datasets.write_tables(
        tmp_path, form_requests=datasets.make_edge_case_tables()["form_requests"]
    )
    run_command(
        spark,
        "score_requests",
        requests_dir,
        "--models-dir",
        release_dir,
        "--save",
        tmp_path / "answers",
    )
    responses_df = spark.read.parquet(str(tmp_path / "answers"))
    rows = collect_as_dicts(
        responses_df.join(inputs.requests(spark, requests_dir), "request_id")
    )
    spend_model, purchase_model = serving.load_release(spark, release_dir).models
    assert {row["status"] for row in rows} == {"ok", "invalid"}
    for row in (row for row in rows if row["status"] == "ok"):
        assert row["spend_text"] == f"${reference_prediction(spend_model, row):,.2f}"
        assert row["prob_text"] == f"{reference_prediction(purchase_model, row):.2%}"
    streamed_df = streams.stream_score_requests(
        spark, requests_dir, models_dir=release_dir
    )
    assert_same_rows(
        streamed_df.collect(), responses_df.select(streamed_df.columns).collect()
    )


def test_end_to_end_run_scores_requests_and_strict_failure_writes_nothing(
    spark, sample_dir, tmp_path
):
    with pytest.raises(MalformedLogError):
        end_to_end.answer_form_from_release(spark, sample_dir, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())
    responses_df = end_to_end.answer_form_from_release(
        spark, sample_dir, tmp_path, settings=SMALL_BOOSTING, validation=FAST_CV
    )
    rows = responses_df.join(
        inputs.requests(spark, sample_dir), "request_id", "full"
    ).collect()
    spend_model = serving.load_release(spark, tmp_path).models.spend
    expected = [
        reference_prediction(spend_model, row) if row.status != "invalid" else None
        for row in rows
    ]
    assert [row.pred_spend for row in rows] == pytest.approx(expected)


def test_scoring_and_explanation_use_release_horizon(spark, sales_dir, release_dir):
    scored_rows = scoring.score_customers(
        spark, sales_dir, models_dir=release_dir
    ).collect()
    assert_same_rows(
        scored_rows,
        OutputFolder(spark, release_dir).current().read("scored_customers").collect(),
    )
    assert explanation.compare_saved_models(spark, sales_dir, release_dir).count() == 2


@pytest.mark.parametrize(
    "missing",
    ["saved_models.parquet", "feature_importance.parquet", "model_kind=purchase"],
)
def test_incomplete_release_is_rejected(spark, release_dir, tmp_path, missing):
    shutil.copytree(
        release_dir, tmp_path / "partial", ignore=shutil.ignore_patterns(missing)
    )
    with pytest.raises(FileNotFoundError, match="lacks"):
        serving.load_release(spark, tmp_path / "partial")


def test_forecast_uses_full_purchase_history(spark, sales_dir, tmp_path):
    forecast_df = end_to_end.retrain_and_forecast(
        spark, sales_dir, tmp_path, SMALL_BOOSTING, FAST_CV, 60, 60, 0.3
    )
    rows = sorted(forecast_df.collect())
    assert [row[1:8] for row in rows] == [
        (1, -59.0, 2, 14.0, 7.0, None, None),
        (2, -61.0, 2, 8.0, 4.0, None, None),
        (3, 0.0, 2, 8.0, 4.0, None, None),
        (4, -119.0, 1, 1.0, 1.0, None, None),
        (5, -30.0, 1, 9.0, 9.0, None, None),
        *SIXTY_DAY_TRAINING,
    ]
    for model in serving.load_release(spark, tmp_path).models:
        assert {row[f"{model.target.kind}_rate"] for row in rows} == {
            model.learning_rate
        }
        predictions = [row[model.target.prediction] for row in rows]
        assert predictions == pytest.approx(
            [reference_prediction(model, row) for row in rows]
        )
    assert [row.at_risk for row in rows] == [
        row.recency > -60 and row.pred_prob < 0.3 for row in rows
    ]
    assert any(row.at_risk for row in rows)


def test_sixty_day_forecast_records_horizon_tuning_settings_and_thresholds(
    spark, sample_dir, tmp_path
):
    rows = end_to_end.sixty_day_forecast(
        spark, sample_dir, tmp_path, SMALL_BOOSTING
    ).collect()
    expected = {
        "horizon_days": 60,
        "learning_rates": [0.05, 0.2],
        "folds": 3,
        "recent_days": 60,
        "unlikely_below": 0.3,
    }
    assert (
        serving.read_settings(OutputFolder(spark, tmp_path).current()).items()
        >= expected.items()
    )
    assert [row.at_risk for row in rows] == [
        row.recency > -60 and row.pred_prob < 0.3 for row in rows
    ]


def test_only_a_better_candidate_is_promoted(spark):
    poor_model = TreeModel(SPEND, 1e6, 0.1, ({0: Node()},))
    perfect_tree = {
        0: Node("recency", -59.5, 1, 2, cover=2),
        1: Node(leaf_value=-1.0),
        2: Node(leaf_value=1.0),
    }
    current_models = ModelPair(
        poor_model, TreeModel(PURCHASE, 0.0, 0.1, (perfect_tree,))
    )
    training_df = datasets.make_synthetic_training_df(spark).withColumn(
        PURCHASE.label, F.expr("int(recency > -60)")
    )
    outcome = promotion.evaluate_challengers(
        current_models, training_df, SMALL_BOOSTING
    )
    spend_result, purchase_result = outcome.contests
    assert purchase_result.current_score == purchase_result.candidate_score == 1
    assert outcome.winners == (spend_result.candidate, current_models.purchase)
    assert spend_result.candidate.trees[0][0].cover == 1200
    with pytest.raises(NotEnoughDataError, match="at least 5"):
        promotion.evaluate_challengers(
            current_models, training_df.limit(4), SMALL_BOOSTING
        )


def test_promotion_report_validates_on_every_fifth_customer(
    spark, sample_dir, tmp_path
):
    report = collect_as_dicts(
        training.promote_retrained_models(
            spark, sample_dir, tmp_path, SMALL_BOOSTING
        ).orderBy("customer_id")
    )
    validation_rows = collect_as_dicts(
        inputs.training(spark, sample_dir)
        .orderBy("customer_id")
        .select("customer_id", *FEATURES)
    )[4::5]
    for model in serving.load_release(spark, tmp_path).models:
        rows = [row for row in report if row["model_kind"] == model.target.kind]
        assert [row["customer_id"] for row in rows] == [
            row["customer_id"] for row in validation_rows
        ]
        for role in ("current", "candidate"):
            pred_col = f"{role}_pred"
            if model.target.is_probability:
                score = pairwise_auc(rows, pred_col, "label")
            else:
                score = -mean_error(rows, pred_col, "label")
            assert fmean(row[f"{role}_score"] for row in rows) == pytest.approx(score)
        for row, features in zip(rows, validation_rows):
            assert row["promoted"] == (row["candidate_score"] > row["current_score"])
            assert (
                row["released_pred"]
                == row["candidate_pred" if row["promoted"] else "current_pred"]
            )
            assert row["released_pred"] == pytest.approx(
                reference_prediction(model, features)
            )


def test_log_exploration_matches_for_raw_text_and_ingested_input(spark, tmp_path):
    (tmp_path / "log.txt").write_text(f"{SMALL_LOG}1 20230230 1 1.00\n")
    ingestion.ingest_purchase_log(spark, tmp_path, tmp_path / "ingested", "log.txt")
    rows_from_text = ledger.explore_purchase_log(
        spark, tmp_path, "log.txt", customers=1
    ).collect()
    assert_same_rows(
        ledger.explore_purchase_log(
            spark, tmp_path / "ingested", customers=1
        ).collect(),
        rows_from_text,
    )
    assert sorted(row.amount for row in rows_from_text if row.section == "daily") == [
        -15,
        15,
        20,
    ]
    assert ledger.explore_purchases(spark, tmp_path / "ingested").first()[:2] == (13, 6)
    for source in ((tmp_path, "log.txt"), (tmp_path / "ingested", None)):
        with pytest.raises(MalformedLogError, match="Line 15"):
            ledger.explore_purchase_log(spark, *source, strict=True)

from statistics import fmean

import pytest

from spendcast import cli
from spendcast.models import serving
from spendcast.models.boosting import Boosting, fit_models
from spendcast.models.targets import TARGETS, NotEnoughDataError
from spendcast.models.trees import LEAF, ModelPair, Node, TreeModel
from spendcast.plans import end_to_end, features, inputs, training
from spendcast.plans.ingestion_sql import INGEST_PURCHASE_LOG
from spendcast.plans.inputs_sql import (
    SUBMITTED_REQUESTS_CTE,
    TRAINING_CTE,
    TRAINING_FROM_CLEAN_CTE,
)
from spendcast.schema import FEATURES
from spendcast.sources.outputs import OutputFolder
from tests.datasets import SMALL_LOG
from tests.support import (
    assert_same_rows,
    mean_error,
    pairwise_auc,
    run_sql,
    reference_prediction,
)

SMALL_BOOSTING = Boosting(trees=2, depth=3)


@pytest.fixture(scope="module")
def whole_run(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    return (
        output_dir,
        end_to_end.customer_value_run(
            spark, sample_dir, output_dir, settings=SMALL_BOOSTING
        ).collect(),
    )


def test_pipeline_scores_training_rows_from_purchase_log(whole_run, sample_dir):
    _, scored = whole_run
    sql = f"WITH clean AS ({INGEST_PURCHASE_LOG}), {TRAINING_FROM_CLEAN_CTE} SELECT * FROM training"
    assert_same_rows([row[:-2] for row in scored], run_sql(sql, sample_dir)[1])
    mean = fmean(row.holdout_spend for row in scored)
    for power in (1, 2):
        assert mean_error(scored, "pred_spend", power=power) < mean_error(
            scored, mean, power=power
        )
    assert pairwise_auc(scored, "pred_prob") >= pairwise_auc(scored, "recency") - 0.01


def test_pipeline_publishes_all_outputs_in_one_version(spark, whole_run):
    output_dir, scored = whole_run
    version = OutputFolder(spark, output_dir).current()
    release = serving.load_release(spark, output_dir)
    assert sorted(version.read("scored_customers").collect()) == sorted(scored)
    assert version.read("tuning_report").count() == 40
    assert version.read("segment_lists").where("segment = 'top_spend'").count() == len(
        scored
    )
    counts = dict(version.read("column_profile").select("stage", "row_count").collect())
    assert (
        counts["raw"]
        > counts["clean"]
        == version.read("parsed_log").where("verdict = 'ok'").count()
    )
    for model in release.models:
        predictions = [row[model.target.prediction] for row in scored]
        assert predictions == pytest.approx(
            [reference_prediction(model, row) for row in scored]
        )
        assert not release.importance_of(model.target).isEmpty()


def test_pipeline_fails_on_insufficient_data_and_keeps_previous_outputs(
    spark, whole_run, tmp_path
):
    output_dir, _ = whole_run
    previous_version = OutputFolder(spark, output_dir).current()
    (tmp_path / "log.txt").write_text(SMALL_LOG)
    with pytest.raises(NotEnoughDataError, match="both classes"):
        end_to_end.customer_value_run(spark, tmp_path, output_dir, text_files="*.txt")
    assert OutputFolder(spark, output_dir).current() == previous_version


def test_served_predictions_match_in_memory_models(spark, awkward_dir):
    models = fit_models(
        inputs.materialized_training(spark, awkward_dir), SMALL_BOOSTING
    )
    sql = f"""
        WITH {TRAINING_CTE}, {SUBMITTED_REQUESTS_CTE}
        SELECT 'customer', customer_id, {", ".join(FEATURES)} FROM training
        UNION ALL SELECT 'request', request_id, {", ".join(FEATURES)} FROM asked WHERE usable
    """
    expected = [
        (
            source,
            row_id,
            *(
                reference_prediction(model, dict(zip(FEATURES, values)))
                for model in models
            ),
        )
        for source, row_id, *values in run_sql(sql, awkward_dir)[1]
    ]
    assert_same_rows(
        end_to_end.train_and_serve(
            spark, awkward_dir, settings=SMALL_BOOSTING
        ).collect(),
        expected,
    )


def test_models_without_splits_can_be_published(spark, tmp_path):
    constant_models = ModelPair(
        *(
            TreeModel(target, 0.5, 0.1, ({0: Node(leaf_value=1.0)},))
            for target in TARGETS
        )
    )
    serving.publish_release(spark, constant_models, tmp_path)
    release = serving.load_release(spark, tmp_path)
    assert release.models == constant_models and release.importance.isEmpty()


def test_fitted_importance_is_mean_gain_per_split_feature(spark, awkward_dir, tmp_path):
    importance = training.fitted_model_importance(
        spark, awkward_dir, tmp_path, Boosting(trees=2, depth=1)
    )
    expected = []
    for target, model in zip(TARGETS, serving.load_release(spark, tmp_path).models):
        gains = {}
        for node in (
            node
            for tree in model.trees
            for node in tree.values()
            if node.feature != LEAF
        ):
            gains.setdefault(node.feature, []).append(node.gain)
        ranked_features = enumerate(
            sorted(gains, key=lambda name: fmean(gains[name])), 1
        )
        expected += [
            (target.kind, name, len(gains[name]), fmean(gains[name]), rank)
            for rank, name in ranked_features
        ]
    assert_same_rows(importance.collect(), expected)


def test_cli_runs_job_with_options(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "training")
    cli.run(
        spark,
        cli.parse_arguments(
            [
                "training_table",
                sample_dir,
                "--horizon-days",
                "30",
                "--save",
                output_path,
            ]
        ),
    )
    assert_same_rows(
        spark.read.parquet(output_path).collect(),
        features.training_table(spark, sample_dir, 30).collect(),
    )


def test_cli_forwards_hyperparameters(spark, awkward_dir, tmp_path, capsys):
    options = ["--output-dir", str(tmp_path), "--trees", "2", "--depth", "1"]
    cli.run(spark, cli.parse_arguments(["train_models", awkward_dir, *options]))
    assert [
        len(tree) for tree in serving.load_release(spark, tmp_path).models.spend.trees
    ] == [3, 3]
    assert "split_count" in capsys.readouterr().out

"""Evaluation and explainability jobs for saved models.

Jobs use the models and horizon saved in ``models_dir`` if provided, otherwise the models in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from spendcast.models import explain, serving
from spendcast.plans import inputs
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.scratch import materialize


def _load_training(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    return inputs.training(spark, data_dir, inputs.get_horizon_days(spark, models_dir))


def saved_model_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write each model's feature importance (mean split gain) and return the saved table sorted for plotting."""
    with OutputFolder(spark, output_dir).new_version() as version:
        importance = serving.write_importance(
            inputs.model_tables(spark, data_dir, models_dir), version
        )
    return importance.orderBy("model_id", "position")


def compare_saved_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Evaluate all saved models on the latest holdout and flag the best model of each kind."""
    models = inputs.model_tables(spark, data_dir, models_dir).load()
    return explain.compare_models(
        materialize(_load_training(spark, data_dir, models_dir)), models
    )


def boosting_round_metrics(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute each saved model's loss per boosting round on the latest holdout to show where it stops improving."""
    models = inputs.model_tables(spark, data_dir, models_dir).load()
    return explain.staged_losses(_load_training(spark, data_dir, models_dir), models)


def partial_dependence(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute mean predictions while varying one feature and holding the others fixed."""
    models = inputs.current_models(spark, data_dir, models_dir)
    return explain.partial_dependence(
        materialize(_load_training(spark, data_dir, models_dir)), models
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Measure the increase in each current model's error when a feature is permuted across customers."""
    models = inputs.current_models(spark, data_dir, models_dir)
    return explain.permutation_importance(
        materialize(_load_training(spark, data_dir, models_dir)), models
    )


def score_contributions(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute per-feature SHAP contributions to each customer's spend and purchase predictions."""
    models = inputs.current_models(spark, data_dir, models_dir)
    return explain.shap_contributions(
        _load_training(spark, data_dir, models_dir), models
    )

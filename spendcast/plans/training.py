"""Jobs that fit, tune and evaluate models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spendcast.models import growing, lifetime, logistic, promotion, serving, tuning
from spendcast.models.boosting import PENALISED, Boosting, fit_model, fit_models
from spendcast.models.journal import get_journal_dir
from spendcast.models.scoring import prediction, with_predictions
from spendcast.models.targets import PURCHASE, SPEND, Target
from spendcast.models.trees import ModelTables, Node
from spendcast.models.tuning import CrossValidation
from spendcast.operators.features import training_table_at
from spendcast.operators.folds import FOLDS
from spendcast.operators.timeline import Timeline
from spendcast.plans import inputs
from spendcast.schema import HORIZON_DAYS, LABELS, PREDICTIONS
from spendcast.session import run_concurrently
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.scratch import materialize, new_scratch_path


def _fit_and_predict(
    training: DataFrame, target: Target, settings: Boosting
) -> DataFrame:
    scored = with_predictions(training, fit_model(training, target, settings))
    return scored.select("customer_id", target.label, target.prediction)


def fit_spend_model(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = Boosting(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit a regression model for holdout spend, and return its in-sample predictions."""
    return _fit_and_predict(
        inputs.materialized_training(spark, data_dir, horizon_days), SPEND, settings
    )


def fit_purchase_model(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = Boosting(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit a repeat-purchase classifier, and return its in-sample probabilities."""
    return _fit_and_predict(
        inputs.materialized_training(spark, data_dir, horizon_days), PURCHASE, settings
    )


def train_regularised_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = PENALISED,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit both models with Newton boosting and leaf regularisation, release them, and return the saved nodes."""
    models = fit_models(
        inputs.materialized_training(spark, data_dir, horizon_days), settings
    )
    with OutputFolder(spark, output_dir).new_version() as version:
        serving.write_release(
            models, version, settings=settings, horizon_days=horizon_days
        )
    saved_tables = ModelTables.read(spark, version.path)
    return saved_tables.nodes.join(saved_tables.models, "model_id").select(
        "model_kind", "tree_no", "node_no", *Node._fields
    )


def _tune(
    training: DataFrame,
    target: Target,
    output_dir: str | None,
    settings: Boosting,
    validation: CrossValidation,
    horizon_days: int,
) -> DataFrame:
    (tuned,) = tuning.tune_models(
        training, settings, validation, get_journal_dir(output_dir), [target]
    )
    with OutputFolder(training.sparkSession, output_dir).new_version() as version:
        serving.write_tuned_model(tuned, version, horizon_days=horizon_days)
    return (
        tuned.report()
        .join(tuned.search.baselines(), "fold")
        .select(
            "learning_rate",
            "fold",
            "fold_rows",
            "score",
            "baseline_score",
            "mean_score",
            "is_best",
        )
    )


def tune_spend_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
    validation: CrossValidation = CrossValidation(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Cross-validate the spend model's learning rate, refit and save the best model, and report every trial."""
    training = inputs.materialized_training(spark, data_dir, horizon_days)
    return _tune(training, SPEND, output_dir, settings, validation, horizon_days)


def tune_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
    validation: CrossValidation = CrossValidation(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Cross-validate the purchase model's learning rate, refit and save the best model, and report every trial."""
    training = inputs.materialized_training(spark, data_dir, horizon_days)
    return _tune(training, PURCHASE, output_dir, settings, validation, horizon_days)


def resume_model_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
    fits_per_attempt: int = 20,
    validation: CrossValidation = CrossValidation(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Tune both models in attempts that each resume from checkpointed scores, and save the best models.

    After a failure, rerun with the same ``output_dir`` to run only the remaining fits.
    """
    if fits_per_attempt < 1:
        raise ValueError("An attempt must be allowed at least one fit.")
    result_dir = output_dir or new_scratch_path(spark)
    training = inputs.materialized_training(spark, data_dir, horizon_days)
    tuned = None
    while tuned is None:
        tuned = tuning.resume_search(
            training,
            get_journal_dir(result_dir),
            settings,
            fits_per_attempt,
            validation,
        ).tuned
    with OutputFolder(spark, result_dir).new_version() as version:
        serving.write_tuned_release(tuned, version, horizon_days=horizon_days)
    report = version.read(serving.REPORT_TABLE)
    return report.select(
        "model_kind", "learning_rate", "fold", "score", "attempt", "is_best"
    )


def fitted_model_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
    validation: CrossValidation = CrossValidation(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Tune both models, and save and return the mean split gain of each feature they use."""
    training = inputs.materialized_training(spark, data_dir, horizon_days)
    tuned = tuning.tune_models(
        training, settings, validation, get_journal_dir(output_dir)
    )
    with OutputFolder(spark, output_dir).new_version() as version:
        release = serving.write_tuned_release(tuned, version, horizon_days=horizon_days)
    return release.importance.select(
        "model_kind", "feature", "split_count", "gain", "position"
    )


def out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = Boosting(),
    folds: int = FOLDS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Score each training customer with models fitted on the other folds."""
    training = inputs.materialized_training(spark, data_dir, horizon_days)
    scored = tuning.out_of_fold_predictions(training, settings, folds)
    return scored.select("customer_id", "fold", *LABELS, *PREDICTIONS)


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = Boosting(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit both models on data up to the cutoff, and backtest them on the following period."""
    purchases = inputs.purchases(spark, data_dir)
    timeline = Timeline.of(purchases)
    train_df = training_table_at(
        purchases, timeline, timeline.cutoff(2 * horizon_days), horizon_days
    )
    test_df = training_table_at(
        purchases, timeline, timeline.cutoff(horizon_days), horizon_days
    )
    scored = with_predictions(test_df, *fit_models(materialize(train_df), settings))
    return scored.select("customer_id", *LABELS, *PREDICTIONS)


def early_stopped_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = replace(PENALISED, depth=4, learning_rate=0.7),
    patience: int = 5,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit with early stopping on a validation set, save the best model, and return the learning curve."""
    training = inputs.materialized_training(spark, data_dir, horizon_days)
    fit_result = growing.fit_with_early_stopping(training, settings, patience)
    with OutputFolder(spark, output_dir).new_version() as version:
        ModelTables.of(spark, [fit_result.model]).write(version)
        serving.write_settings(
            version, {"settings": settings, "horizon_days": horizon_days}
        )
    return fit_result.curve


def refresh_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = replace(PENALISED, trees=10),
    models_dir: str | None = None,
) -> DataFrame:
    """Continue training the current models on the latest data, save them, and compare old and new scores."""
    horizon_days = inputs.get_horizon_days(spark, models_dir)
    training = inputs.materialized_training(spark, data_dir, horizon_days)
    saved_tables = inputs.model_tables(spark, data_dir, models_dir)
    old_models = saved_tables.current()
    extended_models = run_concurrently(
        spark, lambda model: growing.extend_model(model, training, settings), old_models
    )
    with OutputFolder(spark, output_dir).new_version() as version:
        updated_tables = saved_tables.with_models(extended_models).write(version)
        serving.write_importance(updated_tables, version)
        serving.write_settings(
            version, {"settings": settings, "horizon_days": horizon_days}
        )
    new_models = updated_tables.current()
    return training.select(
        "customer_id",
        prediction(old_models.spend).alias("old_spend"),
        prediction(old_models.purchase).alias("old_prob"),
        prediction(new_models.spend).alias("new_spend"),
        prediction(new_models.purchase).alias("new_prob"),
    )


def promote_retrained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
    models_dir: str | None = None,
) -> DataFrame:
    """Fit challenger models, and promote each one that outperforms the current model on the validation set.

    Every fifth customer is held out. The result shows the current, challenger and released predictions for each.
    """
    horizon_days = inputs.get_horizon_days(spark, models_dir)
    champions = inputs.current_models(spark, data_dir, models_dir)
    evaluation = promotion.evaluate_challengers(
        champions, inputs.materialized_training(spark, data_dir, horizon_days), settings
    )
    release = serving.publish_release(
        spark, evaluation.winners, output_dir, horizon_days=horizon_days
    )
    return evaluation.report(release.models)


def long_term_value_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_ahead: int = 365,
) -> DataFrame:
    """Estimate each customer's probability of still being active and their value over the next ``days_ahead`` days.

    The fitted parameters of the BG/NBD and gamma-gamma models are saved as ``lifetime_parameters``.
    """
    histories = materialize(
        lifetime.summarise_purchase_histories(inputs.purchases(spark, data_dir))
    )
    model = lifetime.fit_lifetime_model(histories)
    OutputFolder(spark, output_dir).publish(
        "lifetime_parameters", model.report(spark).coalesce(1)
    )
    return lifetime.with_lifetime_values(histories, model, days_ahead)


def logistic_baseline(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Fit a logistic regression baseline for the purchase model."""
    scored = logistic.with_baseline_probability(
        inputs.materialized_training(spark, data_dir, horizon_days)
    )
    return scored.select("customer_id", "holdout_active", "pred_prob")

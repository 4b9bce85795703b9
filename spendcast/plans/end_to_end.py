"""End-to-end pipelines from purchase data to model training, release and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.models import serving
from spendcast.models.boosting import Boosting, fit_models
from spendcast.models.journal import get_journal_dir
from spendcast.models.scoring import with_predictions
from spendcast.models.tuning import CrossValidation, tune_models
from spendcast.operators.cleaning import profile_columns
from spendcast.operators.features import current_features, training_table
from spendcast.operators.requests import has_valid_features
from spendcast.operators.segments import is_at_risk, segment_lists
from spendcast.plans import inputs, scoring
from spendcast.schema import FEATURES, HORIZON_DAYS, RECENT_DAYS, AT_RISK_THRESHOLD
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.purchase_log import store_log
from spendcast.sources.scratch import materialize, new_scratch_path


def customer_value_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: str | None = None,
    settings: Boosting = Boosting(),
    validation: CrossValidation = CrossValidation(),
    horizon_days: int = HORIZON_DAYS,
    recent_days: int = RECENT_DAYS,
    unlikely_below: float = AT_RISK_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Ingest the raw log, tune both models, build the segment lists and return the scored customers.

    The parsed log, column profile, tuning report, models, feature importance tables, scored customers
    and segment lists atomically replace the previous run's outputs. Predictions are in-sample: they
    cover the holdout period that supplied the training labels. Rerunning an interrupted job with
    the same ``output_dir`` skips completed fits.
    """
    with OutputFolder(spark, output_dir).new_version() as version:
        log = store_log(inputs.log_lines(spark, data_dir, text_files), version, strict)
        version.write("column_profile", profile_columns(log.lines))
        training = materialize(training_table(log.purchases, horizon_days))

        thresholds = {"recent_days": recent_days, "unlikely_below": unlikely_below}
        tuned = tune_models(training, settings, validation, get_journal_dir(output_dir))
        release = serving.write_tuned_release(
            tuned, version, horizon_days=horizon_days, **thresholds
        )

        scored = version.write(
            "scored_customers", with_predictions(training, *release.models)
        )
        version.write(
            "segment_lists",
            segment_lists(scored, **thresholds),
            partition_by=["segment"],
        )
    return scored


def answer_form_from_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: str | None = None,
    settings: Boosting = Boosting(),
    validation: CrossValidation = CrossValidation(),
    strict: bool = False,
) -> DataFrame:
    """Train and release models from the raw log, then score all form requests using only that release."""
    release_dir = output_dir or new_scratch_path(spark)
    customer_value_run(
        spark, data_dir, release_dir, text_files, settings, validation, strict=strict
    )
    return scoring.score_requests(spark, data_dir, models_dir=release_dir)


def retrain_and_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
    validation: CrossValidation = CrossValidation(),
    horizon_days: int = HORIZON_DAYS,
    recent_days: int = RECENT_DAYS,
    unlikely_below: float = AT_RISK_THRESHOLD,
) -> DataFrame:
    """Tune and release both models, then forecast the next horizon and flag at-risk customers.

    Customers are scored in two stages: ``training``, which includes the holdout labels, and ``forecast``,
    which uses all their purchases. The best learning rates and their scores are in ``tuning_report``.
    """
    purchases = inputs.purchases(spark, data_dir)
    training = materialize(training_table(purchases, horizon_days))
    tuned = tune_models(training, settings, validation, get_journal_dir(output_dir))
    thresholds = {"recent_days": recent_days, "unlikely_below": unlikely_below}
    with OutputFolder(spark, output_dir).new_version() as version:
        models = serving.write_tuned_release(
            tuned, version, horizon_days=horizon_days, **thresholds
        ).models

    forecast = current_features(purchases).select(
        F.lit("forecast").alias("stage"), "customer_id", *FEATURES
    )
    combined = training.select(F.lit("training").alias("stage"), "*").unionByName(
        forecast, allowMissingColumns=True
    )
    rate_cols = {
        f"{model.target.kind}_rate": F.lit(model.learning_rate) for model in models
    }
    return with_predictions(combined.withColumns(rate_cols), *models).withColumn(
        "at_risk", is_at_risk(**thresholds)
    )


def sixty_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Retrain with a small grid search and forecast 60 days ahead, with at-risk thresholds for that horizon."""
    validation = CrossValidation(learning_rates=(0.05, 0.2), folds=3)
    return retrain_and_forecast(
        spark,
        data_dir,
        output_dir,
        settings,
        validation,
        horizon_days=60,
        recent_days=60,
        unlikely_below=0.30,
    )


def train_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit both models, publish them to ``output_dir`` and return their feature importance tables."""
    models = fit_models(
        inputs.materialized_training(spark, data_dir, horizon_days), settings
    )
    return serving.publish_release(
        spark, models, output_dir, settings=settings, horizon_days=horizon_days
    ).importance


def serve_models(spark: SparkSession, data_dir: str, release_dir: str) -> DataFrame:
    """Score the training customers and all valid form requests with the release in ``release_dir``."""
    release = serving.load_release(spark, release_dir)

    def select_scoring_columns(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.col(f"{source}_id").alias("row_id"),
            *FEATURES,
        )

    customers = select_scoring_columns(
        inputs.training(spark, data_dir, inputs.get_horizon_days(spark, release_dir)),
        "customer",
    )
    requests = select_scoring_columns(
        inputs.requests(spark, data_dir).where(has_valid_features()), "request"
    )
    return with_predictions(customers.unionByName(requests), *release.models).drop(
        *FEATURES
    )


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = Boosting(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Run training and then serving, sharing state only through the release directory."""
    release_dir = output_dir or new_scratch_path(spark)
    train_models(spark, data_dir, release_dir, settings, horizon_days)
    return serve_models(spark, data_dir, release_dir)

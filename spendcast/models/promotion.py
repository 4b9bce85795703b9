"""Champion/challenger evaluation: promote newly fitted models only when they outperform the current ones."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.models.boosting import Boosting, fit_models
from spendcast.models.scoring import prediction
from spendcast.models.targets import require_rows
from spendcast.models.trees import ModelPair, TreeModel
from spendcast.models.tuning import score_models
from spendcast.operators.folds import VALIDATION_EVERY, with_validation_flag
from spendcast.session import run_concurrently
from spendcast.sources.scratch import materialize


class ModelComparison(NamedTuple):
    """The current and candidate models of one kind, with their validation scores."""

    current: TreeModel
    candidate: TreeModel
    current_score: float | None
    candidate_score: float | None

    @property
    def promoted(self) -> bool:
        return (
            self.candidate_score is not None
            and self.candidate_score > self.current_score
        )

    @property
    def winner(self) -> TreeModel:
        return self.candidate if self.promoted else self.current


class ChallengerEvaluation(NamedTuple):
    held_back: DataFrame
    contests: list[ModelComparison]

    @property
    def winners(self) -> ModelPair:
        return ModelPair(*(comparison.winner for comparison in self.contests))

    def report(self, released: ModelPair) -> DataFrame:
        """Return the label, all three predictions and the promotion decision per model kind and validation customer."""

        def build_model_report(
            comparison: ModelComparison, model: TreeModel
        ) -> DataFrame:
            return self.held_back.select(
                F.lit(model.target.kind).alias("model_kind"),
                "customer_id",
                F.col(model.target.label).cast("double").alias("label"),
                prediction(comparison.current).alias("current_pred"),
                prediction(comparison.candidate).alias("candidate_pred"),
                F.lit(comparison.current_score).cast("double").alias("current_score"),
                F.lit(comparison.candidate_score)
                .cast("double")
                .alias("candidate_score"),
                F.lit(comparison.promoted).alias("promoted"),
                prediction(model).alias("released_pred"),
            )

        return reduce(
            DataFrame.unionByName, map(build_model_report, self.contests, released)
        )


def evaluate_challengers(
    current: ModelPair,
    training: DataFrame,
    config: Boosting = Boosting(),
    validate_every: int = VALIDATION_EVERY,
) -> ChallengerEvaluation:
    """Fit candidates with every ``validate_every``-th customer held out, then score both model pairs on the holdout."""
    require_rows(training, at_least=validate_every)
    flagged_df = materialize(with_validation_flag(training, validate_every))
    validation_df = flagged_df.where("held_back")
    candidates = fit_models(flagged_df.where("NOT held_back"), config)

    def compare_models(models: tuple[TreeModel, TreeModel]) -> ModelComparison:
        return ModelComparison(*models, *score_models(validation_df, models))

    return ChallengerEvaluation(
        validation_df,
        run_concurrently(
            training.sparkSession, compare_models, zip(current, candidates)
        ),
    )

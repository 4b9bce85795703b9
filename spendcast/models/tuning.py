"""Learning rate tuning with k-fold cross-validation.

Customers are assigned to folds once per search and stored partitioned by fold. Each fit trains on all rows of the
other folds. A limited number of fits run concurrently, and each is scored and recorded in the journal on completion.
On a large table, the learning rates evaluated on a fold share their passes over the data.
"""

import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import groupby
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.models.binned import tasks_per_pass
from spendcast.models.boosting import (
    GRADIENT,
    Boosting,
    materialize_training_rows,
    boost,
    boost_rates,
    fit_materialized_rows,
    fit_model,
    is_large,
    task_count,
)
from spendcast.models.journal import FIT_SCHEMA, FitRecord, TrialJournal
from spendcast.models.scoring import prediction, with_predictions
from spendcast.models.targets import TARGETS, RowCounts, Target, require_rows
from spendcast.models.trees import TreeModel, check_node_limit
from spendcast.operators.folds import FOLDS, with_folds, with_stratified_folds
from spendcast.operators.metrics import neg_mae, roc_auc
from spendcast.session import run_concurrently
from spendcast.sources.scratch import stored
from spendcast.sources.tables import create_small_df

# Default search grid for the learning rate.
LEARNING_RATES = (0.01, 0.1, 0.3, 0.5)
FITS_AT_ONCE = 20

# Oversubscribe the cores, because a fit leaves them idle between tree levels.
_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation settings: the candidate learning rates and the number of folds.

    Each running fit caches a binned copy of its rows, so ``fits_at_once`` limits the memory use of the whole search,
    across all models. Fewer fits run if they already saturate the cluster. The limit does not affect the result.
    """

    learning_rates: Sequence[float] = LEARNING_RATES
    folds: int = FOLDS
    fits_at_once: int = FITS_AT_ONCE

    def __post_init__(self):
        if not self.learning_rates or self.folds < 2 or self.fits_at_once < 1:
            raise ValueError(
                "A search needs a learning rate, at least two folds and at least one fit at a time."
            )


class Trial(NamedTuple):
    """A single fit, with ``fold`` held out for validation and all other folds used for training."""

    learning_rate: float
    fold: int


class TrainingSplit(NamedTuple):
    rows: DataFrame
    counts: RowCounts


def _build_training_split(folded: DataFrame, fold: int) -> TrainingSplit:
    training = folded.where(F.col("fold") != fold)
    counts = require_rows(training)
    return TrainingSplit(materialize_training_rows(training, counts.rows), counts)


def get_fit_parallelism(
    spark: SparkSession, row_count: int, at_most: int = FITS_AT_ONCE
) -> int:
    """Return the number of concurrent fits needed to keep all cores busy, capped at ``at_most``.

    Two are enough on a large table, where more would only compete for memory.
    """
    return min(
        at_most,
        max(
            2,
            _TASKS_PER_CORE
            * spark.sparkContext.defaultParallelism
            // task_count(row_count),
        ),
    )


def _get_pass_parallelism(
    spark: SparkSession, row_count: int, at_most: int = FITS_AT_ONCE
) -> int:
    """Return the fit parallelism for passes over binned rows.

    A pass has fewer tasks than partitions, so its core usage matches that of a smaller table.
    """
    partitions = task_count(row_count)
    return get_fit_parallelism(
        spark, row_count * tasks_per_pass(partitions) // partitions, at_most
    )


def score_models(rows: DataFrame, models: Sequence[TreeModel]) -> list[float | None]:
    """Evaluate models of the same kind in a single pass over the rows. Higher scores are better.

    Spend models use negative mean absolute error. Probability models use exact ROC AUC, which
    requires both classes.
    """
    label = F.col(models[0].target.label)
    predictions = rows.select(
        F.posexplode(F.array(*map(prediction, models))).alias("model", "guess"), label
    )
    if models[0].target.is_probability:
        scores = roc_auc(predictions, F.col("guess"), label == 1, ["model"]).select(
            "model", "auc"
        )
    else:
        scores = predictions.groupBy("model").agg(neg_mae(F.col("guess"), label))
    return [score for _, score in sorted(scores.collect())]


@dataclass(frozen=True)
class HyperparameterSearch:
    """A grid search for one target over a stored or materialized training table. Classifiers use stratified folds."""

    training: DataFrame
    target: Target
    settings: Boosting = Boosting()
    validation: CrossValidation = CrossValidation()

    def __post_init__(self):
        check_node_limit(
            self.training.sparkSession, len(TARGETS) * self.settings.most_nodes
        )
        require_rows(self.training, self.target, at_least=self.validation.folds)

    @property
    def trials(self) -> list[Trial]:
        return [Trial(rate, fold) for fold in self._folds for rate in self._rates]

    @property
    def _folds(self) -> range:
        return range(self.validation.folds)

    @property
    def _rates(self) -> list[float]:
        return sorted(set(self.validation.learning_rates))

    @cached_property
    def _folded(self) -> DataFrame:
        assign_folds = (
            with_stratified_folds if self.target.is_probability else with_folds
        )
        return stored(
            assign_folds(self.training, self.validation.folds), partition_by=["fold"]
        )

    def fitting_rows(self, folds: Collection[int]) -> dict[int, TrainingSplit]:
        """Build the training split for each held-out fold. All learning rates share these splits."""
        if not folds:
            return {}
        return dict(
            zip(
                folds,
                run_concurrently(
                    self.training.sparkSession,
                    partial(_build_training_split, self._folded),
                    folds,
                ),
            )
        )

    def run(self, trial: Trial, split: TrainingSplit, attempt: int = 1) -> FitRecord:
        """Fit one trial on its training split from ``fitting_rows``, and score it on the held-out fold."""
        start_time = time.monotonic()
        settings = replace(self.settings, learning_rate=trial.learning_rate)
        model = boost(split.rows, self.target, split.counts, settings)
        return self._scored([trial], [model], attempt, time.monotonic() - start_time)[0]

    def run_rates(
        self, trials: Sequence[Trial], split: TrainingSplit, attempt: int = 1
    ) -> list[FitRecord]:
        """Run a batch of up to ``rates_at_once`` trials for one fold. Each reports the whole batch's duration."""
        if len(trials) == 1:
            return [self.run(trials[0], split, attempt)]
        start_time = time.monotonic()
        rates = [trial.learning_rate for trial in trials]
        models = boost_rates(
            split.rows, self.target, split.counts, self.settings, rates
        )
        return self._scored(trials, models, attempt, time.monotonic() - start_time)

    def rates_at_once(self, split: TrainingSplit) -> int:
        """Return the number of trials that can share their passes over this split."""
        return (
            self.validation.fits_at_once
            if self.settings.steps == GRADIENT and is_large(split.counts.rows)
            else 1
        )

    def _scored(
        self,
        trials: Sequence[Trial],
        models: Sequence[TreeModel],
        attempt: int,
        seconds: float,
    ) -> list[FitRecord]:
        scores = score_models(
            self._folded.where(F.col("fold") == trials[0].fold), models
        )
        return [
            FitRecord(
                self.target.kind, *trial, score, attempt, model.node_count, seconds
            )
            for trial, model, score in zip(trials, models, scores, strict=True)
        ]

    def mean_scores(self, scores: Mapping[Trial, float]) -> dict[float, float]:
        return {
            rate: fmean(scores[Trial(rate, fold)] for fold in self._folds)
            for rate in self._rates
        }

    def refit(self, scores: Mapping[Trial, float]) -> TreeModel:
        """Refit on all rows using the learning rate with the highest mean score. Ties go to the smallest rate."""
        means = self.mean_scores(scores)
        return fit_model(
            self.training,
            self.target,
            replace(self.settings, learning_rate=max(means, key=means.get)),
        )

    def baselines(self) -> DataFrame:
        """Return each fold's row count and baseline score, using recency alone or the other folds' mean spend."""
        label = F.col(self.target.label)
        if self.target.is_probability:
            return roc_auc(self._folded, F.col("recency"), label == 1, ["fold"]).select(
                "fold",
                (F.col("active_count") + F.col("inactive_count")).alias("fold_rows"),
                F.col("auc").alias("baseline_score"),
            )
        train_means = self._folded.agg(
            F.array(
                *(F.avg(F.when(F.col("fold") != fold, label)) for fold in self._folds)
            )
        )
        return (
            self._folded.withColumn("guess", train_means.scalar()[F.col("fold")])
            .groupBy("fold")
            .agg(
                F.count("*").alias("fold_rows"),
                neg_mae(F.col("guess"), label).alias("baseline_score"),
            )
        )


class TuningResult(NamedTuple):
    """A completed search and its best model, refitted on all rows."""

    search: HyperparameterSearch
    fits: list[FitRecord]
    mean_scores: dict[float, float]
    model: TreeModel

    def report(self) -> DataFrame:
        """Return one row per trial, with its score, model size and training time."""
        means = self.mean_scores
        best_rate = self.model.learning_rate
        rows = [
            (*fit, means[fit.learning_rate], fit.learning_rate == best_rate)
            for fit in sorted(self.fits)
        ]
        return create_small_df(
            self.search.training.sparkSession,
            rows,
            f"{FIT_SCHEMA}, mean_score double, is_best boolean",
        )


class SearchProgress(NamedTuple):
    """The fits completed so far, and the tuned models once all fits are complete."""

    finished: DataFrame
    tuned: list[TuningResult] | None


def resume_search(
    training: DataFrame,
    journal_dir: str | None,
    settings: Boosting = Boosting(),
    max_fits: int | None = None,
    validation: CrossValidation = CrossValidation(),
    targets: Sequence[Target] = TARGETS,
) -> SearchProgress:
    """Run the trials not yet recorded in the journal at ``journal_dir``, up to ``max_fits`` if given.

    If a fit fails, running fits still complete and are recorded, but no new fits start.
    """
    spark = training.sparkSession
    searches = {
        target.kind: HyperparameterSearch(training, target, settings, validation)
        for target in targets
    }
    trials = [
        (kind, trial) for kind, search in searches.items() for trial in search.trials
    ]
    journal = TrialJournal(journal_dir, training, (settings, trials))
    pending = [
        (kind, trial) for kind, trial in trials if not journal.fit_of(kind, *trial)
    ]
    scheduled = pending[:max_fits]

    def prepare_splits(kind: str) -> dict[int, TrainingSplit]:
        return searches[kind].fitting_rows(
            {trial.fold for trial_kind, trial in scheduled if trial_kind == kind}
        )

    def run_batch(job: tuple[str, list[Trial]]) -> None:
        kind, batch = job
        for fit in searches[kind].run_rates(
            batch, splits[kind][batch[0].fold], journal.attempt
        ):
            journal.record(fit)

    def finalize_search(kind: str) -> TuningResult:
        search = searches[kind]
        fits = {trial: journal.fit_of(kind, *trial) for trial in search.trials}
        scores = {trial: fit.score for trial, fit in fits.items()}
        if (model := journal.earlier_winner(kind)) is None:
            journal.record_winner(model := search.refit(scores))
        return TuningResult(search, [*fits.values()], search.mean_scores(scores), model)

    splits = dict(zip(searches, run_concurrently(spark, prepare_splits, searches)))
    jobs = []
    for (kind, fold), group in groupby(scheduled, lambda job: (job[0], job[1].fold)):
        fold_trials, batch_size = [trial for _, trial in group], searches[
            kind
        ].rates_at_once(splits[kind][fold])
        jobs += [
            (kind, fold_trials[start : start + batch_size])
            for start in range(0, len(fold_trials), batch_size)
        ]
    max_parallelism = validation.fits_at_once // max(
        (len(batch) for _, batch in jobs), default=1
    )
    run_concurrently(
        spark,
        run_batch,
        jobs,
        _get_pass_parallelism(spark, training.count(), max_parallelism),
    )
    results = (
        run_concurrently(spark, finalize_search, searches, validation.fits_at_once)
        if scheduled == pending
        else None
    )
    return SearchProgress(journal.fits(), results)


def tune_models(
    training: DataFrame,
    settings: Boosting = Boosting(),
    validation: CrossValidation = CrossValidation(),
    journal_dir: str | None = None,
    targets: Sequence[Target] = TARGETS,
) -> list[TuningResult]:
    """Tune one model per target. Rerunning with the same ``journal_dir`` skips completed fits."""
    return resume_search(
        training, journal_dir, settings, None, validation, targets
    ).tuned


def out_of_fold_predictions(
    training: DataFrame, settings: Boosting = Boosting(), folds: int = FOLDS
) -> DataFrame:
    """Add ``fold`` and both predictions, each from a model fitted on the other folds."""
    spark = training.sparkSession
    check_node_limit(spark, folds * len(TARGETS) * settings.most_nodes)
    fold_parallelism = _get_pass_parallelism(
        spark, require_rows(training, *TARGETS).rows
    ) // len(TARGETS)
    folded = stored(with_folds(training, folds), partition_by=["fold"])

    def predict_fold(fold: int) -> DataFrame:
        rows, counts = _build_training_split(folded, fold)
        models = run_concurrently(
            spark,
            lambda target: fit_materialized_rows(rows, target, counts, settings),
            TARGETS,
        )
        return with_predictions(folded.where(F.col("fold") == fold), *models)

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, predict_fold, range(folds), fold_parallelism),
    )

"""Persist completed tuning trials so an interrupted search can resume without repeating them."""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.models.trees import ModelTables, TreeModel
from spendcast.schema import FEATURES, LABELS
from spendcast.sources.outputs import OutputFolder
from spendcast.sources.tables import create_small_df, table_path

FIT_SCHEMA = "model_kind string, learning_rate double, fold int, score double, attempt int, node_count int, fit_seconds double"

_FIT_TABLE = "fit"


class FitRecord(NamedTuple):
    """A completed trial and its cost. ``attempt`` is a sequence number over the runs that wrote to the journal."""

    model_kind: str
    learning_rate: float
    fold: int
    score: float
    attempt: int
    node_count: int
    fit_seconds: float


class TrialJournal:
    """Checkpoint a search's trials and refitted best models, committing each as soon as it completes.

    Results are stored in ``folder`` under a fingerprint of the ``training`` data and ``repr(search)``, so results
    for different data or settings are never reused. Without a folder, nothing is persisted.
    """

    def __init__(self, folder: str | None, training: DataFrame, search: object):
        self._spark = training.sparkSession
        self._folder = folder and OutputFolder(
            self._spark, f"{folder}/{_fingerprint(training, search)}"
        )
        self._saved = self._folder.versions() if self._folder else []
        paths = [
            table_path(version.path, _FIT_TABLE)
            for version in self._saved
            if version.label == _FIT_TABLE
        ]
        saved_fits = (
            self._spark.read.schema(FIT_SCHEMA).parquet(*paths).collect()
            if paths
            else []
        )
        self._fits = {
            row[:3]: FitRecord(*row)
            for row in sorted(saved_fits, key=lambda row: -row.attempt)
        }
        self.attempt = 1 + max((row.attempt for row in saved_fits), default=0)

    def fit_of(
        self, model_kind: str, learning_rate: float, fold: int
    ) -> FitRecord | None:
        return self._fits.get((model_kind, learning_rate, fold))

    def fits(self) -> DataFrame:
        return create_small_df(self._spark, sorted(self._fits.values()), FIT_SCHEMA)

    def record(self, fit: FitRecord) -> None:
        if self._folder:
            with self._folder.new_version(_FIT_TABLE) as version:
                version.write(
                    _FIT_TABLE, create_small_df(self._spark, [fit], FIT_SCHEMA)
                )
        self._fits[fit[:3]] = fit

    def earlier_winner(self, model_kind: str) -> TreeModel | None:
        for version in self._saved:
            if version.label == model_kind:
                (model,) = ModelTables.read(self._spark, version.path).load().values()
                return model
        return None

    def record_winner(self, model: TreeModel) -> None:
        if self._folder:
            with self._folder.new_version(model.target.kind) as version:
                ModelTables.of(self._spark, [model]).write(version)


def get_journal_dir(output_dir: str | None) -> str | None:
    """Return the journal path under ``output_dir``, or None if the job has no output directory to resume from."""
    return f"{output_dir}/journal" if output_dir else None


def _fingerprint(training: DataFrame, search: object) -> str:
    row_hash = F.xxhash64("customer_id", *FEATURES, *LABELS).cast("decimal(20,0)")
    data_checksum = tuple(training.agg(F.count("*"), F.sum(row_hash)).first())
    return hashlib.sha256(repr((data_checksum, search)).encode()).hexdigest()[:32]

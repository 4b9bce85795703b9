"""Publish and load model releases: folders with both models, their feature importance tables and settings."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, is_dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.models.targets import TARGETS, Target
from spendcast.models.trees import ModelPair, ModelTables
from spendcast.models.tuning import TuningResult
from spendcast.schema import TABLE_SCHEMAS
from spendcast.sources.outputs import OutputFolder, Version
from spendcast.sources.tables import create_small_df

IMPORTANCE_TABLE = "feature_importance"
REPORT_TABLE = "tuning_report"
SETTINGS_TABLE = "model_settings"


class Release(NamedTuple):
    """The artifacts available at serving time: both models and their feature importance."""

    models: ModelPair
    importance: DataFrame

    def importance_of(self, target: Target) -> DataFrame:
        """Return one model's feature importance in chart order, least important first."""
        return self.importance.where(F.col("model_kind") == target.kind).orderBy(
            "position"
        )


def write_importance(tables: ModelTables, version: Version) -> DataFrame:
    """Write feature importance partitioned by model kind, and return it as read back from storage."""
    return version.write(
        IMPORTANCE_TABLE, tables.importance(), partition_by=["model_kind"]
    )


def write_settings(version: Version, settings: Mapping[str, object]) -> None:
    """Write the training settings, flattening dataclasses into one row per field."""
    flattened = {}
    for name, value in settings.items():
        flattened |= asdict(value) if is_dataclass(value) else {name: value}
    rows = [(name, json.dumps(value)) for name, value in flattened.items()]
    version.write(
        SETTINGS_TABLE,
        create_small_df(version.spark, rows, TABLE_SCHEMAS[SETTINGS_TABLE]).coalesce(1),
    )


def read_settings(version: Version) -> dict[str, object]:
    rows = version.read(SETTINGS_TABLE).collect() if version.has(SETTINGS_TABLE) else []
    return {name: json.loads(value) for name, value in rows}


def write_release(models: ModelPair, version: Version, **metadata: object) -> Release:
    """Write the models, feature importance and settings, and return the release as read back from storage."""
    write_settings(version, metadata)
    saved = ModelTables.of(version.spark, models).write(version)
    reloaded = saved.current()
    if reloaded != models:
        raise OSError(
            f"The models read back from {version.path} are not the ones written."
        )
    return Release(reloaded, write_importance(saved, version))


def write_tuned_release(
    results: Sequence[TuningResult], version: Version, **metadata: object
) -> Release:
    """Write the best spend and purchase models as a release, with a report of all trials."""
    spend, purchase = results
    version.write(
        REPORT_TABLE, spend.report().unionByName(purchase.report()).coalesce(1)
    )
    return write_release(
        ModelPair(spend.model, purchase.model),
        version,
        **_get_search_settings(spend),
        **metadata,
    )


def write_tuned_model(
    result: TuningResult, version: Version, **metadata: object
) -> None:
    """Write the best model of one search, with its feature importance, settings and a report of all trials."""
    version.write(REPORT_TABLE, result.report().coalesce(1))
    write_settings(
        version,
        _get_search_settings(result)
        | {"learning_rate": result.model.learning_rate}
        | metadata,
    )
    write_importance(
        ModelTables.of(version.spark, [result.model]).write(version), version
    )


def _get_search_settings(result: TuningResult) -> dict[str, object]:
    return {"settings": result.search.settings, "validation": result.search.validation}


def publish_release(
    spark: SparkSession, models: ModelPair, folder: str | None, **metadata: object
) -> Release:
    """Atomically replace the release in ``folder``, so serving never mixes old and new models."""
    with OutputFolder(spark, folder).new_version() as version:
        return write_release(models, version, **metadata)


def load_release(spark: SparkSession, folder: str) -> Release:
    """Load the latest release in ``folder``. All its artifacts come from the same training run."""
    return read_release(OutputFolder(spark, folder).current())


def read_release(version: Version) -> Release:
    for table in ("saved_models", "model_nodes", IMPORTANCE_TABLE):
        if not version.has(table):
            raise FileNotFoundError(
                f"The release in {version.path} lacks its {table} table."
            )
    release = Release(
        ModelTables.read(version.spark, version.path).current(),
        version.read(IMPORTANCE_TABLE),
    )
    kinds_with_importance = {
        kind for (kind,) in release.importance.select("model_kind").distinct().collect()
    }
    for target, model in zip(TARGETS, release.models):
        if not model.trees:
            raise FileNotFoundError(
                f"The release in {version.path} lacks the trees of its {target.kind} model."
            )
        if (
            model.node_count > len(model.trees)
            and target.kind not in kinds_with_importance
        ):
            raise FileNotFoundError(
                f"The release in {version.path} lacks the importance of its {target.kind} model."
            )
    return release

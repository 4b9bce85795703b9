"""Boosted-tree models and their storage format: the ``saved_models`` and ``model_nodes`` tables.

Models trained here and imported models share this format, so every scoring or explanation job
works on both.
"""

import datetime
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.models.targets import TARGETS, Target, get_target
from spendcast.schema import TABLE_SCHEMAS
from spendcast.sources.outputs import OutputFolder, Version
from spendcast.sources.tables import read_table, create_small_df

LEAF = "leaf"

# Models are serialized and sent to every task. Their size depends on tree count and depth, not on data volume:
# 100 trees of depth 6 have at most 12,700 nodes. This session setting limits the total nodes a job holds at once.
MAX_NODES_SETTING = "spark.spendcast.maxModelNodes"
DEFAULT_MAX_NODES = 250_000


class ModelsTooLargeError(ValueError):
    """The total node count of a job's models exceeds the session limit."""


def check_node_limit(spark: SparkSession, nodes: int) -> None:
    """Raise if the total node count exceeds the limit for models sent to every task."""
    if nodes > (
        limit := int(spark.conf.get(MAX_NODES_SETTING, str(DEFAULT_MAX_NODES)))
    ):
        raise ModelsTooLargeError(
            f"Models of up to {nodes} nodes in all are too large to send to every task. "
            f"Use fewer or smaller ones, or raise {MAX_NODES_SETTING} from {limit}."
        )


class Node(NamedTuple):
    """A split or leaf node. Values strictly below ``threshold`` go left. ``cover`` is the training row count."""

    feature: str = LEAF
    threshold: float = 0.0
    left_no: int = -1
    right_no: int = -1
    leaf_value: float = 0.0
    gain: float = 0.0
    cover: int = 1


Tree = Mapping[int, Node]


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble. A row's margin is ``base_margin`` plus its leaf value in each tree. Node 0 is the root."""

    target: Target
    base_margin: float
    learning_rate: float
    trees: tuple[Tree, ...] = ()

    @property
    def node_count(self) -> int:
        return sum(map(len, self.trees))

    def with_trees(self, trees: Sequence[Tree]) -> "TreeModel":
        """Return a copy of this model with ``trees`` appended."""
        return replace(self, trees=(*self.trees, *trees))


class ModelPair(NamedTuple):
    spend: TreeModel
    purchase: TreeModel


class ModelTables(NamedTuple):
    """The metadata and node tables for any number of models. The highest id of each kind is the current model."""

    models: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ModelTables":
        return cls(
            read_table(spark, folder, "saved_models"),
            read_table(spark, folder, "model_nodes"),
        )

    @classmethod
    def published(cls, spark: SparkSession, output_dir: str) -> "ModelTables":
        """Read the models most recently published to ``output_dir``."""
        return cls.read(spark, OutputFolder(spark, output_dir).current().path)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        models: Sequence[TreeModel],
        first_model_id: int = 1,
        first_node_id: int = 1,
    ) -> "ModelTables":
        """Convert models to tables, assigning consecutive ids and the current UTC date."""
        indexed_models = list(enumerate(models, first_model_id))
        today = datetime.datetime.now(datetime.UTC).date()
        model_rows = [
            (model_id, m.target.kind, m.base_margin, m.learning_rate, today)
            for model_id, m in indexed_models
        ]
        nodes = [
            (model_id, tree_no, node_no, *node)
            for model_id, model in indexed_models
            for tree_no, tree in enumerate(model.trees)
            for node_no, node in sorted(tree.items())
        ]
        nodes = [(node_id, *node) for node_id, node in enumerate(nodes, first_node_id)]
        return cls(
            create_small_df(spark, model_rows, TABLE_SCHEMAS["saved_models"]),
            create_small_df(spark, nodes, TABLE_SCHEMAS["model_nodes"]),
        )

    def with_models(self, models: Sequence[TreeModel]) -> "ModelTables":
        """Return these tables with ``models`` appended under new ids, making them the current models."""
        (max_model_id,) = self.models.agg(F.max("model_id")).first()
        (max_node_id,) = self.nodes.agg(F.max("node_id")).first()
        added = ModelTables.of(
            self.models.sparkSession,
            models,
            (max_model_id or 0) + 1,
            (max_node_id or 0) + 1,
        )
        return ModelTables(
            self.models.unionByName(added.models), self.nodes.unionByName(added.nodes)
        )

    def write(self, version: Version) -> "ModelTables":
        """Write both tables, each small enough for one file, and return them as read back from storage."""
        return ModelTables(
            version.write("saved_models", self.models.coalesce(1)),
            version.write("model_nodes", self.nodes.coalesce(1)),
        )

    def load(self, model_ids: Sequence[int] | None = None) -> dict[int, TreeModel]:
        """Load the given models (all by default), keyed by id in ascending order."""
        predicate = (
            F.lit(True)
            if model_ids is None
            else F.col("model_id").isin(list(model_ids))
        )
        return self._load(self.models.where(predicate).collect())

    def current(self) -> ModelPair:
        latest_by_kind = {
            row.model_kind: row
            for row in sorted(self.models.collect(), key=lambda row: row.model_id)
        }
        for target in TARGETS:
            if target.kind not in latest_by_kind:
                raise LookupError(f"There is no saved {target.kind} model.")
        models = self._load(list(latest_by_kind.values()))
        return ModelPair(
            *(models[latest_by_kind[target.kind].model_id] for target in TARGETS)
        )

    def importance(self) -> DataFrame:
        """Return each model's mean split gain for every feature it uses; ``position`` 1 is the lowest gain."""
        features = (
            self.nodes.where(F.col("feature") != LEAF)
            .groupBy("model_id", "feature")
            .agg(F.count("*").alias("split_count"), F.avg("gain").alias("gain"))
        )
        position = F.row_number().over(
            Window.partitionBy("model_id").orderBy("gain", "feature")
        )
        return features.join(self.models, "model_id").select(
            "model_id",
            "feature",
            "model_kind",
            "split_count",
            "gain",
            position.alias("position"),
        )

    def _load(self, model_rows: Sequence) -> dict[int, TreeModel]:
        nodes = self.nodes.where(
            F.col("model_id").isin([row.model_id for row in model_rows])
        )
        check_node_limit(nodes.sparkSession, nodes.count())
        node_rows = nodes.select(
            "model_id", "tree_no", "node_no", *Node._fields
        ).collect()
        trees = defaultdict(lambda: defaultdict(dict))
        for model_id, tree_no, node_no, *fields in node_rows:
            trees[model_id][tree_no][node_no] = Node(*fields)
        return {
            row.model_id: TreeModel(
                get_target(row.model_kind),
                row.base_margin,
                row.learning_rate,
                tuple(tree for _, tree in sorted(trees[row.model_id].items())),
            )
            for row in sorted(model_rows, key=lambda row: row.model_id)
        }

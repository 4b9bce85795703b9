"""Evaluation and explainability for tree models on a training table."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.models.leaves import ALL_FEATURES, feature_matrix, extract_leaves
from spendcast.models.scoring import prediction
from spendcast.models.targets import PURCHASE, SPEND
from spendcast.models.trees import ModelPair, TreeModel
from spendcast.operators.metrics import neg_mae, roc_auc
from spendcast.operators.ranking import exact_quantiles
from spendcast.schema import FEATURES, LABELS
from spendcast.sources.tables import to_arrow_table

BatchMetric = Callable[
    [np.ndarray, Mapping[str, np.ndarray]], Sequence[Sequence[float]]
]


def _sort_within_partitions(df: DataFrame) -> DataFrame:
    """Sort similar customers into the same Arrow batch so they can share computation. Does not shuffle."""
    return df.sortWithinPartitions("frequency", "recency")


def _compute_mean_metrics(
    df: DataFrame,
    keys: Sequence[tuple],
    key_schema: str,
    metrics: Sequence[str],
    metric_fn: BatchMetric,
):
    """Return one row per key, with each metric averaged over all training rows.

    ``metric_fn`` takes the features and labels of one batch and returns, per metric, the batch's sum for
    every key. Only these partial sums are shuffled.
    """
    key_table = to_arrow_table(keys, key_schema)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_count = 0
        sums = np.zeros((len(metrics), len(key_table)))
        for batch in batches:
            labels = {name: batch[name].to_numpy() for name in LABELS}
            sums += metric_fn(
                feature_matrix([batch[name] for name in FEATURES]), labels
            )
            row_count += batch.num_rows
        if row_count:
            columns = [*key_table.columns, *sums, np.full(len(key_table), row_count)]
            yield from pa.table(
                columns, [*key_table.column_names, *metrics, "rows"]
            ).to_batches()

    schema = ", ".join(
        [key_schema, *(f"{name} double" for name in metrics), "rows bigint"]
    )
    return (
        df.select(*FEATURES, *LABELS)
        .mapInArrow(sum_batches, schema)
        .groupBy(key_table.column_names)
        .agg(*((F.sum(name) / F.sum("rows")).alias(name) for name in metrics))
    )


def compare_models(
    training_df: DataFrame, models: Mapping[int, TreeModel]
) -> DataFrame:
    """Score each model by negative MAE or ROC AUC, and flag the best model of each kind."""

    def predict(target) -> DataFrame:
        structs = [
            F.struct(F.lit(model_id).cast("bigint"), prediction(model))
            for model_id, model in models.items()
            if model.target == target
        ]
        predictions = F.array(*structs).cast(
            "array<struct<model_id: bigint, predicted: double>>"
        )
        return training_df.select(
            F.inline(predictions), F.lit(target.kind).alias("model_kind"), target.label
        )

    key_cols = ["model_id", "model_kind"]
    predicted = F.col("predicted")
    neg_mae_df = (
        predict(SPEND)
        .groupBy(key_cols)
        .agg(neg_mae(predicted, F.col(SPEND.label)).alias("score"))
    )
    auc_df = roc_auc(predict(PURCHASE), predicted, F.col(PURCHASE.label) == 1, key_cols)
    rank = F.row_number().over(
        Window.partitionBy("model_kind").orderBy(F.desc_nulls_last("score"), "model_id")
    )
    scores_df = neg_mae_df.unionByName(
        auc_df.select(*key_cols, F.col("auc").alias("score"))
    )
    return scores_df.withColumn("is_best", F.isnotnull("score") & (rank == 1))


def staged_losses(training_df: DataFrame, models: Mapping[int, TreeModel]) -> DataFrame:
    """Return each model's mean absolute error or mean log loss after each boosting iteration."""
    leaves_and_labels = [
        (extract_leaves(model), model.target.label) for model in models.values()
    ]

    def sum_losses(features, labels):
        sums = []
        for leaves, label in leaves_and_labels:
            actual = labels[label]
            for margins in leaves.staged_margins(features):
                if leaves.is_probability:
                    sums.append(
                        np.logaddexp(0, np.where(actual == 1, -margins, margins)).sum()
                    )
                else:
                    sums.append(np.abs(margins - actual).sum())
        return [sums]

    keys = [
        (model_id, n + 1)
        for model_id, model in models.items()
        for n in range(len(model.trees))
    ]
    return _compute_mean_metrics(
        training_df, keys, "model_id bigint, tree_count int", ["loss"], sum_losses
    )


def partial_dependence(training_df: DataFrame, models: ModelPair) -> DataFrame:
    """Return mean predictions with one feature at a time fixed at each of its deciles in every row."""
    deciles = exact_quantiles(training_df, FEATURES, 10)
    grids = [np.array(deciles[name], dtype=float) for name in FEATURES]
    model_leaves = [extract_leaves(model) for model in models]

    def sum_predictions(features, _labels):
        return [
            np.concatenate(
                [
                    leaves.predictions(leaves.margins_with(features, *grid)).sum(axis=0)
                    for grid in enumerate(grids)
                ]
            )
            for leaves in model_leaves
        ]

    keys = [
        (name, 10 * decile, value)
        for name in FEATURES
        for decile, value in enumerate(deciles[name], 1)
    ]
    metrics = [f"mean_{model.target.prediction}" for model in models]
    return _compute_mean_metrics(
        _sort_within_partitions(training_df),
        keys,
        "feature string, pct int, grid_value double",
        metrics,
        sum_predictions,
    )


def permutation_importance(training_df: DataFrame, models: ModelPair) -> DataFrame:
    """Return each model's baseline mean error and its expected error with each feature permuted.

    Uses absolute error for spend and squared error for the probability. No permutation is sampled: predictions
    depend only on which bin between split thresholds a value falls in, so evaluating every bin, weighted by
    its fraction of the rows, gives the exact mean over all permutations.
    """
    cases = [
        (leaves, label, feature, np.append(-np.inf, leaves.thresholds[feature]))
        for leaves, label in (
            (extract_leaves(model), model.target.label) for model in models
        )
        for feature in ALL_FEATURES
    ]

    def count_per_bin(features, _labels):
        counts = [
            np.histogram(features[:, feature], np.append(edges, np.inf))[0]
            for *_, feature, edges in cases
        ]
        return [np.concatenate(counts)]

    bins = [
        (case_idx, bin_idx)
        for case_idx, (*_, edges) in enumerate(cases)
        for bin_idx in range(len(edges))
    ]
    rows = sorted(
        _compute_mean_metrics(
            training_df, bins, "number int, band int", ["share"], count_per_bin
        ).collect()
    )
    bin_weights = [
        np.array([row.share for row in rows if row.number == case_idx])
        for case_idx in range(len(cases))
    ]

    def compute_errors(features, labels):
        def sum_errors(leaves, label, margins):
            errors = leaves.predictions(margins) - labels[label][:, None]
            return (np.square(errors) if leaves.is_probability else np.abs(errors)).sum(
                axis=0
            )

        base_errors, permuted_errors = [], []
        for (leaves, label, feature, edges), weights in zip(cases, bin_weights):
            margins = leaves.margins_with(features, feature, edges)
            observed_bin = (
                np.searchsorted(edges, features[:, [feature]], side="right") - 1
            )
            base_errors.append(
                sum_errors(
                    leaves, label, np.take_along_axis(margins, observed_bin, axis=1)
                )[0]
            )
            permuted_errors.append(sum_errors(leaves, label, margins) @ weights)
        return [base_errors, permuted_errors]

    keys = [(model.target.kind, name) for model in models for name in FEATURES]
    metrics = ["base_error", "shuffled_error"]
    return _compute_mean_metrics(
        _sort_within_partitions(training_df),
        keys,
        "model_kind string, feature string",
        metrics,
        compute_errors,
    )


def shap_contributions(customers_df: DataFrame, models: ModelPair) -> DataFrame:
    """Decompose each customer's two margins into a base value and exact Shapley values for the four features."""
    leaves_by_kind = {model.target.kind: extract_leaves(model) for model in models}
    value_cols = ["base_value", *(f"from_{name}" for name in FEATURES), "margin"]
    num_features = len(FEATURES)
    subsets = [
        subset
        for size in range(num_features + 1)
        for subset in combinations(ALL_FEATURES, size)
    ]

    def shapley_weight(subset: tuple[int, ...], feature: int) -> float:
        """Return a subset's signed coefficient in the feature's mean marginal contribution over all orderings."""
        if feature in subset:
            return 1 / (num_features * comb(num_features - 1, len(subset) - 1))
        return -1 / (num_features * comb(num_features - 1, len(subset)))

    weights = np.array(
        [
            [shapley_weight(subset, feature) for subset in subsets]
            for feature in ALL_FEATURES
        ]
    )

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = feature_matrix([batch[name] for name in FEATURES])
            for kind, leaves in leaves_by_kind.items():
                margins = np.array(
                    [leaves.margins_knowing(features, subset) for subset in subsets]
                )
                columns = [
                    batch["customer_id"],
                    pa.repeat(kind, len(batch)),
                    margins[0],
                    *weights @ margins,
                    margins[-1],
                ]
                yield pa.record_batch(
                    columns, ["customer_id", "model_kind", *value_cols]
                )

    schema = ", ".join(
        [
            "customer_id bigint, model_kind string",
            *(f"{name} double" for name in value_cols),
        ]
    )
    return _sort_within_partitions(
        customers_df.select("customer_id", *FEATURES)
    ).mapInArrow(explain_batches, schema)

"""Assertion helpers and slow but simple reference implementations."""

import importlib.util
import math
from pathlib import Path
from statistics import fmean

import duckdb
import pytest

from spendcast.cli import discover_jobs
from spendcast.models.trees import LEAF
from spendcast.schema import FEATURES


def discover_jobs_with_sql() -> dict[str, tuple]:
    """Map job names to ``(job, sql)`` for jobs with a matching constant in their sibling ``_sql`` module."""
    jobs = {}
    for name, job in discover_jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            jobs[name] = job, sql
    return jobs


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def run_sql(sql: str, data_dir: str):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    result = connection.sql(sql)
    types = [
        str(dtype).lower().replace("integer", "int").replace("varchar", "string")
        for dtype in result.types
    ]
    return list(zip(result.columns, types)), result.fetchall()


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        approx_values = (
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert actual_row == tuple(approx_values)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def reference_margin(model, row, known=FEATURES) -> float:
    """Compute the margin by tree traversal; splits on features not in ``known`` use the cover-weighted mean."""

    def evaluate_node(tree, node) -> float:
        if node.feature == LEAF:
            return node.leaf_value
        left = tree[node.left_no]
        right = tree[node.right_no]
        if node.feature in known:
            return evaluate_node(
                tree, left if row[node.feature] < node.threshold else right
            )
        return (
            left.cover * evaluate_node(tree, left)
            + right.cover * evaluate_node(tree, right)
        ) / node.cover

    return model.base_margin + sum(evaluate_node(tree, tree[0]) for tree in model.trees)


def reference_prediction(model, row) -> float:
    margin = reference_margin(model, row)
    return sigmoid(margin) if model.target.is_probability else margin


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def signed_log(value: float) -> float:
    return math.copysign(math.log1p(abs(value)), value)


def pairwise_auc(rows, score_col: str, label_col: str = "holdout_active") -> float:
    positive_scores, negative_scores = (
        [row[score_col] for row in rows if row[label_col] == label] for label in (1, 0)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


def mean_error(
    rows, prediction: str | float, label_col: str = "holdout_spend", power: int = 1
) -> float:
    return fmean(
        abs(
            (row[prediction] if isinstance(prediction, str) else prediction)
            - row[label_col]
        )
        ** power
        for row in rows
    )


def log_loss(rows, probability: str | float) -> float:
    probabilities = [
        row[probability] if isinstance(probability, str) else probability
        for row in rows
    ]
    return fmean(
        -math.log(p if row["holdout_active"] else 1 - p)
        for row, p in zip(rows, probabilities)
    )


def collect_as_dicts(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def assert_tree_covers_consistent(model, row_count: int) -> None:
    """Assert that each root covers all rows and each split's cover is the sum of its children's."""
    for tree in model.trees:
        assert tree[0].cover == row_count
        splits = [node for node in tree.values() if node.feature != LEAF]
        assert sorted(
            [
                0,
                *(
                    child_no
                    for node in splits
                    for child_no in (node.left_no, node.right_no)
                ),
            ]
        ) == sorted(tree)
        assert all(node.cover > 0 for node in tree.values())
        assert all(
            node.cover == tree[node.left_no].cover + tree[node.right_no].cover
            for node in splits
        )

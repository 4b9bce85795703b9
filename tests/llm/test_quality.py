import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendcast.llm.arrays import Ragged
from spendcast.llm.quality import (
    QualityModel,
    TrainingConfig,
    ConvergenceError,
    drop_low_quality,
    fit_hinge_loss,
    extract_ngram_sets,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import ngrams, generate_text, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_doc_text(doc_id: int) -> str:
    """Generate document text, deliberately corrupting every fourth document in one of three ways."""
    words = generate_text(doc_id, 20 + doc_id % 90).split()
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:9] for _ in range(9)),
    ]
    return " ".join(words) if doc_id % 4 else corrupted[doc_id % 3]


DOCS = [
    *((doc_id, make_doc_text(doc_id)) for doc_id in range(300)),
    (300, None),
    (None, "ba"),
    (1, make_doc_text(1)),
]
LABEL_ROWS = [
    *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)),
    (0, 1),
    (None, 0),
    (201, None),
    (202, 7),
    (999, 0),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        table(spark, DOCS),
        table(spark, LABEL_ROWS, LABELS_SCHEMA),
        TrainingConfig(max_rows=60),
    )


def test_classifies_held_out_documents(spark, model):
    holdout_df = table(spark, DOCS[200:300])
    filtered_df = drop_low_quality(holdout_df, model)
    assert filtered_df.columns == holdout_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(200, 300) if doc_id % 4
    ]


def test_log_count_ratios_use_all_labelled_rows_not_just_training_sample(model):
    counts = {True: Counter(), False: Counter()}
    for doc_id in [*range(200), 1]:
        counts[doc_id % 4 > 0].update(
            extract_ngram_sets(pa.array([make_doc_text(doc_id)]), len(model.ratios))[
                0
            ].tolist()
        )
    seen_ngrams = sorted(counts[True] | counts[False])
    pos_counts, neg_counts = (
        np.array([counts[label][ngram] + 1 for ngram in seen_ngrams])
        for label in (True, False)
    )
    assert np.allclose(
        model.ratios[seen_ngrams],
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())),
        atol=1e-5,
    )
    assert not np.delete(model.ratios, seen_ngrams).any()


def plain_ngrams(text: str) -> set:
    def classify_byte(byte: int) -> str:
        return re.sub(
            "[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z\x80-\xff]", "a", chr(byte)))
        )

    words = text.encode().split()
    pairs = zip([b"", *words], words)
    shapes = [
        (word == prev_word, *map(classify_byte, (word[0], word[-2:][0], word[-1])))
        for prev_word, word in pairs
    ]
    return set().union(
        *(ngrams(words, n) for n in (1, 2)), *(ngrams(shapes, n) for n in (1, 2, 3))
    )


def test_scores_match_unhashed_projected_gradient_reference(spark):
    texts = [" ".join(make_doc_text(doc_id).split()[:7]) for doc_id in range(36)]
    is_positive = np.arange(24) % 4 > 0
    vocabulary = list(set().union(*map(plain_ngrams, texts[:24])))
    has_ngram = np.array(
        [
            [ngram in doc_ngrams for ngram in vocabulary]
            for doc_ngrams in map(plain_ngrams, texts)
        ]
    )
    pos_counts, neg_counts = (
        has_ngram[:24][mask].sum(axis=0) + 1 for mask in (is_positive, ~is_positive)
    )
    features = has_ngram * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    features = np.column_stack(
        [features / np.linalg.norm(features, axis=1, keepdims=True), np.ones(36)]
    )

    signed_features = features[:24] * np.where(is_positive, 1, -1)[:, None]
    duals = np.zeros(24)
    for _ in range(5000):
        duals = np.clip(
            duals + (1 - signed_features @ (duals @ signed_features)) / 48,
            0,
            TrainingConfig().cost,
        )
    design = np.column_stack([features @ (duals @ signed_features), np.ones(36)])
    platt_coef = np.zeros(2)
    for _ in range(5000):
        platt_coef += (
            (
                np.where(is_positive, 19 / 20, 1 / 8)
                - 1 / (1 + np.exp(-design[:24] @ platt_coef))
            )
            @ design[:24]
            / 24
        )

    docs_df = table(spark, list(enumerate(texts)))
    labels_df = table(spark, LABEL_ROWS[:24], LABELS_SCHEMA)
    fitted_model = train_quality_model(
        docs_df,
        labels_df,
        TrainingConfig(features=2**22, tolerance=1e-6, max_passes=100_000),
    )
    scores = [row.score for row in score_quality(docs_df, fitted_model).collect()]
    assert scores == pytest.approx(1 / (1 + np.exp(-design @ platt_coef)), abs=1e-4)


def test_scores_full_text_of_every_row(spark, model, tmp_path):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "ba"),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} {make_doc_text(4)}"),
    ]
    model.to_table(spark).write.parquet(str(tmp_path / "model"))
    loaded_model = QualityModel.from_table(spark.read.parquet(str(tmp_path / "model")))
    scores = [
        row.score for row in score_quality(table(spark, rows), loaded_model).collect()
    ]
    assert scores == model.scores(pa.array([text or "" for _, text in rows])).tolist()
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[3] == scores[4] > scores[5]
    )
    assert (
        score_quality(table(spark, rows), model, accept_from=scores[0])
        .first()
        .predicted
        == 1
    )
    assert score_quality(table(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(1, 1)], 1.0), ([(4, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    constant_model = train_quality_model(
        table(spark, DOCS), table(spark, labels, LABELS_SCHEMA)
    )
    assert {
        row.score for row in score_quality(table(spark, DOCS), constant_model).collect()
    } == {score}


def test_score_equals_positive_rate_for_identical_texts_with_conflicting_labels(spark):
    docs_df = table(spark, [(doc_id, "ba de") for doc_id in range(200)])
    fitted_model = train_quality_model(
        docs_df,
        table(
            spark,
            [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)],
            LABELS_SCHEMA,
        ),
    )
    assert score_quality(docs_df, fitted_model).first().score == pytest.approx(
        0.75, abs=0.01
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((80, 3))
    labels = np.sign(features @ [1, -2, 0] + rng.standard_normal(80))
    indices = Ragged(np.tile(np.arange(3), 80), np.arange(0, 241, 3))
    config = TrainingConfig(features=3, cost=0.5, tolerance=1e-6, max_passes=100_000)
    weights, bias = fit_hinge_loss(
        indices, indices.holding(features.ravel()), labels, config
    )

    def objective(coef: np.ndarray) -> float:
        return (
            coef @ coef / 2
            + config.cost
            * np.maximum(1 - labels * (features @ coef[:3] + coef[3]), 0).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) < objective(solution + step) + 1e-5
        for step in 0.01 * rng.standard_normal((500, 4))
    )
    with pytest.raises(ConvergenceError, match="did not settle"):
        fit_hinge_loss(
            indices,
            indices.holding(features.ravel()),
            labels,
            TrainingConfig(features=3, max_passes=1),
        )

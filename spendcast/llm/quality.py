"""A text quality classifier based on NBSVM, an SVM over naive Bayes features (Wang and Manning 2012).

Each text is represented as a set of hashed n-grams: word 1-2-grams and word-shape 1-3-grams. Each
binary feature is scaled by its log-count ratio between good and bad texts, and the vector is
L2-normalised. A linear model with hinge loss is fitted on those vectors by dual coordinate descent
(Hsieh et al. 2008), and Platt scaling converts its margin into a score (Platt 1999).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    expand_spans,
    rebatch_by_text_size,
)
from spendcast.llm.documents import text_or_empty
from spendcast.llm.tokens import (
    Words,
    mix64,
    ngram_hashes,
    repeats_previous,
    chunk_on_word_boundaries,
)
from spendcast.session import limit_arrow_batch_size
from spendcast.sources.scratch import stored_briefly, materialize_lookup

ACCEPT_FROM = 0.7

_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 3)
_PIECE_BYTES = 2**20


class ConvergenceError(RuntimeError):
    """Coordinate descent did not converge within tolerance, so the model must not be used for filtering."""


def _byte_shape(byte: int) -> int:
    """Map uppercase to ``A``, lowercase and non-ASCII to ``a`` and digits to ``0``; leave other bytes unchanged."""
    char = "a" if byte > 0x7F else chr(byte)
    return ord(
        "A"
        if char.isupper()
        else "a" if char.isalpha() else "0" if char.isdigit() else char
    )


_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], dtype=np.uint64)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sampling limits for training.

    Log-count ratios are computed from all labelled texts. To bound memory, the SVM is fitted on a
    hash-based sample of at most ``max_rows`` texts and ``max_ngrams`` n-grams per class. Training converges
    when no margin is off by more than ``tolerance``, and fails if that takes more than ``max_passes``.
    """

    features: int = 2**20
    smoothing: float = 1.0
    cost: float = 10.0
    tolerance: float = 0.1
    max_passes: int = 10_000
    max_rows: int = 10_000
    max_ngrams: int = 4_000_000
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """The log-count ratio and weight of each hashed n-gram. The weights and bias include the calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        ngrams = extract_ngram_sets(texts, len(self.ratios))
        products = (
            _unit_vectors(ngrams, self.ratios).values * self.weights[ngrams.values]
        )
        return _logistic(ngrams.holding(products).sums() + self.bias)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame."""
        row = {"ratios": [self.ratios], "weights": [self.weights], "bias": [self.bias]}
        return spark.createDataFrame(pa.table(row))

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "QualityModel":
        row = model_df.first()
        return cls(np.array(row.ratios, np.float32), np.array(row.weights), row.bias)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the texts whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null ids and other label values are ignored, and conflicting labels resolve to the minimum. Null text
    is treated as empty, and duplicate rows count once per occurrence. With no negative examples every text
    scores 1; with only negative examples every text scores 0. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.where(F.col("quality").isin(0, 1))
    doc_labels = materialize_lookup(
        valid_labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    )
    texts = docs.select("doc_id", text_or_empty()).join(doc_labels, "doc_id")
    with stored_briefly(_with_ngrams(texts, training)) as examples:
        class_sizes = dict(examples.groupBy("good").count().collect())
        if len(class_sizes) < 2:
            return QualityModel(
                np.zeros(1, np.float32),
                np.zeros(1),
                -np.inf if False in class_sizes else np.inf,
            )
        ratios = _log_count_ratios(examples, training)
        positives, negatives = (
            _sample_examples(examples.where(F.col("good") == label), training)
            for label in (True, False)
        )

    ngrams = _unpack_ngrams(pa.concat_arrays([positives, negatives]))
    is_positive = np.arange(len(positives) + len(negatives)) < len(positives)
    vectors = _unit_vectors(ngrams, ratios)
    weights, bias = fit_hinge_loss(
        ngrams, vectors, np.where(is_positive, 1.0, -1.0), training
    )

    margins = (
        np.array(
            [weights[indices] @ vector for indices, vector in zip(ngrams, vectors)]
        )
        + bias
    )
    sample_weights = np.where(
        is_positive,
        class_sizes[True] / len(positives),
        class_sizes[False] / len(negatives),
    )
    slope, intercept = _fit_platt_scaling(margins, is_positive, sample_weights)
    return QualityModel(ratios, slope * weights, float(slope * bias + intercept))


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return a column that scores the full ``text`` from 0 to 1. Null and empty texts use the bias alone."""
    limit_arrow_batch_size(spark)
    broadcast_params = spark.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_params.value)
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(local_model.scores(batch["text"]) for batch in batches)]
            )
        )

    return score(text_or_empty())


def score_quality(
    docs: DataFrame, model: QualityModel, accept_from: float = ACCEPT_FROM
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row. Scores at or above ``accept_from`` predict 1.

    Null and empty texts are scored from the bias alone. Long texts are scored in full, in 1 MB chunks, using
    about 100 MB of additional memory. Null ids and duplicate rows pass through. Other columns are ignored, and
    empty input produces empty output.
    """
    scored = docs.select(
        "doc_id", quality_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= accept_from).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, accept_from: float = ACCEPT_FROM
) -> DataFrame:
    """Filter ``docs`` to the rows for which ``score_quality`` predicts 1, keeping all columns."""
    return docs.where(quality_score(docs.sparkSession, model) >= accept_from)


def extract_ngram_sets(texts: pa.Array, features: int) -> Ragged:
    """Return each text's distinct n-grams as hashed feature indices in ``[0, features)``.

    A word's shape encodes the character classes of its first and last two bytes, and whether it repeats the
    previous word.
    """
    if Ragged.of_bytes(texts).lengths.max(initial=0) <= _PIECE_BYTES:
        return _sets(*_hashes_and_shapes(texts), features)
    ngram_sets = [
        _extract_ngram_set_chunked(texts.slice(row, 1), features)
        for row in range(len(texts))
    ]
    return Ragged(
        np.concatenate(ngram_sets), lengths_to_offsets([*map(len, ngram_sets)])
    )


def _extract_ngram_set_chunked(text: pa.Array, features: int) -> np.ndarray:
    """Extract one text's n-grams in chunks, carrying over trailing words for n-grams that span a boundary."""
    ngram_set, tokens, overlap = (
        np.zeros(0, np.int32),
        np.zeros((2, 0), np.uint64),
        max(_SHAPE_NGRAMS) - 1,
    )

    def extract_chunk_ngrams() -> np.ndarray:
        return _sets(
            *(Ragged(row, np.array([0, len(row)])) for row in tokens), features
        )[0]

    for chunk in chunk_on_word_boundaries(text, _PIECE_BYTES):
        hashes, shapes = _hashes_and_shapes(chunk, preceded_by=tokens[0, -1:])
        tokens = np.hstack([tokens[:, -overlap:], [hashes.values, shapes.values]])
        if tokens.shape[1] > overlap:
            combined = np.append(ngram_set, extract_chunk_ngrams())
            ngram_set = Ragged(combined, np.array([0, len(combined)])).distinct().values
    return ngram_set if len(ngram_set) else extract_chunk_ngrams()


def _hashes_and_shapes(
    texts: pa.Array, preceded_by: Sequence[int] = ()
) -> tuple[Ragged, Ragged]:
    words = Words(texts)
    hashes = words.hashes()
    shapes = repeats_previous(hashes).astype(np.uint64)
    shapes[:1] = np.isin(hashes.values[:1], preceded_by)
    for byte_offsets in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _SHAPES[words.data[byte_offsets]]
    return hashes, words.by_text(mix64(shapes))


def _sets(hashes: Ragged, shapes: Ragged, features: int) -> Ragged:
    ngram_groups = [
        *(ngram_hashes(hashes, n) for n in _WORD_NGRAMS),
        *(ngram_hashes(shapes, n) for n in _SHAPE_NGRAMS),
    ]
    offsets = lengths_to_offsets(sum(group.lengths for group in ngram_groups))
    feature_indices = np.empty(offsets[-1], np.int32)
    starts = offsets[:-1]
    for group in ngram_groups:
        feature_indices[expand_spans(starts, group.lengths)] = (
            group.values >> 32
        ) * features >> 32
        starts = starts + group.lengths
    return Ragged(feature_indices, offsets).distinct()


def fit_hinge_loss(
    ngrams: Ragged, vectors: Ragged, signs: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each step solves for one row's dual variable. After a full pass, the active set shrinks to the rows whose
    variable is not at a bound, until those converge. Training stops when a full pass is within tolerance.
    """
    rows = list(zip(ngrams, vectors, signs.tolist()))
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    weights = np.zeros(training.features)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(training.seed)
    active = np.arange(len(rows))
    for _ in range(training.max_passes):
        max_violation = 0.0
        for row in rng.permutation(active).tolist():
            indices, vector, sign = rows[row]
            gradient = sign * (weights.take(indices) @ vector + bias) - 1
            dual = min(
                max(duals[row] - gradient / hessian_diag[row], 0.0), training.cost
            )
            if step := (dual - duals[row]) * sign:
                weights[indices] += step * vector
                bias += step
                duals[row], max_violation = dual, max(max_violation, abs(gradient))
        if max_violation <= training.tolerance and len(active) == len(rows):
            return weights, bias
        is_free = (duals > 0) & (duals < training.cost)
        active = (
            np.flatnonzero(is_free)
            if max_violation > training.tolerance
            else np.arange(len(rows))
        )
    raise ConvergenceError(
        f"The classifier did not settle in {training.max_passes} passes. Allow more of them, or lower its cost."
    )


def _with_ngrams(texts: DataFrame, training: TrainingConfig) -> DataFrame:
    """Return each text's ``good`` label, sampling hash (``draw``), n-gram count and binary-packed n-grams."""
    num_features = training.features

    def pack_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ngrams = extract_ngram_sets(batch["text"], num_features)
            columns = {
                "good": batch["good"],
                "draw": batch["draw"],
                "size": ngrams.lengths,
            }
            yield pa.record_batch(columns | {"ngrams": ngrams.to_binary()})

    hashed_texts = texts.select(
        "good", F.xxhash64(F.lit(training.seed), "doc_id", "text").alias("draw"), "text"
    )
    return hashed_texts.mapInArrow(
        pack_ngrams, "good boolean, draw long, size long, ngrams binary"
    )


def _unpack_ngrams(packed: pa.Array) -> Ragged:
    raw = Ragged.of_bytes(packed)
    return Ragged(raw.values.view(np.int32), raw.offsets // 4)


def _log_count_ratios(examples: DataFrame, training: TrainingConfig) -> np.ndarray:
    """Return each n-gram's log ratio of relative frequency in positive to negative examples, or 0 if unseen."""
    num_features = training.features

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, num_features), np.int64)
        for batch in rebatch_by_text_size(batches, "ngrams"):
            ngrams = _unpack_ngrams(batch["ngrams"])
            classes = np.repeat(
                batch["good"].to_numpy(zero_copy_only=False), ngrams.lengths
            )
            np.add.at(counts.reshape(-1), classes * num_features + ngrams.values, 1)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"ngram": seen, "bad": counts[0, seen], "good": counts[1, seen]}
        )

    partial_counts = examples.select("good", "ngrams").mapInArrow(
        count_ngrams, "ngram long, bad long, good long"
    )
    totals = (
        partial_counts.groupBy("ngram")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .toArrow()
    )
    pos_counts, neg_counts = (
        totals[name].to_numpy() + training.smoothing for name in ("good", "bad")
    )
    ratios = np.zeros(num_features, np.float32)
    ratios[totals["ngram"].to_numpy()] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def _sample_examples(examples: DataFrame, training: TrainingConfig) -> pa.Array:
    """Return the n-grams of the lowest-``draw`` examples, up to the configured limits but always at least one."""
    candidates = (
        examples.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(training.max_rows)
        .toArrow()
    )
    sample_size = np.searchsorted(
        np.cumsum(candidates["size"].to_numpy()), training.max_ngrams, side="right"
    )
    sampled = examples.where(
        F.col("draw") <= candidates["draw"][max(sample_size, 1) - 1].as_py()
    )
    return (
        sampled.select("draw", "ngrams")
        .distinct()
        .toArrow()
        .sort_by("draw")["ngrams"]
        .combine_chunks()
    )


def _unit_vectors(ngrams: Ragged, ratios: np.ndarray) -> Ragged:
    scaled = ratios[ngrams.values]
    norms = np.sqrt(ngrams.holding(scaled**2).sums())
    return ngrams.holding(
        scaled / np.repeat(np.where(norms > 0, norms, 1), ngrams.lengths)
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic curve to Platt's smoothed labels by Newton's method and return its slope and intercept."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones_like(margins)])
    params = np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        logits = design_matrix @ candidate
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits)

    while True:
        probabilities = _logistic(design_matrix @ params)
        hessian = (
            design_matrix.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ design_matrix
        )
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (sample_weights * (targets - probabilities))
        )[0]
        while log_loss(params + step) > log_loss(params):
            step /= 2
        if log_loss(params) - log_loss(params + step) < 1e-9 * sample_weights.sum():
            return params + step
        params += step

"""SentencePiece n-best encoding of whole texts, and decoding.

A segmentation's score is the sum of its piece scores. Text is split into words between any two bytes that
are never adjacent in a piece. Its lattice is then a chain of word lattices, so the forward pass processes
each distinct word only once. The n best paths differ from the best path only in the n - 1 words with the
smallest margin between their top two paths, so the backward A* search runs over a chain of just those words.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.llm.arrays import (
    Ragged,
    split_ranges_by_size,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from spendcast.llm.documents import text_or_empty
from spendcast.llm.piece_lattice import Lattice, PieceMatcher
from spendcast.llm.piece_model import PieceModel
from spendcast.session import limit_arrow_batch_size

N_BEST = 4

_ENCODED_SCHEMA = (
    "doc_id long, n_pieces long, piece_ids array<int>, score double, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, length: int, piece_ids: array<int>>>>>, "
    "round_trips boolean"
)
# Larger batches have a lower proportion of distinct words, so they benefit more from deduplication.
_TEXT_BYTES = 2**22
_LATTICE_BYTES = 2**16


def encode_texts(docs: DataFrame, model: PieceModel, n_best: int = N_BEST) -> DataFrame:
    """Return each row's ``doc_id`` and the ``n_pieces, piece_ids, score`` of the best segmentation of its full text.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations, best first. Each has a score and
    ``edits``, which replace ``length`` ids of the best segmentation beginning at ``start``;
    ``explode_segmentations`` expands them into full id sequences. Ties are broken deterministically.
    ``round_trips`` indicates whether the best ids decode to exactly the input text, which must hold for
    a model with byte fallback and no normalization.

    Null text is treated as empty: no pieces, a score of 0 and no alternatives. Null ids and duplicate
    rows pass through. Other columns are ignored, and empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(_ENCODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    encoder = _Encoder(model, n_best)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, max_bytes=_TEXT_BYTES):
            ids, scores, alternatives = encoder.encode(batch["text"])
            texts = batch["text"].cast(pa.binary()).to_pylist()
            round_trips = [
                decoded == text for decoded, text in zip(model.decode(ids), texts)
            ]
            columns = [
                batch["doc_id"],
                ids.lengths,
                ids.to_lists(),
                scores,
                alternatives,
                round_trips,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        encode, schema
    )


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode the output of ``encode_texts`` into one ``doc_id, rank, score, piece_ids`` row per segmentation."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    ranked_df = encoded_df.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.size("alternatives") + 1))
    )
    alternative = F.get("alternatives", F.col("rank") - 2)
    return ranked_df.select(
        "doc_id",
        "rank",
        F.coalesce(alternative["score"], "score").alias("score"),
        F.coalesce(
            F.aggregate(F.reverse(alternative["edits"]), "piece_ids", apply_edit),
            "piece_ids",
        ).alias("piece_ids"),
    )


def decode_piece_ids(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text. Null input and control ids decode to empty text, and unknown ids to `` ⁇ ``."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = model.decode(
            Ragged(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode(piece_ids)


class _Encoder:
    def __init__(self, model: PieceModel, n_best: int):
        self._model = model
        self._matcher = PieceMatcher(model)
        self._n_best = n_best
        pieces = Ragged.of_bytes(model.spells.take(model.ordinary))
        # Lookup table of the byte pairs that form a word boundary. Boundaries never fall inside a character.
        self._parts_words = np.arange(2**16) & 0xC0 != 0x80
        self._parts_words[_byte_pairs(pieces.values)[np.diff(pieces.owners) == 0]] = (
            False
        )

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, list]:
        """Return the best piece ids, their score, and the alternative segmentations for each text."""
        distinct_words, words = self._words(self._model.normalized(texts))
        best_ids, word_scores, margins = self._best_of_words(distinct_words)
        word_pieces = best_ids.take(words.values)
        scores = words.holding(word_scores[words.values]).sums()

        ambiguous = self._most_doubtful(words.holding(margins[words.values]))
        ambiguous_word_ids = words.values[ambiguous.values]
        chain_words = distinct_words.take(ambiguous_word_ids)
        chains = Ragged(chain_words.values, chain_words.offsets[ambiguous.offsets])
        # For each ambiguous word: its end byte offset in the chain, its first piece's index in the text, and its ids.
        ends = (chain_words.offsets[1:] - chains.offsets[ambiguous.owners]).tolist()
        starts = (
            word_pieces.offsets[ambiguous.values]
            - word_pieces.offsets[words.offsets[ambiguous.owners]]
        ).tolist()
        spans_by_text = ambiguous.holding(
            list(
                zip(
                    ends,
                    starts,
                    best_ids.take(ambiguous_word_ids).to_lists().to_pylist(),
                )
            )
        )

        lattices = self._lattices(chains, chain_words.owners)
        ranked_paths = (
            paths
            for lattice in lattices
            for paths in lattice.ranked_paths(self._n_best)
        )
        alternatives = []
        for paths, word_spans, score in zip(
            ranked_paths, spans_by_text, scores.tolist()
        ):
            candidates = [
                (score - loss, edits)
                for loss, pieces in paths
                if (edits := _diff_from_best_segmentation(pieces, word_spans))
            ]
            alternatives.append(candidates[: self._n_best - 1])
        return (
            Ragged(word_pieces.values, word_pieces.offsets[words.offsets]),
            scores,
            alternatives,
        )

    def _words(self, text: Ragged) -> tuple[Ragged, Ragged]:
        """Split and dictionary-encode texts, returning the distinct words and each text's word ids."""
        is_start = np.zeros(len(text.values) + 1, dtype=bool)
        is_start[1:-1] = self._parts_words[_byte_pairs(text.values)]
        is_start[text.offsets] = True
        starts = np.flatnonzero(is_start)
        encoded = Ragged(text.values, starts).to_binary().dictionary_encode()
        word_ids = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(starts, text.offsets)
        )
        return Ragged.of_bytes(encoded.dictionary), word_ids

    def _lattices(
        self, strings: Ragged, word_indices: np.ndarray | None = None
    ) -> Iterator[Lattice]:
        for start, end in split_ranges_by_size(strings.lengths + 1, _LATTICE_BYTES):
            batch_word_indices = (
                None
                if word_indices is None
                else word_indices[strings.offsets[start] : strings.offsets[end]]
            )
            yield Lattice(
                strings.take(np.arange(start, end)), self._matcher, batch_word_indices
            )

    def _best_of_words(
        self, distinct_words: Ragged
    ) -> tuple[Ragged, np.ndarray, np.ndarray]:
        batch_results = [
            (np.zeros(0, np.int32), np.zeros(0, int), np.zeros(0), np.zeros(0))
        ]
        for lattice in self._lattices(distinct_words):
            paths, margins = lattice.best_paths()
            batch_results.append(
                (paths.values, paths.lengths, lattice.best_scores, margins)
            )
        ids, lengths, scores, margins = map(np.concatenate, zip(*batch_results))
        return Ragged(ids, lengths_to_offsets(lengths)), scores, margins

    def _most_doubtful(self, margins: Ragged) -> Ragged:
        """Return the positions of each text's ``n_best - 1`` most ambiguous words (smallest score margins)."""
        remaining = margins.values.copy()
        is_selected = np.zeros(len(margins.values), dtype=bool)
        nonempty_rows = np.flatnonzero(margins.lengths)
        starts = margins.offsets[nonempty_rows]
        lengths = margins.lengths[nonempty_rows]
        for _ in range(self._n_best - 1):
            min_positions = np.flatnonzero(
                remaining == np.repeat(np.minimum.reduceat(remaining, starts), lengths)
            )
            positions = min_positions[np.searchsorted(min_positions, starts)]
            is_selected[positions[np.isfinite(remaining[positions])]] = True
            remaining[positions] = np.inf
        return margins.holding(np.arange(len(remaining))).where(is_selected)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _diff_from_best_segmentation(
    pieces: list[tuple[int, int]], word_spans: list[tuple[int, int, list[int]]]
) -> list[tuple]:
    """Return an edit for each word where a path through the word chain differs from the best segmentation."""
    edits, piece_start = [], 0
    for byte_end, edit_start, best_ids in word_spans:
        piece_end = bisect_left(pieces, (byte_end,))
        ids = [piece_id for _, piece_id in pieces[piece_start:piece_end]]
        if ids != best_ids:
            edits.append((edit_start, len(best_ids), ids))
        piece_start = piece_end
    return edits

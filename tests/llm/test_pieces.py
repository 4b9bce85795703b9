import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from spendcast.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from spendcast.llm.pieces import (
    _Encoder,
    decode_piece_ids,
    encode_texts,
    explode_segmentations,
)
from tests.llm.corpus import generate_text, table

SCORES = {
    "a": -3,
    "b": -3,
    " ": -2,
    "é": -4,
    "aa": -6,
    "ab": -5,
    " a": -4,
    "  ": -4,
    "bab": -8,
    " abé": -9,
}
# Serialized protobuf fields to append to a model file to select the unigram algorithm or remove extra whitespace.
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def all_segmentations(text: str, scores: dict) -> list[tuple[float, list[int]]]:
    if not text:
        return [(0, [])]
    candidates = [
        (piece, score, piece_id)
        for piece_id, (piece, score) in enumerate(scores.items(), 1)
    ]
    candidates += [] if text[0] in scores else [(text[0], min(scores.values()) - 10, 0)]
    return [
        (score + suffix_score, [piece_id, *suffix_ids])
        for piece, score, piece_id in candidates
        if text.startswith(piece)
        for suffix_score, suffix_ids in all_segmentations(text[len(piece) :], scores)
    ]


def apply_edits(piece_ids: list[int], edits: list[tuple]) -> list[int]:
    for start, length, replacement_ids in reversed(edits):
        piece_ids = [*piece_ids[:start], *replacement_ids, *piece_ids[start + length :]]
    return piece_ids


@given(
    st.lists(st.text("aab é?", max_size=14), min_size=1, max_size=4),
    st.integers(1, 6),
    st.booleans(),
)
@settings(deadline=None, max_examples=200)
def test_n_best_segmentations_match_brute_force(texts, n_best, spans_words):
    scores = SCORES | ({"b a": -5} if spans_words else {})
    piece_bytes = pa.array([b"?", *map(str.encode, scores)])
    tiny_model = PieceModel(
        piece_bytes,
        np.array([0.0, *scores.values()]),
        np.arange(1, len(piece_bytes)),
        None,
        unknown_id=0,
    )
    for text, ids, score, alternatives in zip(
        texts, *_Encoder(tiny_model, n_best).encode(pa.array(texts)), strict=True
    ):
        actual = [
            (score, ids.tolist()),
            *(
                (alt_score, apply_edits(ids.tolist(), edits))
                for alt_score, edits in alternatives
            ),
        ]
        candidates = all_segmentations(text and f" {text}", scores)
        assert [score for score, _ in actual] == sorted(
            (score for score, _ in candidates), reverse=True
        )[:n_best]
        assert all(
            segmentation in candidates and actual.count(segmentation) == 1
            for segmentation in actual
        )


def test_n_best_scores_match_sentencepiece(spark, model, model_bytes):
    texts = [
        "Hello world, unbelievable tokenization!",
        "Die Größe der Straße",
        generate_text(1, 6),
    ]
    processor = SentencePieceProcessor(model_proto=model_bytes + AS_UNIGRAM)
    rows = explode_segmentations(
        encode_texts(table(spark, list(enumerate(texts))), model, n_best=8)
    ).collect()
    for doc_id, text in enumerate(texts):
        actual = sorted(
            (row for row in rows if row.doc_id == doc_id), key=lambda row: row.rank
        )
        expected = processor.nbest_encode(text, nbest_size=8)
        assert [row.score for row in actual] == [
            model.scores[ids].sum() for ids in expected
        ]
        assert all(row.score == model.scores[row.piece_ids].sum() for row in actual)
        assert {processor.decode(row.piece_ids) for row in actual} == {text}


def test_every_segmentation_decodes_to_original_text(spark, model):
    texts = [
        None,
        "",
        " ",
        "  a  b ",
        "tab\tand\r\nline\x00",
        "mark ▁ and 🦩𝔘",
        "<s><0x41>",
        "z" * 3000,
        " " * 500,
    ]
    rows = [
        *enumerate([*texts, generate_text(2, 50_000)]),
        (3, texts[3]),
        (None, "no id"),
    ]
    encoded_df = encode_texts(table(spark, rows), model).cache()
    assert [(row.doc_id, row.round_trips) for row in encoded_df.collect()] == [
        (doc_id, True) for doc_id, _ in rows
    ]
    assert tuple(encoded_df.first()) == (0, 0, [], 0.0, [], True)
    decoded = (
        explode_segmentations(encoded_df)
        .select("doc_id", decode_piece_ids("piece_ids", model))
        .collect()
    )
    assert len(decoded) > len(rows) and set(map(tuple, decoded)) == {
        (doc_id, text or "") for doc_id, text in rows
    }
    encoded_df.unpersist()


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    ids_df = table(
        spark,
        [(None,), ([],), ([1, 272, 2],), ([272, 10**6, None],), ([3 + 0xC3],)],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.select(decode_piece_ids("ids", model)).collect()
    ] == ["", "", "the", "the ⁇  ⁇ ", "�"]


def test_applies_model_whitespace_normalization(spark, model_bytes, tmp_path):
    (tmp_path / "squeezing.model").write_bytes(model_bytes + SQUEEZING)
    normalizing_model = PieceModel.load(str(tmp_path / "squeezing.model"))
    padded, clean = encode_texts(
        table(spark, [(1, " the   end "), (2, "the end")]), normalizing_model
    ).collect()
    assert padded.piece_ids == clean.piece_ids and (
        padded.round_trips,
        clean.round_trips,
    ) == (False, True)


def test_empty_input_returns_no_rows(spark, model):
    assert encode_texts(table(spark, []), model).collect() == []

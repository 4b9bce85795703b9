"""SentencePiece model vocabulary: pieces, their scores, and decoding from ids to text."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from spendcast.llm.arrays import Ragged

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's space marker, unknown-piece text, and unknown-piece penalty relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_NORMALIZER_PROBE = " A  ﬁ\t"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary holding each piece's bytes (``spells``) and score, indexed by piece id.

    Only ``ordinary`` ids are matched against text. Out-of-vocabulary characters fall back to ``byte_ids`` if
    available, otherwise to ``unknown_id``. ``normalizer`` holds the serialized model if its rules modify text.
    """

    spells: pa.BinaryArray
    scores: np.ndarray
    ordinary: np.ndarray
    byte_ids: np.ndarray | None
    unknown_id: int
    adds_space: bool = True
    normalizer: bytes | None = None

    @classmethod
    def load(cls, model_file: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL_FILE`` in the ``TOKENIZER_DIR`` directory."""
        if model_file is None and "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                "Name a SentencePiece model file, or its folder in TOKENIZER_DIR."
            )
        model_proto = Path(
            model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        ).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        piece_bytes, ordinary_ids, byte_ids = [], [], {}
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                piece_bytes.append(
                    bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                )
                byte_ids[piece_bytes[-1]] = piece_id
            elif (
                model.is_unknown(piece_id)
                or model.is_control(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes.append(
                    UNKNOWN_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                piece_bytes.append(piece.replace(SPACE_MARK, " ").encode())
                ordinary_ids.append(piece_id)
        adds_space = model.normalize("a").startswith(SPACE_MARK)
        preserves_text = (
            model.normalize(_NORMALIZER_PROBE).replace(SPACE_MARK, " ")[adds_space:]
            == _NORMALIZER_PROBE
        )
        return cls(
            pa.array(piece_bytes, pa.binary()),
            np.array(
                [model.get_score(piece_id) for piece_id in range(len(piece_bytes))]
            ),
            np.array(ordinary_ids),
            (
                np.array([byte_ids[bytes([byte])] for byte in range(256)])
                if byte_ids
                else None
            ),
            model.unk_id(),
            adds_space,
            None if preserves_text else model_proto,
        )

    def normalized(self, texts: pa.Array) -> Ragged:
        """Return the normalized bytes to segment. Spaces are not escaped, so a literal space marker round-trips."""
        if self.normalizer:
            model = SentencePieceProcessor(model_proto=self.normalizer)
            normalized_texts = [
                model.normalize(text).replace(SPACE_MARK, " ")
                for text in texts.to_pylist()
            ]
            return Ragged.of_bytes(pa.array(normalized_texts, pa.string()))
        text = Ragged.of_bytes(texts)
        needs_prefix = (text.lengths > 0) & self.adds_space
        prefixed = np.insert(text.values, text.offsets[:-1][needs_prefix], ord(" "))
        return Ragged(prefixed, text.offsets + np.append(0, np.cumsum(needs_prefix)))

    def decode(self, ids: Ragged) -> list[bytes]:
        """Decode each row of ids to bytes. Out-of-vocabulary ids decode as the unknown piece."""
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(self.spells)),
            ids.values,
            self.unknown_id,
        )
        pieces = Ragged.of_bytes(self.spells.take(valid_ids))
        texts = Ragged(pieces.values, pieces.offsets[ids.offsets])
        return [text.tobytes().removeprefix(b" " * self.adds_space) for text in texts]

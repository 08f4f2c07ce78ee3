"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import os
from dataclasses import dataclass

import sentencepiece

_SPACE_MARKER = "▁"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with space markers replaced by literal spaces."""

    # Maps each normal piece to its id and score.
    pieces: dict[str, tuple[int, float]]
    # Byte fallback ids for bytes 0 to 255; empty if the model has none.
    byte_ids: list[int]
    # Decoded bytes for each id; empty for control, unknown and unused ids.
    surfaces: list[bytes]
    adds_leading_space: bool


def read_piece_model(path: str) -> PieceModel:
    """Read the vocabulary from a `.model` file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, byte_ids, surfaces = {}, {}, []
    for token_id in range(model.get_piece_size()):
        piece = model.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
        if model.is_byte(token_id):
            surfaces.append(bytes.fromhex(piece.removeprefix("<0x").removesuffix(">")))
            byte_ids[surfaces[-1]] = token_id
        elif (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_unused(token_id)
        ):
            surfaces.append(b"")
        else:
            surfaces.append(piece.encode())
            pieces[piece] = token_id, model.get_score(token_id)
    adds_leading_space = model.normalize("a").startswith(_SPACE_MARKER)
    ordered_byte_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
    return PieceModel(pieces, ordered_byte_ids, surfaces, adds_leading_space)

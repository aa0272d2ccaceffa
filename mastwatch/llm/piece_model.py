"""SentencePiece BPE vocabulary. The sentencepiece library is only used to load the model and normalize text."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from mastwatch.llm.arrays import from_arrow_binary
from mastwatch.llm.words import IndexedTexts

# SentencePiece's whitespace marker.
SPACE = "▁"


class PieceModel:
    """A validated SentencePiece BPE model.

    ``ids`` and ``ranks`` cover the regular (non-reserved) pieces. Merges with a lower rank are applied first.
    """

    def __init__(self, path: str):
        self.library = processor = SentencePieceProcessor(model_file=path)
        self.size = processor.get_piece_size()
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        regular_ids = [
            i
            for i in range(self.size)
            if not any(check(i) for check in reserved_checks)
        ]
        self.ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in regular_ids
        }
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self.ranks = {piece: rank_by_score[score] for piece, score in scores.items()}

        requirements = {
            "byte fallback": all(map(processor.is_byte, self.byte_ids.tolist())),
            "merge ranks as scores": all(
                score.is_integer() for score in scores.values()
            ),
            "no user-defined pieces": list(scores.values()).count(0) <= 1,
            "no unused pieces": not any(map(processor.is_unused, regular_ids)),
            "no pieces that span words": not any(
                SPACE in piece.lstrip(SPACE) for piece in self.ids
            ),
            "a piece for each character of its pieces": set("".join(self.ids))
            <= self.ids.keys(),
        }
        if unmet := [
            requirement for requirement, met in requirements.items() if not met
        ]:
            raise ValueError(f"{path} must have {', '.join(unmet)}")

    def words(self, texts: pa.Array) -> IndexedTexts:
        """Normalize the texts and split them into words before each run of spaces."""
        normalized = [self.library.normalize(text) for text in texts.to_pylist()]
        data, offsets = from_arrow_binary(pa.array(normalized, pa.string()))
        first, second, third = SPACE.encode()
        space_starts = np.zeros(len(data), bool)
        space_starts[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        space_starts[3:] &= ~space_starts[:-3]
        return IndexedTexts.cut(data, offsets, space_starts)


@cache
def load_piece_model(path: str) -> PieceModel:
    """Load the model at ``path``, cached per process."""
    return PieceModel(path)

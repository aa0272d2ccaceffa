"""SentencePiece encoding and decoding, with suffix-array matching in the encoder.

The uncached words in a batch are concatenated and their suffixes sorted. Two binary searches per piece find the
range of its occurrences, which form the edges of a lattice. The edges are sorted by position and relaxed for all
words at once, and the paths are recovered by backtracking.

BPE scores are merge ranks, so the encoding is not the path with the best total score. It is the unique path on
which every pair of adjacent pieces, when encoded in isolation, produces the same two pieces (Berglund and
van der Merwe, "Formalizing BPE tokenization", 2023). Edge relaxation therefore tests that condition.
"""

from __future__ import annotations

import codecs
import math
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, transform

from mastwatch.llm.arrays import (
    to_arrow_binary,
    to_arrow_list,
    from_arrow_binary,
    from_arrow_list,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
)
from mastwatch.llm.characters import to_code_points
from mastwatch.llm.corpus import sanitized_text
from mastwatch.llm.piece_model import SPACE, PieceModel, load_piece_model
from mastwatch.llm.tasks import CHUNK_BYTES, with_computed_columns
from mastwatch.llm.words import WordCache

_NO_PIECE = -1

# SentencePiece emits one U+FFFD per invalid byte, whereas Python may emit one for several bytes.
_REPLACE_EACH_BYTE_HANDLER = "mastwatch.replace-each-byte"
codecs.register_error(
    _REPLACE_EACH_BYTE_HANDLER,
    lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1),
)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the piece ids of the full ``text``, and ``lossless``, whether they decode back to that text.

    No BOS or EOS tokens are added, and null or empty text produces no ids. The round trip is lossy if
    normalization changes the text or the text contains the model's whitespace marker. Rows are encoded
    independently without a shuffle, so duplicate rows and other columns pass through. Existing ``ids`` and
    ``lossless`` columns are replaced.
    """

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        codec = load_codec(model_path)
        ids = codec.encode(texts)
        return {"ids": ids, "lossless": pc.equal(codec.decode(ids), texts)}

    return with_computed_columns(
        docs,
        sanitized_text(),
        encode_batch,
        "ids array<int>, lossless boolean",
        CHUNK_BYTES,
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``text``, decoded from ``ids``.

    A null list decodes to an empty string. Control pieces are skipped, and null or out-of-vocabulary ids are
    treated as the unknown piece.
    """
    ids = transform("ids", lambda piece_id: coalesce(piece_id, lit(_NO_PIECE)))
    return with_computed_columns(
        df,
        ids,
        lambda batch: {"text": load_codec(model_path).decode(batch)},
        "text string",
    )


class PieceCodec:
    """Vectorized SentencePiece encoder and decoder.

    A symbol is the piece id of a single character, so each piece is represented as a short array of symbols.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._rule = _PieceAdjacencyRule(model)
        self._words = WordCache(self._encode_words)
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in model.ids.items()
            if len(piece) == 1
        }
        self._symbols = np.full(max(char_ids) + 2, _NO_PIECE, np.int32)
        self._symbols[list(char_ids)] = list(char_ids.values())
        self._pieces = np.array(list(model.ids.values()), np.int32)
        self._lengths = np.ones(model.size, np.int32)
        self._lengths[self._pieces] = list(map(len, model.ids))
        self._depth = int(self._lengths.max())
        self._spellings = np.full((len(self._pieces), self._depth), _NO_PIECE, np.int32)
        for row, piece in zip(self._spellings, model.ids):
            row[: len(piece)] = [model.ids[character] for character in piece]
        self._surfaces = _surfaces(model)
        self._adds_space = model.library.normalize("a").startswith(SPACE)
        self._begins_with_space = np.zeros(model.size, bool)
        self._begins_with_space[self._pieces] = [
            piece.startswith(SPACE) for piece in model.ids
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        words = self._model.words(texts)
        return to_arrow_list(*words.joined(self._words(words.distinct), "<i4"))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids, offsets = from_arrow_list(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < self._model.size), ids, self._model.library.unk_id()
        )
        data, byte_offsets = from_arrow_binary(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        if self._adds_space:
            nonempty = starts < ends
            starts[nonempty] += self._begins_with_space[
                ids[np.searchsorted(byte_offsets, starts[nonempty], "right") - 1]
            ]
        content = data.tobytes()
        spans = zip(starts.tolist(), ends.tolist())
        return pa.array(
            [
                content[start:end].decode(errors=_REPLACE_EACH_BYTE_HANDLER)
                for start, end in spans
            ],
            pa.string(),
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        symbols, offsets = self._spelled(pa.array(words, pa.string()))
        starts, pieces = self._edges(symbols, offsets)
        ends, ids = self._path(starts, pieces, len(symbols))
        return (
            to_arrow_binary(ids, np.searchsorted(ends, offsets, "right"))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _spelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert words to symbols and offsets. Out-of-vocabulary characters fall back to one symbol per byte."""
        data, offsets = from_arrow_binary(words)
        is_lead_byte = data & 0xC0 != 0x80
        symbols = self._symbols.take(to_code_points(words)[0], mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_unknown = symbols == _NO_PIECE
        symbols[is_unknown] = self._model.byte_ids[data[is_unknown]]
        return (
            symbols[is_lead_byte | is_unknown],
            lengths_to_offsets(is_lead_byte | is_unknown)[offsets],
        )

    def _edges(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lattice edges: the start position and id of every piece occurrence within a word."""
        # Densely renumber the symbols present from 1, so they usually fit in a byte. The last entry is for padding.
        is_present = np.bincount(symbols, minlength=self._model.size + 1) > 0
        code_dtype = np.min_scalar_type(is_present.sum() + 1).newbyteorder(">")
        codes = np.cumsum(is_present) * is_present
        text = np.append(codes[symbols], np.zeros(self._depth - 1, int)).astype(
            code_dtype
        )

        def as_strings(rows: np.ndarray) -> np.ndarray:
            return (
                np.ascontiguousarray(rows, code_dtype)
                .view(f"S{self._depth * code_dtype.itemsize}")
                .ravel()
            )

        suffixes = as_strings(sliding_window_view(text, self._depth))
        suffix_array = np.argsort(suffixes)
        suffixes = suffixes[suffix_array]
        is_candidate = (
            is_present[self._spellings] | (self._spellings == _NO_PIECE)
        ).all(axis=1)
        lower = codes[self._spellings[is_candidate]]
        first = np.searchsorted(suffixes, as_strings(lower))
        counts = (
            np.searchsorted(
                suffixes,
                as_strings(np.where(lower, lower, np.iinfo(code_dtype).max)),
                "right",
            )
            - first
        )

        fallback_positions = np.flatnonzero(np.isin(symbols, self._model.byte_ids))
        starts = np.concatenate(
            (suffix_array[concat_ranges(first, counts)], fallback_positions),
            dtype=np.int32,
        )
        pieces = np.concatenate(
            (np.repeat(self._pieces[is_candidate], counts), symbols[fallback_positions])
        )
        within_word = (
            starts + self._lengths[pieces]
            <= np.repeat(offsets[1:], np.diff(offsets))[starts]
        )
        return starts[within_word], pieces[within_word]

    def _path(
        self, starts: np.ndarray, pieces: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and piece ids of the selected edges.

        The lattice is split wherever no edge spans a position, and the independent segments are relaxed together.
        """
        ends = starts + self._lengths[pieces]
        n_spanning = np.cumsum(
            np.bincount(starts + 1, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )
        segment_offsets = run_offsets(n_spanning[:size] == 0)
        segment_starts = segment_offsets[
            lengths_to_row_indices(np.diff(segment_offsets))
        ][starts]
        relative_ends = ends - segment_starts
        order = np.argsort(
            relative_ends.astype(np.min_scalar_type(relative_ends.max())), kind="stable"
        )

        incoming_piece = np.full(size + 1, _NO_PIECE, np.int32)
        for edges in np.split(order, np.cumsum(np.bincount(relative_ends))[1:-1]):
            previous = np.where(
                starts[edges] == segment_starts[edges],
                _NO_PIECE,
                incoming_piece[starts[edges]],
            )
            selected = edges[self._rule.may_follow(previous, pieces[edges])]
            incoming_piece[ends[selected]] = pieces[selected]

        on_path = np.zeros(size + 1, bool)
        positions = segment_offsets[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[incoming_piece[positions]]
            positions = positions[n_spanning[positions] > 0]
        return np.flatnonzero(on_path), incoming_piece[on_path]


class _PieceAdjacencyRule:
    """Checks whether two pieces can be adjacent in a valid BPE encoding."""

    def __init__(self, model: PieceModel):
        self._size = model.size
        self._ranks = model.ranks
        self._texts = {piece_id: piece for piece, piece_id in model.ids.items()}
        self._history = cache(self._merge_history)
        self._allowed = lru_cache(2**18)(self._stay_apart)

    def may_follow(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        pairs = pa.array(
            previous.astype(np.int64) * self._size + pieces
        ).dictionary_encode()
        return np.fromiter(
            map(self._allowed, pairs.dictionary.to_numpy().tolist()), bool
        )[pairs.indices.to_numpy()]

    def _merge_history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge rank) before each merge in the piece and after the last."""
        symbols, history = list(self._texts[piece_id]), []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            history.append(
                (symbols[0], symbols[-1], min_rank := min(ranks, default=math.inf))
            )
            if min_rank == math.inf:
                return history
            index = ranks.index(min_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, pair_key: int) -> bool:
        """Replay both pieces' merges in rank order and check that no merge across their boundary takes priority."""
        left, right = divmod(pair_key, self._size)
        if right not in self._texts:
            return True
        if self._history(right)[-1][0] != self._texts[right]:
            return False
        if left == _NO_PIECE:
            return True
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (_, last, left_rank), (first, _, right_rank) = next(left_history), next(
            right_history
        )
        while True:
            boundary_rank = self._ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                _, last, left_rank = next(left_history)
            else:
                first, _, right_rank = next(right_history)


def _surfaces(model: PieceModel) -> pa.Array:
    """Build a lookup table from piece id to decoded bytes."""
    surfaces = [b""] * model.size
    surfaces[model.library.unk_id()] = model.library.decode(
        [model.library.unk_id()]
    ).encode()
    for piece, piece_id in model.ids.items():
        surfaces[piece_id] = piece.replace(SPACE, " ").encode()
    for byte, piece_id in enumerate(model.byte_ids):
        surfaces[piece_id] = bytes([byte])
    return pa.array(surfaces, pa.binary())


@cache
def load_codec(model_path: str) -> PieceCodec:
    """Load the codec for a model file, cached per process."""
    return PieceCodec(load_piece_model(model_path))

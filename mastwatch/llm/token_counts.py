"""Count SentencePiece tokens using BPE merges over a heap and a linked list, without materializing token ids."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mastwatch.llm.arrays import row_sums
from mastwatch.llm.corpus import sanitized_text
from mastwatch.llm.piece_model import load_piece_model
from mastwatch.llm.tasks import CHUNK_BYTES, with_computed_columns
from mastwatch.llm.words import WordCache


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, excluding BOS and EOS tokens.

    Strings such as ``<s>`` are treated as plain text. A null or empty text has 0 tokens. Rows are counted
    independently, without a shuffle, so duplicate rows and other columns are preserved. An existing ``n_tokens``
    column is replaced.
    """

    def count_chunk(texts: pa.Array) -> dict[str, np.ndarray]:
        words = load_piece_model(model_path).words(texts)
        counts = np.array(_get_token_count_cache(model_path)(words.distinct), np.int64)
        return {"n_tokens": row_sums(counts[words.indices], words.offsets)}

    return with_computed_columns(
        docs, sanitized_text(), count_chunk, "n_tokens bigint", 4 * CHUNK_BYTES
    )


@cache
def _get_token_count_cache(model_path: str) -> WordCache[int]:
    ranks = load_piece_model(model_path).ranks
    alphabet = frozenset(piece for piece in ranks if len(piece) == 1)

    def count_word_tokens(word: str) -> int:
        num_symbols = len(word)
        if not alphabet.issuperset(word):
            # Byte fallback: an out-of-vocabulary character becomes one symbol per byte and never merges.
            num_symbols = sum(
                1 if character in alphabet else len(character.encode())
                for character in word
            )
        return num_symbols - count_merges(word, ranks)

    return WordCache(lambda words: [count_word_tokens(word.decode()) for word in words])


def count_merges(word: str, ranks: Mapping[str, int]) -> int:
    """Count BPE merges in O(n log n), always merging the lowest-ranked adjacent pair (leftmost on ties).

    A symbol is identified by its start position. ``next_pos`` and ``prev_pos`` form a doubly linked list of the
    remaining symbols. The heap holds (rank, left, right, end) for each candidate pair and may have stale entries.
    """
    size, get_rank = len(word), ranks.get
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
        if left and (rank := get_rank(word[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], left, end))
        if end < size and (rank := get_rank(word[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, end, next_pos[end]))
    return merges

"""Tokenize each distinct word once. Subword merges never cross word boundaries, and most words are repeats."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

from mastwatch.llm.arrays import to_arrow_binary, from_arrow_binary, run_offsets

T = TypeVar("T")

# These limits cap each cache at about 100 MB.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path. ``directory`` (default ``$TOKENIZER_DIR``) must exist on every executor."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class IndexedTexts:
    """Dictionary-encoded texts, each stored as a row of indices into the list of distinct words."""

    distinct: list[bytes]
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> IndexedTexts:
        """Split ``data`` into words at the text ``offsets`` and wherever ``starts`` is true."""
        starts = starts.copy()
        starts[offsets[offsets < len(data)]] = True
        word_offsets = run_offsets(starts)
        encoded = to_arrow_binary(data, word_offsets).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct, encoded.indices.to_numpy(), np.searchsorted(word_offsets, offsets)
        )

    def joined(
        self, encoded_words: Sequence[bytes], dtype: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the packed values of each distinct word into a flat array with per-text offsets."""
        data, word_offsets = from_arrow_binary(
            pa.array(encoded_words, pa.binary()).take(self.indices)
        )
        return data.view(dtype), word_offsets[self.offsets] // np.dtype(dtype).itemsize


class WordCache(Generic[T]):
    """A bounded cache of per-word ``compute`` results."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], Sequence[T]],
        capacity: int = _MAX_CACHED_WORDS,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, T] = {}

    def __call__(self, words: list[bytes]) -> list[T]:
        results = list(map(self._known.get, words))
        misses = [i for i, result in enumerate(results) if result is None]
        if not misses:
            return results
        if len(self._known) + len(misses) > self._capacity:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        for i, result in zip(misses, self._compute([words[i] for i in misses])):
            results[i] = result
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = result
        return results

"""The token ids of texts, as the ``tokenizers`` library gives them without added special tokens."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mastwatch.llm.arrays import (
    to_arrow_binary,
    from_arrow_binary,
    lengths_to_offsets,
    run_offsets,
)
from mastwatch.llm.words import WordCache, IndexedTexts

# Ids are stored as little-endian unsigned 32-bit numbers.
ID_TYPE = "<u4"
ID_BYTES = 4

_WORDS_PER_CALL = 256

# The first bytes of all white-space and control characters in UTF-8.
_SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]


class IdEncoder:
    """A byte-level tokenizer sees each distinct word once; any other kind sees whole texts."""

    def __init__(self, path: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._begins_word = _build_word_boundary_mask(tokenizer)
        self._words = WordCache(self._encode_words)
        sizes = {number: len(token) for token, number in tokenizer.get_vocab().items()}
        sizes |= {
            number: len(one.content.encode())
            for number, one in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts, and their offsets."""
        data, offsets = from_arrow_binary(texts)
        words = IndexedTexts.cut(data, offsets, self._word_starts(data, offsets))
        return words.joined(self._words(words.distinct), ID_TYPE)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data), bool)
        starts[:-1] = (data[:-1] == ord(" ")) & self._begins_word.take(data[1:])
        starts[offsets[offsets > 0] - 1] = False
        return starts

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """A call of the library costs as much as a word, so words are strung together and their ids cut apart."""
        data, offsets = from_arrow_binary(pa.array(words, pa.binary()))
        opens = ~self._word_starts(data, offsets)[offsets[:-1]]
        opens[::_WORDS_PER_CALL] = True
        strings = (
            to_arrow_binary(data, offsets[run_offsets(opens)])
            .cast(pa.string())
            .to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([one], add_special_tokens=False)[0].ids
            for one in strings
        )
        parts = [np.array(own, ID_TYPE) for own in encoded]
        ids = np.concatenate(parts)
        bounds = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        bounds[run_offsets(opens)] = lengths_to_offsets(list(map(len, parts)))
        return to_arrow_binary(ids, bounds).to_numpy(zero_copy_only=False).tolist()


def _build_word_boundary_mask(tokenizer: Tokenizer) -> np.ndarray:
    """For each byte, whether a text can be cut before a space that this byte follows, without changing its ids."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    splits_at_spaces = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    plain = tokenizer.normalizer is None and not any(
        " " in one.content or one.lstrip or one.rstrip for one in added
    )
    leads = np.full(
        256,
        splits_at_spaces
        and plain
        and tokenizer.get_vocab().keys() >= set(ByteLevel.alphabet()),
    )
    leads[_SPACE_LEADS + [one.content.encode()[0] for one in added]] = False
    return leads


@cache
def load_id_encoder(path: str) -> IdEncoder:
    """The encoder for a ``tokenizer.json``, read once per process."""
    return IdEncoder(path)

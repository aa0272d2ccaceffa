"""Convert texts to code point arrays, fold case, and replace everything but letters and digits with spaces."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mastwatch.llm.arrays import from_arrow_binary, lengths_to_offsets

SPACE = ord(" ")


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of an Arrow string array, which must not contain nulls."""
    concatenated = from_arrow_binary(texts)[0].tobytes().decode()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def fold_code_points(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase code points whose major Unicode category is in ``categories``, and replace the rest with ``SPACE``."""
    table = _get_folding_table(categories)
    result = table.take(code_points)
    if result.all():
        return result
    for code_point in np.unique(code_points[result == 0]).tolist():
        is_allowed = unicodedata.category(chr(code_point))[0] in categories
        table[code_point] = ord(chr(code_point).lower()[0]) if is_allowed else SPACE
    return table.take(code_points)


@cache
def _get_folding_table(categories: str) -> np.ndarray:
    """Return the cached lookup table for these categories. Entries are populated lazily."""
    return np.zeros(sys.maxunicode + 1, np.uint32)

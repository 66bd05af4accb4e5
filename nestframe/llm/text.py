"""Words, shingles and their 64-bit hashes, computed on the UTF-8 bytes of a text.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Everything else, including every
non-ASCII letter, is compared as it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SPACES = b" \t\n\v\f\r"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values of an array, ascending."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order."""
    words = text.lower().split()  # on bytes, both know only ASCII
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; with fewer words, of the whole sequence."""
    size = min(size, len(words))
    if size == 0:
        return np.empty(0, dtype=np.uint64)
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total *= _MIX
        total += words[k : k + count]
        total ^= total >> np.uint64(32)
    total *= _MIX
    return total ^ (total >> np.uint64(29))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending; empty for a text without words."""
    return distinct(shingles(word_hashes(text), size))


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column, a few at a time; a null is an empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for start in range(0, len(column), 100):
        for text in column.slice(start, 100).cast(kind).to_pylist():
            yield text or b""

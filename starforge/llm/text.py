"""Vectorised word hashing over Arrow text columns.

Words are runs of bytes outside a separator set, with A-Z lower-cased. Every word of a column is hashed with
array operations over its bytes, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once. Longer texts are hashed in pieces cut between words.
BLOCK = 1 << 20

WHITESPACE = bytes([32, *range(9, 14)])
#: ASCII other than letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK + 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column and the offset of each text in them, the end included. Null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if not at[-1] - at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8, at[-1] - at[0], at[0]), at - at[0]


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about `size` bytes of text each, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, end and hash of each word, block by block. Words never reach across texts."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    low = 0
    while low < len(data):
        high = min(low + BLOCK, len(data))
        limit = offsets[np.searchsorted(offsets, high)]
        while high < limit:
            gaps = np.flatnonzero(~in_word[data[high : min(high + 4096, limit)]])
            if len(gaps):
                high += gaps[0]
                break
            high = min(high + 4096, limit)
        block = data[low:high]
        word = in_word[block]
        edges = np.unique(offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, high)] - low)
        begin, end = word.copy(), word.copy()
        begin[1:] &= ~word[:-1]
        begin[edges] = word[edges]
        end[:-1] &= ~word[1:]
        end[edges - 1] = word[edges - 1]
        begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_byte_values()[block] * powers_of(_BASE, len(block)), out=sums[1:])
        yield begin + low, end + low, mix((sums[end] - sums[begin]) * powers_of(_INVERSE, len(block))[begin])
        low = high


def word_hashes(texts: pa.Array, separators: bytes = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of a column, and the position of each text's first word among them, the end included."""
    data, offsets = text_bytes(texts)
    spans = [(begin, hashes) for begin, _, hashes in word_spans(data, offsets, separators)]
    if not spans:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate([h for _, h in spans]), np.searchsorted(np.concatenate([b for b, _ in spans]), offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `width` words.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    words, firsts = word_hashes(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i, factor in enumerate(factors):
        runs += words[i : i + len(runs)] * factor
    runs = mix(runs)
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if end - start >= width:
            yield np.unique(runs[start : end - width + 1])
        elif end > start:
            yield mix(np.sum(words[start:end] * factors[: end - start], keepdims=True) + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)

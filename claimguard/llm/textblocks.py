"""Vectorised word arithmetic on blocks of texts, used inside Arrow tasks.

A word is a maximal run of bytes other than space and the controls 9 to 13.
Words are hashed to 64 bits, so equality of words is equality of hashes up to a
collision chance of about pairs / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 2048
_M1, _M2, _GAP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x5851F42D4C957F2D
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on all input bits."""
    x = x + _GAP
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the step and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        _POWERS[:] = []
        for factor in (_STEP, _STEP_INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS[0][:n], _POWERS[1][:n]


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Slices of a batch as (first row, texts as UTF-8); a null text is empty.

    A slice ends once it holds ``limit`` bytes or BLOCK_ROWS texts, so work arrays
    stay small whatever the batch; a single longer text forms a slice of its own.
    """
    start, size, texts = 0, 0, []
    for i, value in enumerate(batch.column(column)):
        text = (value.as_py() or "").encode()
        if texts and (size + len(text) > limit or len(texts) == BLOCK_ROWS):
            yield start, texts
            start, size, texts = i, 0, []
        texts.append(text)
        size += len(text)
    if texts:
        yield start, texts


def word_hashes(texts: list[bytes], between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case A-Z and hash every word: (text number, hash), in reading order.

    ``between`` marks the byte values that separate words; a blank must be one.
    """
    raw = LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    space = between[raw]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    first, end = edge[0::2], edge[1::2]
    up, down = _powers(len(raw))
    letters = _LETTER[raw]
    letters *= up
    total = np.cumsum(letters)
    hashes = mix((total[end - 1] - total[first - 1]) * down[first])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.searchsorted(ends, first, "left"), hashes


def per_text(number: np.ndarray, n: int) -> np.ndarray:
    """Bounds of each text's words: words of text i are at bounds[i]:bounds[i+1]."""
    return np.searchsorted(number, np.arange(n + 1))

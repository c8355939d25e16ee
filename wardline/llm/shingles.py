"""Hashed word shingles of whole texts, computed on flat byte arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wardline.llm.bpe import SPACE
from wardline.llm.texts import flat

ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte; A-Z share those of a-z.
_SIGN = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))
_SIGN[65:91] = _SIGN[97:123]


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of values[start:stop] for each pair, the same wherever the stretch lies."""
    n = len(values) + 1
    total = np.zeros(n, np.uint64)
    np.cumsum(values * powers(ODD, n)[:-1], out=total[1:])
    return mix((total[stops] - total[starts]) * powers(pow(ODD, -1, 1 << 64), n)[starts])


def shingle_sets(column: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``words``-word shingles of each text.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer
    words is one shingle; one without words has none.
    """
    data, offsets = flat(column)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = SPACE[data]
    start = ~space[1:-1] & space[:-2]
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    start &= ~space[1:-1]
    stop = ~space[1:-1] & space[2:]
    stop[offsets[1:][offsets[1:] > 0] - 1] = True
    stop &= ~space[1:-1]
    starts, stops = np.flatnonzero(start), np.flatnonzero(stop) + 1
    hashes = stretch_hashes(_SIGN[data], starts, stops)
    ends = np.searchsorted(starts, offsets)
    run = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        run = run * np.uint64(ODD) + hashes[k:k + len(run)]
    run = mix(run)
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= words:
            out.append(np.unique(run[a:b - words + 1]))
        else:
            out.append(stretch_hashes(hashes[a:b], np.zeros(1, int), np.full(1, b - a)) if b > a else run[:0])
    return out

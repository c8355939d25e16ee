"""Byte-pair merging on padded numpy matrices, shared by the tokenising operators.

Distinct pieces of text are grouped by length and laid out as rows of token ids
in a padded matrix. In each round every row merges its leftmost pair of least
rank at once; the freed column is squeezed out and only the two pairs beside
the merge are looked up again. Pair ranks come from a hash table held in numpy
arrays (open addressing), so a round is a handful of array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wardline.llm.texts import flat, gather, ragged, sums

NONE = np.int32(2**31 - 1)
PAD = (1 << 20) - 1  # no token id
#: Rows of up to so many tokens share a matrix; longer ones go up in powers of two.
WIDTHS = [2, 3, 4, 6, 8, 11, 16, 24, 32]


class PairTable:
    """Hashed lookup from a pair of token ids to (rank, merged id)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = self._key(left, right)
        self.bits = max(4, int(np.ceil(np.log2(max(1, len(keys)) * 3))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.rank = np.full(1 << self.bits, NONE, np.int32)
        self.merged = np.full(1 << self.bits, PAD, np.int32)
        slot, rest = self._slot(keys), np.arange(len(keys))
        while len(rest):  # each round settles the first claimant of every free slot
            free = rest[self.keys[slot[rest]] == -1]
            _, first = np.unique(slot[free], return_index=True)
            won = free[first]
            self.keys[slot[won]], self.rank[slot[won]], self.merged[slot[won]] = keys[won], rank[won], merged[won]
            rest = rest[self.keys[slot[rest]] != keys[rest]]
            slot[rest] = (slot[rest] + 1) & ((1 << self.bits) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (np.asarray(left, np.int64) << 20) | np.asarray(right, np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The slot of each pair; a slot that holds another pair has rank NONE for it."""
        keys = self._key(left, right).ravel()
        slot = self._slot(keys)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            at = self.keys[slot[open_]]
            open_ = open_[(at != keys[open_]) & (at != -1)]
        return slot

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.rank[self.find(left, right)].reshape(np.shape(left))


def merge_rows(table: PairTable, rows: np.ndarray) -> np.ndarray:
    """Merge a matrix of token ids, padded with PAD on the right, until no pair is left."""
    out = np.full(rows.shape, PAD, np.int32)
    at, rank = np.arange(len(rows)), table.ranks(rows[:, :-1], rows[:, 1:])
    while rows.shape[1] > 1 and len(rows):
        best = rank.argmin(axis=1)
        live = rank[np.arange(len(rows)), best] != NONE
        if not live.all():
            out[at[~live], :rows.shape[1]] = rows[~live]
            rows, rank, at, best = rows[live], rank[live], at[live], best[live]
        n, width = rows.shape
        if not n:
            return out
        i = np.arange(n)
        rows[i, best] = table.merged[table.find(rows[i, best], rows[i, best + 1])]
        keep = np.ones((n, width), bool)
        keep[i, best + 1] = False
        rows = rows[keep].reshape(n, width - 1)
        keep = np.ones((n, width - 1), bool)
        keep[i, best] = False
        rank = rank[keep].reshape(n, width - 2)
        for side in (best - 1, best):
            k = np.flatnonzero((side >= 0) & (side < width - 2))
            rank[k, side[k]] = table.ranks(rows[k, side[k]], rows[k, side[k] + 1])
    out[at, :rows.shape[1]] = rows
    return out


def merge_pieces(table: PairTable, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge ragged rows of first token ids; returns the ragged result."""
    lengths = np.diff(offsets)
    widths = [*WIDTHS, *(64 << k for k in range(40))]
    group = np.searchsorted(widths, lengths)
    found, counts = [], np.zeros(len(lengths), np.int64)
    for g in np.unique(group[lengths > 0]):
        own = np.flatnonzero((group == g) & (lengths > 0))
        step = max(1, (4 << 20) // widths[g])  # bounds the matrix, not the number of rows
        for some in (own[k:k + step] for k in range(0, len(own), step)):
            width = int(lengths[some].max())
            rows = np.full((len(some), width), PAD, np.int32)
            flat_ids, n = gather(ids, offsets, some)
            rows[np.arange(width) < n[:, None]] = flat_ids
            rows = merge_rows(table, rows) if width > 1 else rows
            full = rows != PAD
            counts[some] = full.sum(axis=1)
            found.append((some, rows[full]))
    ends = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(counts, out=ends[1:])
    out = np.empty(ends[-1], np.int32)
    for some, values in found:
        n = counts[some]
        index = np.repeat(ends[some] - (np.cumsum(n) - n), n) + np.arange(len(values))
        out[index] = values
    return out, ends


#: ASCII white space, letters and punctuation by byte, and bytes near which a wide white space or a control may lie.
SPACE, LETTER, MARK, UNSURE = np.zeros((4, 256), bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK[33:127] = ~LETTER[33:127]
MARK[48:58] = False
UNSURE[:33] = UNSURE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut into words that are encoded separately.

    No token of the split patterns used here runs from a visible character into
    the white space behind it, or from a letter into punctuation.
    """
    cut = np.zeros(len(data) + 1, bool)
    unsure = UNSURE[data]
    space = SPACE[data[1:]] & ~unsure[:-1]
    space[1:] &= ~unsure[:-2] | SPACE[data[:-2]]
    space[2:] &= ~unsure[:-3] | SPACE[data[:-3]]
    cut[1:-1] = space | (MARK[data[1:]] & LETTER[data[:-1]])
    cut[offsets] = True
    return np.flatnonzero(cut)


class WordIds:
    """Ids of the words seen lately, so that frequent words are encoded once in a worker.

    ``encode`` gets a list of distinct words and returns their ids as a ragged
    array. The store is emptied when it holds more than ``limit`` words.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def places_of(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the ragged array (ids, ends)."""
        if len(self.places) > self.limit:
            self._clear()
        new = [w for w in words if w not in self.places]
        if new:
            ids, ends = self.encode(new)
            self.places.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, ends[1:] + self.ends[-1]])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))


def encode_column(column: pa.Array, known: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each text, ragged, by looking up its distinct words."""
    data, offsets = flat(column)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    cuts = _cuts(data, offsets)
    words = ragged(data, cuts).dictionary_encode()
    places = known.places_of(words.dictionary.to_pylist())
    out, n = gather(known.ids, known.ends, places[words.indices.to_numpy()])
    return out, np.concatenate([[0], np.cumsum(sums(n, np.searchsorted(cuts, offsets)))])

"""FM-index over sequences of symbols: find phrases in a text without scanning it.

The suffixes of the text are sorted, and the symbols before them, in that order, are kept as a
wavelet matrix of bits with running counts. Backward search narrows the range of suffixes that
begin with a phrase, one symbol at a time from its end, for all phrases at once. Where they
occur follows from every few suffix positions that are kept: a walk of a few symbols leads from
any suffix to the next such one.
"""

from __future__ import annotations

import numpy as np

#: Every how many symbols the position of a suffix is kept.
SAMPLED = 8


class Bits:
    """A row of bits that counts its ones up to any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]].astype(np.int32)
        self.ones = int(bits.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text``, sorted. No suffix may be the beginning of another.

    Suffixes are first sorted by as many symbols as fit in an integer. Those that are still equal are
    sorted by the places of the suffixes that follow, which doubles the sorted length each time.
    """
    n, bits = len(text), max(1, int(text.max()).bit_length())
    width = 62 // bits
    padded = np.r_[text.astype(np.int64), np.zeros(width, np.int64)]
    key = np.zeros(n, np.int64)
    for k in range(width):
        key = key << bits | padded[k:n + k]
    order = np.argsort(key)
    new = np.r_[True, np.diff(key[order]) != 0]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = first
    open_ = np.flatnonzero(~(new & np.r_[new[1:], True]))  # places of equal suffixes
    while len(open_):
        at = order[open_]
        key = rank[at] * (n + 1) + rank[np.minimum(at + width, n)] + 1
        sort = np.argsort(key)
        at, key = at[sort], key[sort]
        order[open_] = at
        new = np.r_[True, np.diff(key) != 0]
        rank[at] = open_[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        open_ = open_[~(new & np.r_[new[1:], True])]
        width *= 2
    return order


class FmIndex:
    """Index of a text of symbols from 0; its last symbol must occur nowhere else."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.size, self.levels, self.zeros = len(text), [], []
        symbols = text[order - 1]
        counts = np.bincount(text)
        height = max(1, int(text.max()).bit_length())
        for level in range(height - 1, -1, -1):
            bit = (symbols >> level & 1).astype(bool)
            self.levels.append(Bits(bit))
            self.zeros.append(len(bit) - self.levels[-1].ones)
            symbols = np.r_[symbols[~bit], symbols[bit]]
        # From a symbol's place below the last level to its suffix's place in the sorted order.
        first = np.zeros(len(counts), np.int64)
        edge = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        first[symbols[edge]] = edge
        self.begin = np.cumsum(counts) - counts
        self.end, self.shift = self.begin + counts, self.begin - first
        kept = order % SAMPLED == 0
        self.sampled, self.positions = Bits(kept), order[kept].astype(np.int32 if len(text) < 2**31 else np.int64)

    def _before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place of the first suffix that begins with ``symbol`` and continues with one at or after ``at``."""
        for k, (bits, zeros) in enumerate(zip(self.levels, self.zeros)):
            ones = bits.rank(at)
            at = np.where(symbol >> (len(self.levels) - 1 - k) & 1, zeros + ones, at - ones)
        return at + self.shift[symbol]

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of the suffixes that begin with each phrase, a row of ``phrases`` aligned to the right; -1 is no symbol of the text."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        todo = np.arange(len(phrases))
        for k in range(phrases.shape[1]):
            todo = todo[sizes[todo] > k]
            symbol = phrases[todo, phrases.shape[1] - 1 - k]
            high[todo[symbol < 0]] = low[todo[symbol < 0]]
            todo, symbol = todo[symbol >= 0], symbol[symbol >= 0]
            if k:
                low[todo], high[todo] = self._before(symbol, low[todo]), self._before(symbol, high[todo])
            else:
                low[todo], high[todo] = self.begin[symbol], self.end[symbol]
            todo = todo[low[todo] < high[todo]]
        return low, np.maximum(low, high)

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Position in the text of the suffixes at places ``at`` of the sorted order."""
        found, at, todo, steps = np.empty(len(at), np.int64), at.copy(), np.arange(len(at)), 0
        while len(todo):
            done = self.sampled.get(at[todo])
            own = todo[done]
            found[own] = self.positions[self.sampled.rank(at[own])] + steps
            todo, steps = todo[~done], steps + 1
            at[todo] = self._previous(at[todo])
        return found

    def _previous(self, at: np.ndarray) -> np.ndarray:
        """Place of the suffix that is one symbol longer."""
        symbol = np.zeros(len(at), np.int64)
        for bits, zeros in zip(self.levels, self.zeros):
            bit, ones = bits.get(at), bits.rank(at)
            symbol = symbol << 1 | bit
            at = np.where(bit, zeros + ones, at - ones)
        return at + self.shift[symbol]

"""Compressed full-text index (FM-index) over word sequences, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np

SEPARATOR = 0


class _BitRanks:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self.blocks.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.blocks), dtype=np.int64)
        np.cumsum(np.bitwise_count(self.blocks[:-1]), out=self.before[1:])

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


def suffix_order(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Positions in the order of the sequences that start there, by prefix doubling.

    Separators count as different symbols, in order of position. So two sequences differ within
    ``longest`` symbols, the greatest distance from a position to its separator, plus one.
    """
    n = len(symbols)
    ends = symbols == SEPARATOR
    ranks = np.where(ends, np.cumsum(ends), symbols + np.count_nonzero(ends))
    width = 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: n - width] = ranks[width:]
        keys = ranks * (2 * n + 2) + following
        order = np.argsort(keys)
        width *= 2
        if width > longest:
            return order
        keys = keys[order]
        ranks = np.empty(n, dtype=np.int64)
        ranks[order] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))


class WordIndex:
    """Index over ``symbols``: sequences of numbers from 1 up, each closed by ``SEPARATOR``."""

    def __init__(self, symbols: np.ndarray, longest: int) -> None:
        self.order = suffix_order(symbols, longest)
        top = int(symbols.max(initial=0))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        # Wavelet tree of the symbols before each suffix, one bit vector for each binary digit.
        self.levels = []
        rest = symbols[self.order - 1]
        for shift in range(top.bit_length() - 1, -1, -1):
            bits = (rest >> shift) & 1 == 1
            self.levels.append((shift, _BitRanks(bits), len(rest) - np.count_nonzero(bits)))
            rest = np.concatenate([rest[~bits], rest[bits]])
        every = np.arange(top + 1)
        self.base = self._descend(every, np.zeros(top + 1, dtype=np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ranks, zeros in self.levels:
            ones = ranks.ones_before(at)
            at = np.where((symbol >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def search(self, symbols: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ``order`` whose suffixes begin with each pattern ``symbols[start : start + size]``."""
        last = symbols[starts + size - 1]
        low, high = self.smaller[last], self.smaller[last + 1]
        for k in range(size - 2, -1, -1):
            symbol = symbols[starts + k]
            shift = self.smaller[symbol] - self.base[symbol]
            low, high = shift + self._descend(symbol, low), shift + self._descend(symbol, high)
        return low, high

"""A compressed full-text index over sequences of words (an FM-index).

The Burrows-Wheeler transform of the indexed words, the word before each suffix in suffix
order, lies in a wavelet tree: one bit vector for each bit of the word numbers, with a directory
of set bits.  Two ranks in it extend a match by one word to the left, whatever the number of
matches.  Suffixes are only ordered by their first ``width`` words, which is as far as
matches are followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and for each the number of smaller different ones."""
    order = np.argsort(keys, kind="stable")
    new = np.append(False, np.diff(keys[order]) != 0)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.append(values[by:], np.zeros(min(by, len(values)), values.dtype))


class WaveletTree:
    """Numbers below ``1 << bits``, level by level from the highest bit; zeros are sorted before ones."""

    def __init__(self, numbers: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (numbers >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    def follow(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each place ends up on the lowest level, on the way of a number.

        The difference between two places is how often the number occurs between them.
        """
        for bit, packed, before, zeros in self.levels:
            word, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where(numbers >> bit & 1, zeros + ones, places - ones)
        return places


class WordIndex:
    """``words`` are numbers from 1; a 0 stands after each text, and matches nothing."""

    def __init__(self, words: np.ndarray, width: int):
        span, ranks, size = 1, words.astype(np.int64), len(words) + 1
        while 2 * span < width:
            ranks = _ranked(ranks * size + _shifted(ranks, span))[1]
            span *= 2
        order, _ = _ranked(ranks * size + _shifted(ranks, width - span))
        self.width, self.size = width, len(words)
        bits = max(1, int(words.max(initial=0)).bit_length())
        before = words[order - 1]
        self.tree = WaveletTree(before, bits)
        # Where the suffixes that begin with a word start, less the word's place on the lowest level.
        numbers = np.arange(1 << bits)
        firsts = np.append(0, np.cumsum(np.bincount(words, minlength=1 << bits))[:-1])
        self.shift = firsts - self.tree.follow(numbers, np.zeros(1 << bits, np.int64))
        # Groups of suffixes that agree in all words but the last that counts, and in all.
        self.wider = self._groups(order, ranks, width - 1 - span)
        starts, _ = self._groups(order, ranks, width - span)
        self.earliest = np.minimum.reduceat(order, np.flatnonzero(starts == np.arange(len(order))))
        self.group = np.cumsum(starts == np.arange(len(order))) - 1

    def _groups(self, order: np.ndarray, ranks: np.ndarray, rest: int) -> tuple[np.ndarray, np.ndarray]:
        """The first and the last place (exclusive) of each suffix's group."""
        more, places = _shifted(ranks, rest), np.arange(len(order))
        new = np.append(True, (np.diff(ranks[order]) != 0) | (np.diff(more[order]) != 0))
        starts = np.flatnonzero(new)
        return np.maximum.accumulate(np.where(new, places, 0)), np.append(starts, len(order))[np.cumsum(new)]

    def matches(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Streams indexed texts ``words[start:end]`` and tells where each ``width`` words occur first.

        Yields places in ``words`` and the smallest place in the index with the same words.  All texts
        are followed from their ends at the same time; a match that is ``width`` words long
        loses its last word before it gets another in front.
        """
        by_size = np.argsort(starts - ends, kind="stable")
        starts, ends = starts[by_size], ends[by_size]
        sizes = ends - starts
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        for step in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -step))
            low, high, places = low[:active], high[:active], ends[:active] - 1 - step
            if step >= self.width:
                low, high = self.wider[0][low], self.wider[1][high - 1]
            numbers = words[places]
            low, high = (self.tree.follow(numbers, edge) + self.shift[numbers] for edge in (low, high))
            if step >= self.width - 1:
                yield places, self.earliest[self.group[low]]

"""A run-length compressed Burrows-Wheeler index that tells how far each suffix recurs.

Texts lie one after another with a separator between them.  After sorting the suffixes, the
transform (the byte before each suffix, in suffix order) is kept as runs.  Only at the ends of
runs is the match with the neighbouring suffix measured.  All other matches follow while
streaming over the text: as long as a position isn't at the end of a run, its match is the
one of the position before it, less one byte.
"""

from __future__ import annotations

import numpy as np

# No UTF-8 text holds this byte.
SEPARATOR = 0xFF
WORD = 8


def leading_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number, with zeros after the end."""
    words = np.append(text, np.zeros(WORD, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    return np.append(words[: len(text)], np.zeros(1, np.uint64))


def _heads(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For sorted keys, the position at which the group of each begins."""
    first = np.append(True, keys[1:] != keys[:-1])
    return np.maximum.accumulate(np.where(first, positions, 0))


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions in the order of their suffixes, by prefix doubling over unsettled groups."""
    n = len(words) - 1
    order = np.argsort(words[:n], kind="stable")
    open_ = np.arange(n)  # places in ``order`` whose suffixes aren't told apart yet
    heads = _heads(words[order], open_)
    rank = np.zeros(n + 1, np.int64)
    rank[order] = heads + 1  # the end of the text ranks lowest
    depth = WORD
    while True:
        differs = heads[1:] != heads[:-1]
        alone = np.append(differs, True) & np.append(True, differs)
        open_, heads = open_[~alone], heads[~alone]
        if not len(open_):
            return order
        suffixes = order[open_]
        keys = heads * (n + 2) + rank[np.minimum(suffixes + depth, n)]
        by_key = np.argsort(keys, kind="stable")
        order[open_] = suffixes[by_key]
        heads = _heads(keys[by_key], open_)
        rank[order[open_]] = heads + 1
        depth *= 2


def common_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length in bytes that the suffixes at ``a`` and ``b`` have in common."""
    end, length, active = len(words) - 1, np.zeros(len(a), np.int64), np.arange(len(a))
    while len(active):
        at = np.minimum(a[active] + length[active], end), np.minimum(b[active] + length[active], end)
        differing = words[at[0]] ^ words[at[1]]
        same = sum((differing < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        length[active] += same
        active = active[(same == WORD) & (at[0] < end) & (at[1] < end)]
    return length


def recurring(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of substrings of ``length`` bytes that also start elsewhere."""
    text = np.frombuffer(b"".join(t + bytes([SEPARATOR]) for t in texts), np.uint8)
    words = leading_words(text)
    order = suffix_order(words)
    before = text[order - 1].astype(np.int16)
    before[order == 0] = -1  # the first suffix continues no other
    ends = np.flatnonzero(before[1:] != before[:-1])
    positions, matches = np.arange(len(text)), np.zeros(len(text), np.int64)
    # Each suffix against the one before it in the order, then against the one after it.
    for here, there, alone in ((ends + 1, ends, order[0]), (ends, ends + 1, order[-1])):
        here, there = order[here], order[there]
        sampled = np.full(len(text), -1)
        sampled[here] = here + common_prefixes(words, here, there)
        sampled[alone] = alone
        last = np.maximum.accumulate(np.where(sampled >= 0, positions, 0))
        matches = np.maximum(matches, sampled[last] - positions)
    found, start = [], 0
    for t in texts:
        found.append(np.flatnonzero(matches[start : start + max(0, len(t) - length + 1)] >= length))
        start += len(t) + 1
    return found

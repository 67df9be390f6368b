"""Run-length compressed Burrows-Wheeler index of short texts, and matching over it.

The index keeps the runs of the transform, not the texts. At the ends of every stretch of
rows that begin with the same ``length`` bytes it samples the smallest owner of a
text there. Texts are then streamed backwards through the index, all at once, one byte
for each step, and every position learns whether an earlier owner has the same bytes.
"""

from __future__ import annotations

import numpy as np


class RunIndex:
    """``data`` holds the texts one after another, ``size`` their lengths, ``owner`` who has them, in ascending order."""

    def __init__(self, data: np.ndarray, size: np.ndarray, owner: np.ndarray, length: int):
        texts = len(size)
        self.size, self.owner = size, owner
        # Each text ends with a separator; separators sort first, in order of the texts.
        n = len(data) + texts
        text = np.repeat(np.arange(texts), size + 1)
        ends = np.cumsum(size + 1) - 1
        symbol = np.zeros(n, np.int64)
        inside = np.ones(n, bool)
        inside[ends] = False
        symbol[inside] = data.astype(np.int64) + 1
        left = ends[text] - np.arange(n)
        order, same = self.sort(symbol, left, length)
        first = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
        before = np.where(order == first[text[order]], 0, symbol[order - 1])

        change = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        self.start, self.symbol = change, before[change]
        lengths = np.diff(np.append(change, n))
        by_symbol = np.argsort(self.symbol, kind="stable")
        total = np.cumsum(lengths[by_symbol]) - lengths[by_symbol]
        # Rows sort by first symbol, so a run's rows, one byte further left, begin at the sum over smaller runs.
        self.target = np.empty(len(change), np.int64)
        self.target[by_symbol] = total

        heads = np.flatnonzero(~same)
        least = np.minimum.reduceat(owner[text[order]], heads)
        most = np.maximum.reduceat(owner[text[order]], heads)
        shared = least < most
        self.low, self.high, self.least = heads[shared], np.append(heads[1:], n)[shared], least[shared]

    @staticmethod
    def sort(symbol: np.ndarray, left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and whether each begins with the same ``length`` bytes as the one before.

        Ranks by the first few bytes combine, two or three at a time, into ranks by longer prefixes.
        """
        n = len(symbol)
        at = np.arange(n)
        ahead = lambda of, k: np.where(left >= k, of[np.minimum(at + k, n - 1)], 0)
        rank, base, width, times = symbol, 512, 1, min(7, length)
        while True:
            key = rank
            for k in range(1, times):
                key = key * base + ahead(rank, k * width)
            width *= times
            # Rows stand in order of their texts, so a stable sort leaves equal suffixes in that order.
            by_key = np.argsort(key, kind="stable" if width > left.max() else "quicksort")
            if width > max(length, left.max()):
                break
            key = key[by_key]
            rank = np.zeros(n, np.int64)
            rank[by_key[1:]] = np.cumsum(key[1:] != key[:-1])
            if width <= length:
                prefix = [ahead(rank, k) for k in {*range(0, length - width, width), length - width}]
            base = int(rank.max()) + 1
            times = 3 if base < 2**21 else 2
        same = np.zeros(n, bool)
        order = by_key
        long = left[order] >= length
        same[1:] = long[1:] & long[:-1]
        for part in prefix:
            part = part[order]
            same[1:] &= part[1:] == part[:-1]
        return order, same

    def earlier(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and offset of every position whose next ``length`` bytes an earlier owner has too."""
        found_text, found_at = [], []
        text = np.arange(len(self.size))
        row, at = text.copy(), self.size.copy()
        while len(text):
            run = np.searchsorted(self.start, row, "right") - 1
            row = self.target[run] + row - self.start[run]
            at = at - 1
            more = at >= 0
            text, row, at = text[more], row[more], at[more]
            if len(self.low):
                near = np.maximum(np.searchsorted(self.low, row, "right") - 1, 0)
                hit = (self.low[near] <= row) & (row < self.high[near]) & (self.least[near] < self.owner[text])
                found_text.append(text[hit])
                found_at.append(at[hit])
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *found_text]), np.concatenate([none, *found_at])

"""A full-text index over integer sequences: Burrows-Wheeler transform, wavelet matrix, sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length compared until no two tie."""
    n = len(text)
    rank = text.astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1 if width < n else 0
        key = rank * (max(n, int(rank.max(initial=0))) + 2) + after
        order = np.argsort(key, kind="stable")
        steps = key[order[1:]] != key[order[:-1]]
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(steps)
        if steps.all():
            return order
        width *= 2


class FMIndex:
    """Finds patterns in ``text`` (integers from 0), many at once."""

    def __init__(self, text: np.ndarray):
        text = np.append(text + 1, 0)  # an end of its own keeps steps back exact
        self.size = len(text)
        order = suffix_array(text)
        bwt = text[order - 1]
        self.levels = []
        bits = max(1, int(text.max(initial=0)).bit_length())
        counts = np.bincount(text, minlength=1 << bits)
        self.first = np.concatenate([[0], np.cumsum(counts)])  # rows that start with a smaller symbol
        row = bwt
        for bit in range(bits - 1, -1, -1):
            ones = (row >> bit) & 1 == 1
            self.levels.append((bit, ones, np.concatenate([[0], np.cumsum(~ones)])))
            row = np.concatenate([row[~ones], row[ones]])
        self.sampled = order % SAMPLE == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        start = np.zeros(len(rows), np.int64)
        for bit, _, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            rows = np.where(one, zeros[-1] + rows - zeros[rows], zeros[rows])
        return rows - start

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that start one symbol earlier."""
        symbols, at = np.zeros(len(rows), np.int64), rows
        for bit, ones, zeros in self.levels:
            one = ones[at]
            symbols |= one.astype(np.int64) << bit
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return self.first[symbols] + self.rank(symbols, rows)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges (first, end) of the patterns: rows of a matrix, right-aligned."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        width = patterns.shape[1]
        for i in range(width):
            live = np.flatnonzero((lengths > i) & (low < high))
            if not len(live):
                break
            symbols = patterns[live, width - 1 - i] + 1
            absent = symbols >= len(self.first) - 1
            high[live[absent]] = low[live[absent]]
            live, symbols = live[~absent], symbols[~absent]
            low[live] = self.first[symbols] + self.rank(symbols, low[live])
            high[live] = self.first[symbols] + self.rank(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk back to the nearest sampled position and add the steps."""
        found, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            done = self.sampled[rows]
            found[open_[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            open_, rows, steps = open_[~done], rows[~done], steps + 1
            rows = self.step_back(rows) if len(rows) else rows
        return found

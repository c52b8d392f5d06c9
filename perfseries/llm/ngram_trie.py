"""A compact trie of word pairs: Elias-Fano levels and 8-bit logarithms.

Words are 32-bit numbers. The first level holds the first words that were seen.
The second holds the words that follow them: a first word's place in its level
times 2**32, plus the following word, rises along the level, so the level is one
Elias-Fano sequence, and a pair is found by a successor search among the words
that follow its first one. All levels lie in one array, which can be
memory-mapped.
"""

from __future__ import annotations

import numpy as np

#: Logarithms to base 10 are stored in steps of this size, which reaches counts of 10**10.
STEP = 1 / 25


class EliasFano:
    """A rising sequence of integers as low bits and a bit vector of high parts."""

    PARTS = 3

    def __init__(self, parts: list[np.ndarray]):
        (self.n, self.low_bits), self.low, high = parts[0].view(np.int64), parts[1].view(np.uint32), parts[2]
        self.ends = np.concatenate([[-1], np.flatnonzero(np.unpackbits(high) == 0)])

    @staticmethod
    def encode(values: np.ndarray, universe: int) -> list[np.ndarray]:
        n = len(values)
        low_bits = min(32, max(0, int(np.log2(max(universe, 1) / max(n, 1)))))
        high = np.zeros(n + (universe >> low_bits) + 1, dtype=np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return [np.array([n, low_bits], np.int64), (values & ((1 << low_bits) - 1)).astype(np.uint32),
                np.packbits(np.concatenate([high, np.ones(-len(high) % 8, np.uint8)]))]

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: the first place in its high part whose low bits are not smaller."""
        if not self.n:
            return np.full(len(values), -1)
        bucket, low = values >> self.low_bits, values & ((1 << int(self.low_bits)) - 1)
        at, end = self.ends[bucket] + 1 - bucket, self.ends[bucket + 1] - bucket
        after = end.copy()
        on = np.flatnonzero(at < after)
        while len(on):
            middle = (at[on] + after[on]) >> 1
            less = self.low[middle] < low[on]
            at[on[less]], after[on[~less]] = middle[less] + 1, middle[~less]
            on = on[at[on] < after[on]]
        return np.where((at < end) & (self.low[np.minimum(at, self.n - 1)] == low), at, -1)


class PairTrie:
    """Counts of word pairs, rounded to steps of `STEP` in their logarithm."""

    def __init__(self, data: np.ndarray):
        """`data` is what `build` returned, for instance from ``np.memmap(file, np.uint8)``."""
        sizes = data[:8 * 7].view(np.int64)
        ends = 8 * 7 + np.cumsum(np.concatenate([[0], (sizes + 7) // 8 * 8]))
        parts = [data[a:a + n] for a, n in zip(ends, sizes)]
        self.first, self.second, self.value = EliasFano(parts[:3]), EliasFano(parts[3:6]), parts[6]

    @staticmethod
    def build(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A trie from distinct rising pairs, the first word in the upper 32 bits, and their counts from 1."""
        first, place = np.unique(pairs >> np.uint64(32), return_inverse=True)
        below = (place.astype(np.int64) << 32) + (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        value = np.clip(np.round(np.log10(np.maximum(counts, 1)) / STEP), 0, 255).astype(np.uint8)
        parts = [*EliasFano.encode(first.astype(np.int64), 1 << 32), *EliasFano.encode(below, max(len(first), 1) << 32), value]
        raw = [np.frombuffer(p.tobytes(), np.uint8) for p in parts]
        padded = [np.concatenate([p, np.zeros(-len(p) % 8, np.uint8)]) for p in raw]
        return np.concatenate([np.array([len(p) for p in raw], np.int64).view(np.uint8), *padded])

    def steps(self, pairs: np.ndarray) -> np.ndarray:
        """The stored logarithm of each pair's count in steps, plus 1; 0 for a pair that was not seen."""
        context = self.first.find((pairs >> np.uint64(32)).astype(np.int64))
        out, seen = np.zeros(len(pairs), np.uint16), np.flatnonzero(context >= 0)
        at = self.second.find((context[seen] << 32) + (pairs[seen] & np.uint64(0xFFFFFFFF)).astype(np.int64))
        out[seen[at >= 0]] = self.value[at[at >= 0]].astype(np.uint16) + 1
        return np.minimum(out, 255).astype(np.uint8)


def counts_of(steps: np.ndarray) -> np.ndarray:
    """Counts from what `PairTrie.steps` returned."""
    return np.where(steps > 0, 10 ** ((steps.astype(float) - 1) * STEP), 0.0)

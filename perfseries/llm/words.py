"""Words of whole text columns as numpy arrays, without a Python loop over words.

Texts are handled as UTF-8 bytes. A-Z become lower case and words are runs of
bytes other than space and 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is a block of its own.
BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(20240325).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """The words of several texts, in order. `text` is each word's text."""

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.text, minlength=self.texts)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts with their offsets; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of a block of texts with 64-bit hashes of their lower-case bytes."""
    lowered = LOWER[data]
    n = len(lowered)
    word = ~IS_SPACE[lowered]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(n, dtype=bool)
    after = np.empty(n, dtype=bool)
    if n:
        before[0] = after[-1] = False
        before[1:], after[:-1] = word[:-1], word[1:]
    start = np.flatnonzero(word & (~before | edge[:n]))
    end = np.flatnonzero(word & (~after | edge[1:])) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[lowered] * _power(_BASE, n), out=sums[1:])
    h = mix((sums[end] - sums[start]) * _power(_INVERSE, n + 1)[start] + (end - start).astype(np.uint64))
    return Words(lowered, offsets, np.searchsorted(offsets, start, "right") - 1, start, end, h)


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    for data, offsets in text_blocks(texts, block_bytes):
        yield split_words(data, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of `size` words; a shorter text is one run as a whole."""
    n, counts = len(words.hash), words.counts()
    total = np.zeros(max(n - size + 1, 0), dtype=np.uint64)
    factor = np.uint64(0xD6E8FEB86659FD93)
    for i in range(size):
        total = total * factor + words.hash[i:i + len(total)]
    whole = words.text[:len(total)] == words.text[size - 1:size - 1 + len(total)]
    text, h = words.text[:len(total)][whole], total[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(words.text, short)
        rest = np.zeros(len(short), dtype=np.uint64)
        for i in range(size - 1):
            here = i < counts[short]
            rest[here] = rest[here] * factor + words.hash[np.minimum(first + i, n - 1)][here]
        text = np.concatenate([text, short])
        h = np.concatenate([h, rest + counts[short].astype(np.uint64)])
        order = np.argsort(text, kind="stable")
        text, h = text[order], h[order]
    return text, mix(h)

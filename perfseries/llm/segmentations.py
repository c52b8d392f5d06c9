"""Distinct random segmentations of texts into the pieces of a SentencePiece vocabulary.

Pieces never cross a space, so a text's lattice is the product of its words'
lattices. Each segmentation has a probability, and the k with the largest
Gumbel-perturbed log probabilities are a sample without replacement. A best-first
search finds them: next to a path already found, the best untaken branch is the
largest remaining one, and only that branch is followed.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from perfseries.llm.words import _BASE, _BYTE_CODE, _INVERSE, _power, mix, text_blocks
from perfseries.sources.tables import read_table

#: How pieces write a space.
SPACE = "▁".encode()
BLOCK_BYTES = 1 << 19
DECODED_AT_ONCE = 1 << 17
#: Tables of so many hash bits tell early which places start no piece; false hits are ruled out by the whole hash.
FILTER_BITS = 17
#: A share of a word's probability that counts as none, being within the error of sums.
NO_MASS = 1e-12
NO_LOG = 40.0
#: The one segmentation of a text without words.
NOTHING = np.zeros(0, np.int32), 0.0, 1.0
SAMPLES = "doc_id bigint, sample int, pieces array<int>, log_prob double, inclusion double"


def _hashes(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODE[data] * _power(_BASE, len(data)))])


def as_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """UTF-8 bytes of consecutive texts as an array of texts."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())])


class Vocabulary:
    """The pieces of a model file, with log weights by rank: earlier pieces are likelier (Zipf's law).

    `bytes` has a piece for each byte: its character's, or else its fallback.
    """

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_proto=content)
        self.pieces, self.bytes = [], np.zeros(256, np.int32)
        keys, ids = [], []
        for i in range(model.get_piece_size()):
            text = model.id_to_piece(i).encode()
            if model.is_byte(i):
                self.bytes[int(text[3:5], 16)] = i
                text = bytes([int(text[3:5], 16)])
            elif model.is_control(i) or model.is_unknown(i):
                text = b""
            else:
                text = text.replace(SPACE, b" ")
                keys.append(text), ids.append(i)
            self.pieces.append(text)
        self.weight = -np.log(np.arange(len(self.pieces)) + 10.0)
        self.weight[self.bytes] = -np.log(len(self.pieces) * 100.0)
        for text, i in zip(keys, ids):
            if len(text) == 1:
                self.bytes[text[0]] = i
        code = lambda text: int(_hashes(np.frombuffer(text, np.uint8))[-1])
        self.by_length = {}
        for n in range(1, max(map(len, keys)) + 1):
            longer, whole = np.zeros(1 << FILTER_BITS, bool), np.zeros(1 << FILTER_BITS, bool)
            codes, whole_ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
            longer[[code(k[:n]) >> 64 - FILTER_BITS for k in keys if len(k) > n]] = True
            exact = sorted((code(k), i) for k, i in zip(keys, ids) if len(k) == n > 1)
            if exact:
                codes, whole_ids = np.array([c for c, _ in exact], np.uint64), np.array([i for _, i in exact], np.int32)
                whole[codes >> np.uint64(64 - FILTER_BITS)] = True
            self.by_length[n] = longer, whole, codes, whole_ids

        self.texts = pa.array(self.pieces, pa.large_binary())

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts that runs of pieces stand for, each run ending before its place in `ends`.

        The space that every text is given at its start goes again.
        """
        taken = self.texts.take(pa.array(ids))  # Arrow lays the pieces end to end
        after = np.frombuffer(taken.buffers()[1], np.int64) if len(ids) else np.zeros(1, np.int64)
        data = np.frombuffer(taken.buffers()[2] or b"", np.uint8)[:after[-1]]
        bounds = np.concatenate([[0], after[ends]])
        inner = np.ones(len(data), bool)
        inner[bounds[:-1][np.diff(bounds) > 0]] = False
        offsets = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
        return as_texts(data[inner], offsets)


@lru_cache(1)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


class Lattices:
    """The lattices of distinct words.

    The edges of a place are stored together, the longest first, and places by
    their distance to the word's end, which is the order that sums need.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, size: np.ndarray):
        self.first = np.concatenate([[0], np.cumsum(size)])
        left = np.repeat(self.first[1:], size) - np.arange(len(data))
        edges, count = self._edges(vocabulary, data, left)

        longest = int(size.max())
        order = np.argsort(left.astype(np.uint16 if longest < 1 << 16 else np.int64), kind="stable")
        begin = np.cumsum(count[order]) - count[order]
        self.count, self.begin = count, np.empty(len(data), np.int64)
        self.begin[order] = begin
        total_edges = int(count.sum())
        self.length, self.piece = np.empty(total_edges, np.int32), np.empty(total_edges, np.int32)
        for n, start, rank, piece in edges:
            at = self.begin[start] + count[start] - 1 - rank
            self.length[at], self.piece[at] = n, piece

        # Total weight of all segmentations from each place to the word's end.
        total, self.log = np.zeros(len(data) + longest + 1), vocabulary.weight[self.piece]
        steps = np.concatenate([[0], np.cumsum(np.bincount(left))])
        bounds = np.append(begin, total_edges)
        for distance in np.flatnonzero(np.diff(steps)):
            places = order[steps[distance]:steps[distance + 1]]
            runs = bounds[steps[distance]:steps[distance + 1] + 1]
            here, runs, sizes = slice(runs[0], runs[-1]), runs[:-1] - runs[0], np.diff(runs)
            length = self.length[here]
            score = self.log[here] + np.where(length == distance, 0.0, total[np.repeat(places, sizes) + length])
            top = np.maximum.reduceat(score, runs)
            total[places] = top + np.log(np.add.reduceat(np.exp(score - np.repeat(top, sizes)), runs))
            self.log[here] = score - np.repeat(total[places], sizes)
        chance = np.exp(self.log)
        self.chance = np.cumsum(chance)
        self.chance -= np.repeat(self.chance[begin] - chance[begin], count[order])
        self.chance[bounds[1:] - 1] = 1.0

    @staticmethod
    def _edges(vocabulary: Vocabulary, data: np.ndarray, left: np.ndarray) -> tuple[list, np.ndarray]:
        """(length, places, rank at the place, pieces) of all edges by length, and the edges of each place."""
        sums, inverse = _hashes(data), _power(_INVERSE, len(data) + 1)
        active, count = np.arange(len(data)), np.ones(len(data), np.int32)
        edges = [(1, active, 0, vocabulary.bytes[data])]
        for n, (longer, whole, codes, ids) in vocabulary.by_length.items():
            h = (sums[active + n] - sums[active]) * inverse[active]
            slot = (h >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            maybe = np.flatnonzero(whole[slot])
            if len(maybe):
                own = h[maybe]
                at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
                hit = codes[at] == own
                start = active[maybe[hit]]
                edges.append((n, start, count[start], ids[at[hit]]))
                count[start] += 1
            active = active[longer[slot]]
            active = active[left[active] > n]
            if not len(active):
                break
        return edges, count

    def walk(self, words: np.ndarray, seed: np.ndarray) -> Walks:
        """One random segmentation per word."""
        at, end, log = self.first[words], self.first[words + 1], np.zeros(len(words))
        on, turns, length = np.arange(len(words)), [], np.zeros(len(words), np.int64)
        while len(on):
            u = (mix(seed[on] + np.uint64((len(turns) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)) * 2.0 ** -53
            edge = self.begin[at[on]]
            beyond = np.flatnonzero(u >= self.chance[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[u[beyond] >= self.chance[edge[beyond]]]
            turns.append((on, self.piece[edge]))
            length[on] += 1
            log[on] += self.log[edge]
            at[on] += self.length[edge]
            on = on[at[on] < end[on]]
        first = np.concatenate([[0], np.cumsum(length)])
        pieces = np.empty(first[-1], np.int32)
        for turn, (on, piece) in enumerate(turns):
            pieces[first[on] + turn] = piece
        return Walks(pieces, first, log)

    def other(self, word: int, taken: dict[tuple, float], rng: np.random.Generator) -> Walks | None:
        """A random segmentation of a word on condition that it is not among `taken` (pieces and their chance).

        None if no chance is left. At each place, edges lose the chance of the taken paths through them.
        """
        at, end, log, pieces = self.first[word], self.first[word + 1], 0.0, []
        while at < end:
            edges = slice(self.begin[at], self.begin[at] + self.count[at])
            chance, own = np.exp(self.log[edges]), self.piece[edges].tolist()
            left = chance.copy()
            for path, share in taken.items():
                left[own.index(path[len(pieces)])] -= share
            left = np.cumsum(np.where(left > NO_MASS, left, 0.0))
            if left[-1] == 0.0:
                return None
            edge = int(np.searchsorted(left, rng.random() * left[-1], "right"))
            taken = {path: share / chance[edge] for path, share in taken.items() if path[len(pieces)] == own[edge]}
            pieces.append(own[edge])
            log += self.log[edges][edge]
            at += self.length[edges][edge]
        return Walks(np.array(pieces, np.int32), np.array([0, len(pieces)]), np.array([log]))


class Walks(NamedTuple):
    """Segmentations of consecutive words: all pieces, where each word's begin, each word's log probability."""

    pieces: np.ndarray
    first: np.ndarray
    log: np.ndarray

    def part(self, a: int, b: int) -> Walks:
        """The words from `a` up to `b`."""
        return Walks(self.pieces[self.first[a]:self.first[b]], self.first[a:b + 1] - self.first[a], self.log[a:b])


def _join(parts: list[Walks]) -> Walks:
    shift = np.cumsum([0] + [len(p.pieces) for p in parts])
    first = [p.first[:-1] + s for p, s in zip(parts, shift)]
    return Walks(np.concatenate([p.pieces for p in parts]), np.concatenate([*first, shift[-1:]]), np.concatenate([p.log for p in parts]))


class _Found:
    """A segmentation of a text, with the perturbed value of the best untaken branch at each of its words.

    A branch holds the segmentations that agree up to a word and differ there.
    Branches are kept up to the word where their chance is below what a random
    double can tell from none.
    """

    def __init__(self, path: Walks, value: float, since: int, rng: np.random.Generator):
        self.path, self.taken = path, {}
        self.before = np.concatenate([[0.0], np.cumsum(path.log)])
        near = int(np.searchsorted(-self.before, NO_LOG))
        self.before = self.before[:min(max(near, since + 1), len(path.log))]
        self.branch = np.full(len(self.before), -np.inf)
        self.branch[since:] = _below(value, self.before[since:], -np.expm1(path.log[since:len(self.before)]), rng)

    def best(self) -> tuple[float, int]:
        word = int(np.argmax(self.branch))
        return float(self.branch[word]), word


def _below(limit: float, before: np.ndarray, rest: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Gumbel variables at the log masses `before` + log(`rest`), each on condition that it is below `limit`."""
    with np.errstate(divide="ignore"):
        mass = before + np.log(np.where(rest > NO_MASS, rest, 0.0))
    return -np.logaddexp(-limit, np.log(-np.log1p(-rng.random(len(rest)))) - mass)


def _top_k(lattices: Lattices, words: np.ndarray, walks: list[Walks], seed: int) -> list[tuple[np.ndarray, float, float]]:
    """(pieces, log probability, inclusion score) of distinct segmentations of one text, at most one for each of `walks`."""
    rng, limit = np.random.default_rng(seed), -np.inf
    value = -math.log(-math.log1p(-rng.random()))
    found, queue = [_Found(walks[0], value, 0, rng)], []
    changed = [0]
    while True:
        for number in changed:
            value, word = found[number].best()
            if value > -np.inf:
                heapq.heappush(queue, (-value, number, word))
        if not queue:
            break
        value, number, word = heapq.heappop(queue)
        if len(found) == len(walks):
            limit = -value
            break
        old, changed = found[number], [number]
        own = old.path.part(word, word + 1)
        taken = old.taken.setdefault(word, {tuple(own.pieces.tolist()): math.exp(own.log[0])})
        new = lattices.other(words[word], taken, rng)
        if new is None:
            old.branch[word] = -np.inf
            continue
        taken[tuple(new.pieces.tolist())] = math.exp(new.log[0])
        old.branch[word] = _below(-value, old.before[word:word + 1], np.array([1.0 - sum(taken.values())]), rng)[0]
        rest = walks[len(found)]
        changed.append(len(found))
        found.append(_Found(_join([old.path.part(0, word), new, rest.part(word + 1, len(words))]), -value, word + 1, rng))
    logs = [float(f.path.log.sum()) for f in found]
    return [(f.path.pieces, log, -math.expm1(-math.exp(min(log - limit, 50.0)))) for f, log in zip(found, logs)]


def _segment(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """The segmentations of each text of a block, seeded by its key.

    A word is a space with what follows it; each text gets one in front, as the
    pieces expect. Equal words, told by a 64-bit hash, share a lattice.
    """
    data = np.insert(data, offsets[:-1][np.diff(offsets) > 0], 32)
    start = np.flatnonzero(data == 32)
    if not len(start):
        return [[NOTHING]] * len(keys)
    size = np.diff(start, append=len(data))
    ends = np.searchsorted(start, offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)]))
    count = np.diff(ends)
    sums = _hashes(data)
    code = mix((sums[start + size] - sums[start]) * _power(_INVERSE, len(data))[start] + size.astype(np.uint64))
    _, known, words = np.unique(code, return_index=True, return_inverse=True)
    order = np.argsort(known)  # words that stand together in texts stay together in memory
    known, words = known[order], np.argsort(order)[words]
    sizes = size[known]
    inside = np.arange(sizes.sum()) + np.repeat(start[known] - np.cumsum(sizes) + sizes, sizes)
    lattices = Lattices(vocabulary, data[inside], sizes)
    place = np.arange(len(words)) - np.repeat(ends[:-1], count)
    base = mix(np.repeat(keys, count).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + place.astype(np.uint64))
    walks = [lattices.walk(words, mix(base + np.uint64(t + 1))) for t in range(k)]
    return [_top_k(lattices, words[a:b], [w.part(a, b) for w in walks], int(key) & (1 << 62) - 1) if b > a else [NOTHING]
            for key, a, b in zip(keys, ends[:-1], ends[1:])]


def sample_segmentations(documents: DataFrame, model: bytes, k: int = 2, restored: bool = False) -> DataFrame:
    """Up to `k` distinct segmentations of each whole text (`doc_id, text`): `doc_id, sample, pieces, log_prob, inclusion`.

    The draws depend on doc_id and the text only. `inclusion` is the chance that
    a segmentation is in such a sample, for weighting. A null or empty text has
    one segmentation without pieces; a text with fewer than `k` has them all,
    but for those with a chance below 1e-12. On request each segmentation is
    decoded where it was made, and `restored` tells whether the whole text came back.
    """
    schema = SAMPLES + (", restored boolean" if restored else "")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            done = 0
            for data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                ids = batch.column(0).slice(done, len(offsets) - 1)
                done += len(ids)
                keys = ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                found = _segment(vocabulary, data, offsets, keys, k)
                pieces, log, inclusion = zip(*(one for text in found for one in text))
                begin = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
                owner = np.repeat(np.arange(len(found)), [len(text) for text in found])
                rank = np.concatenate([np.arange(len(text), dtype=np.int32) for text in found])
                columns = {"doc_id": ids.take(pa.array(owner)), "sample": pa.array(rank),
                           "pieces": pa.ListArray.from_arrays(pa.array(begin), pa.array(np.concatenate(pieces))),
                           "log_prob": pa.array(log, pa.float64()), "inclusion": pa.array(inclusion, pa.float64())}
                if restored:
                    columns["restored"] = pc.equal(vocabulary.decode(np.concatenate(pieces), begin[1:]), as_texts(data, offsets).take(pa.array(owner)))
                yield pa.RecordBatch.from_pydict(columns)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sample, schema)


def decode_pieces(pieces: str, model: bytes) -> Column:
    """The text that a column of pieces stands for; null pieces give null, no pieces an empty text."""
    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            size = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
            ids = batch.flatten().to_numpy(zero_copy_only=False)
            ends, texts, done = np.cumsum(size), [], 0
            while done < len(ends):  # a block of pieces at once
                first = ends[done - 1] if done else 0
                last = max(int(np.searchsorted(ends, first + DECODED_AT_ONCE, "right")), done + 1)
                texts.append(vocabulary.decode(ids[first:ends[last - 1]], ends[done:last] - first))
                done = last
            whole = pa.concat_arrays(texts).cast(pa.string()) if texts else pa.array([], pa.string())
            yield pc.if_else(batch.is_valid(), whole, None)
    return decode(F.col(pieces))


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_segmentations(spark, root: str) -> DataFrame:
    """Two segmentations of every document, each decoded again: `restored` tells whether the whole text came back."""
    return sample_segmentations(read_table(spark, root, "documents"), read_model(), restored=True)

"""Language-model scores of documents, from the words and word pairs of the whole training corpus.

Texts are packed into blocks. Each block asks for the corpus counts of its
distinct words and word pairs, so even one that is in every text is asked for
once a block. The questions are dealt to shards by hash. A shard adds up what
the training texts hold, builds a trie of its word pairs and answers in the
order of the questions, so that answers need no keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfseries.llm.ngram_trie import PairTrie, counts_of
from perfseries.llm.quality import held_out
from perfseries.llm.storage import written
from perfseries.llm.words import LOWER, Words, mix, split_words, text_blocks
from perfseries.sources.tables import read_table

#: Bytes of text packed together, and bytes of text for each shard of the counts.
BLOCK_BYTES, SHARD_BYTES = 4 << 20, 12 << 20
#: Hashes that stand for the start and the end of a text.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                   ("offsets", pa.binary()), ("size", pa.int64()), ("text", pa.binary())])
#: Words have negative shard numbers, word pairs the others.
QUESTIONS = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
ANSWERS = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("answers", pa.binary()), ("words", pa.int64()), ("tokens", pa.int64())])
SCORED = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive texts as one row with their lower-case bytes, compressed."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        done = 0
        for data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
            rows = batch.slice(done, len(offsets) - 1)
            done += len(rows)
            yield pa.RecordBatch.from_pylist([{
                "block": block, "doc_ids": rows.column("doc_id").to_pylist(), "held_out": rows.column("held_out").to_pylist(),
                "offsets": np.ascontiguousarray(offsets).tobytes(), "size": len(data), "text": pa.compress(LOWER[data].tobytes(), "zstd", asbytes=True)}], BLOCK)
            block += 1


def block_words(row: dict) -> Words:
    data = pa.decompress(row["text"], row["size"], "zstd", asbytes=True) if row["size"] else b""
    return split_words(np.frombuffer(data, np.uint8), np.frombuffer(row["offsets"], np.int64))


def word_pairs(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words before and after each gap: a text with n words has n + 1 pairs, its start and end included."""
    ends = np.cumsum(w.counts())
    return np.insert(w.hash, np.concatenate([[0], ends[:-1]]), START), np.insert(w.hash, ends, END)


def _distinct_pairs(before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rising hashes of the distinct pairs, the pairs as two 32-bit numbers, and each gap's place among them."""
    spread = mix(before * np.uint64(0x9E3779B97F4A7C15) + after)
    keys, first, place = np.unique(spread, return_index=True, return_inverse=True)
    return keys, (before[first] >> np.uint64(32) << np.uint64(32)) | (mix(after[first]) >> np.uint64(32)), place


def _ask(block: int, shards: int, keys: np.ndarray, sent: np.ndarray, counts: np.ndarray, words: bool) -> Iterator[dict]:
    """One question for each shard whose range of hashes holds any of the rising `keys`."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    ends = np.searchsorted(shard, np.arange(shards + 1))
    for s in np.unique(shard):
        a, b = ends[s], ends[s + 1]
        yield {"block": block, "shard": ~s if words else s, "keys": sent[a:b].tobytes(), "counts": counts[a:b].astype(np.uint32).tobytes()}


def answer(table: pa.Table) -> pa.Table:
    """Corpus counts for all questions of a shard: exact ones for words, rounded ones for pairs."""
    keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    asked = np.concatenate(keys)
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()])
    trained = np.flatnonzero(counts)
    distinct, place = np.unique(asked[trained], return_inverse=True)
    total = np.bincount(place, counts[trained], len(distinct)).astype(np.int64)
    words = table["shard"][0].as_py() < 0
    trie = None if words else PairTrie(PairTrie.build(distinct, total))
    out = []
    for i, k in enumerate(keys):
        if words:
            at = np.minimum(np.searchsorted(distinct, k), max(len(distinct) - 1, 0))
            found = np.where(distinct[at] == k, total[at], 0) if len(distinct) else np.zeros(len(k), np.int64)
        else:
            found = trie.steps(k)
        first = words and i == 0
        out.append({"block": table["block"][i].as_py(), "shard": table["shard"][i].as_py(), "answers": found.tobytes(),
                    "words": len(distinct) if first else 0, "tokens": int(total.sum()) if first else 0})
    return pa.Table.from_pylist(out, ANSWERS)


def score_texts(documents: DataFrame, prior: float = 100.0) -> DataFrame:
    """Scores of each row of `doc_id, text, held_out` under models of the rows that are not held out.

    Null texts are empty. `base_score` is a smoothed unigram model over words and
    the end. `score` is the log10 probability of the text by a model of word
    pairs: what follows a word is estimated from the corpus as if that word had
    been seen `prior` more times, followed as the unigram model expects. Without
    training texts every token has probability 1 in both. Repeated rows are
    scored each.
    """
    rows = documents.select("doc_id", "held_out", "text")
    train_texts, size = rows.agg(F.sum((~F.col("held_out")).cast("long")), F.sum(F.octet_length("text"))).first()
    shards, train_texts = int(size or 0) // SHARD_BYTES + 1, int(train_texts or 0)
    blocks = written(rows.mapInArrow(pack_texts, "block long, doc_ids array<long>, held_out array<boolean>, offsets binary, size long, text binary"), "text-blocks")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                w = block_words(row)
                train = ~np.array(row["held_out"], bool)
                keys, place = np.unique(w.hash, return_inverse=True)
                questions = list(_ask(row["block"], shards, keys, keys, np.bincount(place, train[w.text], len(keys)), True))
                keys, pairs, place = _distinct_pairs(*word_pairs(w))
                gaps = np.repeat(train, w.counts() + 1)
                questions += _ask(row["block"], shards, keys, pairs, np.bincount(place, gaps, len(keys)), False)
                yield pa.RecordBatch.from_pylist(questions, QUESTIONS)

    asked = blocks.mapInArrow(ask, "block long, shard long, keys binary, counts binary")
    answers = written(asked.groupBy("shard").applyInArrow(answer, "block long, shard long, answers binary, words long, tokens long"), "corpus-counts")
    distinct, tokens = answers.agg(F.sum("words"), F.sum("tokens")).first()
    distinct, tokens = int(distinct or 0) + (train_texts > 0), int(tokens or 0) + train_texts

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        w = block_words(row)
        n, found = w.counts(), sorted(zip(found["shard"].to_pylist(), found["answers"].to_pylist()), key=lambda x: x[0])
        count = np.frombuffer(b"".join(a for s, a in reversed(found) if s < 0), np.int64)
        count = count[np.unique(w.hash, return_inverse=True)[1]] if len(w.hash) else count
        before, after = word_pairs(w)
        pair = counts_of(np.frombuffer(b"".join(a for s, a in found if s >= 0), np.uint8))[_distinct_pairs(before, after)[2]]
        text, ends = np.repeat(np.arange(w.texts), n + 1), np.cumsum(n)
        starts = np.concatenate([[0], ends[:-1]])
        unigram = np.log10(np.insert(count, ends, train_texts) + 0.1) - np.log10(tokens + 0.1 * (distinct + 1))
        fine = np.log10((pair + prior * 10 ** unigram) / (np.insert(count, starts, train_texts) + prior))
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": row["held_out"], "n_tokens": n + 1,
                         "n_known": np.bincount(w.text, count > 0, w.texts).astype(np.int64) + (train_texts > 0),
                         "train_tokens": np.full(w.texts, tokens), "base_score": np.bincount(text, unigram, w.texts), "score": np.bincount(text, fine, w.texts)})

    return blocks.groupBy("block").cogroup(answers.select("block", "shard", "answers").groupBy("block")).applyInArrow(score, SCORED)


def document_scores(spark, root: str) -> DataFrame:
    """Scores of every document; one in ten is held out of both models."""
    return score_texts(read_table(spark, root, "documents").withColumn("held_out", held_out(10, 0)))

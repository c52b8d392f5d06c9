"""Scores against plain counting, and the trie against a dictionary."""

import re
from collections import Counter

import numpy as np
import pytest

from perfseries.llm import scoring
from perfseries.llm.ngram_trie import STEP, PairTrie, counts_of

# Made-up texts: null, empty, a repeated row, a null id, odd white space and one text of more than a block's size.
TEXTS = [(1, "a b A b c", False), (2, None, False), (3, "b c\tnew a", True), (4, "", True), (5, "a b", False), (5, "a b", False),
         (None, "Ünï b\x0bc", False), (6, " ".join(f"w{i % 89}" for i in range(3_000)), False)]


def plain_scores(rows, prior):
    """`(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)` by plain counting."""
    texts = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["<end>"] for _, t, _ in rows]
    train = [t for t, row in zip(texts, rows) if not row[2]]
    c, pairs, before = Counter(w for t in train for w in t), Counter(p for t in train for p in zip(["<start>"] + t, t)), Counter(w for t in train for w in ["<start>"] + t[:-1])
    for (doc_id, _, held), t in zip(rows, texts):
        p = [(c[w] + 0.1) / (c.total() + 0.1 * (len(c) + 1)) for w in t]
        fine = [(pairs[v, w] + prior * q) / (before[v] + prior) for v, w, q in zip(["<start>"] + t, t, p)]
        yield doc_id, held, len(t), sum(c[w] > 0 for w in t), c.total(), sum(np.log10(p)), sum(np.log10(fine))


@pytest.mark.parametrize("kept", [lambda row: True, lambda row: row[2], lambda row: False])  # all, no training texts, no texts
def test_scores_equal_plain_counting(spark, monkeypatch, kept):
    monkeypatch.setattr(scoring, "SHARD_BYTES", 1_000)  # many shards
    rows = [row for row in TEXTS if kept(row)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, held_out boolean, block string").repartition(3)
    found, expected = (sorted(map(tuple, r), key=str) for r in (scoring.score_texts(docs, 2.0).collect(), plain_scores(rows, 2.0)))
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in expected])
    # Counts of pairs are rounded in their logarithm.
    assert all(abs(f[6] - e[6]) <= STEP / 2 * e[2] + 1e-9 for f, e in zip(found, expected))


def test_trie_holds_every_pair(tmp_path):
    rng = np.random.default_rng(1)
    pairs = np.unique(np.concatenate([rng.integers(0, 1 << 63, 2_000, np.uint64), (np.uint64(7) << np.uint64(32)) + rng.integers(0, 1 << 32, 5_000, np.uint64)]))
    counts = rng.integers(1, 10 ** 6, len(pairs))
    (tmp_path / "trie").write_bytes(PairTrie.build(pairs, counts).tobytes())
    trie = PairTrie(np.memmap(tmp_path / "trie", np.uint8, "r"))
    assert np.abs(np.log10(counts_of(trie.steps(pairs)) / counts)).max() <= STEP / 2 + 1e-9
    others = np.setdiff1d(np.concatenate([pairs + np.uint64(1), pairs ^ np.uint64(1 << 40)]), pairs)
    assert not trie.steps(others).any()
    assert not PairTrie(PairTrie.build(pairs[:0], counts[:0])).steps(pairs).any()


def test_held_out_texts_are_likelier_with_word_order(spark, data_root):
    rows = scoring.document_scores(spark, f"{data_root}/sf0.01").where("held_out").collect()
    assert sum(r.score for r in rows) > 0.98 * sum(r.base_score for r in rows) and len(rows) > 50

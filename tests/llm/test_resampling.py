"""Importance resampling against a plain computation with regular expressions."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from perfseries.llm import resampling

# Made-up texts: odd separators, letters outside ASCII, digits, null, empty, repeated rows, and one without an id.
TEXTS = ["Add 3 apples_and 4 Pears!", "Ünï çödé WORDS, a-b-c\x00d\x7fe", None, "", "the cat sat on the mat " * 3, "9:5@x[y`z{w", "the cat sat on the mat " * 3]
DOCS = [(i, TEXTS[i % len(TEXTS)]) for i in range(40)] + [(3, "the cat the cat the cat"), (3, "the cat the cat the cat"), (None, "the cat " * 9)]


def features(text, longest):
    words = [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    return words, [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_equals_plain_computation(spark, longest):
    target = ["the cat and 3 apples", None, "Cat?"]
    s = Counter(crc32(f) % 50 for _, t in DOCS for f in features(t, longest)[1])
    t = Counter(crc32(f) % 50 for x in target for f in features(x, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected, enough = [], []
    for doc_id, text in DOCS:
        words, found = features(text, longest)
        weight = sum(gain[crc32(f) % 50] for f in found)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        expected.append((doc_id, len(found), weight, score))
        if len(words) >= 5:
            enough.append((-score, -1 if doc_id is None else doc_id))
    drawn = sorted(enough)[:len(enough) * 30 // 100]
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, rank string")
    rows = resampling.importance_sample(docs, spark.createDataFrame([(x,) for x in target], "text string"), longest, 50, 30, 5, 7).collect()
    assert sorted(map(str, (tuple(r)[:4] for r in rows))) == sorted(map(str, expected))
    ranked = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(-r.score, -1 if r.doc_id is None else r.doc_id) for r in ranked] == drawn


def test_runs_across_blocks_of_a_long_text(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(500)).encode()
    whole = resampling.count_features(text, 3, 1000)
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 7)
    assert resampling.count_features(text, 3, 1000) == whole and whole[1].total() == 500 + 499 + 498


def test_empty_tables(spark):
    docs, target = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "text string")
    assert resampling.importance_sample(docs, target).count() == 0
    assert resampling.importance_sample(spark.createDataFrame(DOCS, docs.schema), target).count() == len(DOCS)

"""Shards: equal texts stay together, sizes are nearly equal, and slots have no gaps."""

import random
from zlib import crc32

import pytest

from perfseries.llm import sharding


@pytest.mark.parametrize("most", [1_000, 50_000])  # small groups placed in lots, or one by one
def test_shards_are_even_and_keep_copies_together(spark, most):
    rng = random.Random(2)
    texts = ["é" * rng.randrange(400) + str(i) for i in range(2_000)] + ["copy " * 20] * 300 + [None, "", "x" * 50_000]
    docs = spark.createDataFrame([(i % 2_200, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.shard_documents(docs, 5, most).collect()
    size = [sum(r["size"] for r in rows if r.shard == s) for s in range(5)]
    assert sum(size) == sum(len((t or "").encode()) + 1 for t in texts) and max(size) - min(size) <= 20
    assert sorted((r.doc_id, r.text_crc32) for r in rows) == sorted((i % 2_200, crc32((t or "").encode())) for i, t in enumerate(texts))
    assert len({(r.text_crc32, r["size"]) for r in rows}) == len({(r.text_crc32, r["size"], r.shard) for r in rows})
    for s in range(5):
        in_shard = sorted((r.slot, r.doc_id) for r in rows if r.shard == s)
        assert [slot for slot, _ in in_shard] == list(range(len(in_shard)))
        assert [i for _, i in in_shard] == sorted(i for _, i in in_shard)


def test_differencing_beats_dealing_by_size():
    sums = [[n, 0] for n in (8, 7, 6, 5, 4)]
    places, total = sharding.difference(sums)
    assert sorted(total) == [14, 16]
    assert [sum(s[0] for s, p in zip(sums, places) if p[0] == shard) for shard in (0, 1)] == total


def test_no_documents_and_fewer_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "b")], "doc_id long, text string")
    assert len({r.shard for r in sharding.shard_documents(docs).collect()}) == 2
    assert sharding.shard_documents(docs.limit(0)).count() == 0

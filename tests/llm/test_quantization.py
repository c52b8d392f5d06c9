"""Vector codes against plain k-means that compares every part with every entry."""

import hashlib
import random

import numpy as np
import pytest

from perfseries.llm import quantization

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """`{vec_id: (code, error)}` and the digest of the codebooks."""
    rows = sorted(rows, key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 4096).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        d = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        code = d.argmin(-1)
        for p, e in np.ndindex(parts, entries):
            if step < rounds and (code[:, p] == e).any():
                books[p, e] = x[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return {r[0]: (bytes(c.tolist()).hex(), int(e)) for r, c, e in zip(rows, code, d.min(-1).sum(-1))}, digest


@pytest.mark.parametrize("step", [0.25, 1e-4])  # a coarse grid makes ties and equal entries
def test_codes_equal_plain_k_means(spark, step):
    rng = random.Random(5)
    good = [(i, [round(rng.gauss(i % 5, 1) / step) * step for _ in range(12)], rng.choice([1, 2, None]), "x") for i in range(300)]
    bad = [(500, None, 1, "x"), (501, [], 1, "x"), (502, [float("nan")] * 12, 1, "x"), (503, [float("inf")] + [0.0] * 11, None, "x"),
           (504, [None] + [0.0] * 11, 1, "x"), (505, [1.0] * 8, 1, "x"), (506, [1e9] * 12, 1, "x")]
    frame = spark.createDataFrame(rng.sample(good + bad, 307), SCHEMA).repartition(5)
    expected, digest = plain_codes(good, 4, 6, 5)
    rows = quantization.compress_vectors(frame, 4, 6, 5).collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == 300
    label = {i: mark for i, _, mark, _ in good}
    total = {mark: sum(e for i, (_, e) in expected.items() if label[i] == mark) for mark in (1, 2, None)}
    assert all(r.label_error == total[label[r.vec_id]] and r.codebooks_sha256 == digest for r in rows)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 5, 1, ""), (1, [0.5] * 5, 1, ""), (None, [0.25] * 5, 1, "")], SCHEMA)
    assert [(r.error, r.label_error) for r in quantization.compress_vectors(few, 2).collect()] == [(0, 0)] * 3
    assert quantization.compress_vectors(few.limit(0)).count() == 0

"""Language identification from averaged hashed subword embeddings.

Every run of three letters (a leading space counts as one) is hashed to a row of
an embedding table. The mean of a text's rows goes through a linear softmax.
Both are trained by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, IntegerType, StringType, StructField, StructType

from perfseries.llm.quality import held_out
from perfseries.llm.words import LOWER, text_blocks
from perfseries.sources.tables import read_table

BUCKET_BITS = 15
UNDETERMINED = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every subword of a block of texts."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, letter = LOWER[data], _LETTER[data]
    use = letter[1:-1] & letter[2:] & (letter[:-2] | (data[:-2] <= 32))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    use &= text[2:] == text[:-2]
    at = np.flatnonzero(use)
    code = np.where(letter[at], low[at], 32).astype(np.uint32) | low[at + 1].astype(np.uint32) << 8 | low[at + 2].astype(np.uint32) << 16
    return text[at], ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    plain = _LETTER.copy()
    plain[128:] = False
    sums = np.concatenate([[0], np.cumsum(plain[data])])
    found = sums[offsets[1:]] > sums[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


@F.arrow_udf(StructType([StructField("bucket", ArrayType(IntegerType())), StructField("weight", ArrayType(FloatType()))]))
def subword_shares(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct subwords of each whole text and their shares of it."""
    for batch in texts:
        buckets, weights, sizes = [], [], [np.zeros(1, np.int64)]
        for data, offsets in text_blocks(batch):
            text, bucket = subwords(data, offsets)
            keys, n = np.unique(text << BUCKET_BITS | bucket, return_counts=True)
            owner = keys >> BUCKET_BITS
            buckets.append((keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32))
            weights.append((n / np.bincount(text, minlength=len(offsets) - 1)[owner]).astype(np.float32))
            sizes.append(np.bincount(owner, minlength=len(offsets) - 1))
        ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(x) if x else np.zeros(0, kind))
                 for x, kind in ((buckets, np.int32), (weights, np.float32))]
        yield pa.StructArray.from_arrays(lists, ["bucket", "weight"])


@dataclass
class LanguageModel:
    """`table` holds each bucket's contribution to each language's logit: embedding times softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        texts = len(offsets) - 1
        text, bucket = subwords(data, offsets)
        n = np.maximum(np.bincount(text, minlength=texts), 1)
        logits = np.column_stack([np.bincount(text, column[bucket], texts) / n for column in self.table.T]) + self.bias
        return softmax(logits / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language(buckets: list[np.ndarray], weights: list[np.ndarray], labels: list[str], dim: int = 16,
                 epochs: int = 15, rate: float = 4.0, target: float = 0.99, seed: int = 7) -> LanguageModel:
    """Train on subword shares, then calibrate on every fifth text, which training leaves out.

    The temperature is the one with the least log loss there. `reject_below` is
    the lowest confidence from which at least `target` of the answers are right.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, dim))
    out, bias = rng.normal(0, 0.1, (dim, len(languages))), np.zeros(len(languages))
    every = np.arange(len(y))
    train = every[every % 5 != 4] if len(y) >= 50 else every

    def means(rows: np.ndarray):
        owner = np.repeat(np.arange(len(rows)), [len(buckets[r]) for r in rows])
        b = np.concatenate([buckets[r] for r in rows])
        w = np.concatenate([weights[r] for r in rows]).astype(float)
        x = np.zeros((len(rows), dim))
        np.add.at(x, owner, embed[b] * w[:, None])
        return owner, b, w, x

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 16)):
            owner, b, w, x = means(rows)
            g = softmax(x @ out + bias)
            g[np.arange(len(rows)), y[rows]] -= 1
            g /= len(rows)
            back = g @ out.T
            out -= step * x.T @ g
            bias -= 0.1 * step * g.sum(axis=0)
            np.add.at(embed, b, -step * 16 * w[:, None] * back[owner])
    model = LanguageModel(languages, embed @ out, bias)
    test = every[every % 5 == 4] if len(y) >= 50 else every
    logits = means(test)[3] @ out + bias
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(test)), y[test]] + 1e-12).mean() for t in np.geomspace(0.2, 10, 30)}
    model.temperature = float(min(loss, key=loss.get))
    p = softmax(logits / model.temperature)
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum((p.argmax(axis=1) == y[test])[order]) / np.arange(1, len(test) + 1)
    good = np.flatnonzero(right >= target)
    model.reject_below = float(p.max(axis=1)[order[good[-1]]]) if len(good) else 1.0
    return model


def train_language(documents: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """A model from the texts and non-null languages (`doc_id, text, lang`) of documents.

    Only the fit is bounded: about `per_language` random documents of each
    language, each read whole. Rare languages keep all their documents. Without
    any labelled text there is no model.
    """
    known = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1 << 20, (per_language << 20) // n + 1))])
    rows = (known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < shares[F.col("lang")])
            .select("lang", subword_shares("text").alias("x")).select("lang", "x.bucket", "x.weight").toPandas())
    rows = rows[rows.bucket.str.len() > 0]
    if rows.empty:
        return None
    rows = rows.sample(frac=1, random_state=1)
    return fit_language([np.asarray(b, np.int64) for b in rows.bucket], [np.asarray(w) for w in rows.weight], list(rows.lang))


ANSWER = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])


def identify_language(model: LanguageModel | None, text: str = "text") -> Column:
    """`lang`, the likeliest language of a whole text; `score`, its calibrated probability; `rejected`.

    `rejected` marks answers below the model's confidence limit. A text that is
    null or has no letter is `und` with score 0, and so is every text when there
    is no model.
    """
    @F.arrow_udf(ANSWER)
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            langs, scores, rejected = [], [], []
            for data, offsets in text_blocks(batch):
                known = has_letter(data, offsets)
                if model is None:
                    known[:] = False
                    best, top = np.zeros(len(known), int), np.zeros(len(known))
                else:
                    p = model.probabilities(data, offsets)
                    best, top = p.argmax(axis=1), p.max(axis=1)
                names = np.array([*(model.languages if model else []), UNDETERMINED], dtype=object)
                langs.extend(names[np.where(known, best, -1)])
                scores.append(np.where(known, top, 0.0))
                rejected.append(~known | (top < (model.reject_below if model else 1)))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate([[0.0][:0], *scores]), pa.float64()),
                 pa.array(np.concatenate([np.zeros(0, bool), *rejected]), pa.bool_())], ["lang", "score", "rejected"])
    return identify(text)


def document_languages(spark, root: str) -> DataFrame:
    """The language of every document: `doc_id, held_out, lang_pred, score, rejected`.

    One document in three is held out of training, to measure the model on.
    """
    docs = read_table(spark, root, "documents")
    model = train_language(docs.where(~held_out(3, 1)))
    return (docs.select("doc_id", held_out(3, 1).alias("held_out"), identify_language(model).alias("x"))
            .select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.rejected"))

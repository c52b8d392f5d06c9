"""Quality classifier learned from trusted positives and unlabelled text.

Unlabelled web text is a mix of good and bad pages. With the share of good ones
(the class prior) known, the risk on bad pages can be written through positives
and unlabelled texts alone. That estimate can fall below zero when a model
overfits, so training minimises its non-negative form.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from perfseries.llm.words import shingles, split_words, text_blocks
from perfseries.sources.tables import read_table

FEATURES = ["log_bytes", "letters", "capitals", "digits", "spaces", "stops", "symbols", "bars", "exclamations",
            "log_word_length", "capital_words", "symbol_words", "bare_words", "repeated_word", "distinct_words",
            "distinct_pairs"]

_KINDS = {"letters": [*range(97, 123), *range(65, 91), *range(128, 256)], "capitals": range(65, 91),
          "digits": range(48, 58), "spaces": [9, 10, 11, 12, 13, 32], "stops": b".,;:?'\"()-",
          "symbols": b"#$%&*@~^=+<>{}[]\\/_`", "bars": b"|", "exclamations": b"!"}
_IS_SYMBOL = np.isin(np.arange(256), list(b"#$%&*!|"))


def _distinct_share(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """Distinct values over values, per text; the text number takes the upper bits of one sort key."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    found = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=texts)
    return found / np.maximum(np.bincount(text, minlength=texts), 1)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of `FEATURES` per text: shares of characters and words of each kind, and repetition."""
    texts, size = len(offsets) - 1, np.diff(offsets)
    out = np.zeros((texts, len(FEATURES)))
    column = {name: i for i, name in enumerate(FEATURES)}
    out[:, 0] = np.log1p(size)
    seen = np.bincount(np.repeat(np.arange(texts) * 256, size) + data, minlength=texts * 256).reshape(texts, 256)
    for name, members in _KINDS.items():
        out[:, column[name]] = seen[:, list(members)].sum(axis=1) / np.maximum(size, 1)
    w = split_words(data, offsets)
    n = np.maximum(w.counts(), 1)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(w.text, values, texts) / n

    first, last = data[w.start], data[w.end - 1]
    out[:, column["log_word_length"]] = np.log1p(per_text(w.end - w.start))
    out[:, column["capital_words"]] = per_text((first >= 65) & (first < 91) & (last >= 33) & (last < 91))
    out[:, column["symbol_words"]] = per_text(_IS_SYMBOL[last])
    out[:, column["bare_words"]] = per_text(w.end - w.start == 1)
    repeated = np.zeros(len(w.hash))
    repeated[1:] = (w.hash[1:] == w.hash[:-1]) & (w.text[1:] == w.text[:-1])
    out[:, column["repeated_word"]] = per_text(repeated)
    out[:, column["distinct_words"]] = _distinct_share(w.text, w.hash, texts)
    out[:, column["distinct_pairs"]] = _distinct_share(*shingles(w, 2), texts)
    return out


@F.arrow_udf(ArrayType(DoubleType()))
def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """`text_features` of a text column; whole texts are read."""
    for batch in texts:
        rows = [text_features(*block) for block in text_blocks(batch)]
        flat = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))
        yield pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(FEATURES), flat.ravel())


@dataclass
class QualityModel:
    """A linear score over standardised features, calibrated to a probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return z @ self.weights[:-1] + self.weights[-1]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(x) + self.shift, -40, 40)))


def fit_nonnegative_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
                       rate: float = 0.05, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss.

    The risk is ``prior * loss(positive, 1) + max(0, loss(unlabelled, 0) - prior * loss(positive, 0))``.
    While the second part is negative, the step goes against it, so that it rises again.
    """
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-6
    model = QualityModel(mean, scale, np.zeros(both.shape[1] + 1), prior)

    def design(x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))])

    p, u = design(positive), design(unlabelled)
    first, second = np.zeros(p.shape[1]), np.zeros(p.shape[1])
    for step in range(1, steps + 1):
        zp, zu = p @ model.weights, u @ model.weights
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        grad_pos = prior * (p.T @ (sp - 1)) / len(p)
        grad_neg = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        risk_neg = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        grad = (grad_pos + grad_neg if risk_neg >= 0 else -grad_neg) + decay * model.weights
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        model.weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return model


def calibrate(model: QualityModel, x: np.ndarray, y: np.ndarray, steps: int = 200) -> QualityModel:
    """Fit slope and shift of the margin to reviewed rows; left alone when they hold one class only."""
    if len(np.unique(y)) == 2:
        z = model.margin(x)
        a = np.column_stack([z, np.ones(len(z))])
        w = np.array([1.0, 0.0])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(a @ w, -40, 40)))
            hessian = (a * (p * (1 - p))[:, None]).T @ a / len(a) + 1e-3 * np.eye(2)
            step = np.linalg.solve(hessian, a.T @ (p - y) / len(a) + 1e-3 * (w - [1.0, 0.0]))
            w -= np.clip(step, -1, 1)
        if w[0] > 0:
            model.slope, model.shift = float(w[0]), float(w[1])
    return model


def sampled(df: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows at random, the same ones on every run; all rows when there are fewer."""
    share = min(1.0, most / max(df.count(), 1))
    return df if share == 1 else df.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)


def train_quality(documents: DataFrame, labels: DataFrame, max_reviewed: int = 8_000,
                  max_unlabelled: int = 8_000) -> QualityModel | None:
    """A model from reviewed documents (`doc_id, quality`) and unlabelled ones (`doc_id, text`).

    Only the fit is bounded: by random samples of about `max_reviewed` and
    `max_unlabelled` documents. The class prior is the share of good documents
    among the reviewed ones. Null ids, null qualities and repeated labels are
    left out. Without a positive there is no model.
    """
    docs = documents.select("doc_id", "text").where("doc_id is not null")
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.max("quality").alias("quality"), F.min("quality").alias("least"))
             .where("quality = least").select("doc_id", "quality"))
    # The reviewed sample holds about `max_reviewed` ids, so it is small enough to broadcast.
    reviewed = (docs.join(F.broadcast(sampled(known, "doc_id", max_reviewed)), "doc_id")
                .select("quality", features("text").alias("x")).toPandas())
    others = sampled(docs, "doc_id", max_unlabelled).select(features("text").alias("x")).toPandas()
    y = reviewed.quality.to_numpy(dtype=float)
    if not (y == 1).any():
        return None
    x = np.stack(reviewed.x.to_list())
    model = fit_nonnegative_pu(x[y == 1], np.stack(others.x.to_list()), float((y == 1).mean()))
    return calibrate(model, x, y)


def quality_score(model: QualityModel | None, text: str = "text") -> Column:
    """Probability that a text is good, for whole texts. Null counts as empty; without a model it is 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf(DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = [model.score(text_features(*block)) for block in text_blocks(batch)]
            yield pa.array(np.concatenate(rows) if rows else np.zeros(0), pa.float64())
    return score(text)


def held_out(divisor: int, remainder: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def score_documents(spark, root: str) -> DataFrame:
    """Quality of every document: `doc_id, held_out, score, predicted`.

    Scores come from the text alone. One document in four is held out of
    training, to measure the model on.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_quality(docs.where(~held_out(4, 2)), read_table(spark, root, "labels"))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))

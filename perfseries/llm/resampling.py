"""Documents drawn by importance, so that the sample resembles a target collection.

Words and word runs are hashed into buckets. A bucket's gain is the logarithm of
its share in the target texts over its share in the documents. A document's
weight is the sum of its gains, and the highest weights after Gumbel noise make
a sample without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.llm.storage import numbered, written
from perfseries.sources.tables import read_table

#: Digits, letters in lower case and all bytes above 0x7F stay; every other byte becomes a blank.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: Bytes of a text whose words are held at once.
BLOCK_BYTES = 1 << 20


def word_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a whole text, in lists that each cover about a megabyte."""
    text = (text or b"").translate(WORD_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_features(text: bytes | None, longest: int, buckets: int) -> tuple[int, Counter]:
    """A text's number of words, and how many runs of 1 to `longest` words fall into each bucket.

    A run's hash is the crc32 of its words joined by spaces, so the hash of a
    run goes on from that of the run without its last word.
    """
    n_words, found, carried = 0, Counter(), []
    for fresh in word_lists(text):
        n_words += len(fresh)
        words = carried + fresh
        seeds = list(map(crc32, words))
        found.update(map(int.__mod__, seeds[len(carried):], repeat(buckets)))
        for size in range(2, longest + 1):
            seeds = [crc32(word, crc32(b" ", seed)) for seed, word in zip(seeds, words[size - 1:])]
            found.update(map(int.__mod__, seeds[max(0, len(carried) - size + 1):], repeat(buckets)))
        carried = words[len(words) - longest + 1:] if longest > 1 else []
    return n_words, found


def bucket_totals(texts: DataFrame, longest: int, buckets: int) -> dict[int, int]:
    """Features of all texts in each bucket. Every task reduces its texts to one count per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(count_features(text.as_py(), longest, buckets)[1])
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["bucket", "n"])

    counts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    return {r["bucket"]: r["n"] for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """Each bucket's gain in thousandths, every bucket having one more feature than was counted."""
    s_all, t_all = float(sum(source.values()) + buckets), float(sum(target.values()) + buckets)
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * s_all / ((source.get(b, 0) + 1) * t_all))) for b in range(buckets)]


def feature_weight(gains: list[int], longest: int, text: str = "text") -> Column:
    """`n_words`, `n_features` and `weight`, the sum of gains, of a whole text."""
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for value in batch:
                n_words, found = count_features(value.as_py(), longest, len(gains))
                rows.append((n_words, found.total(), sum(gains[b] * n for b, n in found.items())))
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["n_words", "n_features", "weight"])
    return weigh(F.col(text).cast("binary"))


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Noise in thousandths that depends only on the seed and the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def importance_sample(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
                      percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """`doc_id, n_features, weight, score, rank` for every row of `doc_id, text`.

    `percent` of the documents with at least `min_words` words are drawn, those
    with the highest scores, and `rank` numbers them; it is null for the rest.
    Equal scores go by the smaller doc_id. A null text has no words, a null id
    takes the noise of an empty one, and repeated rows are documents of their
    own. Without target texts all gains come from the added features.
    """
    gains = bucket_gains(bucket_totals(documents, longest, buckets), bucket_totals(target, longest, buckets), buckets)
    weighed = documents.select("doc_id", feature_weight(gains, longest).alias("x")).select("doc_id", "x.*")
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "importance")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    places = numbered(scored, [F.when(enough, 0).otherwise(1), F.desc("score"), F.asc("doc_id")], "place")
    return places.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resampled_documents(spark, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, with the weights of all."""
    return importance_sample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

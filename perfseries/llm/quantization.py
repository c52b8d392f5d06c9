"""Vectors compressed to short codes by ball k-means on each of their parts.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in a small codebook. The parts that an entry holds form its ball.
Parts in the ball's core, closer to the entry than half way to any other, stay
without a comparison. The others lie in rings, each bounded by half the distance
to one more neighbour, and are compared only with the neighbours whose rings
they reach. All numbers are integers, so results do not depend on how the
vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfseries.llm.storage import join_groups, written, written_in
from perfseries.session import remove_work_dir
from perfseries.sources.tables import read_table

#: Scaled components up to this size keep squared distances within 64 bits.
LARGEST = 1 << 26


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer arrays."""
    return ((a - b) ** 2).sum(axis=-1)


def nearest_entries(points: np.ndarray, entry: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of `book` for each point and its squared distance; of equal ones the lower index.

    `entry` is the ball that each point was in before.
    """
    between = squared(book[:, None], book[None])
    best, distance = entry.copy(), squared(points, book[entry])
    reach = 4 * distance  # a point can leave only for entries whose squared distance from its own is within this
    for ball in np.unique(entry):
        members = np.flatnonzero(entry == ball)
        neighbours = np.argsort(between[ball], kind="stable")
        neighbours = neighbours[(neighbours != ball) & (between[ball][neighbours] <= reach[members].max())]
        for other in neighbours:
            members = members[reach[members] >= between[ball, other]]  # the outer rings; the core falls out first
            d = squared(points[members], book[other])
            closer = (d < distance[members]) | ((d == distance[members]) & (other < best[members]))
            best[members[closer]], distance[members[closer]] = other, d[closer]
    return best, distance


def _arrays(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Components as (vector, part, position), and codes as (vector, part)."""
    n = batch.num_rows
    components = batch.column("components").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).astype(np.int64)
    return components.reshape(n, parts, -1), codes.reshape(n, parts)


def assign(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """`vectors` with the codes of their nearest entries, and `error`, the squared distances summed over the parts."""
    parts = len(books)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points, codes = _arrays(batch, parts)
                found = [nearest_entries(points[:, p], codes[:, p], books[p]) for p in range(parts)]
                codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
                columns = {name: batch.column(name) for name in batch.schema.names}
                columns |= {"code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": pa.array(sum(d for _, d in found))}
                yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(nearest, vectors.drop("error").withColumn("error", F.lit(0).cast("long")).schema)


def moved_books(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the rounded-down mean of its parts; an entry without parts stays."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts the parts
        for batch in batches:
            if batch.num_rows:
                points, codes = _arrays(batch, parts)
                for p in range(parts):
                    np.add.at(total[p, :, :width], codes[:, p], points[:, p])
                    total[p, :, width] += np.bincount(codes[:, p], minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.select("components", "code").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for row in sums.collect():
        total[row["place"]] = row["total"]
    total = total.reshape(parts, entries, width + 1)
    count = total[..., width:]
    return np.where(count > 0, total[..., :width] // np.maximum(count, 1), books)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """`vec_id, code, error, label_error, codebooks_sha256` for each usable row of `vec_id, embedding, label`.

    Components are scaled and rounded down to integers. The codebooks start from
    the smallest vec_ids. `error` is a vector's squared distance from its code's
    entries, `label_error` its sum over equal labels, null being one of them.
    Left out are vectors that are null, empty, hold a null or non-finite
    component or one too large for 64-bit squares, and those whose length is not
    the most common one. Lengths that do not divide by `parts` are filled up with
    zeros. With fewer vectors than `entries` the codebooks are smaller. Repeated
    ids are vectors of their own.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook holds 1 to 256 entries")
    usable = vectors.where((F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST)))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length = lengths["n"] if lengths else parts
    filled = F.concat(F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")), F.array_repeat(F.lit(0), -length % parts))
    state = usable.where(F.size("embedding") == length).select(
        "vec_id", "label", filled.alias("components"), F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"))
    first = state.orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).select("components").collect()
    if first:
        books = np.array([r["components"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
        folder = None
        for _ in range(rounds):
            state, done = written_in(assign(state, books), "vector-codes")
            if folder:
                remove_work_dir(vectors.sparkSession, folder)
            books, folder = moved_books(state, books), done
        state = assign(state, books)
        digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    else:
        digest = hashlib.sha256(b"").hexdigest()
    codes = written(state.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    if first and folder:
        remove_work_dir(vectors.sparkSession, folder)
    labels = written(codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    return join_groups(codes, labels, "label", "n").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark, root: str) -> DataFrame:
    """The stored embeddings as codes of eight bytes, with what the compression loses."""
    return compress_vectors(read_table(spark, root, "embeddings"))

"""Near-duplicate documents by MinHash, banding and connected components.

Each document's set of word shingles is reduced to the minima of many universal
hash functions. Documents that agree on all minima of some band are candidates.
Candidates are checked by their minima and then on their full sets, and the links
found are joined into groups.

Documents with equal sets are one node from the start. Within a band value, each
node is first compared with the smallest node only, so a large group of near
copies costs as many comparisons as it has members. Only where that leaves a
band value with several groups are members of different groups compared too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from perfseries.llm.components import connected_components
from perfseries.llm.storage import join_groups, numbered, small_side, written
from perfseries.llm.words import shingles, word_blocks
from perfseries.sources.tables import read_table

BANDS, ROWS = 25, 6
#: Members of one band value that are compared with each other in one task.
BLOCK = 400
#: Minima must agree in at least the threshold less this share, about five standard deviations.
SLACK = 0.15

_rng = np.random.default_rng(85)
_FACTOR = _rng.integers(1, 1 << 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(0, 1 << 62, BANDS * ROWS, dtype=np.uint64)


def minima(values: np.ndarray) -> np.ndarray:
    """The least value of each hash function ``(a * x + b) mod 2**64``, upper 32 bits, over one set."""
    least = np.full(len(_FACTOR), np.iinfo(np.uint32).max, dtype=np.uint64)
    for at in range(0, len(values), 512):
        part = values[at:at + 512]
        hashed = _FACTOR[:, None] * part[None, :]
        hashed += _SHIFT[:, None]
        np.minimum(least, hashed.min(axis=1) >> np.uint64(32), out=least)
    return least.astype(np.uint32)


def band_values(signature: np.ndarray) -> np.ndarray:
    """One 64-bit value per band of a signature; bands of different position never agree."""
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    out = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(ROWS):
        out = (out ^ rows[:, i]) * np.uint64(0xFF51AFD7ED558CCD)
        out ^= out >> np.uint64(32)
    return out.view(np.int64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each whole text."""
    for words in word_blocks(texts):
        text, h = shingles(words, size)
        ends = np.searchsorted(text, np.arange(words.texts + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(h[a:b])


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """`doc_id, n_shingles, set_key, bands, signature` of each row of `doc_id, text`.

    `set_key` is equal for equal sets. It, the bands and the signature are null
    for texts without words.
    """
    kinds = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.string()),
                       ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands, signatures = [], [], [], []
            for values in shingle_sets(batch.column(1), size):
                counts.append(len(values))
                if len(values):
                    least = minima(values)
                    keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).hexdigest())
                    bands.append(band_values(least))
                    signatures.append(least.tobytes())
                else:
                    keys.append(None), bands.append(None), signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.string()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())], schema=kinds)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_key string, bands array<bigint>, signature binary")


@F.arrow_udf(DoubleType())
def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of equal minima in each pair of signatures."""
    x, y = (np.frombuffer(b"".join(side.to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for side in (left, right))
    return pa.array((x == y).mean(axis=1), pa.float64())


@F.arrow_udf(LongType())
def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Size of the intersection of each pair of shingle sets."""
    return pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                     for x, y in zip(left.to_pylist(), right.to_pylist())], pa.int64())


def full_sets(documents: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """`node, members`: the whole shingle set of each of some documents, as sorted 64-bit numbers."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([v.tobytes() for v in shingle_sets(batch.column(1), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["node", "members"])
    rows = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(small_side(nodes), "node", "left_semi")
    return rows.mapInArrow(sets, "node bigint, members binary")


def _side(df: DataFrame, name: str, *columns: str) -> DataFrame:
    return df.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])


def confirm(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (`a, b`) that are similar enough: first by their minima, then by their full sets."""
    n = "n_shingles"
    likely = (pairs.join(_side(nodes, "a", n, "signature"), "a").join(_side(nodes, "b", n, "signature"), "b")
              .where(F.least("a_n_shingles", "b_n_shingles") * 100 >= F.greatest("a_n_shingles", "b_n_shingles") * percent)
              .where(agreement("a_signature", "b_signature") >= percent / 100 - SLACK)
              .select("a", "b", (F.col("a_n_shingles") + F.col("b_n_shingles")).alias("both")))
    return (likely.join(_side(sets, "a", "members"), "a").join(_side(sets, "b", "members"), "b")
            .select("a", "b", "both", shared_shingles("a_members", "b_members").alias("shared"))
            .where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b"))


def _compare_block(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the groups that meet in one band value; each pair counts in the first band that it shares only."""
    group = group.sort_values(["band", "here", "node"])
    signature = np.frombuffer(b"".join(group.signature), np.uint32).reshape(-1, BANDS, ROWS)
    band, here, node, component, n = (group[c].to_numpy() for c in ("band", "here", "node", "component", "n_shingles"))
    position = (np.stack([band_values(s.ravel()) for s in signature]) == band[:, None]).argmax(axis=1)
    shingle = np.unique(np.frombuffer(b"".join(group.members), np.uint64), return_inverse=True)[1]
    start = np.concatenate([[0], np.cumsum(n)])
    seen = np.zeros(len(shingle) + 1, dtype=np.int64)
    end, across = np.searchsorted(band, band, "right"), group.x.iloc[0] != group.y.iloc[0]
    out = []
    for i in range(len(node)):
        j = np.arange(i + 1, end[i])
        j = j[(component[j] != component[i]) & ((here[j] != here[i]) == across)
              & (np.minimum(n[j], n[i]) * 100 >= np.maximum(n[j], n[i]) * percent)]
        equal = signature[j] == signature[i]
        j = j[(equal.mean(axis=(1, 2)) >= percent / 100 - SLACK) & (equal.all(axis=2).argmax(axis=1) == position[i])]
        if len(j):
            seen[shingle[start[i]:start[i + 1]]] = 1
            shared = np.array([seen[shingle[start[k]:start[k + 1]]].sum() for k in j])
            seen[shingle[start[i]:start[i + 1]]] = 0
            out += [(max(node[i], node[k]), min(node[i], node[k])) for k in j[shared * 100 >= (n[i] + n[j] - shared) * percent]]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _across_groups(members: DataFrame, nodes: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links of one band value whose ends are in different groups so far.

    The members of a band value are dealt to blocks, and each task compares two
    blocks. Small band values share a task. Only confirmed links leave it.
    """
    packs = members.count() // BLOCK + 1
    placed = members.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    mixed = (placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
             .where("least <> most").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    here = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band"), F.lit(packs))).otherwise(F.col("band"))
    dealt = (placed.join(mixed, "band").withColumn("here", here).withColumn("pack", pack)
             .withColumn("there", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("pack", "band", "node", "component", "here", F.least("here", "there").alias("x"), F.greatest("here", "there").alias("y")))
    rows = dealt.join(nodes.select("node", "n_shingles", "signature"), "node").join(sets, "node")
    return rows.groupBy("pack", "x", "y").applyInPandas(lambda group: _compare_block(group, percent), "a bigint, b bigint")


def other_texts(documents: DataFrame) -> DataFrame:
    """`own, text_key, node`: rows whose doc_id another text has too, with a number of their own above all ids.

    Of the texts of one id the first keeps it.
    """
    texts = documents.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("own"), F.xxhash64("text").alias("text_key")).count()
    first = texts.groupBy("own").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last")).where("first <> last")
    others = written(texts.join(small_side(written(first, "shared-ids")), "own").where("text_key <> first").select("own", "text_key"), "shared-ids")
    if others.isEmpty():
        return others.withColumn("node", F.col("own"))
    highest = documents.agg(F.max("doc_id")).first()[0]
    return written(numbered(others, [F.asc("own"), F.asc("text_key")], "node").withColumn("node", F.col("node") + int(highest)), "shared-ids")


def told_apart(documents: DataFrame, others: DataFrame) -> DataFrame:
    """`documents` with the numbers of `other_texts` in place of the ids that they share."""
    others = small_side(others)
    joined = documents.join(others, (documents["doc_id"] == others["own"]) & (F.xxhash64(documents["text"]) == others["text_key"]), "left")
    return joined.select(*[F.coalesce(others["node"], documents[c]).alias(c) if c == "doc_id" else documents[c] for c in documents.columns])


def with_own_ids(rows: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """`rows` with the ids that `told_apart` replaced in a column."""
    node, own = f"_node_of_{column}", f"_own_{column}"
    back = small_side(others).select(F.col("node").alias(node), F.col("own").alias(own))
    return (rows.join(back, F.col(column) == F.col(node), "left")
            .select(*[F.coalesce(F.col(own), F.col(c)).alias(c) if c == column else F.col(c) for c in rows.columns]))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id, kept` for every row of `doc_id, text`.

    Two documents are linked when `percent` of the shingles of `size` words found
    in either are in both. `component_id` is the smallest doc_id that links lead
    to, the document's own included. Texts without words are linked with nothing.
    Rows without a doc_id are not compared: they are kept, with a null component.
    Rows that repeat a doc_id are one document when their texts are equal, and
    documents of their own otherwise.
    """
    others = other_texts(documents)
    if others.isEmpty():
        return _near_duplicates(documents, size, percent)
    found = _near_duplicates(told_apart(documents, others), size, percent)
    return with_own_ids(with_own_ids(found, others, "doc_id"), others, "component_id")


def _near_duplicates(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """`near_duplicates` of documents whose ids stand for one text each."""
    rows = written(sketches(documents, size), "sketches")
    # Documents with equal sets: all but the smallest id follow that one.
    sets = (rows.where("doc_id is not null and set_key is not null").groupBy("set_key")
            .agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("node <> last").select("set_key", "node", "n"))
    same = join_groups(rows.where("doc_id is not null").select("doc_id", "set_key"), written(sets, "equal-sets"), "set_key", "n")
    copies = written(same.where("doc_id <> node").select("doc_id", "node").distinct(), "equal-sets")
    nodes = (rows.where("doc_id is not null and set_key is not null")
             .join(small_side(copies.select("doc_id")), "doc_id", "left_anti").withColumnRenamed("doc_id", "node"))
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    members = written(bands.join(shared.select("band", "first"), "band"), "band-members")
    candidates = written(members.select("node").distinct(), "candidates")
    nodes = written(nodes.join(small_side(candidates), "node", "left_semi").select("node", "n_shingles", "signature")
                    .dropDuplicates(["node"]), "signatures")
    full = written(full_sets(documents, candidates, size).dropDuplicates(["node"]), "shingle-sets")
    pairs = members.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    links = written(confirm(pairs, nodes, full, percent), "links")
    groups = connected_components(links)
    more = written(_across_groups(members, nodes, full, groups, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    placed = (rows.select("doc_id", "n_shingles").join(small_side(copies), "doc_id", "left")
              .withColumn("node", F.coalesce("node", "doc_id")).join(small_side(written(groups, "groups")), "node", "left"))
    return (placed.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of `near_duplicates`, with all its columns; documents without an id stay."""
    others = other_texts(documents)
    shared = not others.isEmpty()
    rows = told_apart(documents, others) if shared else documents
    gone = written(_near_duplicates(rows, size, percent).where("not kept").select("doc_id").distinct(), "near-copies")
    left = rows.join(small_side(gone), "doc_id", "left_anti").select(*documents.columns)
    return with_own_ids(left, others, "doc_id") if shared else left


def document_groups(spark, root: str) -> DataFrame:
    """Groups of near-duplicate documents: shingles of 3 words, 85 % of them shared."""
    return near_duplicates(read_table(spark, root, "documents"), size=3, percent=85)

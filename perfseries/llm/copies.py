"""Exact copies of documents, found by comparing whole texts.

Copies are merged in three steps, so that a text with very many copies never
meets in one task: inside each task, then in `salts` separate groups, then
across those groups, where at most one row per salt is left. Rows are merged
only when the texts themselves are equal; the digest just spreads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.llm.storage import small_side, written
from perfseries.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_text(text: str | Column = "text") -> Column:
    """A text as it is compared: null is empty, and A-Z are lower case."""
    return F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), _UPPER, _LOWER)


def _keys(text: Column, digest_length: int) -> list[Column]:
    return [F.substring(F.sha2(text, 256), 1, digest_length).alias("_digest"), F.xxhash64(text).alias("_check"),
            F.octet_length(text).alias("_bytes")]


def exact_copies(documents: DataFrame, salts: int = 32, digest_length: int = 64) -> DataFrame:
    """`doc_id, keep_id, group_size, kept, text_sha256` for every row of `doc_id, text`.

    Of equal texts the largest doc_id stays; null ids lose to any other. A row
    repeated with its id counts each time in `group_size`, and each is `kept`.
    `digest_length` shortens the spreading digest; the result does not depend on it.
    """
    rows = documents.select("doc_id", plain_text().alias("_text"))
    spread = rows.select("doc_id", "_text", *_keys(F.col("_text"), digest_length),
                         (F.spark_partition_id() % salts).alias("_salt"))
    keys = ["_digest", "_check", "_bytes", "_text"]
    salted = spread.groupBy("_salt", *keys).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = (salted.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
              .where("group_size > 1").drop("_text"))
    marked = rows.select("doc_id", F.sha2("_text", 256).alias("text_sha256"), *_keys(F.col("_text"), digest_length))
    joined = marked.join(groups, ["_digest", "_check", "_bytes"], "left")
    alone = F.col("group_size").isNull()
    return joined.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                         F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256") \
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The documents that `exact_copies` keeps, with all their columns; repeated rows stay once.

    Only texts whose digest occurs more than once are moved and compared. The
    other documents stay where they are read.
    """
    digest = F.sha2(plain_text(documents["text"]), 256)
    repeated = written(documents.groupBy(digest.alias("sha")).count().where("count > 1").select("sha"), "repeated-digests")
    suspects = documents.join(small_side(repeated), digest == repeated["sha"], "left_semi").select("doc_id", "text")
    decided = written(exact_copies(suspects).groupBy("doc_id", "text_sha256", "kept").count(), "exact-copies")
    dropped, twice = decided.where("not kept"), decided.where("kept and count > 1")

    def of(rows: DataFrame) -> Column:
        return documents["doc_id"].eqNullSafe(rows["doc_id"]) & (digest == rows["text_sha256"])

    moved = small_side(dropped.unionByName(twice))
    alone = documents.join(moved, of(moved), "left_anti")
    if twice.isEmpty():
        return alone
    mark = "_" * (1 + max(map(len, documents.columns)))  # a name that no column has
    again = documents.join(small_side(twice), of(twice), "left_semi").withColumn(mark, digest).dropDuplicates(["doc_id", mark]).drop(mark)
    return alone.unionByName(again)


def document_copies(spark, root: str) -> DataFrame:
    """Which documents are exact copies of another, and which one stays."""
    return exact_copies(read_table(spark, root, "documents"))


#: `document_copies` over a view `documents`, stated in SQL.
DOCUMENT_COPIES_SQL = """
WITH plain AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = max(doc_id) OVER w AS kept,
       sha256(t) AS text_sha256
FROM plain WINDOW w AS (PARTITION BY t)
"""

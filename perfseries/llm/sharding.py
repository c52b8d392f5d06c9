"""Documents dealt to shards of nearly equal size, with equal texts in one shard.

Groups of equal texts cannot be split, so their sizes are balanced by
Karmarkar-Karp differencing: the two partial partitions with the largest spread
are combined, the fullest shard of one with the emptiest of the other, until one
partition is left. Small groups are first gathered in lots of bounded number, so
that this step stays small for any number of documents.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfseries.llm.storage import numbered, written
from perfseries.sources.tables import read_table


def difference(sums: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions into one.

    `sums` has the size of each shard in each partial partition. Returned are,
    for each of them, the final shard of its own shards, and the final sizes.
    """
    shards = range(len(sums[0]))
    nodes, joins = [list(s) for s in sums], []
    heap = [(min(s) - max(s), i) for i, s in enumerate(nodes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        fullest = sorted(shards, key=nodes[a].__getitem__, reverse=True)
        emptiest = sorted(shards, key=nodes[b].__getitem__)
        total = [nodes[a][i] + nodes[b][j] for i, j in zip(fullest, emptiest)]
        joins.append((a, b, fullest, emptiest))
        heapq.heappush(heap, (min(total) - max(total), len(nodes)))
        nodes.append(total)
    final = [None] * len(nodes)
    final[-1] = list(shards)
    for whole in range(len(nodes) - 1, len(sums) - 1, -1):
        a, b, fullest, emptiest = joins[whole - len(sums)]
        final[a], final[b] = [0] * len(shards), [0] * len(shards)
        for i, j, shard in zip(fullest, emptiest, final[whole]):
            final[a][i] = final[b][j] = shard
    return final[:len(sums)], nodes[-1]


def balance(items: DataFrame, shards: int) -> DataFrame:
    """`item, shard` for a bounded table `item, bytes`, each item being whole in one shard."""
    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("item")
        places, _ = difference([[size] + [0] * (shards - 1) for size in frame["bytes"]])
        return pd.DataFrame({"item": frame["item"], "shard": [p[0] for p in places]})

    return items.groupBy().applyInPandas(combine, "item string, shard int")


def shard_documents(documents: DataFrame, shards: int = 8, most: int = 5_000) -> DataFrame:
    """`doc_id, size, text_crc32, shard, slot` for every row of `doc_id, text`.

    A document's size is its UTF-8 bytes plus one; a null text counts as empty.
    Equal texts share a shard, so one group above an equal share of all bytes
    fills a shard alone. `slot` numbers a shard's documents from 0, by doc_id.
    Repeated rows are documents of their own.

    Fewer than `most` groups can hold over one part in `most` of all bytes.
    These are placed one by one; the smaller ones are placed in `most` lots.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                    F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("id")), "document-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = written(rows.groupBy("id").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * most > total).select("id", F.col("id").alias("large")), "large-groups")
    lot = F.pmod(F.xxhash64("id"), F.lit(most)).cast("string")
    items = rows.join(F.broadcast(large), "id", "left").withColumn("item", F.coalesce("large", lot))
    places = written(balance(items.groupBy("item").agg(F.sum("size").alias("bytes")), shards), "shards")
    placed = items.join(F.broadcast(places), "item").select("doc_id", "size", "text_crc32", "shard")
    return (numbered(placed, [F.asc("doc_id")], "place", within="shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - 1).alias("slot")))


def sharded_documents(spark, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes.

    `law` names what is kept even; `grown_shard` would be a document's place
    after adding a shard, which only a law on keys can tell.
    """
    return shard_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

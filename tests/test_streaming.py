import pytest
from pyspark.sql import functions as F

from perfseries.model import POINT_COLUMNS
from perfseries.operators.store import latest_points
from perfseries.plans.captures import import_captures
from perfseries.plans.pcm import import_pcm
from perfseries.streaming.pcm import stream_pcm
from tests.test_pcm import docs, feeds


def rows_of(df):
    return sorted((r["measurement"], r["ts"], r["host"] or "", r["name"], r["value"],
                   tuple(sorted(r["tags"].items()))) for r in df.select(*POINT_COLUMNS).collect())


def test_pcm_stream_drops_repeats(spark, tmp_path):
    src, table, cp = str(tmp_path / "docs"), str(tmp_path / "points"), str(tmp_path / "cp")
    d = docs(spark)
    d.select("doc_id", "path", "body").filter("doc_id in (1, 2)").write.json(src + "/poll1")
    stream_pcm(spark, src + "/*", feeds(spark), table, cp).awaitTermination()
    d.select("doc_id", "path", "body").filter("doc_id = 3").write.json(src + "/poll2")
    stream_pcm(spark, src + "/*", feeds(spark), table, cp).awaitTermination()
    got = latest_points(spark.read.parquet(table))
    assert got.count() == 29 + 44
    assert rows_of(got) == rows_of(import_pcm(d, feeds(spark)))


def test_later_copies_that_differ_count_as_in_a_batch(spark, tmp_path):
    """Made-up copies of one document: the highest doc_id wins, whichever comes first."""
    src, table, cp = str(tmp_path / "docs"), str(tmp_path / "points"), str(tmp_path / "cp")
    first = docs(spark).select("doc_id", "path", "body").filter("doc_id = 1")
    copies = [first.withColumn("doc_id", F.lit(i).cast("long")).withColumn("body", F.replace("body", F.lit("4.5"), F.lit(value)))
              for i, value in ((5, "5.5"), (9, "4.5"), (7, "7.5"))]
    for i, copy in enumerate(copies):
        copy.write.json(f"{src}/poll{i}")
        stream_pcm(spark, src + "/*", feeds(spark), table, cp).awaitTermination()
    everything = copies[0].unionByName(copies[1]).unionByName(copies[2])
    assert rows_of(latest_points(spark.read.parquet(table))) == rows_of(import_pcm(everything, feeds(spark)))

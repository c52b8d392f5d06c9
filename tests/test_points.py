"""Point queries checked against plain Python over small, odd rows."""

import random
import statistics
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from perfseries.functions.series import series_label
from perfseries.operators import aggregate as A
from perfseries.operators import select as S

BASE = datetime(2024, 3, 31, 0, 0, tzinfo=timezone.utc)


def make_points(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        host = rnd.choice(["db1", "db1", "db1", "web2", None])
        name = rnd.choice(["hdisk0", "hdisk1", "hdisk10", "sda"])
        value = rnd.choice([1.0, 2.5, 2.5, 3.0, -4.0, 0.0, rnd.random() * 100])
        ts = BASE + timedelta(seconds=rnd.randrange(0, 3 * 3600))
        rows.append(("DISKREADSERV" if i % 5 else "DISKWRITE", ts, host, name, value, {}))
    return spark.createDataFrame(rows, "measurement string, ts timestamp, host string, name string,"
                                       " value double, tags map<string,string>"), rows


def test_series_stats_matches_python(spark):
    df, rows = make_points(spark)
    got = {r["name"]: r for r in A.series_stats(S.select_series(df, "DISKREADSERV", "db1")).collect()}
    groups = {}
    for m, _, h, n, v, _ in rows:
        if m == "DISKREADSERV" and h == "db1":
            groups.setdefault(n, []).append(v)
    assert set(got) == set(groups)
    for name, vals in groups.items():
        r = got[name]
        assert r["points"] == len(vals) and r["min"] == min(vals) and r["max"] == max(vals)
        assert abs(r["mean"] - sum(vals) / len(vals)) < 1e-9
        assert abs(r["median"] - statistics.median(vals)) < 1e-9


def test_exact_median_spans_partitions(spark):
    df = spark.range(0, 10001).select(F.lit("hot").alias("k"), (F.col("id") % 997).cast("double").alias("value"))
    df = df.unionByName(spark.createDataFrame([("cold", 1.0), ("cold", 2.0)], "k string, value double"))
    got = {r["k"]: r["median"] for r in A.exact_median(df.repartition(7), ["k"]).collect()}
    hot = [float(i % 997) for i in range(10001)]
    assert got == {"hot": statistics.median(hot), "cold": 1.5}


def test_top_series_ties_and_positions(spark):
    stats = spark.createDataFrame([("b", 1.0, 2.0, 2.0, 3.0, 2), ("a", 1.0, 2.0, 2.0, 3.0, 2),
                                   ("c", 0.0, 5.0, 5.0, 9.0, 3)],
                                  "name string, min double, mean double, median double, max double, points bigint")
    assert [r["name"] for r in A.top_series(stats, "mean", 2).collect()] == ["c", "a"]
    assert [(r["rank"], r["name"]) for r in A.top_series(stats, "mean", 0).collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_bucket_series_matches_python(spark):
    df, rows = make_points(spark)
    got = {(r["bucket"], r["name"]): r["value"] for r in A.bucket_series(df, "5 minutes", ("name",), "sum").collect()}
    want = {}
    for _, ts, _, n, v, _ in rows:
        b = ts.replace(minute=ts.minute - ts.minute % 5, second=0)
        want[(b.replace(tzinfo=None), n)] = want.get((b.replace(tzinfo=None), n), 0.0) + v
    assert {(k[0].replace(tzinfo=None), k[1]): v for k, v in got.items()}.keys() == want.keys()
    for k, v in got.items():
        assert abs(v - want[(k[0].replace(tzinfo=None), k[1])]) < 1e-9


def test_select_and_time_range(spark):
    df, rows = make_points(spark)
    assert S.select_series(df, "DISKREADSERV", None, "hdisk1").count() == sum(
        1 for r in rows if r[0] == "DISKREADSERV" and "hdisk1" in r[3])
    lo, hi = "02:00:00,31-MAR-2024", "2024-03-31T03:30:00+02:00"
    # Paris switched to summer time at 02:00 that morning: 02:00 does not exist and moves to 03:00.
    start, end = datetime(2024, 3, 31, 1, 0, tzinfo=timezone.utc), datetime(2024, 3, 31, 1, 30, tzinfo=timezone.utc)
    want = sum(1 for r in rows if start <= r[1] <= end)
    assert S.time_range(df, lo, hi).count() == want
    assert S.time_range(df).count() == len(rows)


def test_multi_series_tag_values_and_measurements(spark):
    df, rows = make_points(spark)
    got = S.select_multi_series(df, "DISKREADSERV", ["^db", "web"], ["0$", "sda"]).count()
    want = sum(1 for m, _, h, n, _, _ in rows if m == "DISKREADSERV" and h is not None and
               (n.endswith("0") or "sda" in n))
    assert got == want
    assert [r[0] for r in S.tag_values(df, "DISKREADSERV", "host").collect()] == ["db1", "web2"]
    assert [r[0] for r in S.tag_values(df, "DISKREADSERV", "name", "/hdisk1/").collect()] == ["hdisk1", "hdisk10"]
    assert [r[0] for r in S.list_measurements(df).collect()] == ["DISKREADSERV", "DISKWRITE"]
    assert [r[0] for r in S.list_measurements(df, "db1", "WRITE").collect()] == ["DISKWRITE"]


def test_bind_variables_exact(spark):
    df, rows = make_points(spark)
    values = spark.createDataFrame([("db1",), ("db",)], "value string")
    assert S.bind_variables(df, "host", values).count() == sum(1 for r in rows if r[2] == "db1")


def test_labels_legend_stack_and_mirror(spark):
    groups = spark.createDataFrame([("h", "n"), (None, "m")], "host string, name string")
    labels = [r[0] for r in groups.select(series_label("$tag_host:$tag_name")).collect()]
    assert labels == ["h:n", ":m"]
    assert [r[0] for r in groups.select(series_label(None)).collect()] == ["h n", "m"]
    rows = spark.createDataFrame([("p", 1, "a", 1.0), ("p", 1, "b", 2.0), ("p", 1, "c-read", -4.0),
                                  ("p", 1, "d-read", -1.0)], "panel string, bucket int, series string, value double")
    stacked = {r["series"]: r["stacked"] for r in A.stack_series(rows).collect()}
    assert stacked == {"a": 1.0, "b": 3.0, "c-read": -4.0, "d-read": -5.0}
    only = {r["series"]: r["stacked"] for r in A.stack_series(rows, only="b").collect()}
    assert only["b"] == 2.0 and only["a"] is None
    legend = A.series_legend(rows, ("series",)).filter("series = 'a'").first()
    assert (legend["min"], legend["avg"], legend["max"], legend["buckets"]) == (1.0, 1.0, 1.0, 1)

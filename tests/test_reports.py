from datetime import datetime, timedelta

from pyspark.sql import functions as F

from perfseries.operators import capture as C
from perfseries.plans.panels import AIX_PANELS, LINUX_PANELS
from perfseries.plans.reports import applicable_panels, host_report, template_report
from tests.conftest import lines_frame

AIX_HOST = """AAA,host,aixa
AAA,AIX,7.2
CPU_ALL,CPU Total,User%,Sys%
CPU01,CPU 1,User%,Sys%
NET,Network,en0-read-KB/s,en0-write-KB/s
FCREAD,FC read,fcs0
DISKREADSERV,Read serv,hdisk0
ZZZZ,T0001,10:00:00,01-APR-2024"""

LINUX_HOST = """AAA,host,lxb
AAA,OS,Linux,5.4
CPU_ALL,CPU Total,User%,Sys%
ZZZZ,T0001,10:00:00,01-APR-2024"""


def capture_meta(spark):
    lines = lines_frame(spark, AIX_HOST, "/c/aixa.nmon").unionByName(
        lines_frame(spark, LINUX_HOST, "/c/lxb.nmon", 100))
    parsed = C.parse_lines(lines)
    return C.capture_metadata(parsed), C.section_headers(parsed)


def points(spark):
    t0 = datetime(2024, 4, 1, 8, 0)
    rows = []
    for k in range(4):
        ts = t0 + timedelta(minutes=2 * k)
        rows += [("CPU_ALL", ts, "aixa", "User%", 10.0 + k, {}), ("CPU_ALL", ts, "aixa", "Sys%", 5.0, {}),
                 ("NET", ts, "aixa", "en0-read-KB/s", 100.0, {}), ("NET", ts, "aixa", "en0-write-KB/s", 50.0, {}),
                 ("TOP", ts, "aixa", "%CPU", 1.0, {"pid": str(k), "command": "java"}),
                 ("CPU_ALL", ts, "lxb", "User%", 7.0, {}), ("FCREAD", ts, "aixa", "fcs0", 3.0, {}),
                 ("SEA", ts, "aixa", "ent0-read-KB", 9.0, {}),
                 ("LPAR", ts, "vios1", "PhysicalCPU", 1.0 + k, {}), ("LPAR", ts, "vios2", "PhysicalCPU", 2.0, {}),
                 ("LPAR", ts, "xvios1", "entitled", 4.0, {}), ("DISKREAD", ts, "vios1", "hdisk1", 1.0, {}),
                 ("DISKREAD", ts, "vios1", "hdisk10", 2.0, {})]
    return spark.createDataFrame(rows, "measurement string, ts timestamp, host string, name string, value double,"
                                       " tags map<string,string>")


def test_catalog_sizes():
    assert len(AIX_PANELS) == 31 and len(LINUX_PANELS) == 14


def test_applicable_panels(spark):
    meta, headers = capture_meta(spark)
    got = applicable_panels(meta, headers)
    aix = {(r["row"], r["panel"]) for r in got.filter("host = 'aixa'").collect()}
    assert ("fibre channel", "read") in aix and ("disk read", "service time") in aix
    assert ("shared ethernet", "throughput") not in aix and ("disk write", "service time") not in aix
    assert len(aix) == 30 - 2 - 1
    assert got.filter("host = 'lxb'").count() == 14
    cpus = applicable_panels(meta, headers, all_cpus=True).filter("row = 'per cpu'").collect()
    assert [(r["host"], r["panel"]) for r in cpus] == [("aixa", "CPU01")]


def test_host_report_values(spark):
    meta, headers = capture_meta(spark)
    rep = host_report(points(spark), meta, headers, "aix", "5 minutes")
    rows = {(r["row"], r["panel"], r["bucket"].minute, r["series"]): r["value"] for r in rep.collect()}
    assert rows[("cpu", "total", 0, "User%")] == (10.0 + 11.0 + 12.0) / 3
    assert rows[("network", "throughput", 0, "en0-read-KB/s")] == -100.0
    assert rows[("network", "throughput", 0, "en0-write-KB/s")] == 50.0
    assert rows[("processes", "cpu", 0, "%CPU java")] == 3.0
    assert ("shared ethernet", "throughput", 0, "ent0-read-KB") not in rows
    lin = host_report(points(spark), meta, headers, "linux", "5 minutes")
    assert {r["host"] for r in lin.collect()} == {"lxb"}


def test_template_report(spark):
    panels = spark.createDataFrame(
        [("t", 1, "cpu", "LPAR", ["vios1$", "vios2$"], ["PhysicalCPU", "entitled"], "PhysicalCPU", None),
         ("t", 2, "var", "LPAR", ["$vios"], ["entitled"], None, None),
         ("t", 3, "disk", "DISKREAD", ["$host"], ["$disk"], None, "$tag_host/$tag_name")],
        "template string, panel int, title string, measurement string, hosts array<string>, fields array<string>,"
        " stack string, alias string")
    variables = {"vios": spark.createDataFrame([("vios1",)], "value string"),
                 "host": spark.createDataFrame([("vios1",)], "value string"),
                 "disk": spark.createDataFrame([("hdisk1",)], "value string")}
    rep = template_report(points(spark), panels, "t", variables, {"host": True, "disk": True})
    rows = {(r["panel"], r["bucket"].minute, r["series"]): (r["value"], r["stacked"]) for r in rep.collect()}
    assert rows[(1, 0, "vios1 PhysicalCPU")] == (2.0, 2.0)
    assert rows[(1, 0, "vios2 PhysicalCPU")] == (2.0, 4.0)
    # 'vios1$' is unanchored at the start, so xvios1 matches; it is outside the stack.
    assert rows[(1, 0, "xvios1 entitled")] == (4.0, None)
    assert rows[(2, 0, "xvios1 entitled")] == (4.0, None)
    assert rows[(3, 0, "vios1/hdisk1")][0] == 1.0
    assert not any(k[0] == 3 and k[2].endswith("hdisk10") for k in rows)


def test_template_variables_inside_patterns(spark):
    """A variable stands for its values anywhere in an item, and an alias without the host merges hosts."""
    panels = spark.createDataFrame(
        [("t", 1, "whole", "LPAR", ["^$vios$"], ["^Phys"], "", "$tag_name"), ("t", 2, "none", "LPAR", ["$empty"], ["."], None, None),
         ("t", 3, "dot", "LPAR", ["$odd"], ["."], None, None), ("t", 4, "both", "LPAR", ["x$vios|^vios2"], ["."], None, None)],
        "template string, panel int, title string, measurement string, hosts array<string>, fields array<string>, stack string, alias string")
    variables = {name: spark.createDataFrame([(v,) for v in values], "value string")
                 for name, values in {"vios": ["vios1", "vios2"], "empty": [], "odd": ["v.os1"]}.items()}
    found = {(r.panel, r.series): r.value for r in template_report(points(spark), panels, "t", variables).collect() if r.bucket.minute == 0}
    assert found == {(1, "PhysicalCPU"): 2.0, (4, "xvios1 entitled"): 4.0, (4, "vios2 PhysicalCPU"): 2.0}

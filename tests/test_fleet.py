"""Capture reports, audits and fleet questions on captures and documents made up for the tests."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from perfseries.operators import history as H
from perfseries.plans import audit, fleet
from perfseries.plans.capture_report import capture_legends, capture_series
from perfseries.plans.captures import CaptureOptions, capture_frames
from perfseries.plans.host_history import host_settings, missing_history
from perfseries.plans.pcm import import_pcm
from perfseries.sources.saved import read_saved_responses, saved_documents, saved_feeds
from tests.conftest import lines_frame
from tests.fixtures import AIX, LINUX_SEMICOLON, PARTITION_DOC, PARTITION_LINK_FEED, SYSTEM_DOC, SYSTEM_LINK_FEED, SYSTEM_LIST_FEED

POINTS = "measurement string, ts timestamp, host string, name string, value double, tags map<string,string>"
NOON = datetime(2024, 4, 2, 12)


def capture(host, first, last, *lines, serial="s1", os_line="AAA,AIX,7.2"):
    """A capture with a snapshot at `first` and one at `last` (Paris time, minutes after 14:00)."""
    clock = [f"ZZZZ,T{i:04},{14 + m // 60:02}:{m % 60:02}:00,02-APR-2024" for i, m in enumerate((first, last), 1)]
    return "\n".join([f"AAA,host,{host}", f"AAA,SerialNumber,{serial}", os_line, *clock, *lines])


def test_report_of_each_capture(spark):
    lines = lines_frame(spark, capture("a", 0, 30, "FCREAD,x,fcs0"), "/c/1.nmon").unionByName(lines_frame(spark, capture("a", 20, 60), "/c/2.nmon", 100))
    rows = [("CPU_ALL", NOON + timedelta(minutes=m), "a", name, value, {}) for m in (0, 1, 20, 30, 31, 61) for name, value in (("Sys%", 10.0 + m), ("User%", 1.0))]
    rows += [("NET", NOON, "a", n, v, {}) for n, v in (("en0-read-KB/s", 5.0), ("en1-read-KB/s", 7.0), ("en0-write-KB/s", 3.0))]
    rows += [("TOP", NOON, "a", "%CPU", 2.0, {"pid": str(i), "command": "java"}) for i in (1, 2)] + [("FCREAD", NOON + timedelta(minutes=25), "a", "fcs0", 4.0, {})]
    rows += [("JFSFILE", NOON + timedelta(minutes=m), "a", "/", float(m), {}) for m in (20, 29)] + [("CPU_ALL", NOON, "b", "Sys%", 1.0, {})]
    series = capture_series(spark.createDataFrame(rows, POINTS), capture_frames(lines)).cache()
    found = {(r.file[3], r.panel, (r.bucket - NOON).seconds // 60, r.series): (r.value, r.stacked) for r in series.collect()}
    assert {k: v for k, v in found.items() if k[1] == "CPU Total" and k[3] == "Sys%"} == {
        ("1", "CPU Total", 0, "Sys%"): (10.5, 10.5), ("1", "CPU Total", 20, "Sys%"): (30.0, 30.0), ("1", "CPU Total", 30, "Sys%"): (40.0, 40.0),
        ("2", "CPU Total", 20, "Sys%"): (30.0, 30.0), ("2", "CPU Total", 30, "Sys%"): (40.5, 40.5)}
    assert found["1", "CPU Total", 0, "User%"] == (1.0, 11.5) and found["1", "TOP", 0, "%CPU java"] == (4.0, None)
    assert [found["1", "Network I/O", 0, s] for s in ("en0-read-KB/s", "en1-read-KB/s", "en0-write-KB/s")] == [(-5.0, -5.0), (-7.0, -12.0), (3.0, 3.0)]
    assert found["2", "Filespace %Used", 15, "/"] == (24.5, None)
    assert {k[0] for k in found if k[1] == "Fibre Channel Read KB/s"} == {"1"}  # only that file has the section
    legends = {(r.file[3], r.panel, r.series): (r.min, r.avg, r.max) for r in capture_legends(series).collect()}
    assert legends["1", "Network I/O", "en1-read-KB/s"] == (7.0, 7.0, 7.0)
    assert legends["1", "CPU Total", "Sys%"] == (10.5, pytest.approx(80.5 / 3), 40.0) and ("2", "Filespace %Used", "/") not in legends


def test_audit_accounts_for_every_cell(spark):
    text = AIX + "\nLPAR,T0001,1\nCPU_ALL,T0001,1,x,,1,1,1,1,9"
    cells = audit.audited_cells(capture_frames(lines_frame(spark, text).unionByName(lines_frame(spark, LINUX_SEMICOLON, "/c/b.nmon", 900)))).cache()
    counts = {(r.file[-6], r.section, r.outcome): r.cells for r in audit.audit_counts(cells).collect()}
    # MEM has no header, as its only one has two delimiters in a row; T0003 has no snapshot and T0000 does not count.
    assert counts == {("a", "CPU_ALL", "imported"): 5 + 5 + 4, ("a", "CPU_ALL", "not a number"): 1 + 1 + 2, ("a", "CPU_ALL", "no column"): 2,
                      ("a", "CPU_ALL", "no time"): 12, ("a", "DISKREADSERV", "imported"): 4, ("a", "DISKREADSERV", "no column"): 1,
                      ("a", "DISKREADSERV1", "imported"): 2, ("a", "NFSCLIV3", "imported"): 1, ("a", "NFSCLIV3", "not a number"): 1,
                      ("a", "MEM", "no header"): 2, ("a", "LPAR", "no header"): 1,
                      ("b", "NET", "imported"): 5, ("b", "NET", "not a number"): 3}
    assert sum(counts.values()) == cells.count()
    assert {(r.position, r.text) for r in audit.left_out(cells).filter("outcome = 'no column' and section = 'CPU_ALL'").collect()} == {(8, "1"), (9, "9")}


def test_saved_responses_give_the_same_points(spark, tmp_path):
    documents = [(1, "/rest/api/pcm/ManagedSystem/u1/s1.json", SYSTEM_DOC), (2, "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1/d1.json", PARTITION_DOC),
                 (3, "/rest/api/pcm/ManagedSystem/u1/s1.json", SYSTEM_DOC.replace("4.5", "5.5")), (4, "/a b+c%20d.json", SYSTEM_DOC), (5, "/rest/api/pcm/ManagedSystem/u1/s1.json", SYSTEM_DOC[:300])]
    feeds = [(1, "/rest/api/uom/ManagedSystem", SYSTEM_LIST_FEED), (2, "/rest/api/pcm/ManagedSystem/u1/ProcessedMetrics", SYSTEM_LINK_FEED),
             (3, "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1", PARTITION_LINK_FEED), (4, "/rest/api/uom/ManagedSystem", SYSTEM_LIST_FEED[:40])]
    root = tmp_path / "saved at+once"
    for kind, rows in (("d", documents), ("f", feeds)):
        for i, path, text in rows:
            target = root / f"{kind}{i}" / path[1:]
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_text(text)
    responses = read_saved_responses(spark, str(root))
    assert {r.path for r in saved_documents(responses).collect()} == {path for _, path, _ in documents}
    expected = import_pcm(spark.createDataFrame(documents, "doc_id long, path string, body string"), spark.createDataFrame(feeds, "feed_id long, path string, xml string"))
    found = import_pcm(saved_documents(responses), saved_feeds(responses))

    def key(df):
        return sorted((r.measurement, r.name, r.value, sorted(r.tags.items())) for r in df.collect())
    assert key(found) == key(expected) and len(key(found)) > 20


def test_thinning_keeps_counts_and_extremes_and_can_be_repeated(spark):
    rows = [("M", NOON + timedelta(minutes=7 * i), None, "x", float(i * i % 17), {"b": "1", "a": "2"} if i % 2 else {"a": "2", "b": "1"}) for i in range(60)]
    points = spark.createDataFrame(rows, POINTS)
    once = H.thin_points(points, F.lit(NOON + timedelta(hours=5)))
    kept = once.collect()
    assert sum(r.points for r in kept) == 60 and (min(r.low for r in kept), max(r.high for r in kept)) == (0.0, 16.0)
    first = min(kept, key=lambda r: r.ts)
    assert (first.ts, first.value, first.points) == (NOON, pytest.approx(sum(i * i % 17 for i in range(9)) / 9), 9)
    twice = H.thin_points(once, F.lit(NOON + timedelta(hours=9)), "2 hours").collect()
    assert sum(r.points for r in twice) == 60 and len(twice) < len(kept)
    assert sum(r.value * r.points for r in twice) == pytest.approx(sum(r[4] for r in rows))


def test_daily_peaks_are_means(spark):
    rows = [("M", NOON + timedelta(minutes=m), "h", "x", v, {"t": str(m)}) for m, v in ((0, 9.0), (1, 1.0), (5, 6.0), (725, 2.0))] + [("M", NOON, None, "x", 99.0, {})]
    assert {tuple(r) for r in H.daily_peaks(spark.createDataFrame(rows, POINTS)).collect()} == {
        ("h", "M", date(2024, 4, 2), "x", 6.0), ("h", "M", date(2024, 4, 3), "x", 2.0)}


@pytest.mark.parametrize("shift", [timedelta(0), timedelta(days=4321, seconds=7)])
def test_forecast(spark, shift):
    series = {"rising": [(0, 10.0), (1, 20.0), (2, 30.0)], "flat": [(0, 0.1), (1, 0.1), (5, 0.1)], "full": [(0, 99.0), (1, 101.0)],
              "falling": [(0, 9.0), (1, 3.0)], "once": [(0, 9.0), (0, 8.0)]}
    rows = [("JFSFILE", NOON + shift + timedelta(days=d), "h", name, v, {}) for name, pairs in series.items() for d, v in pairs]
    found = {r.name: r for r in H.fill_forecast(spark.createDataFrame(rows, POINTS)).collect()}
    assert found.keys() == series.keys() - {"once"}
    assert (found["rising"].used, found["rising"].growth, found["rising"].days_left) == pytest.approx((30, 10, 7))
    assert (found["flat"].used, found["flat"].growth, found["flat"].days_left) == (0.1, 0.0, None)
    assert (found["full"].days_left, found["falling"].days_left, found["rising"].last_ts) == (0.0, None, NOON + shift + timedelta(days=2))


def test_processors_by_managed_system(spark):
    used = ["LPAR,x,PhysicalCPU,Other", "LPAR,T0001,2,9", "LPAR,T0002,4,9"]
    files = {"1": capture("a", 0, 2, *used), "2": capture("a", 0, 3, *used, serial="S2"), "3": capture("b", 0, 9, *used), "4": capture("c", 0, 9, *used, serial=" ")}
    lines = None
    for i, (name, text) in enumerate(files.items()):
        part = lines_frame(spark, text, f"/c/{name}.nmon", 100 * i)
        lines = part if lines is None else lines.unionByName(part)
    found = {(r.serial, (r.bucket - NOON).seconds // 60): (r.physical_cpu, r.hosts) for r in fleet.managed_system_cpu(capture_frames(lines)).collect()}
    # Both files of host a hold minute 0, so it counts for the system of the later one.
    assert found == {("s1", 0): (4.0 + 2.0, 2), ("s2", 0): (3.0, 1), ("s1", 5): (4.0, 1)}


def test_what_ran_at_the_peak(spark):
    top = "TOP,{},T000{},{},0,0,0,0,0,0,0,0,0,{}"
    text = capture("a", 0, 5, "CPU_ALL,x,User%,Sys%", "CPU_ALL,T0001,50,20", "CPU_ALL,T0002,60,10", "TOP,+PID,Time,%CPU,%Usr,%Sys,Threads,Size,ResText,ResData,CharIO,%RAM,Paging,Command",
                   top.format(1, 1, "2.5", "java"), top.format(2, 1, "1.5", "java"), top.format(3, 1, "0.0", "idle"), top.format(1, 2, "9", "java"))
    lines = lines_frame(spark, text).unionByName(lines_frame(spark, text, "/c/copy.nmon", 100)).unionByName(
        lines_frame(spark, capture("b", 0, 5, "CPU_ALL,x,User%,Sys%", "CPU_ALL,T0001,,20", "CPU_ALL,T0002,1,1"), "/c/b.nmon", 200))
    rows = fleet.cpu_peaks(capture_frames(lines, CaptureOptions(skip_metrics=""))).collect()
    assert {(r.host, r.command, (r.ts - NOON).seconds // 60, r.load, r.cpu, r.processes) for r in rows} == {
        ("a", "java", 0, 70.0, 4.0, 2), ("a", "idle", 0, 70.0, 0.0, 1), ("b", None, 5, 2.0, None, 0)}


def test_partition_shares_and_sizes(spark):
    part = PARTITION_DOC.replace('"entitledProcUnits": [0.5]', '"entitledProcUnits": [0.5], "utilizedProcUnits": [%s]')
    documents = spark.createDataFrame(
        [(9, datetime(2024, 1, 1), "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1/d1.json", part % "0.25"),
         (2, datetime(2024, 1, 2), "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1/d1.json", part % "0.9"),
         (1, datetime(2024, 1, 2), "/rest/api/pcm/ManagedSystem/u1/s1.json", SYSTEM_DOC),
         (3, datetime(2024, 1, 2), "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1/d1.json", (part % "0.1").replace("11:24:30", "11:44:30"))],
        "doc_id long, fetched_at timestamp, path string, body string")
    feeds = spark.createDataFrame([(1, "/rest/api/uom/ManagedSystem", SYSTEM_LIST_FEED), (2, "/rest/api/pcm/ManagedSystem/u1/ProcessedMetrics", SYSTEM_LINK_FEED),
                                   (3, "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1", PARTITION_LINK_FEED)], "feed_id long, path string, xml string")
    shares = {r.bucket.minute: (r.partition, r.used, r.system_used, r.share) for r in fleet.partition_share(documents, feeds).collect()}
    assert shares == {20: ("app1", 0.9, 4.5, 0.2), 40: ("app1", 0.1, None, None)}
    size = fleet.partition_sizing(documents, feeds).first()
    assert (size.samples, size.entitled, size.used_mean, size.used_p95, size.used_peak, size.over) == (2, 0.5, 0.5, 0.9, 0.9, 0.5)


def test_load_of_io_servers(spark):
    vfc = '"virtualFiberChannelAdapters": [{"wwpn": "c050", "physicalPortWWPN": "1000", "viosId": 1'
    busy = PARTITION_DOC.replace(vfc, vfc + ', "transmittedBytes": [30]').replace('"vswitchId": 0, ', '"vswitchId": 0, "viosId": 1, "transferredBytes": [50], ')
    other = busy.replace("app1", "app2").replace("[30]", "[10]").replace("[50]", "[]")
    partition = "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1/d1.json"
    documents = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), partition, busy), (2, datetime(2024, 1, 1), partition, PARTITION_DOC.replace("11:24:30", "11:24:00").replace('"viosId": 1', '"viosId": 0')),
         (3, datetime(2024, 1, 1), partition, other), (4, datetime(2024, 1, 1), "/rest/api/pcm/ManagedSystem/u1/s1.json", SYSTEM_DOC.replace('"name": "vios1"', '"id": 1, "name": "vios1"'))],
        "doc_id long, fetched_at timestamp, path string, body string")
    feeds = spark.createDataFrame([(1, "/rest/api/uom/ManagedSystem", SYSTEM_LIST_FEED), (2, "/rest/api/pcm/ManagedSystem/u1/ProcessedMetrics", SYSTEM_LINK_FEED),
                                   (3, "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1", PARTITION_LINK_FEED)], "feed_id long, path string, xml string")
    found = {(r.partition, r.vios_id): (r.vios, r.storage, r.network, r.share) for r in fleet.io_server_load(documents, feeds).collect()}
    assert found == {("app1", 1): ("vios1", 15.0, 25.0, 0.8), ("app2", 1): ("vios1", 10.0, 0.0, 0.2), ("app1", 2): (None, 0.0, 0.0, None), ("app2", 2): (None, 0.0, 0.0, None)}


def test_settings_and_holes_of_hosts(spark):
    levels = [("1", 0, "7.1"), ("2", 10, "7.1"), ("4", 30, "7.2"), ("3", 20, "7.2"), ("5", 40, "7.1")]
    lines = lines_frame(spark, capture("z", 0, 1), "/c/z.nmon", 900)
    for i, (name, minute, level) in enumerate(levels):
        lines = lines.unionByName(lines_frame(spark, capture("a", minute, minute + 5, os_line=f"AAA,AIX,{level},x" if name != "2" else "AAA,user"), f"/c/{name}.nmon", 100 * i))
    frames = capture_frames(lines)
    periods = [(r.period, r.value, (r.since - NOON).seconds // 60, (r.until - NOON).seconds // 60, r.files) for r in host_settings(frames).filter("host = 'a' and key = 'AIX'").orderBy("period").collect()]
    assert periods == [(1, "7.1,x", 0, 5, 1), (2, "7.2,x", 20, 35, 2), (3, "7.1,x", 40, 45, 1)]
    points = spark.createDataFrame([("M", NOON + timedelta(minutes=m), h, "x", 1.0, {}) for h, m in (("a", 0), ("a", 15), ("a", 40), ("a", 40), ("b", 45), ("b", 61), ("b", 90), (None, 500), ("c", 80))], POINTS)
    holes = {(r.host, r.start and (r.start - NOON).seconds // 60, r.stop and (r.stop - NOON).seconds // 60): [f[3] for f in r.files] for r in missing_history(points, frames).collect()}
    # File 2 has a snapshot at the hole's start and not inside it, 5 one at its end.
    assert holes == {("a", 15, 40): ["3", "4"], ("a", 40, None): ["5"], ("b", 45, 61): [], ("b", 61, 90): [], ("z", None, None): ["z"]}

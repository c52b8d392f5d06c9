import gzip
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from perfseries.operators import capture as C
from perfseries.operators.aggregate import capture_time_frame, process_cpu_by_command, series_stats, top_series
from perfseries.operators.select import select_series
from perfseries.plans.captures import CaptureOptions, _latest_of, capture_frames, import_captures, one_per_identity, points_with_file
from perfseries.sources.captures import scan_captures, scan_gzip_captures
from tests.conftest import lines_frame
from tests.fixtures import AIX, LINUX_SEMICOLON


def counts(points):
    return {r["measurement"]: r["count"] for r in points.groupBy("measurement").count().collect()}


def test_metadata_and_info(spark):
    parsed = C.parse_lines(lines_frame(spark, AIX))
    meta = C.capture_metadata(parsed).first()
    assert (meta["delimiter"], meta["host"], meta["serial"], meta["os"]) == (",", "lpar1", "06abc12", "aix")
    info = {(r["key"], r["value"]) for r in C.capture_info(parsed).collect()}
    assert info == {("progname", "topas_nmon"), ("interval", "60")}


def test_headers_skip_doubled_delimiters_and_records(spark):
    parsed = C.parse_lines(lines_frame(spark, AIX))
    sections = {r["section"] for r in C.section_headers(parsed).collect()}
    assert "MEM" not in sections and "UARG" not in sections and "ZZZZ" not in sections
    assert {"CPU_ALL", "DISKREADSERV", "DISKREADSERV1", "TOP", "NFSCLIV3"} <= sections


def test_default_import(spark):
    points = import_captures(lines_frame(spark, AIX))
    assert counts(points) == {"CPU_ALL": 10, "DISKREADSERV": 6, "NFSCLIV3": 1}
    t1 = points.filter("measurement = 'CPU_ALL' and name = 'User%' and value = 10.0").first()
    assert t1["ts"].replace(tzinfo=timezone.utc) == datetime(2015, 5, 29, 8, 0, tzinfo=timezone.utc) or \
        t1["ts"] == datetime(2015, 5, 29, 8, 0)
    assert points.filter("host != 'lpar1'").count() == 0


def test_import_options(spark):
    lines = lines_frame(spark, AIX)
    assert import_captures(lines, options=CaptureOptions(all_cpus=True)).count() == 21
    assert import_captures(lines, options=CaptureOptions(skip_disks=True)).count() == 11
    every = import_captures(lines, options=CaptureOptions(skip_metrics=""))
    assert counts(every) == {"CPU_ALL": 10, "DISKREADSERV": 6, "NFSCLIV3": 1, "JFSINODE": 2, "TOP": 20}


def test_process_points(spark):
    every = import_captures(lines_frame(spark, AIX), options=CaptureOptions(skip_metrics=""))
    top = every.filter("measurement = 'TOP'")
    row = top.filter("name = '%CPU' and tags['pid'] = '0000101'").first()
    assert row["value"] == 12.5
    assert row["tags"] == {"pid": "0000101", "command": "dbwriter", "wlm": "Default", "serial": "06abc12"}
    assert top.filter("tags['pid'] = '0000102'").first()["tags"]["wlm"] == "none"
    names = {r["name"] for r in top.select("name").distinct().collect()}
    assert names == {"%CPU", "%Usr", "%Sys", "Threads", "Size", "ResText", "ResData", "CharIO", "%RAM", "Paging"}
    by_command = process_cpu_by_command(every, "5 minutes").collect()
    assert [(r["command"], r["value"]) for r in by_command] == [("dbwriter", 15.0)]


def test_series_stats_and_ranking(spark):
    points = import_captures(lines_frame(spark, AIX))
    stats = series_stats(select_series(points, "DISKREADSERV", "lpar1"))
    ranked = [tuple(r) for r in top_series(stats, "mean", 20).collect()]
    assert ranked == [(1, "hdisk1", 4.0, 6.0, 6.0, 8.0, 2), (2, "hdisk0", 1.0, 2.0, 2.0, 3.0, 2),
                      (3, "hdisk2", 0.5, 1.0, 1.0, 1.5, 2)]
    assert top_series(stats, "max", 1).count() == 1
    assert top_series(stats, "min", 0).count() == 3


def test_time_frame_counts_t0000(spark):
    frames = capture_frames(lines_frame(spark, AIX))
    frame = capture_time_frame(frames.snapshots).first()
    assert (frame["start"], frame["stop"]) == ("2015-05-29T07:59:00Z", "2015-05-29T08:01:00Z")


def test_semicolons_and_decimal_commas(spark):
    lines = lines_frame(spark, LINUX_SEMICOLON, "/captures/web01.nmon")
    parsed = C.parse_lines(lines)
    meta = C.capture_metadata(parsed).first()
    assert (meta["delimiter"], meta["host"], meta["os"]) == (";", "web01", "linux")
    values = sorted(r["value"] for r in import_captures(lines).collect())
    assert values == [0.0, 1.5, 2.25, 3.5, 4.75]
    frame = capture_time_frame(capture_frames(lines).snapshots).first()
    assert (frame["start"], frame["stop"]) == ("2015-12-31T22:59:30Z", "2015-12-31T23:00:00Z")
    fixed = {r["line_id"]: r["line"] for r in C.normalized_lines(parsed).collect()}
    assert fixed[5] == "NET;T9999;1.5;2.25;0.0;" and fixed[3].endswith("docker0-read-KB/s;")


def test_commas_in_commands_stay(spark):
    line = "TOP;0042;T0001;1,5;0;0;0;0;0;0;0;0;0;java -Dx=1,2;a,b"
    fields = C.parse_lines(lines_frame(spark, "AAA;progname;nmon\n" + line)).filter("line_id = 1").first().fields
    assert (fields[3], fields[13], fields[14]) == ("1.5", "java -Dx=1,2", "a,b")


def test_repeated_snapshot_without_a_time_is_passed_over(spark):
    text = "AAA,progname,nmon\nZZZZ,T0001,08:00:00,29-MAY-2015\nZZZZ,T0001,xx:00:00,29-MAY-2015"
    rows = C.snapshot_times(C.parse_lines(lines_frame(spark, text))).collect()
    assert [(r.label, r.ts.astimezone(timezone.utc).hour) for r in rows] == [("T0001", 6)]


def test_gzip_and_plain_files_agree(spark, tmp_path):
    folder = tmp_path / "web01"
    folder.mkdir()
    (folder / "plain.nmon").write_text(LINUX_SEMICOLON + "\n", encoding="utf-8")
    with gzip.open(folder / "packed.nmon.gz", "wt", encoding="utf-8") as fh:
        fh.write(LINUX_SEMICOLON + "\n")
    (folder / "notes.csv").write_text("x,y\n", encoding="utf-8")
    lines = scan_captures(spark, [str(folder), str(tmp_path / "missing")])
    files = {os.path.basename(r["file"]) for r in lines.select("file").distinct().collect()}
    assert files == {"plain.nmon", "packed.nmon.gz"}
    gz = scan_gzip_captures(spark, str(folder))
    assert gz.count() == len(LINUX_SEMICOLON.split("\n"))
    points = import_captures(lines)
    # Both files give the same five values for host web01; identities collide
    # across the two files, so one row per identity remains.
    assert sorted(r["value"] for r in points.collect()) == [0.0, 1.5, 2.25, 3.5, 4.75]


def test_shuffled_lines_give_the_same_points(spark):
    text = AIX.split("\n")
    order = [0] + list(reversed(range(1, len(text))))
    rows = [(i, "/c/a.nmon", text[j]) for i, j in enumerate(order)]
    shuffled = spark.createDataFrame(rows, "line_id bigint, file string, line string")
    base = sorted(tuple(r) for r in import_captures(lines_frame(spark, AIX, "/c/a.nmon")).drop("tags").collect())
    again = sorted(tuple(r) for r in import_captures(shuffled).drop("tags").collect())
    assert base == again


def test_odd_cells_vanish(spark):
    text = "\n".join([
        "AAA,host,odd", "X,Hdr,a,b,c,d,e,f,g",
        "ZZZZ,T0001,00:00:00,01-JAN-2020",
        "X,T0001,1e999,nan,inf, 1.5,-2.5e1,.5,1d",
        "ZZZZ,T0002,25:00:00,01-JAN-2020",
        "X,T0002,1,2",
    ])
    points = import_captures(lines_frame(spark, text))
    assert sorted((r["name"], r["value"]) for r in points.collect()) == [("e", -25.0), ("f", 0.5)]


def test_capture_time_zone_edges(spark):
    from perfseries.functions.capture import parse_capture_time
    df = spark.createDataFrame([("02:30:00,31-mar-2024",), ("02:30:00,27-Oct-2024",), ("bad",)], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_capture_time(F.col("t"), "Europe/Paris"))).collect()]
    assert got[0] == int(datetime(2024, 3, 31, 1, 30, tzinfo=timezone.utc).timestamp())
    assert got[1] == int(datetime(2024, 10, 27, 0, 30, tzinfo=timezone.utc).timestamp())
    assert got[2] is None


# A tiny capture whose describing lines repeat: two host lines, two headers of
# one section, and a ZZZZ line whose label is too short to be a sample label.
REPEATS = "\n".join([
    "AAA,host,alpha",
    "AAA,host,beta extra",
    "CPU_ALL,CPU Total,User%,Sys%",
    "CPU_ALL,CPU Total,User%,Sys%,Wait%",
    "ZZZZ,T01,08:00:00,29-MAY-2015",
    "ZZZZ,T0001,08:00:00,29-MAY-2015",
    "CPU_ALL,T0001,1.0,2.0,3.0",
])


def test_dictionary_keeps_last_sorting_line_per_key(spark):
    dictionary = C.capture_dictionary(C.parse_lines(lines_frame(spark, REPEATS)))
    rows = {(r["kind"], r["key"]): r["line"] for r in dictionary.collect()}
    assert rows[("host", "")] == "AAA,host,beta extra"
    assert rows[("header", "CPU_ALL")] == "CPU_ALL,CPU Total,User%,Sys%,Wait%"
    # The short-label ZZZZ line is both a header of section ZZZZ and a snapshot.
    assert rows[("header", "ZZZZ")] == "ZZZZ,T01,08:00:00,29-MAY-2015"
    assert ("snapshot", "T01") in rows and ("snapshot", "T0001") in rows
    meta = C.capture_metadata(C.parse_lines(lines_frame(spark, REPEATS))).first()
    assert meta["host"] == "beta"


def test_delimiter_comes_from_lowest_line_id(spark):
    rows = [(7, "/c/a.nmon", "CPU_ALL,T0001,1,2"), (3, "/c/a.nmon", "AAA;progname;x"),
            (5, "/c/a.nmon", "BBB,x,y")]
    lines = spark.createDataFrame(rows, "line_id bigint, file string, line string")
    assert C.detect_delimiter(lines).first()["delimiter"] == ";"


def test_written_dictionary_equals_lazy_plan(spark):
    from perfseries.plans.captures import sample_points

    def rows(frames):
        return sorted(tuple(r) for r in sample_points(frames).drop("file").collect())
    for text in (AIX, LINUX_SEMICOLON):
        lines = lines_frame(spark, text)
        options = CaptureOptions(skip_metrics="")
        assert rows(capture_frames(lines, options, materialize=True)) == \
            rows(capture_frames(lines, options, materialize=False))


def test_first_lines_of_one_word_and_last_named_system(spark):
    text = "AAA\nAAA,host,h\nAAA,tools,AIX tools for Linux\r"
    parsed = C.parse_lines(lines_frame(spark, text))
    assert C.detect_delimiter(lines_frame(spark, text)).first()["delimiter"] == ","
    assert C.capture_metadata(parsed).first()["os"] == "linux"
    assert not any("\r" in f for r in parsed.collect() for f in r.fields)


@pytest.mark.parametrize("collapse", [one_per_identity, lambda p: _latest_of(p, ["measurement", "host", "name", "ts", "pid"])])
def test_points_are_shuffled_before_they_are_sorted(spark, capsys, collapse):
    """Else a task sorts every value of the lines that it reads."""
    points = spark.range(9).selectExpr("'M' measurement", "timestamp_seconds(id) ts", "'h' host", "'n' name", "1D value", "map('a', 'b') tags",
                                       "'1' pid", "'f' file", "id line_id")
    capsys.readouterr()
    collapse(points).explain()
    plan = capsys.readouterr().out
    reading = plan[plan.rindex("Exchange"):]
    assert "Sort" in plan and "Sort" not in reading and "Aggregate" not in reading


def test_describing_lines_are_planned_once(spark, monkeypatch):
    """Building a plan takes longer than running it on a few small files, so none is built in vain."""
    built, build = [], C.capture_dictionary
    monkeypatch.setattr(C, "capture_dictionary", lambda parsed: built.append(parsed) or build(parsed))
    capture_frames(lines_frame(spark, AIX))
    assert len(built) == 1


def test_delimiters_are_found_without_sorting_lines(spark, capsys):
    lines = None
    for i, mark in enumerate([",", ";", "|", "§", "→", "𝄞", "\x00"]):      # made-up files
        one = lines_frame(spark, f"AAA{mark}host{mark}h\nBBB,x", f"/{i}.nmon")
        lines = one if lines is None else lines.unionByName(one)
    found = C.detect_delimiter(lines)
    assert [r.delimiter for r in found.orderBy("file").collect()] == [",", ";", "|", "§", "→", "𝄞", "\x00"]
    capsys.readouterr()
    found.explain()
    assert "Sort" not in capsys.readouterr().out


def test_points_are_shared_out_by_the_volume_of_lines(spark, monkeypatch, capsys):
    """A fixed number of partitions would make each task's share grow with the lines."""
    lines = lines_frame(spark, AIX)
    usual = rows_with_file(points_with_file(capture_frames(lines)))
    monkeypatch.setattr("perfseries.plans.captures.TASK_CHARACTERS", 100)
    frames = capture_frames(lines)
    points = points_with_file(frames)
    assert frames.parts == -(-sum(len(line) for line in AIX.split("\n")) // 100)
    capsys.readouterr()
    points.explain()
    plan = capsys.readouterr().out
    assert plan.count(f", {frames.parts}), REPARTITION_BY_NUM") == 2
    assert rows_with_file(points) == usual


def rows_with_file(points):
    return sorted((r.measurement, r.ts, r.host, r.name, r.value, r.file) for r in points.collect())

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from perfseries.model import LEDGER_SCHEMA, POINT_COLUMNS
from perfseries.operators import store
from perfseries.operators.store import (
    apply_retention, committed_points, compact_points, deliver_points, json_folder_sender, latest_import_state, latest_points,
    read_points, write_points,
)
from perfseries.plans import captures
from perfseries.plans.incremental import incremental_import
from perfseries.sources.captures import read_capture_tails, read_tail
from tests.fixtures import AIX

FILE = "/captures/lpar1.nmon"


def files_frame(spark, text):
    raw = (text + "\n").encode("utf-8")
    return spark.createDataFrame([(FILE, len(raw), bytearray(raw[-1024:]))], "file string, length bigint, tail binary")


def lines_of(spark, text):
    rows = [(i, FILE, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_id bigint, file string, line string")


def test_ledger_steps(spark, tmp_path):
    table, ledger_path = str(tmp_path / "points"), str(tmp_path / "ledger")
    all_lines = AIX.split("\n")
    cut = all_lines.index("ZZZZ,T0002,10:01:00,29-MAY-2015")
    steps = [("\n".join(all_lines[:cut]), False, 9, 9, "08:00:00"),
             ("\n".join(all_lines[:cut]), False, 0, 9, "08:00:00"),
             (AIX, False, 17, 17, "08:01:00"),
             (AIX + "\nBBBP,001,x", False, 8, 17, "08:01:00"),
             (AIX + "\nBBBP,001,x", True, 17, 17, "08:01:00")]
    for text, force, written, visible, last in steps:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if os.path.exists(ledger_path) \
            else spark.createDataFrame([], LEDGER_SCHEMA)
        out = incremental_import(lines_of(spark, text), files_frame(spark, text), ledger, table, ledger_path,
                                 force=force)
        assert out.count() == written
        assert latest_points(read_points(spark, table)).count() == visible
        state = latest_import_state(spark.read.parquet(ledger_path)).first()
        assert state["last_ts"].strftime("%H:%M:%S") == last
    batches = [r[0] for r in spark.read.parquet(ledger_path).select("batch_id").orderBy("batch_id").collect()]
    assert batches == sorted(set(batches)) and len(batches) == 4


def test_batches_count_once_they_are_logged(spark, tmp_path):
    """A run that broke off before the ledger leaves points that do not count and does not lend its batch id."""
    table, ledger_path = str(tmp_path / "points"), str(tmp_path / "ledger")
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    broken = AIX.replace("10.0,5.0", "99.0,5.0")
    incremental_import(lines_of(spark, broken), files_frame(spark, broken), empty, table, str(tmp_path / "lost"))
    incremental_import(lines_of(spark, AIX), files_frame(spark, AIX), empty, table, ledger_path)
    stored, ledger = read_points(spark, table), spark.read.parquet(ledger_path)
    assert [r.batch_id for r in ledger.collect()] == [2]
    kept = latest_points(committed_points(stored, ledger))
    assert kept.count() == 17 and kept.filter("value = 99.0").count() == 0


def test_files_without_points_are_logged(spark, tmp_path):
    text = "AAA,host,h\nZZZZ,T0001,10:00:00,29-MAY-2015\nZZZZ,T0002,10:05:00,29-MAY-2015\nCPU01,x,User%\nCPU01,T0002,1"
    out = incremental_import(lines_of(spark, text), files_frame(spark, text), spark.createDataFrame([], LEDGER_SCHEMA),
                             str(tmp_path / "points"), str(tmp_path / "ledger"))
    assert out.count() == 0
    row = spark.read.parquet(str(tmp_path / "ledger")).first()
    assert (row.file, row.last_ts.strftime("%H:%M")) == (FILE, "08:05")


def test_imports_share_points_out_by_the_volume_of_changed_files(spark, tmp_path, monkeypatch):
    """The session's number of shuffle partitions is fixed; a task's share must not grow with the files."""
    asked, gather = [], captures.gathered
    monkeypatch.setattr(captures, "TASK_CHARACTERS", 100)
    monkeypatch.setattr(captures, "gathered", lambda points, parts=0: asked.append(parts) or gather(points, parts))
    out = incremental_import(lines_of(spark, AIX), files_frame(spark, AIX), spark.createDataFrame([], LEDGER_SCHEMA),
                             str(tmp_path / "points"), str(tmp_path / "ledger"))
    assert out.count() == 17
    assert asked == [-(-sum(len(line) for line in AIX.split("\n")) // 100)]


def test_tails_are_read_in_place(spark, tmp_path, monkeypatch):
    import pyarrow.fs as fs
    big = tmp_path / "big one+.nmon"
    with open(big, "wb") as file:
        file.truncate(1 << 30)
        file.seek(0, 2)
        file.write(b"the end")
    (tmp_path / "small.gz").write_bytes(b"abc")
    read = []

    class Opened:  # counts the bytes that are asked for
        def __init__(self, file):
            self.file = file

        def __enter__(self):
            return self

        def __exit__(self, *error):
            self.file.close()

        def read(self, n):
            read.append(n)
            return self.file.read(n)

        def __getattr__(self, name):
            return getattr(self.file, name)

    class Local:
        from_uri = staticmethod(lambda uri, parse=fs.FileSystem.from_uri: (Local, parse(uri)[1]))
        open_input_file = staticmethod(lambda path: Opened(fs.LocalFileSystem().open_input_file(path)))

    rows = {r.file.split("/")[-1]: r for r in read_capture_tails(spark, str(tmp_path)).collect()}
    assert (rows["big%20one+.nmon"].length, len(rows["big%20one+.nmon"].tail)) == ((1 << 30) + 7, 1024)
    assert rows["big%20one+.nmon"].tail.endswith(b"\0the end") and rows["small.gz"].tail == b"abc"
    monkeypatch.setattr(fs, "FileSystem", Local)
    assert read_tail(rows["big%20one+.nmon"].file, 1024) == rows["big%20one+.nmon"].tail and read == [1024]


def stored_rows(spark):
    rows = [("M", 0, "h", "n", 1.0, {"a": "1", "b": "2"}, "capture", 1),
            ("M", 0, "h", "n", 2.0, {"b": "2", "a": "1"}, "capture", 2),
            ("M", 0, None, "n", 5.0, {}, "pcm", 1),
            ("M", 0, None, "n", 6.0, {}, "pcm", 1),
            ("M", 60, "h", "n", 3.0, {}, "capture", 1),
            ("M", 60, "h", "n", 3.0, {}, "capture", 1)]
    df = spark.createDataFrame(rows, "measurement string, t int, host string, name string, value double,"
                                     " tags map<string,string>, source string, batch_id bigint")
    return df.select("measurement", F.timestamp_seconds("t").alias("ts"), "host", "name", "value", "tags",
                     F.to_date(F.timestamp_seconds("t")).alias("date"), "source", "batch_id")


def test_latest_points_newest_wins(spark, tmp_path):
    latest = latest_points(stored_rows(spark))
    got = sorted((r["host"] or "", r["ts"].second, r["value"]) for r in latest.collect())
    assert got == [("", 0, 6.0), ("h", 0, 2.0), ("h", 0, 3.0)] or got == [("", 0, 6.0), ("h", 0, 2.0), ("h", 0, 3.0)]
    target = str(tmp_path / "compacted")
    compact_points(stored_rows(spark), None, target)
    again = latest_points(read_points(spark, target))
    assert again.count() == 3


def test_write_points_appends_and_partitions(spark, tmp_path):
    target = str(tmp_path / "t")
    rows = stored_rows(spark).drop("date")
    write_points(rows, target)
    write_points(rows, target)
    back = read_points(spark, target)
    assert back.count() == 12
    assert os.path.isdir(os.path.join(target, "date=1970-01-01"))


def test_a_large_day_is_shared_out_among_writing_tasks(spark, tmp_path, monkeypatch):
    """A task sorts what it writes in memory, so its share must not grow with the day."""
    monkeypatch.setattr(store, "WRITE_BYTES", 200 << 10)
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    most = []
    for rows in (40000, 160000):
        day = spark.range(0, rows, 1, 16).selectExpr(
            "'M' as measurement", "timestamp_seconds(id % 86400) as ts", "concat('h', id) as host", "'n' as name",
            "rand(1) as value", "map('a', 'b') as tags")
        write_points(day, str(tmp_path / f"{rows}"), "capture", 1)
        back = read_points(spark, str(tmp_path / f"{rows}"))
        files = [r["count"] for r in back.groupBy(F.col("_metadata.file_name")).count().collect()]
        assert sum(files) == rows and back.select("date").distinct().count() == 1
        most.append(max(files))
    assert most[1] < 1.5 * most[0]
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == size


def test_retention_by_event_time(spark):
    now = datetime(2024, 4, 8, 12, 0, tzinfo=timezone.utc)
    rows = [("f", "c", now, datetime(2024, 4, 6, 12, 0), 1), ("f", "c", now, datetime(2024, 4, 6, 11, 59), 2),
            ("f", "c", now, None, 3)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    kept = [r["batch_id"] for r in apply_retention(ledger, "2 days", now).collect()]
    assert kept == [1]
    assert apply_retention(ledger, None, now).count() == 3


def test_retention_of_days_outside_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = spark.sql("select timestamp'2024-04-01T20:00:00Z' as ts, date'2024-04-01' as date")
        assert apply_retention(rows, "1 day", datetime(2024, 4, 2, 18, tzinfo=timezone.utc), "ts").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_deliver_points_in_bounded_batches(spark, tmp_path):
    folder = str(tmp_path / "out")
    df = spark.range(12345).select(F.col("id").alias("n")).repartition(3)
    deliver_points(df, json_folder_sender(folder), 5000)
    back = spark.read.json(folder).withColumn("f", F.col("_metadata.file_name"))
    sizes = [r["count"] for r in back.groupBy("f").count().collect()]
    assert sum(sizes) == 12345 and max(sizes) <= 5000
    assert back.select("n").distinct().count() == 12345


def test_stored_rows_are_shuffled_before_they_are_sorted(spark, tmp_path, capsys):
    """Else a task sorts all that it reads, and its memory grows with the table's files."""
    write_points(stored_rows(spark).select(*POINT_COLUMNS, "source", "batch_id"), str(tmp_path / "points"))
    capsys.readouterr()
    latest_points(read_points(spark, str(tmp_path / "points"))).explain()
    plan = capsys.readouterr().out
    reading = plan[plan.rindex("Exchange"):]
    assert "Sort" in plan and "Sort" not in reading and "Aggregate" not in reading

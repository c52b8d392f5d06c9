"""Table upkeep and import-state jobs: stored points, the ledger, file tails."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.jobs import tag_rules
from perfseries.model import POINT_COLUMNS, STORED_COLUMNS
from perfseries.operators import store as K
from perfseries.plans.captures import capture_points_with_file
from perfseries.plans.incremental import incremental_import as run_incremental
from perfseries.session import new_work_dir
from perfseries.sources.captures import file_fingerprints as fingerprints_of
from perfseries.sources.tables import read_table

# Reference SQL (DuckDB dialect) stating what several of these jobs return.
LATEST_POINTS_SQL = """
SELECT measurement, ts, host, name, w.value AS value, tags, w.date AS date, w.source AS source,
       w.batch_id AS batch_id FROM (
  SELECT measurement, ts, host, name, tags,
         arg_max(struct_pack(value := value, date := date, source := source, batch_id := batch_id),
                 struct_pack(b := batch_id, s := source, v := value)) AS w
  FROM points GROUP BY measurement, ts, host, name, tags)"""

FILE_FINGERPRINTS_SQL = """
SELECT file, sha1(tail) AS checksum FROM capture_files"""

LATEST_IMPORT_STATE_SQL = """
SELECT file, w.checksum AS checksum, w.last_ts AS last_ts, w.batch_id AS batch_id FROM (
  SELECT file, arg_max(struct_pack(checksum := checksum, last_ts := last_ts, batch_id := batch_id),
                       struct_pack(b := batch_id, i := imported_at, c := checksum)) AS w
  FROM import_ledger GROUP BY file)"""

CHANGED_FILES_SQL = """
SELECT f.file, sha1(f.tail) AS checksum FROM capture_files f
WHERE NOT EXISTS (
  SELECT 1 FROM (""" + LATEST_IMPORT_STATE_SQL + """) s
  WHERE s.file = f.file AND s.checksum = sha1(f.tail))"""

APPLY_RETENTION_SQL = """
SELECT * FROM import_ledger
WHERE imported_at >= (SELECT max(imported_at) FROM import_ledger) - INTERVAL 2 DAY"""


def latest_points(spark: SparkSession, root: str) -> DataFrame:
    """Compact the stored points into a new table; returns it read back."""
    target = new_work_dir(spark, "compacted") + "/points"
    K.compact_points(read_table(spark, root, "points"), f"{root.rstrip('/')}/points.parquet", target)
    return K.read_points(spark, target).select(*STORED_COLUMNS)


def write_points(spark: SparkSession, root: str) -> DataFrame:
    """Append the stored capture points to a new table; returns it read back."""
    target = new_work_dir(spark, "written") + "/capture"
    rows = read_table(spark, root, "points").filter(F.col("source") == "capture")
    K.write_points(rows.select(*POINT_COLUMNS, "source", "batch_id"), target)
    return K.read_points(spark, target).select(*STORED_COLUMNS)


def file_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SHA-1 of each capture file's last 1,024 raw bytes."""
    return fingerprints_of(read_table(spark, root, "capture_files"))


def latest_import_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest logged state of each file."""
    return K.latest_import_state(read_table(spark, root, "import_ledger"))


def changed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that are new or changed since their last logged import."""
    state = K.latest_import_state(read_table(spark, root, "import_ledger"))
    return K.changed_files(fingerprints_of(read_table(spark, root, "capture_files")), state)


def resume_samples(spark: SparkSession, root: str) -> DataFrame:
    """Import points at or after each file's logged resume time."""
    points = capture_points_with_file(read_table(spark, root, "capture_lines"), tag_rules(spark, root))
    state = K.latest_import_state(read_table(spark, root, "import_ledger"))
    return K.resume_points(points, state).select("file", *POINT_COLUMNS)


def _as_of(ledger: DataFrame) -> datetime:
    value = ledger.agg(F.max("imported_at")).first()[0]
    return value.replace(tzinfo=value.tzinfo or timezone.utc) if value else datetime.now(timezone.utc)


def apply_retention(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of the last two days before its latest entry, rewritten to
    a new location and read back."""
    ledger = read_table(spark, root, "import_ledger")
    kept = K.apply_retention(ledger, "2 days", _as_of(ledger), "imported_at")
    target = new_work_dir(spark, "ledger") + "/ledger"
    kept.write.parquet(target)
    return spark.read.parquet(target).select(*ledger.columns)


def record_imports(spark: SparkSession, root: str) -> DataFrame:
    """Import every capture file now and log it; returns the new ledger rows.

    The points are written first, and the rows are built from them and appended
    to a ledger that starts as a copy of the stored one.
    """
    work = new_work_dir(spark, "recorded")
    ledger = read_table(spark, root, "import_ledger")
    K.append_ledger(ledger, f"{work}/ledger")
    batch = K.next_batch_id(ledger)
    K.write_points(capture_points_with_file(read_table(spark, root, "capture_lines"), tag_rules(spark, root)), f"{work}/points", "capture", batch)
    rows = K.record_imports(spark.read.parquet(f"{work}/points"), fingerprints_of(read_table(spark, root, "capture_files")), datetime.now(timezone.utc), batch)
    K.append_ledger(rows, f"{work}/ledger")
    return spark.read.parquet(f"{work}/ledger").filter(F.col("batch_id") == batch)


def incremental_import(spark: SparkSession, root: str) -> DataFrame:
    """One re-runnable import against the logged state; returns the points written."""
    work = new_work_dir(spark, "incremental")
    return run_incremental(read_table(spark, root, "capture_lines"), read_table(spark, root, "capture_files"),
                           read_table(spark, root, "import_ledger"), work + "/points", work + "/ledger",
                           tag_rules(spark, root))


def deliver_points(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the stored points in batches of 5,000 to a folder standing for
    an outside store; returns ``batch, points`` per delivered batch."""
    folder = new_work_dir(spark, "delivered").replace("file:", "")
    pts = read_table(spark, root, "points").select(*POINT_COLUMNS)
    K.deliver_points(pts, K.json_folder_sender(folder), 5000)
    got = spark.read.json(folder).withColumn("batch", F.col("_metadata.file_name"))
    return got.groupBy("batch").agg(F.count("*").alias("points"))


def import_counts(spark: SparkSession, root: str) -> DataFrame:
    """Points produced per capture file, per managed system and per partition."""
    from perfseries.operators.aggregate import import_counts as counts
    from perfseries.plans.pcm import import_pcm
    cap = capture_points_with_file(read_table(spark, root, "capture_lines"), tag_rules(spark, root))
    pcm = import_pcm(read_table(spark, root, "pcm_documents"), read_table(spark, root, "console_feeds"),
                     tag_rules(spark, root))
    return counts(cap, pcm)

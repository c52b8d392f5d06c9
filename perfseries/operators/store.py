"""The stored points table and the import ledger, on plain Parquet.

There is no MERGE: imports append with a rising `batch_id`, readers collapse
repeats through `latest_points`, and compaction writes a new location,
never the one being read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.functions.series import duration_seconds, utc_date
from perfseries.model import IDENTITY, LEDGER_SCHEMA, POINT_COLUMNS, STORED_COLUMNS
from perfseries.session import gathered, shuffle_shares

#: Shuffled bytes of points that one task sorts and writes. In memory they take about 15 times as much.
WRITE_BYTES = 16 << 20


def latest_points(stored: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per point identity, the newest write winning: highest batch_id,
    then the file that sorts last where the table names files, then greater
    source, then greater value. Exact repeats count once.

    Filters on identity columns (measurement, host, name, ts) placed after this
    are pushed below the aggregate and reach the scan; a time range is best
    applied before it, so that day partitions are pruned. `columns` limits the
    output (identity columns are always kept).
    """
    cols = [c for c in STORED_COLUMNS if c in stored.columns]
    if columns is not None:
        cols = [c for c in cols if c in IDENTITY or c in columns]
    extra = [c for c in cols if c not in IDENTITY]
    order = F.struct(*[F.col(c) for c in ("batch_id", "file", "source", "value") if c in stored.columns])
    best = gathered(stored).groupBy(*IDENTITY).agg(F.max_by(F.struct(*extra), order).alias("__w"))
    return best.select(*IDENTITY, *[F.col(f"__w.{c}").alias(c) for c in extra]).select(*cols)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """The stored table at `path`, as written."""
    return spark.read.parquet(path)


def with_storage_columns(points: DataFrame, source: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Add ``date`` (the UTC day of ts) and, when given, ``source`` and ``batch_id``.
    A ``file`` column is kept."""
    out = points.withColumn("date", utc_date(F.col("ts")))
    if source is not None:
        out = out.withColumn("source", F.lit(source))
    if batch_id is not None:
        out = out.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    return out.select(*STORED_COLUMNS, *(["file"] if "file" in points.columns else []))


def write_by_day(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows with a ``date`` partitioned by day and sorted within files by
    measurement, host, name and ts, so that day pruning and row-group statistics
    serve the usual filters.

    A task sorts its rows in memory. A day's rows grow with the number of
    hosts, so a large day is shared out among tasks, each writing a file.
    """
    ordered = rows.hint("rebalance", "date").sortWithinPartitions("date", "measurement", "host", "name", "ts")
    with shuffle_shares(rows.sparkSession, WRITE_BYTES):
        ordered.write.mode(mode).partitionBy("date").parquet(path)


def write_points(points: DataFrame, path: str, source: str | None = None, batch_id: int | None = None) -> None:
    """Append points to the table at `path` (created when absent), laid out as by `write_by_day`."""
    write_by_day(with_storage_columns(points, source, batch_id), path)


def _same_location(a: str, b: str) -> bool:
    return os.path.normpath(a.replace("file:", "")) == os.path.normpath(b.replace("file:", ""))


def compact_points(stored: DataFrame, source_path: str | None, target: str) -> None:
    """Write the latest version of every point to a new location."""
    if source_path is not None and _same_location(source_path, target):
        raise ValueError("compaction must write a new location, never the table being read")
    write_by_day(latest_points(stored), target, "errorifexists")


def apply_retention(df: DataFrame, duration: str | None, now: datetime, time_col: str = "imported_at") -> DataFrame:
    """Keep rows whose `time_col` is at or after now minus `duration`; rows
    with a null time go. A duration of None keeps everything."""
    if duration is None:
        return df
    cutoff = F.lit(now) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(duration_seconds(duration)))
    out = df.filter(F.col(time_col).isNotNull() & (F.col(time_col) >= cutoff))
    if "date" in df.columns:
        out = out.filter(F.col("date") >= utc_date(cutoff))
    return out


def latest_import_state(ledger: DataFrame) -> DataFrame:
    """``file, checksum, last_ts, batch_id``: the ledger row with the highest
    batch_id per exact file path (ties: later imported_at, then greater checksum)."""
    best = ledger.groupBy("file").agg(F.max_by(
        F.struct("checksum", "last_ts", "batch_id"), F.struct("batch_id", "imported_at", "checksum")).alias("w"))
    return best.select("file", "w.checksum", "w.last_ts", "w.batch_id")


def changed_files(fingerprints: DataFrame, state: DataFrame, force: bool = False) -> DataFrame:
    """``file, checksum`` of files that are new or whose tail checksum differs
    from their latest logged one. `force` returns every file."""
    if force:
        return fingerprints.select("file", "checksum")
    return fingerprints.join(state.select("file", "checksum"), ["file", "checksum"], "left_anti")


def resume_points(points: DataFrame, state: DataFrame, force: bool = False) -> DataFrame:
    """Points (with ``file``) at or after their file's logged resume time;
    files with no logged state keep all."""
    if force:
        return points
    joined = points.join(state.select("file", F.col("last_ts").alias("__last")), "file", "left")
    return joined.filter(F.col("__last").isNull() | (F.col("ts") >= F.col("__last"))).drop("__last")


def record_imports(points: DataFrame, fingerprints: DataFrame, now: datetime, batch_id: int) -> DataFrame:
    """Ledger rows: per file that gave a timed point, its checksum, greatest
    ts, the run time and the batch id."""
    last = points.groupBy("file").agg(F.max("ts").alias("last_ts"))
    rows = last.join(fingerprints.select("file", "checksum"), "file", "inner")
    return rows.select("file", "checksum", "last_ts", F.lit(now).cast("timestamp").alias("imported_at"),
                       F.lit(int(batch_id)).cast("bigint").alias("batch_id"))


def append_ledger(rows: DataFrame, path: str) -> None:
    """Append ledger rows (written only after their points are written)."""
    rows.select(*[f.name for f in LEDGER_SCHEMA.fields]).write.mode("append").parquet(path)


def committed_points(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored points of the imports that the ledger logs.

    The ledger is written after the points, so a run that broke off in between
    leaves a batch that this passes over; the next run imports its files again.
    """
    return stored.join(ledger.select("batch_id").distinct(), "batch_id", "left_semi")


def next_batch_id(ledger: DataFrame | None, stored: DataFrame | None = None) -> int:
    """A batch id above every earlier one."""
    best = 0
    for df in (ledger, stored):
        if df is not None:
            value = df.agg(F.max("batch_id")).first()[0]
            best = max(best, int(value or 0))
    return best + 1


def deliver_points(points: DataFrame, send: Callable[[list[dict], str], None], batch_size: int = 5000) -> None:
    """Hand points to an outside store in batches of at most `batch_size`.

    Each task sends its partition in full batches and then flushes the rest.
    `send(rows, batch_key)` receives a stable key (partition and sequence
    number) so that a retried task can overwrite rather than repeat a batch.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    run = uuid.uuid4().hex[:8]
    cols = points.columns

    def each_partition(rows: Iterable) -> None:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        buf, seq = [], 0
        for row in rows:
            buf.append({c: row[c] for c in cols})
            if len(buf) >= batch_size:
                send(buf, f"{run}-{part:05d}-{seq:06d}")
                buf, seq = [], seq + 1
        if buf:
            send(buf, f"{run}-{part:05d}-{seq:06d}")

    points.foreachPartition(each_partition)


def json_folder_sender(folder: str) -> Callable[[list[dict], str], None]:
    """A `send` that writes each batch as one JSON-lines file, atomically, to a
    shared folder; a repeated batch key replaces its file."""
    import json

    def send(rows: list[dict], key: str) -> None:
        os.makedirs(folder, exist_ok=True)
        tmp = os.path.join(folder, f".{key}.tmp")
        with open(tmp, "w", encoding="utf-8") as fh:
            for r in rows:
                fh.write(json.dumps({k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in r.items()},
                                    ensure_ascii=False) + "\n")
        os.replace(tmp, os.path.join(folder, f"batch-{key}.json"))
    return send

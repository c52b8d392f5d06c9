"""Re-runnable capture import over files that grow in place.

fingerprint tails -> skip files whose checksum equals the logged one ->
import the rest from their logged resume time -> write points -> append one
ledger row per file. The ledger is written last and says which batches count
(`committed_points`), so a crash only repeats work.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfseries.model import POINT_COLUMNS, STORED_SCHEMA
from perfseries.operators.store import (
    append_ledger, changed_files, latest_import_state, next_batch_id, record_imports, write_points,
)
from perfseries.operators.tags import TagRule
from perfseries.plans.captures import CaptureOptions, capture_frames, points_with_file, sample_times
from perfseries.sources.captures import file_fingerprints
from perfseries.sources.tables import table_exists, written


def incremental_import(lines: DataFrame, files: DataFrame, ledger: DataFrame, table_path: str,
                       ledger_path: str, rules: list[TagRule] | None = None,
                       options: CaptureOptions = CaptureOptions(), force: bool = False,
                       now: datetime | None = None) -> DataFrame:
    """Run one import; returns the points this run wrote.

    `files` holds ``file, tail`` (the last raw bytes of each file); `ledger`
    is the log so far. The points are appended to `table_path`, with their file;
    then each file with a timed sample is logged in `ledger_path`, also when
    none of its samples gave a point.
    """
    now = now or datetime.now(timezone.utc)
    spark = lines.sparkSession
    fingerprints = file_fingerprints(files)
    state = latest_import_state(ledger)
    todo = written(changed_files(fingerprints, state, force), "changed-files")
    todo_lines = lines.join(todo.select("file"), "file", "left_semi")
    frames = capture_frames(todo_lines, options, None if force else state.select("file", "last_ts"))
    batch_id = next_batch_id(ledger, spark.read.schema(STORED_SCHEMA).parquet(table_path) if table_exists(spark, table_path) else None)
    write_points(points_with_file(frames, rules), table_path, source="capture", batch_id=batch_id)
    append_ledger(record_imports(sample_times(frames), todo, now, batch_id), ledger_path)
    return spark.read.schema(STORED_SCHEMA).parquet(table_path).filter(F.col("batch_id") == batch_id).select(*POINT_COLUMNS)

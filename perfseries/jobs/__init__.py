"""Jobs over a data folder of stored tables: each takes ``(spark, root)``,
reads the tables it needs from `root` and returns a DataFrame.

These are the ready-made answers to the usual questions; the operators they
call take and return DataFrames and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perfseries.model import DEFAULT_TZ
from perfseries.operators import capture as C
from perfseries.operators.store import latest_points
from perfseries.operators.tags import TagRule, rules_from_table
from perfseries.plans.captures import CaptureFrames, CaptureOptions, capture_frames
from perfseries.sources.tables import read_table, written

TZ = DEFAULT_TZ


def capture_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every stored file, whatever its name; only the imports look at names."""
    return read_table(spark, root, "capture_lines").select("line_id", "file", "line")


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines split into fields. The delimiters are one small written table,
    so the lines stay where they were read."""
    lines = capture_lines(spark, root)
    return C.parse_lines(lines, written(C.detect_delimiter(lines), "delimiters"))


def frames(spark: SparkSession, root: str, options: CaptureOptions = CaptureOptions()) -> CaptureFrames:
    return capture_frames(read_table(spark, root, "capture_lines"), options, every_file=True)


def tag_rules(spark: SparkSession, root: str) -> list[TagRule]:
    return rules_from_table(read_table(spark, root, "tag_rules"))


def stored_points(spark: SparkSession, root: str, before=None) -> DataFrame:
    """The stored points, one row per identity (newest write wins), point
    columns only. `before` filters the stored rows first (e.g. a time range)."""
    raw = read_table(spark, root, "points")
    if before is not None:
        raw = before(raw)
    return latest_points(raw, ["value"]).select("measurement", "ts", "host", "name", "value", "tags")

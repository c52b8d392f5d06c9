"""Capture jobs over a folder holding the `capture_lines` and `tag_rules` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.jobs import TZ, capture_lines, parsed_lines, tag_rules
from perfseries.model import POINT_COLUMNS
from perfseries.operators import capture as C
from perfseries.operators.aggregate import capture_time_frame as time_frame
from perfseries.operators.store import read_points, write_points
from perfseries.plans.captures import CaptureOptions, capture_points_with_file
from perfseries.plans.captures import import_captures as run_import
from perfseries.session import new_work_dir
from perfseries.sources.tables import read_table

# Reference SQL (DuckDB dialect): the delimiter of each capture file.
DETECT_DELIMITER_SQL = r"""
SELECT file, CASE WHEN regexp_extract(first_line, '^\w+(\W)', 1) = '' THEN ','
                  ELSE regexp_extract(first_line, '^\w+(\W)', 1) END AS delimiter
FROM (SELECT file, arg_min(line, line_id) AS first_line FROM capture_lines GROUP BY file)"""


# Reference SQL (DuckDB dialect): host, serial and OS of each capture file.
CAPTURE_METADATA_SQL = r"""
WITH l AS (SELECT file, line, line_id FROM capture_lines),
d AS (SELECT file, CASE WHEN regexp_extract(arg_min(line, line_id), '^\w+(\W)', 1) = '' THEN ','
                        ELSE regexp_extract(arg_min(line, line_id), '^\w+(\W)', 1) END AS delimiter
      FROM l GROUP BY file),
p AS (SELECT l.file, d.delimiter, l.line, string_split(l.line, d.delimiter) AS f FROM l JOIN d USING (file)),
k AS (SELECT file, delimiter, line,
             f[1] = 'AAA' AND f[2] = 'host' AND regexp_extract(substr(line, 10), '^(\S+)', 1) <> '' AS is_host,
             f[1] = 'AAA' AND f[2] = 'SerialNumber'
                 AND regexp_extract(substr(line, 18), '^(\S+)', 1) <> '' AS is_serial
      FROM p),
m AS (SELECT file, delimiter,
             max(CASE WHEN is_host THEN line END) AS host_line,
             max(CASE WHEN is_serial THEN line END) AS serial_line,
             max(CASE WHEN starts_with(f_first, 'AAA') AND NOT is_host AND NOT is_serial
                       AND (contains(line, 'AIX') OR contains(line, 'Linux')) THEN line END) AS os_line
      FROM (SELECT *, split_part(line, delimiter, 1) AS f_first FROM k) GROUP BY file, delimiter)
SELECT file, delimiter,
       coalesce(lower(regexp_extract(substr(host_line, 10), '^(\S+)', 1)), '') AS host,
       coalesce(lower(regexp_extract(substr(serial_line, 18), '^(\S+)', 1)), '') AS serial,
       coalesce(lower(regexp_extract(os_line, '^.*(AIX|Linux)', 1)), '') AS os
FROM m"""

# Reference SQL (DuckDB dialect): the free-text AAA lines as key and value.
CAPTURE_INFO_SQL = r"""
WITH l AS (SELECT file, line, line_id FROM capture_lines),
d AS (SELECT file, CASE WHEN regexp_extract(arg_min(line, line_id), '^\w+(\W)', 1) = '' THEN ','
                        ELSE regexp_extract(arg_min(line, line_id), '^\w+(\W)', 1) END AS delimiter
      FROM l GROUP BY file),
p AS (SELECT l.file, l.line, string_split(l.line, d.delimiter) AS f FROM l JOIN d USING (file)),
k AS (SELECT file, line, f,
             coalesce(f[1] = 'AAA' AND f[2] = 'host'
                      AND regexp_extract(substr(line, 10), '^(\S+)', 1) <> '', false) AS is_host,
             coalesce(f[1] = 'AAA' AND f[2] = 'SerialNumber'
                      AND regexp_extract(substr(line, 18), '^(\S+)', 1) <> '', false) AS is_serial
      FROM p)
SELECT file, coalesce(f[2], '') AS key,
       CASE WHEN len(f) >= 3 THEN substr(line, length(f[1]) + length(f[2]) + 3) ELSE '' END AS value
FROM k
WHERE starts_with(f[1], 'AAA') AND NOT is_host AND NOT is_serial
  AND NOT (contains(line, 'AIX') OR contains(line, 'Linux'))"""

def detect_delimiter(spark: SparkSession, root: str) -> DataFrame:
    """Each capture file's field delimiter."""
    return C.detect_delimiter(capture_lines(spark, root))


def capture_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Host, serial number and OS of each capture file."""
    return C.capture_metadata(parsed_lines(spark, root))


def capture_info(spark: SparkSession, root: str) -> DataFrame:
    """The free-text metadata lines of each capture as key and value."""
    return C.capture_info(parsed_lines(spark, root))


def section_headers(spark: SparkSession, root: str) -> DataFrame:
    """The column names of each section of each capture file."""
    return C.section_headers(parsed_lines(spark, root))


def snapshot_times(spark: SparkSession, root: str) -> DataFrame:
    """The instant of every snapshot label of each file."""
    return C.snapshot_times(parsed_lines(spark, root), TZ)


def parse_capture_time(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, ts`` for every snapshot line; null when its time does not parse."""
    return C.parse_snapshot_lines(parsed_lines(spark, root), TZ)


def sample_lines(spark: SparkSession, root: str) -> DataFrame:
    """The timed sample lines, split into section, label and fields."""
    return C.sample_lines(parsed_lines(spark, root))


def normalize_decimals(spark: SparkSession, root: str) -> DataFrame:
    """Every capture line with decimal commas fixed on labelled lines of ';' files."""
    return C.normalized_lines(parsed_lines(spark, root))


def filter_per_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Sample lines without per-CPU sections."""
    return C.filter_per_cpu(C.sample_lines(parsed_lines(spark, root)), False).select("line_id", "section")


def filter_disks(spark: SparkSession, root: str) -> DataFrame:
    """Sample lines without disk sections (skip_disks on)."""
    return C.filter_disks(C.sample_lines(parsed_lines(spark, root)), True).select("line_id", "section")


def skip_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Sample lines without the sections of the default skip list."""
    return C.skip_metrics(C.sample_lines(parsed_lines(spark, root))).select("line_id", "section")


def unpivot_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per value cell of each ordinary sample line."""
    samples = C.ordinary_lines(C.sample_lines(parsed_lines(spark, root)))
    return C.unpivot_samples(samples)


def numeric_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cells that hold finite decimal numbers, with their value."""
    return C.numeric_cells(unpivot_samples(spark, root))


def resolve_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each sample line with its snapshot instant."""
    parsed = parsed_lines(spark, root)
    joined = C.resolve_timestamps(C.sample_lines(parsed), C.snapshot_times(parsed, TZ))
    return joined.select("line_id", "file", "label", "ts")


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each cell named by its section header's column at the same position."""
    parsed = parsed_lines(spark, root)
    cells = C.unpivot_samples(C.ordinary_lines(C.sample_lines(parsed)))
    return C.resolve_columns(cells, C.section_headers(parsed))


def attach_host(spark: SparkSession, root: str) -> DataFrame:
    """Each sample line with its file's host and serial."""
    parsed = parsed_lines(spark, root)
    return C.attach_host(C.sample_lines(parsed), C.capture_metadata(parsed)).select("line_id", "host", "serial")


def measurement_name(spark: SparkSession, root: str) -> DataFrame:
    """The measurement each section's points are stored under."""
    from perfseries.functions.capture import measurement_name as name_of
    headers = C.section_headers(parsed_lines(spark, root))
    return headers.select("file", "section", name_of(F.col("section")).alias("measurement"))


def process_points(spark: SparkSession, root: str) -> DataFrame:
    """Per-process points of TOP lines (the import with an empty skip list)."""
    options = CaptureOptions(skip_metrics="")
    points = capture_points_with_file(read_table(spark, root, "capture_lines"), tag_rules(spark, root), options)
    return points.filter(F.col("measurement") == "TOP").select(*POINT_COLUMNS)


def capture_time_frame(spark: SparkSession, root: str) -> DataFrame:
    """First and last snapshot time of each capture file, as UTC text."""
    return time_frame(C.snapshot_times(parsed_lines(spark, root), TZ))


def import_captures(spark: SparkSession, root: str) -> DataFrame:
    """The capture import with default options and the tag rules, written to
    a new points table partitioned by day; returns the rows read back."""
    points = run_import(read_table(spark, root, "capture_lines"), tag_rules(spark, root))
    target = new_work_dir(spark, "captures") + "/points"
    write_points(points, target, source="capture", batch_id=1)
    return read_points(spark, target).select(*POINT_COLUMNS)


def capture_points(spark: SparkSession, root: str) -> DataFrame:
    """The import's points without writing them (each with its ``file``)."""
    return capture_points_with_file(read_table(spark, root, "capture_lines"), tag_rules(spark, root))


"""The capture import: many files of text lines to one table of points.

Per-file dictionaries (delimiter, host, headers, snapshot times) are small
aggregates keyed by file, written once as tables so their joins with the lines
are chosen by real size. The sample lines are joined with them while still one
row per line, and only then exploded into cells, so the joins move lines, not
values.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.functions.capture import check_zone, decimal_value, measurement_name
from perfseries.model import (
    DEFAULT_SKIP_METRICS, DEFAULT_TZ, IDENTITY, POINT_COLUMNS, PROCESS_MIN_FIELDS, PROCESS_SECTION,
)
from perfseries.operators import capture as C
from perfseries.operators.tags import TagRule, apply_tag_rules
from perfseries.session import gathered, spread
from perfseries.sources.captures import keep_capture_files
from perfseries.sources.tables import written


def empty_tags():
    """An empty tag map."""
    return F.create_map().cast("map<string,string>")


@dataclass(frozen=True)
class CaptureOptions:
    """Import switches: zone of wall times, per-CPU and disk sections, skip list."""
    tz: str = DEFAULT_TZ
    all_cpus: bool = False
    skip_disks: bool = False
    skip_metrics: str | None = DEFAULT_SKIP_METRICS


@dataclass
class CaptureFrames:
    """The intermediate frames of one import, all lazily defined."""
    parsed: DataFrame
    metadata: DataFrame
    headers: DataFrame
    snapshots: DataFrame
    samples: DataFrame
    parts: int = 0      # how many partitions keep the points of one task few; 0: unknown


#: Characters of capture lines whose points one task holds. Each character gives several bytes of points.
TASK_CHARACTERS = 8 << 20


def capture_frames(lines: DataFrame, options: CaptureOptions = CaptureOptions(),
                   resume: DataFrame | None = None, materialize: bool = True,
                   every_file: bool = False) -> CaptureFrames:
    """Parse `lines` into the per-file dictionaries and the kept sample lines.

    The delimiters come from one narrow aggregate per file;
    metadata, headers and snapshot times all come from one aggregation over
    the few lines that describe a file; with `materialize` (the default) that
    small delimiter and dictionary tables are written once before the sample
    pass. `resume`
    (``file, last_ts``) keeps only snapshots at or after a file's resume time,
    so older samples drop at the first join. Files not named like captures are
    left out unless `every_file` is set.
    """
    check_zone(options.tz)
    stored = (lines if every_file else keep_capture_files(lines)).select("file", "line", "line_id")
    lines = spread(stored)
    # The delimiters (one row per file) and then the dictionary (one row
    # per file, header and snapshot) are written once as tables in the
    # shared work folder. Both are small next to the lines; read back,
    # their sizes are known, so each join with the lines is a broadcast
    # while it fits and a shuffle join beyond, and the dictionary's three
    # uses below do not each re-read the lines.
    delimiters, parts = C.file_formats(lines), 0
    if materialize:
        delimiters = written(delimiters, "delimiters")
        parts = ceil((delimiters.agg(F.sum("characters")).first()[0] or 0) / TASK_CHARACTERS)
    dictionary = C.capture_dictionary(C.parse_lines(lines, delimiters))
    if materialize:
        dictionary = written(dictionary, "capture-dictionary")
    parsed = C.parse_lines(lines, delimiters)
    metadata = C.metadata_from(dictionary, delimiters)
    headers = C.headers_from(dictionary)
    snapshots = C.snapshots_from(dictionary, options.tz)
    if resume is not None:
        snapshots = (snapshots.join(resume.select("file", "last_ts"), "file", "left")
                     .filter(F.col("last_ts").isNull() | (F.col("ts") >= F.col("last_ts")))
                     .drop("last_ts"))
    # A split of a stored table can hold millions of lines, each of which becomes many points.
    narrow = parts > lines.sparkSession.sparkContext.defaultParallelism
    samples = C.sample_lines(C.parse_lines(spread(stored, parts=parts, keys=("file", "line_id")), delimiters) if narrow else parsed)
    samples = C.filter_per_cpu(samples, options.all_cpus)
    samples = C.filter_disks(samples, options.skip_disks)
    samples = C.skip_metrics(samples, options.skip_metrics)
    return CaptureFrames(parsed, metadata, headers, snapshots, samples, parts)


PROCESS_TAGS = ("pid", "command", "wlm", "serial")


def sample_points(frames: CaptureFrames) -> DataFrame:
    """Points of all kept sample lines, with ``file`` and ``line_id`` kept,
    no tag map yet, and the process tag values as columns (null on ordinary
    points).

    Ordinary lines give a point per value field (2 onward), named by the
    section header's column at the same position, under the section's
    measurement. Process lines (TOP with a pid) only give per-process points:
    fields 3 to 12, each named by the TOP header field at the same position,
    tagged with the pid (leading zeros kept), command, workload class ('none'
    when absent) and the file's serial. Both kinds share one pass of joins
    with the per-file dictionaries; the joins move lines, not values.
    """
    samples = frames.samples
    fields = F.col("fields")
    is_process = ((F.col("section") == PROCESS_SECTION) & F.get(fields, 1).rlike("^[0-9]+$")
                  & (F.size(fields) >= PROCESS_MIN_FIELDS))
    kept = samples.filter((F.col("section") != PROCESS_SECTION) | is_process)
    timed = C.resolve_timestamps(kept, frames.snapshots)
    named = timed.join(frames.headers, ["file", "section"], "inner")
    hosted = named.join(frames.metadata.select("file", "host", "serial"), "file", "left")
    proc = F.col("section") == PROCESS_SECTION
    cells = hosted.select(
        "file", "line_id", "section", "ts", "columns", F.coalesce("host", F.lit("")).alias("host"),
        F.when(proc, F.get(fields, 1)).alias("pid"),
        F.when(proc, F.get(fields, 13)).alias("command"),
        F.when(proc, F.coalesce(F.get(fields, 14), F.lit("none"))).alias("wlm"),
        F.when(proc, F.coalesce("serial", F.lit(""))).alias("serial"),
        F.when(proc, 1).otherwise(0).alias("shift"),
        F.posexplode(F.when(proc, F.slice(fields, 4, 10))
                     .otherwise(F.slice(fields, 3, F.size(fields) - 2))).alias("i", "cell"))
    measurement = F.when(F.col("pid").isNotNull(), F.lit(PROCESS_SECTION)).otherwise(
        measurement_name(F.col("section")))
    points = cells.select(
        "file", "line_id", measurement.alias("measurement"), "ts", "host",
        F.get(F.col("columns"), F.col("i") + F.col("shift")).alias("name"),
        decimal_value(F.col("cell")).alias("value"), *PROCESS_TAGS)
    return points.filter(F.col("name").isNotNull() & F.col("value").isNotNull())


def section_points(frames: CaptureFrames) -> DataFrame:
    """Points of ordinary sections, with ``file`` and ``line_id`` kept and no tags yet."""
    return sample_points(frames).filter(F.col("pid").isNull()).drop(*PROCESS_TAGS)


def process_points(frames: CaptureFrames) -> DataFrame:
    """Per-process points of TOP lines, with their tag values as columns."""
    return sample_points(frames).filter(F.col("pid").isNotNull())


def process_tags() -> Column:
    """The tag map of a process point (serial only when known); empty for
    ordinary points."""
    tags = F.map_filter(
        F.create_map(*[x for k in PROCESS_TAGS for x in (F.lit(k), F.col(k))]),
        lambda k, v: (k != "serial") | (v != ""))
    return F.when(F.col("pid").isNotNull(), tags).otherwise(empty_tags())


def _latest_of(points: DataFrame, keys: list[str], parts: int = 0) -> DataFrame:
    """One row per key; on collision the file sorting last wins, then the later line."""
    best = gathered(points, parts).groupBy(*keys).agg(
        F.max_by(F.struct("value", "file"), F.struct("file", "line_id")).alias("w"))
    return best.select(*keys, "w.value", "w.file")


def one_per_identity(points: DataFrame, keep_file: bool = True, parts: int = 0) -> DataFrame:
    """One row per point identity (tags as a map); the file sorting last wins."""
    best = gathered(points, parts).groupBy(*IDENTITY).agg(
        F.max_by(F.struct("value", "file"), F.struct("file", "line_id")).alias("w"))
    cols = POINT_COLUMNS + (["file"] if keep_file else [])
    return best.select(*IDENTITY, "w.value", "w.file").select(*cols)


def _rules_touch_identity(rules: list[TagRule]) -> bool:
    keys = {"host", "name", *PROCESS_TAGS}
    return any(k in keys for r in rules for k, _ in r.tags)


def capture_points_with_file(lines: DataFrame, rules: list[TagRule] | None = None,
                             options: CaptureOptions = CaptureOptions(),
                             resume: DataFrame | None = None) -> DataFrame:
    """The import's points, one row per identity, each with the ``file`` it came from."""
    return points_with_file(capture_frames(lines, options, resume), rules)


def sample_times(frames: CaptureFrames) -> DataFrame:
    """``file, ts``: the times at which each file has sample lines, kept or skipped."""
    labels = C.sample_lines(frames.parsed).select("file", "label").distinct()
    return C.resolve_timestamps(labels, frames.snapshots).select("file", "ts")


def points_with_file(frames: CaptureFrames, rules: list[TagRule] | None = None) -> DataFrame:
    """The points of parsed captures, one row per identity, each with its ``file``.

    Identities are collapsed on plain columns before tag maps are built; tag
    rules are a projection afterwards. Only when a rule overwrites an identity
    tag (host, name or a process tag) is a second, map-keyed collapse needed.
    """
    rules = rules or []
    keys = ["measurement", "host", "name", "ts", *PROCESS_TAGS]
    points = _latest_of(sample_points(frames), keys, frames.parts).withColumn("tags", process_tags())
    points = apply_tag_rules(points.select(*POINT_COLUMNS, "file"), rules)
    if _rules_touch_identity(rules):
        points = one_per_identity(points.withColumn("line_id", F.lit(0)), keep_file=True, parts=frames.parts)
    return points.select(*POINT_COLUMNS, "file")


def import_captures(lines: DataFrame, rules: list[TagRule] | None = None,
                    options: CaptureOptions = CaptureOptions()) -> DataFrame:
    """Turn capture lines into tagged points (one row per identity)."""
    return capture_points_with_file(lines, rules, options).select(*POINT_COLUMNS)

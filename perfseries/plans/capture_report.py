"""The report of each capture file: its panels over the time that it covers.

A point belongs to every capture of its host whose time frame holds it. That is
an interval join, made an equal one by cutting time frames into hours: points
meet frames by host and hour, so a busy host stays split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.functions.series import mirror_series
from perfseries.operators.aggregate import stack_series
from perfseries.plans.captures import CaptureFrames
from perfseries.plans.panels import AIX_PANELS, AIX_TITLES, LINUX_PANELS, LINUX_TITLES, Panel
from perfseries.sources.tables import written

#: Every fixed panel with its system and title; a panel's place here is its id.
PANELS: tuple[tuple[str, str, Panel], ...] = tuple(
    (os_name, title, panel) for os_name, titles, panels in (("aix", AIX_TITLES, AIX_PANELS), ("linux", LINUX_TITLES, LINUX_PANELS))
    for title, panel in zip(titles, panels))
TABLE_SECONDS, GRAPH_SECONDS = 900, 300


def _ids(condition) -> Column:
    """The ids of the panels for which `condition(os, panel)` holds."""
    return F.array_compact(F.array(*[F.when(condition(os_name, p), i) for i, (os_name, _, p) in enumerate(PANELS)]))


def _is(flag) -> Column:
    return F.col("panel_id").isin([i for i, (_, _, p) in enumerate(PANELS) if flag(p)])


def capture_panels(frames: CaptureFrames) -> DataFrame:
    """``file, host, start, stop, panels``: each capture's time frame and the ids of its panels.

    Conditional panels need their section's header in the file itself. Files
    without a snapshot time, or of an unknown system, give no row.
    """
    needed = sorted({s for _, _, p in PANELS for s in p.needs})
    present = frames.headers.filter(F.col("section").isin(needed)).groupBy("file").agg(F.collect_set("section").alias("present"))
    span = frames.snapshots.groupBy("file").agg(F.min("ts").alias("start"), F.max("ts").alias("stop"))
    files = frames.metadata.join(span, "file").join(present, "file", "left")
    has = F.coalesce("present", F.array().cast("array<string>"))
    panels = _ids(lambda os_name, p: (F.col("os") == os_name) & (F.size(F.array_except(F.array(*map(F.lit, p.needs)).cast("array<string>"), has)) == 0))
    return files.select("file", "host", "start", "stop", panels.alias("panels")).filter(F.size("panels") > 0)


def _hour(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def capture_series(points: DataFrame, frames: CaptureFrames) -> DataFrame:
    """``file, host, panel, bucket, series, value, stacked, legend, negated``: what each capture's panels plot.

    Table panels have 15-minute buckets, the others 5-minute ones. `value` is
    the mean, or for processes the sum per name and command. `stacked` is the
    running sum over a bucket's series, null in panels that do not stack.
    `legend` marks panels with a legend, `negated` series drawn below the axis.
    """
    captures = written(capture_panels(frames), "capture-panels")
    # Points outside all time frames are left out where they are read.
    first, last = captures.agg(F.min(F.unix_micros("start")), F.max(F.unix_micros("stop"))).first()
    points = points.filter(F.col("ts").between(F.timestamp_micros(F.lit(first).cast("bigint")), F.timestamp_micros(F.lit(last).cast("bigint"))))
    hours = captures.withColumn("hour", F.explode(F.sequence(_hour(F.col("start")), _hour(F.col("stop")))))

    def fits(_, p: Panel) -> Column:
        return (F.col("measurement") == p.measurement) & (F.col("name").rlike(p.regex) if p.regex else F.lit(True))

    candidates = (points.filter(F.col("measurement").isin(sorted({p.measurement for _, _, p in PANELS})))
                  .select("host", "name", "ts", "value", F.element_at("tags", F.lit("command")).alias("command"),
                          _hour(F.col("ts")).alias("hour"), F.explode(_ids(fits)).alias("panel_id")))
    held = (candidates.join(hours, ["host", "hour"])
            .filter(F.col("ts").between(F.col("start"), F.col("stop")) & F.array_contains("panels", F.col("panel_id"))))
    width = F.when(_is(lambda p: p.table), TABLE_SECONDS).otherwise(GRAPH_SECONDS)
    seconds = F.unix_seconds("ts")
    is_sum = _is(lambda p: p.fn == "sum_by_command")
    rows = (held.withColumn("bucket", F.timestamp_seconds(seconds - F.pmod(seconds, width)))
            .withColumn("series", F.when(is_sum, F.concat_ws(" ", "name", "command")).otherwise(F.col("name")))
            .groupBy("file", "host", "panel_id", "bucket", "series").agg(F.sum("value").alias("sum"), F.avg("value").alias("mean")))
    value, negated = F.when(is_sum, F.col("sum")).otherwise(F.col("mean")), F.lit(False)
    for i, (_, _, p) in enumerate(PANELS):
        if p.mirror:
            here = F.col("panel_id") == i
            value = F.when(here, mirror_series(value, F.col("series"), p.mirror)).otherwise(value)
            negated = negated | (here & F.col("series").rlike(p.mirror))
    plotted = rows.withColumns({"value": value, "negated": negated})
    stacked = stack_series(plotted, None, ("file", "panel_id", "bucket"), "series", F.col("negated"))
    title = F.element_at(F.array(*[F.lit(t) for _, t, _ in PANELS]), F.col("panel_id") + 1)
    return stacked.select("file", "host", title.alias("panel"), "bucket", "series", "value",
                          F.when(_is(lambda p: p.stack), F.col("stacked")).alias("stacked"),
                          _is(lambda p: p.legend).alias("legend"), "negated")


def capture_legends(series: DataFrame) -> DataFrame:
    """``file, panel, series, min, avg, max`` of the panels with a legend, over bucket values before negation."""
    value = F.when(F.col("negated"), -F.col("value")).otherwise(F.col("value"))
    return (series.filter("legend").groupBy("file", "panel", "series")
            .agg(F.min(value).alias("min"), F.avg(value).alias("avg"), F.max(value).alias("max")))

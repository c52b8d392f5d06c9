"""What captures tell about a host over time: its settings, and holes in its stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perfseries.plans.captures import CaptureFrames


def _spans(frames: CaptureFrames) -> DataFrame:
    """``file, host, serial, start, stop`` of captures that name their host and have a snapshot time."""
    span = frames.snapshots.groupBy("file").agg(F.min("ts").alias("start"), F.max("ts").alias("stop"))
    return frames.metadata.filter(F.col("host") != "").select("file", "host", "serial").join(span, "file")


def host_settings(frames: CaptureFrames) -> DataFrame:
    """``host, key, period, value, since, until, files``: for how long each setting of a host kept its value.

    Settings are the metadata lines of its captures (software levels, machine,
    intervals). Captures are taken by start, then path. Successive ones with the
    same value form a period; one without the setting does not interrupt it. Of
    several values in one capture the one that sorts last counts.
    """
    fields = F.col("fields")
    lines = frames.parsed.filter((F.get(fields, 0) == "AAA") & (F.size(fields) >= 2) & (F.get(fields, 1) != "host"))
    given = lines.select("file", F.get(fields, 1).alias("key"), F.array_join(F.slice(fields, 3, F.size(fields)), ",").alias("value"))
    values = (given.groupBy("file", "key").agg(F.max("value").alias("value")).join(_spans(frames), "file")
              .withColumn("value", F.when(F.col("key") == "SerialNumber", F.col("serial")).otherwise(F.col("value"))))
    order = Window.partitionBy("host", "key").orderBy("start", "file")
    changed = (~F.col("value").eqNullSafe(F.lag("value").over(order))).cast("long")
    periods = values.withColumn("changed", changed).withColumn("period", F.sum("changed").over(order))
    return periods.groupBy("host", "key", "period").agg(
        F.first("value").alias("value"), F.min("start").alias("since"), F.max_by("stop", F.struct("start", "file")).alias("until"), F.count("*").alias("files"))


def missing_history(points: DataFrame, frames: CaptureFrames, longest_minutes: int = 15) -> DataFrame:
    """``host, start, stop, files``: holes in each host's stored history, and the captures that could fill them.

    A hole lies between successive times of a host more than `longest_minutes`
    apart. One without `stop` follows the last time of a host that has fallen
    behind the newest of all; a host with captures but no points has one without
    either bound. `files` are its captures with a snapshot inside.

    Each snapshot finds its hole as the last one that begins before it, in one
    sorted pass over a host's times, so nothing is compared pairwise.
    """
    longest = longest_minutes * 60
    times = points.filter(F.col("host").isNotNull()).select("host", "ts").distinct()
    newest = times.agg(F.max("ts")).first()[0]
    after = times.withColumn("stop", F.lead("ts").over(Window.partitionBy("host").orderBy("ts")))
    gap = F.unix_micros(F.coalesce("stop", F.lit(newest).cast("timestamp"))) - F.unix_micros("ts")
    holes = after.filter(gap > longest * 1_000_000).select("host", F.col("ts").alias("start"), "stop")

    hosts = frames.metadata.select("file", "host")
    snapshots = frames.snapshots.join(hosts, "file").select("host", "ts", "file").distinct()
    unknown = snapshots.select("host").distinct().join(times.select("host").distinct(), "host", "left_anti")
    nothing = F.lit(None).cast("timestamp")
    holes = holes.unionByName(unknown.select("host", nothing.alias("start"), nothing.alias("stop")))

    events = (holes.select("host", F.col("start").alias("ts"), F.lit(1).alias("kind"), F.struct("start", "stop").alias("hole"), F.lit(None).cast("string").alias("file"))
              .unionByName(snapshots.select("host", "ts", F.lit(0).alias("kind"), F.lit(None).cast("struct<start:timestamp,stop:timestamp>").alias("hole"), "file")))
    # A snapshot at the very start of a hole sorts before it, and so does not count as inside.
    so_far = Window.partitionBy("host").orderBy(F.asc_nulls_first("ts"), "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumn("hole", F.last("hole", ignorenulls=True).over(so_far)).filter(F.col("hole").isNotNull())
    inside = F.when(F.col("hole.stop").isNull() | (F.col("ts") < F.col("hole.stop")), F.col("file"))
    return (placed.groupBy("host", "hole").agg(F.array_sort(F.collect_set(inside)).alias("files"))
            .select("host", "hole.start", "hole.stop", "files"))

"""Aggregations: series statistics, rankings, buckets, legends and stacks.

Every aggregate here either combines map-side (min, max, sum, count, mean)
or, for the exact median and global positions, is spread over a range
partitioning so that no single group, however hot, lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfseries.functions.series import time_bucket

STAT_SORTS = ("mean", "min", "max", "median")


def _prefix_offsets(parts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """For per-(pid, keys) totals, the sum of totals of earlier pids per key."""
    w = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("__off", F.coalesce(F.sum(count).over(w), F.lit(0)))


def exact_median(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``keys..., median``: the middle value, or the mean of the two middle
    values for an even count, computed without holding a group in one task.

    Values are first counted per (keys, value); those counts are range
    partitioned on (keys, value), so a hot group spans many tasks; running
    counts inside each range plus the totals of earlier ranges give every
    value's global rank, and the one or two middle ranks are picked out.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("__c"))
    totals = counted.groupBy(*keys).agg(F.sum("__c").alias("__n"))
    ranged = counted.repartitionByRange(*keys, value).withColumn("__pid", F.spark_partition_id())
    local_w = (Window.partitionBy("__pid", *keys).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = ranged.withColumn("__cum", F.sum("__c").over(local_w))
    parts = ranged.groupBy("__pid", *keys).agg(F.sum("__c").alias("__t"))
    offsets = _prefix_offsets(parts, keys, "__t").select("__pid", *keys, "__off")
    ranked = (ranged.join(offsets, ["__pid", *keys]).join(totals, keys)
              .withColumn("__hi", F.col("__cum") + F.col("__off"))
              .withColumn("__lo", F.col("__hi") - F.col("__c")))
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor(F.col("__n") / 2) + 1

    def at(k: Column) -> Column:
        return F.max(F.when((k > F.col("__lo")) & (k <= F.col("__hi")), F.col(value)))
    picked = ranked.filter(((k1 > F.col("__lo")) & (k1 <= F.col("__hi")))
                           | ((k2 > F.col("__lo")) & (k2 <= F.col("__hi"))))
    return picked.groupBy(*keys).agg(((at(k1) + at(k2)) / 2).alias("median"))


def series_stats(points: DataFrame, by: str = "name") -> DataFrame:
    """``name, min, mean, median, max, points`` per series of already selected
    points; other tags are pooled."""
    basic = points.groupBy(by).agg(F.min("value").alias("min"), F.avg("value").alias("mean"),
                                   F.max("value").alias("max"), F.count("*").alias("points"))
    med = exact_median(points.select(by, "value"), [by])
    return basic.join(med, by).select(by, "min", "mean", "median", "max", "points")


def add_position(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """A 1-based position in a total order, computed per range partition plus
    the sizes of earlier partitions (no single-task window)."""
    sorted_df = df.orderBy(*order).withColumn("__pid", F.spark_partition_id())
    w = Window.partitionBy("__pid").orderBy(*order)
    local = sorted_df.withColumn("__rn", F.row_number().over(w))
    sizes = sorted_df.groupBy("__pid").agg(F.count("*").alias("__t"))
    sizes = sizes.withColumn("__off", F.coalesce(
        F.sum("__t").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(sizes.select("__pid", "__off")), "__pid")
    return out.withColumn(name, (F.col("__off") + F.col("__rn")).cast("int")).drop("__pid", "__rn", "__off")


def top_series(stats: DataFrame, sort: str = "mean", limit: int = 20) -> DataFrame:
    """``rank`` plus the stats, ordered by `sort` descending (ties by name),
    keeping `limit` rows; limit <= 0 keeps all."""
    if sort not in STAT_SORTS:
        raise ValueError(f"sort must be one of {STAT_SORTS}")
    order = [F.col(sort).desc(), F.col("name").asc()]
    cols = ["name", "min", "mean", "median", "max", "points"]
    if limit and limit > 0:
        top = stats.orderBy(*order).limit(limit)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = add_position(stats, order)
    return ranked.select("rank", *cols).orderBy("rank")


def rank_stats(stats: DataFrame, sort: str = "mean", limit: int = 20) -> DataFrame:
    """The stats command's output: top_series without the rank column."""
    return top_series(stats, sort, limit).drop("rank")


_FUNCS = {"mean": F.avg, "avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def bucket_series(points: DataFrame, every: str = "5 minutes", by: list[str] | tuple[str, ...] = ("name",),
                  fn: str = "mean") -> DataFrame:
    """``bucket, by..., value``: one aggregate per tumbling bucket and group."""
    if fn not in _FUNCS:
        raise ValueError(f"fn must be one of {sorted(_FUNCS)}")
    value = _FUNCS[fn]("value")
    if fn == "count":
        value = value.cast("double")
    return (points.withColumn("bucket", time_bucket(F.col("ts"), every))
            .groupBy("bucket", *by).agg(value.alias("value")))


def process_cpu_by_command(points: DataFrame, every: str = "5 minutes") -> DataFrame:
    """``bucket, host, name, command, value``: sum of TOP %CPU values over all
    pids and snapshots of each bucket."""
    top = points.filter((F.col("measurement") == "TOP") & F.col("name").rlike("%CPU"))
    top = top.withColumn("command", F.element_at("tags", F.lit("command")))
    return (top.withColumn("bucket", time_bucket(F.col("ts"), every))
            .groupBy("bucket", "host", "name", "command").agg(F.sum("value").alias("value")))


def series_table(points: DataFrame, every: str = "15 minutes", names: list[str] | None = None,
                 wide: bool = False) -> DataFrame:
    """A table panel: mean per bucket and name; long form, or one column per name."""
    long = bucket_series(points, every, ("name",), "mean")
    if names is not None:
        long = long.filter(F.col("name").isin(list(names)))
    if not wide:
        return long
    return long.groupBy("bucket").pivot("name", names).agg(F.first("value")).orderBy("bucket")


def series_legend(bucketed: DataFrame, series: list[str] | tuple[str, ...] = ("name",)) -> DataFrame:
    """``series..., min, avg, max, buckets`` over bucket values, not raw points."""
    return bucketed.groupBy(*series).agg(F.min("value").alias("min"), F.avg("value").alias("avg"),
                                         F.max("value").alias("max"), F.count("*").alias("buckets"))


def stack_series(rows: DataFrame, only: str | Column | None = None, group: list[str] | tuple[str, ...] = ("panel", "bucket"),
                 series: str = "series", negated: Column | None = None) -> DataFrame:
    """Add ``stacked``: the running sum of value over the group's series in
    label order, counting only series matching `only` (None or '': all; a
    condition counts the rows for which it holds).

    Negated series (``negated``, by default a negative value) stack apart.
    Series outside `only` get null.
    """
    side = negated if negated is not None else (F.col("value") < 0)
    member = only if isinstance(only, Column) else F.col(series).rlike(only) if only else F.lit(True)
    marked = rows.withColumn("__side", F.coalesce(side, F.lit(False))).withColumn("__in", member)
    w = (Window.partitionBy(*group, "__side").orderBy(series)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum(F.when(F.col("__in"), F.col("value")).otherwise(F.lit(0.0))).over(w)
    return marked.withColumn("stacked", F.when(F.col("__in"), running)).drop("__side", "__in")


def utc_text(ts: Column) -> Column:
    """An instant as `yyyy-MM-ddTHH:mm:ssZ` in UTC, whatever the session zone."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    tod = F.pmod(secs, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), two(F.floor(tod / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(tod, F.lit(3600)) / 60)), F.lit(":"), two(F.pmod(tod, F.lit(60))), F.lit("Z"))


def capture_time_frame(snapshots: DataFrame) -> DataFrame:
    """``file, start, stop``: least and greatest snapshot time, as UTC text."""
    frame = snapshots.filter(F.col("ts").isNotNull()).groupBy("file").agg(
        F.min("ts").alias("start"), F.max("ts").alias("stop"))
    return frame.select("file", utc_text(F.col("start")).alias("start"), utc_text(F.col("stop")).alias("stop"))


def import_counts(capture_points: DataFrame | None = None, pcm_points: DataFrame | None = None) -> DataFrame:
    """``kind, key, points``: distinct point identities per capture file, per
    managed system and per system/partition."""
    parts = []
    if capture_points is not None:
        parts.append(capture_points.groupBy(F.lit("file").alias("kind"), F.col("file").alias("key"))
                     .agg(F.count("*").alias("points")))
    if pcm_points is not None:
        system = F.element_at("tags", F.lit("system"))
        partition = F.element_at("tags", F.lit("partition"))
        parts.append(pcm_points.filter(system.isNotNull())
                     .groupBy(F.lit("system").alias("kind"), system.alias("key")).agg(F.count("*").alias("points")))
        parts.append(pcm_points.filter(system.isNotNull() & partition.isNotNull())
                     .groupBy(F.lit("partition").alias("kind"), F.concat_ws("/", system, partition).alias("key"))
                     .agg(F.count("*").alias("points")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Selecting points: by series, by time, by several patterns, and tag values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfseries.functions.series import parse_time_bound, tag_value
from perfseries.model import DEFAULT_TZ


def select_series(points: DataFrame, measurement: str, host: str | None = None,
                  name: str | None = None) -> DataFrame:
    """Exact measurement, exact host (None: every host, null ones included),
    and an unanchored regex on `name`, combined with AND."""
    cond = F.col("measurement") == measurement
    if host is not None:
        cond = cond & (F.col("host") == host)
    if name:
        cond = cond & F.col("name").rlike(name)
    return points.filter(cond)


def time_range(points: DataFrame, start: str | datetime | None = None, end: str | datetime | None = None,
               tz: str = DEFAULT_TZ) -> DataFrame:
    """Points with start <= ts <= end; a missing bound does not limit.

    Bounds are `HH:mm:ss,dd-MMM-yyyy` (wall time in `tz`) or ISO-8601. When
    the frame has the stored `date` column the matching day predicate is added
    so that day partitions are pruned.
    """
    lo, hi = parse_time_bound(start, tz), parse_time_bound(end, tz)
    out = points
    has_date = "date" in points.columns
    if lo is not None:
        out = out.filter(F.col("ts") >= F.lit(lo))
        if has_date:
            out = out.filter(F.col("date") >= F.lit(lo.date()))
    if hi is not None:
        out = out.filter(F.col("ts") <= F.lit(hi))
        if has_date:
            out = out.filter(F.col("date") <= F.lit(hi.date()))
    return out


def any_of(patterns: list[str] | tuple[str, ...]) -> str:
    """One regex matching where any of `patterns` matches."""
    return "|".join(f"(?:{p})" for p in patterns)


def select_multi_series(points: DataFrame, measurement: str, hosts: list[str], fields: list[str]) -> DataFrame:
    """Points of one measurement whose host matches any of `hosts` and whose
    name matches any of `fields` (unanchored regexes; null hosts never match)."""
    cond = F.col("measurement") == measurement
    cond = cond & F.col("host").isNotNull() & F.col("host").rlike(any_of(hosts))
    cond = cond & F.col("name").rlike(any_of(fields))
    return points.filter(cond)


def strip_slashes(pattern: str | None) -> str | None:
    """`/re/` and `re` mean the same pattern."""
    if pattern and len(pattern) >= 2 and pattern.startswith("/") and pattern.endswith("/"):
        return pattern[1:-1]
    return pattern


def tag_values(points: DataFrame, measurement: str, key: str, pattern: str | None = None) -> DataFrame:
    """``value``: distinct non-null values of one tag within one measurement, ascending."""
    value = tag_value(key).alias("value")
    out = points.filter(F.col("measurement") == measurement).select(value).filter(F.col("value").isNotNull())
    pattern = strip_slashes(pattern)
    if pattern:
        out = out.filter(F.col("value").rlike(pattern))
    return out.distinct().orderBy("value")


def list_measurements(points: DataFrame, host: str | None = None, pattern: str | None = None) -> DataFrame:
    """``measurement``: distinct measurement names, ascending."""
    out = points
    if host is not None:
        out = out.filter(F.col("host") == host)
    out = out.select("measurement")
    if pattern:
        out = out.filter(F.col("measurement").rlike(pattern))
    return out.distinct().orderBy("measurement")


def bind_variables(points: DataFrame, key: str, values: DataFrame) -> DataFrame:
    """Points whose tag `key` is exactly one of `values` (column ``value``)."""
    vals = values.select(F.col("value").alias("__v")).distinct()
    keyed = points.withColumn("__k", tag_value(key))
    return keyed.join(vals, keyed["__k"] == vals["__v"], "left_semi").drop("__k")

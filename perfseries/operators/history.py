"""Long-term use of the stored points: thinning, daily peaks and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.functions.series import time_bucket, utc_date


def thin_points(points: DataFrame, before: Column, every: str = "1 hour") -> DataFrame:
    """``measurement, ts, host, name, tags, value, low, high, points``: points older
    than `before` replaced by one summary per series and period of length `every`.

    A summary has its period's start as ts, the mean as value, the least and
    greatest value and the number of points. A recent point is its own summary.
    Summaries merge: `points` may hold earlier ones, which then weigh as much as
    the points they stand for.
    """
    kept = {"low": F.col("value"), "high": F.col("value"), "points": F.lit(1).cast("long")}
    rows = points.withColumns({c: v for c, v in kept.items() if c not in points.columns})
    ts = F.when(F.col("ts") < before, time_bucket(F.col("ts"), every)).otherwise(F.col("ts"))
    merged = (rows.withColumn("ts", ts).groupBy("measurement", "ts", "host", "name", "tags")
              .agg(F.sum(F.col("value") * F.col("points")).alias("total"), F.min("low").alias("low"), F.max("high").alias("high"),
                   F.sum("points").alias("points")))
    # Rounding must not push the mean past the values that it stands for.
    mean = F.greatest("low", F.least("high", F.col("total") / F.col("points")))
    return merged.select("measurement", "ts", "host", "name", "tags", mean.alias("value"), "low", "high", "points")


def daily_peaks(points: DataFrame, every: str = "5 minutes") -> DataFrame:
    """``host, measurement, day, name, peak``: the greatest bucket mean of each series
    on each UTC day. Tags other than host and name are pooled; points without a host are left out."""
    means = (points.filter(F.col("host").isNotNull()).withColumn("bucket", time_bucket(F.col("ts"), every))
             .groupBy("host", "measurement", "name", "bucket").agg(F.avg("value").alias("mean")))
    return (means.groupBy("host", "measurement", utc_date(F.col("bucket")).alias("day"), "name")
            .agg(F.max("mean").alias("peak")))


def fill_forecast(points: DataFrame, full: float = 100.0) -> DataFrame:
    """``host, name, last_ts, used, growth, days_left``: when a series of percentages reaches `full`.

    The trend is the least-squares line through all points of a host and name
    that has two or more times. `growth` is its slope a day, `used` its value at
    the newest time, and `days_left` the days from then until it reaches `full`:
    0 if it is there already, null if it does not rise.

    The line comes from means and centred moments, which partial aggregates
    merge, so a series may have any number of points.
    """
    seconds, value = F.unix_micros("ts") / 1e6, F.col("value")
    fit = (points.filter(F.col("host").isNotNull()).groupBy("host", "name")
           .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), (F.min("value") == F.max("value")).alias("flat"),
                F.regr_slope(value, seconds).alias("slope"), F.avg(F.unix_micros("ts").cast("decimal(20,0)")).alias("mid"), F.avg("value").alias("mean"), F.min("value").alias("least"))
           .filter(F.col("first_ts") < F.col("last_ts")))
    slope = F.when(F.col("flat"), 0.0).otherwise(F.col("slope"))
    used = F.when(F.col("flat"), F.col("least")).otherwise(F.col("mean") + slope * (F.unix_micros("last_ts") - F.col("mid")).cast("double") / 1e6)
    line = fit.select("host", "name", "last_ts", used.alias("used"), (slope * 86400).alias("growth"))
    left = F.when(F.col("used") >= full, 0.0).when(F.col("growth") > 0, (full - F.col("used")) / F.col("growth"))
    return line.withColumn("days_left", left)

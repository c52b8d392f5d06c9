"""Fleet-wide jobs over a folder of stored tables, with reference SQL where one states the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.functions.series import utc_date
from perfseries.jobs import frames, stored_points
from perfseries.operators import history as H
from perfseries.operators.store import write_by_day
from perfseries.plans import audit as A
from perfseries.plans import fleet as P
from perfseries.plans.capture_report import capture_legends, capture_series
from perfseries.plans.captures import CaptureOptions, capture_frames
from perfseries.plans.host_history import host_settings, missing_history
from perfseries.session import new_work_dir
from perfseries.sources.tables import read_table

# Reference SQL (DuckDB dialect). `latest` holds one row per point identity, the newest write winning.
_LATEST = """
WITH latest AS (SELECT measurement, host, name, tags, ts, arg_max(value, (batch_id, source, value)) AS value FROM points GROUP BY ALL)"""

THIN_HISTORY_SQL = _LATEST + """,
cut AS (SELECT date_trunc('day', max(ts)) - INTERVAL 7 DAY AS cutoff FROM points)
SELECT measurement, CASE WHEN ts < cutoff THEN date_trunc('hour', ts) ELSE ts END AS ts, host, name, tags,
       avg(value) AS value, min(value) AS low, max(value) AS high, count(*) AS points
FROM latest, cut GROUP BY ALL"""

HOST_DAILY_PEAKS_SQL = _LATEST + """,
means AS (SELECT host, measurement, name, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, avg(value) AS mean
          FROM latest WHERE host IS NOT NULL GROUP BY ALL)
SELECT host, measurement, CAST(bucket AS DATE) AS day, name, max(mean) AS peak FROM means GROUP BY ALL"""

FILESYSTEM_FORECAST_SQL = _LATEST + """,
fit AS (SELECT host, name, max(ts) AS last_ts, regr_slope(value, epoch(ts) - 1711929600) AS slope,
               regr_intercept(value, epoch(ts) - 1711929600) AS at_origin
        FROM latest WHERE measurement = 'JFSFILE' AND host IS NOT NULL GROUP BY ALL HAVING min(ts) < max(ts)),
line AS (SELECT host, name, last_ts, at_origin + slope * (epoch(last_ts) - 1711929600) AS used, slope * 86400 AS growth FROM fit)
SELECT *, CASE WHEN used >= 100 THEN 0 WHEN growth > 0 THEN (100 - used) / growth END AS days_left FROM line"""


def _captures(spark: SparkSession, root: str, options: CaptureOptions = CaptureOptions()):
    """Frames of the files named like captures, as an import reads them."""
    return capture_frames(read_table(spark, root, "capture_lines"), options)


def capture_report(spark: SparkSession, root: str) -> DataFrame:
    """The built-in report of every capture file over its own time frame.

    Two tables are written side by side, ``series`` and ``legends``; the series are returned.
    """
    work = new_work_dir(spark, "capture-report")
    capture_series(stored_points(spark, root), frames(spark, root)).write.parquet(f"{work}/series")
    series = spark.read.parquet(f"{work}/series")
    capture_legends(series).write.parquet(f"{work}/legends")
    return series.drop("legend", "negated")


def audit_captures(spark: SparkSession, root: str) -> DataFrame:
    """How many value cells of each capture were imported, or left out and why.

    The cells left out are written to a quarantine table.
    """
    cells = A.audited_cells(_captures(spark, root))
    A.left_out(cells).write.parquet(f"{new_work_dir(spark, 'audit')}/quarantine")
    return A.audit_counts(cells)


def thin_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored points with everything older than a week before the newest day
    replaced by hourly summaries, written to a new table partitioned by day."""
    newest = F.lit(read_table(spark, root, "points").agg(F.max("date")).first()[0])
    thinned = H.thin_points(stored_points(spark, root), F.to_timestamp(F.date_sub(newest, 7)))
    target = f"{new_work_dir(spark, 'thinned')}/points"
    write_by_day(thinned.withColumn("date", utc_date(F.col("ts"))), target, "errorifexists")
    return spark.read.parquet(target).select(*thinned.columns)


def host_daily_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each host's daily peak of every series, as its greatest 5-minute mean."""
    return H.daily_peaks(stored_points(spark, root))


def filesystem_forecast(spark: SparkSession, root: str) -> DataFrame:
    """When each host's file systems will be full."""
    return H.fill_forecast(stored_points(spark, root, lambda points: points.filter(F.col("measurement") == "JFSFILE")))


def managed_system_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Physical processors used per managed system over time."""
    return P.managed_system_cpu(_captures(spark, root))


def explain_cpu_peaks(spark: SparkSession, root: str) -> DataFrame:
    """What ran on each host when its processors were busiest, day by day."""
    return P.cpu_peaks(_captures(spark, root, CaptureOptions(skip_metrics="")))


def pcm_partition_share(spark: SparkSession, root: str) -> DataFrame:
    """Each partition's share of its managed system's utilised processor units."""
    return P.partition_share(read_table(spark, root, "pcm_documents"), read_table(spark, root, "console_feeds"))


def partition_sizing(spark: SparkSession, root: str) -> DataFrame:
    """Each partition's processor entitlement compared with its use."""
    return P.partition_sizing(read_table(spark, root, "pcm_documents"), read_table(spark, root, "console_feeds"))


def io_server_load(spark: SparkSession, root: str) -> DataFrame:
    """Which partitions load each I/O server with storage and network traffic."""
    return P.io_server_load(read_table(spark, root, "pcm_documents"), read_table(spark, root, "console_feeds"))


def host_history(spark: SparkSession, root: str) -> DataFrame:
    """Each host's software levels, machine and capture settings over time."""
    return host_settings(_captures(spark, root))


def find_missing_history(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each host's stored history, and the capture files that could fill them."""
    return missing_history(read_table(spark, root, "points"), _captures(spark, root))

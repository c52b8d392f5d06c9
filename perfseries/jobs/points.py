"""Query jobs over the stored `points` table (read through latest_points)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.functions.series import mirror_series as mirror, series_label as label_of
from perfseries.jobs import TZ, stored_points
from perfseries.model import POINT_COLUMNS
from perfseries.operators import aggregate as A
from perfseries.operators import select as S
from perfseries.sources.tables import read_table

# Parameters of the ready-made questions.
FLAGSHIP_MEASUREMENT = "DISKREADSERV"
FLAGSHIP_HOST = "pwrerp-db01"
RANGE_START = "00:00:00,01-APR-2024"
RANGE_END = "2024-04-03T12:00:00+02:00"

# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what several of these jobs return.
LATEST_POINTS_CTE = """
WITH latest AS (
  SELECT measurement, ts, host, name, tags,
         arg_max(value, struct_pack(b := batch_id, s := source, v := value)) AS value
  FROM points GROUP BY measurement, ts, host, name, tags)"""

SELECT_SERIES_SQL = LATEST_POINTS_CTE + """
SELECT measurement, ts, host, name, value, tags FROM latest
WHERE measurement = 'DISKREADSERV' AND host = 'pwrerp-db01' AND regexp_matches(name, 'hdisk[0-3]')"""

TIME_RANGE_SQL = LATEST_POINTS_CTE + """
SELECT measurement, ts, host, name, value, tags FROM latest
WHERE ts >= TIMESTAMPTZ '2024-03-31 22:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-03 10:00:00+00'"""

SELECT_MULTI_SERIES_SQL = LATEST_POINTS_CTE + """
SELECT measurement, ts, host, name, value, tags FROM latest
WHERE measurement = 'LPAR' AND regexp_matches(host, 'vios1$|vios2$')
  AND regexp_matches(name, 'PhysicalCPU|entitled')"""

SERIES_STATS_SQL = LATEST_POINTS_CTE + """
SELECT name, min(value) AS min, avg(value) AS mean, median(value) AS median, max(value) AS max,
       count(*) AS points
FROM latest WHERE measurement = 'DISKREADSERV' AND host = 'pwrerp-db01' GROUP BY name"""

RANK_SERIES_STATS_SQL = SERIES_STATS_SQL + """
ORDER BY mean DESC, name LIMIT 20"""

TOP_SERIES_SQL = LATEST_POINTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY mean DESC, name) AS INTEGER) AS rank, * FROM (
  SELECT name, min(value) AS min, avg(value) AS mean, median(value) AS median, max(value) AS max,
         count(*) AS points
  FROM latest WHERE measurement = 'DISKREADSERV' GROUP BY name)
ORDER BY mean DESC, name LIMIT 20"""

TAG_VALUES_SQL = """
SELECT DISTINCT host AS value FROM points WHERE measurement = 'CPU_ALL' AND host IS NOT NULL ORDER BY value"""

LIST_MEASUREMENTS_SQL = """
SELECT DISTINCT measurement FROM points ORDER BY measurement"""

BUCKET_SERIES_SQL = LATEST_POINTS_CTE + """
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket, name, avg(value) AS value
FROM latest GROUP BY ALL"""

PROCESS_CPU_BY_COMMAND_SQL = LATEST_POINTS_CTE + """
SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket, host, name, tags['command'] AS command,
       sum(value) AS value
FROM latest WHERE measurement = 'TOP' AND regexp_matches(name, '%CPU') GROUP BY ALL"""

SERIES_TABLE_SQL = LATEST_POINTS_CTE + """
SELECT to_timestamp(floor(epoch(ts) / 900) * 900) AS bucket, name, avg(value) AS value
FROM latest WHERE measurement = 'JFSFILE' AND host = 'pwrerp-db01' GROUP BY ALL"""

SERIES_LEGEND_SQL = LATEST_POINTS_CTE + """
SELECT name, min(value) AS min, avg(value) AS avg, max(value) AS max, count(*) AS buckets FROM (
  SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket, name, avg(value) AS value
  FROM latest WHERE measurement = 'DISKREADSERV' AND host = 'pwrerp-db01' GROUP BY ALL)
GROUP BY name"""

SERIES_LABEL_SQL = LATEST_POINTS_CTE + """
SELECT DISTINCT host, name, coalesce(host, '') || ' ' || name AS label FROM latest"""

MIRROR_SERIES_SQL = LATEST_POINTS_CTE + """
SELECT bucket, series, CASE WHEN regexp_matches(series, 'read') THEN -value ELSE value END AS value FROM (
  SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket, name AS series, avg(value) AS value
  FROM latest WHERE measurement = 'NET' AND host = 'pwrerp-db01' AND regexp_matches(name, 'KB')
  GROUP BY ALL)"""

BIND_VARIABLES_SQL = LATEST_POINTS_CTE + """
SELECT measurement, ts, host, name, value, tags FROM latest
WHERE host IN (SELECT DISTINCT host FROM points WHERE measurement = 'CPU_ALL' AND regexp_matches(host, 'vios'))"""


def select_series(spark: SparkSession, root: str) -> DataFrame:
    """Read service times of the first four disks of the busiest database host."""
    pts = S.select_series(stored_points(spark, root), FLAGSHIP_MEASUREMENT, FLAGSHIP_HOST, "hdisk[0-3]")
    return pts.select(*POINT_COLUMNS)


def time_range(spark: SparkSession, root: str) -> DataFrame:
    """Points from a capture-style start to an ISO-8601 end, both inclusive."""
    return stored_points(spark, root, lambda raw: S.time_range(raw, RANGE_START, RANGE_END, TZ))


def select_multi_series(spark: SparkSession, root: str) -> DataFrame:
    """Partition CPU of two I/O servers at once."""
    pts = S.select_multi_series(stored_points(spark, root), "LPAR", ["vios1$", "vios2$"], ["PhysicalCPU", "entitled"])
    return pts.select(*POINT_COLUMNS)


def series_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-disk read service time statistics of the busiest database host."""
    pts = S.select_series(stored_points(spark, root), FLAGSHIP_MEASUREMENT, FLAGSHIP_HOST)
    return A.series_stats(pts)


def top_series(spark: SparkSession, root: str) -> DataFrame:
    """The 20 disks with the highest mean read service time, over all hosts."""
    pts = S.select_series(stored_points(spark, root), FLAGSHIP_MEASUREMENT, None)
    return A.top_series(A.series_stats(pts), "mean", 20)


def rank_series_stats(spark: SparkSession, root: str) -> DataFrame:
    """The stats command: one host's disks ranked by mean service time, top 20."""
    pts = S.select_series(stored_points(spark, root), FLAGSHIP_MEASUREMENT, FLAGSHIP_HOST)
    return A.rank_stats(A.series_stats(pts), "mean", 20)


def tag_values(spark: SparkSession, root: str) -> DataFrame:
    """The hosts that report CPU_ALL."""
    return S.tag_values(read_table(spark, root, "points"), "CPU_ALL", "host")


def list_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement in the stored points."""
    return S.list_measurements(read_table(spark, root, "points"))


def bind_variables(spark: SparkSession, root: str) -> DataFrame:
    """Points of the I/O servers, the hosts of CPU_ALL whose name contains vios."""
    raw = read_table(spark, root, "points")
    values = S.tag_values(raw, "CPU_ALL", "host", "vios")
    return S.bind_variables(stored_points(spark, root), "host", values).select(*POINT_COLUMNS)


def bucket_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean per 5-minute bucket and name over all points."""
    return A.bucket_series(stored_points(spark, root), "5 minutes", ("name",), "mean")


def process_cpu_by_command(spark: SparkSession, root: str) -> DataFrame:
    """Process CPU per 5-minute bucket, host, name and command."""
    return A.process_cpu_by_command(stored_points(spark, root), "5 minutes")


def series_table(spark: SparkSession, root: str) -> DataFrame:
    """File-system usage of the busiest database host in 15-minute buckets."""
    pts = S.select_series(stored_points(spark, root), "JFSFILE", FLAGSHIP_HOST)
    return A.series_table(pts, "15 minutes")


def series_legend(spark: SparkSession, root: str) -> DataFrame:
    """Legend of the busiest host's read service time panel (5-minute means)."""
    pts = S.select_series(stored_points(spark, root), FLAGSHIP_MEASUREMENT, FLAGSHIP_HOST)
    return A.series_legend(A.bucket_series(pts, "5 minutes", ("name",), "mean"))


def series_label(spark: SparkSession, root: str) -> DataFrame:
    """The label `host name` of every series."""
    groups = stored_points(spark, root).select("host", "name").distinct()
    return groups.select("host", "name", label_of("$tag_host $tag_name").alias("label"))


def mirror_series(spark: SparkSession, root: str) -> DataFrame:
    """Network throughput of the busiest host with read series negated."""
    pts = S.select_series(stored_points(spark, root), "NET", FLAGSHIP_HOST, "KB")
    rows = A.bucket_series(pts, "5 minutes", ("name",), "mean").withColumnRenamed("name", "series")
    return rows.select("bucket", "series", mirror(F.col("value"), F.col("series"), "read").alias("value"))


def apply_tag_rules(spark: SparkSession, root: str) -> DataFrame:
    """The tag rules applied to the stored points."""
    from perfseries.jobs import tag_rules
    from perfseries.operators.tags import apply_tag_rules as apply_rules
    return apply_rules(stored_points(spark, root).select(*POINT_COLUMNS), tag_rules(spark, root))

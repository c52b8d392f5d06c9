"""Jobs over the stored tables compared with reference SQL run by DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from perfseries.jobs import capture as capture_jobs
from perfseries.jobs import fleet as fleet_jobs
from perfseries.jobs import points as point_jobs
from perfseries.jobs import store as store_jobs

TABLES = ["points", "capture_lines", "capture_files", "import_ledger"]

CASES = {
    "detect_delimiter": (capture_jobs.detect_delimiter, capture_jobs.DETECT_DELIMITER_SQL),
    "capture_metadata": (capture_jobs.capture_metadata, capture_jobs.CAPTURE_METADATA_SQL),
    "capture_info": (capture_jobs.capture_info, capture_jobs.CAPTURE_INFO_SQL),
    "select_series": (point_jobs.select_series, point_jobs.SELECT_SERIES_SQL),
    "time_range": (point_jobs.time_range, point_jobs.TIME_RANGE_SQL),
    "select_multi_series": (point_jobs.select_multi_series, point_jobs.SELECT_MULTI_SERIES_SQL),
    "series_stats": (point_jobs.series_stats, point_jobs.SERIES_STATS_SQL),
    "rank_series_stats": (point_jobs.rank_series_stats, point_jobs.RANK_SERIES_STATS_SQL),
    "top_series": (point_jobs.top_series, point_jobs.TOP_SERIES_SQL),
    "tag_values": (point_jobs.tag_values, point_jobs.TAG_VALUES_SQL),
    "list_measurements": (point_jobs.list_measurements, point_jobs.LIST_MEASUREMENTS_SQL),
    "bucket_series": (point_jobs.bucket_series, point_jobs.BUCKET_SERIES_SQL),
    "process_cpu_by_command": (point_jobs.process_cpu_by_command, point_jobs.PROCESS_CPU_BY_COMMAND_SQL),
    "series_table": (point_jobs.series_table, point_jobs.SERIES_TABLE_SQL),
    "series_legend": (point_jobs.series_legend, point_jobs.SERIES_LEGEND_SQL),
    "series_label": (point_jobs.series_label, point_jobs.SERIES_LABEL_SQL),
    "mirror_series": (point_jobs.mirror_series, point_jobs.MIRROR_SERIES_SQL),
    "bind_variables": (point_jobs.bind_variables, point_jobs.BIND_VARIABLES_SQL),
    "latest_points": (store_jobs.latest_points, store_jobs.LATEST_POINTS_SQL),
    "file_fingerprints": (store_jobs.file_fingerprints, store_jobs.FILE_FINGERPRINTS_SQL),
    "latest_import_state": (store_jobs.latest_import_state, store_jobs.LATEST_IMPORT_STATE_SQL),
    "changed_files": (store_jobs.changed_files, store_jobs.CHANGED_FILES_SQL),
    "thin_history": (fleet_jobs.thin_history, fleet_jobs.THIN_HISTORY_SQL),
    "host_daily_peaks": (fleet_jobs.host_daily_peaks, fleet_jobs.HOST_DAILY_PEAKS_SQL),
    "filesystem_forecast": (fleet_jobs.filesystem_forecast, fleet_jobs.FILESYSTEM_FORECAST_SQL),
    "apply_retention": (store_jobs.apply_retention, store_jobs.APPLY_RETENTION_SQL),
}
ORDERED = {"rank_series_stats", "top_series", "tag_values", "list_measurements"}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", round(v.timestamp()))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}")) if math.isfinite(v) else ("f", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted(v.items())))
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    return v


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(sf_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, con, sf_dir, name):
    job, sql = CASES[name]
    got = job(spark, sf_dir)
    cols = got.columns
    cur = con.execute(sql)
    sql_cols = [d[0] for d in cur.description]
    want = [tuple(norm(r[sql_cols.index(c)]) for c in cols) for r in cur.fetchall()]
    have = [tuple(norm(r[c]) for c in cols) for r in got.collect()]
    if name not in ORDERED:
        have, want = sorted(have, key=repr), sorted(want, key=repr)
    assert have == want

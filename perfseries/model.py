"""The data model: the point, the ledger, and the constants that define them."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per number. `host` and `name` are tags promoted to columns so that
# equality filters reach the Parquet scan; every other tag lives in `tags`.
POINT_COLUMNS = ["measurement", "ts", "host", "name", "value", "tags"]
IDENTITY = ["measurement", "host", "name", "tags", "ts"]
STORED_COLUMNS = POINT_COLUMNS + ["date", "source", "batch_id"]

POINT_SCHEMA = T.StructType([
    T.StructField("measurement", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
])

STORED_SCHEMA = T.StructType(POINT_SCHEMA.fields + [
    T.StructField("date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("imported_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Capture-format constants.
# A snapshot label: T followed by 4 to 16 digits.
LABEL_PATTERN = "^T[0-9]{4,16}$"
# Sections skipped by default (raw names, unanchored search; commas mean "or").
DEFAULT_SKIP_METRICS = "JFSINODE|TOP|PCPU"
# Per-CPU sections, dropped unless all CPUs are asked for.
PER_CPU_PATTERN = "^[SP]?CPU[0-9]"
# Record kinds that never define a section header.
NON_HEADER_PREFIXES = ("AAA", "BBB", "UARG")
# The process section and its minimum field count.
PROCESS_SECTION = "TOP"
PROCESS_MIN_FIELDS = 14
# Default zone of capture wall-clock times.
DEFAULT_TZ = "Europe/Paris"
# Default retention of the import ledger.
LEDGER_RETENTION = "2 days"
# Capture file names that are read.
CAPTURE_NAME_PATTERN = r"\.(nmon|gz)$"

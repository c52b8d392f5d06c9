"""Capture parsing: from `lines` to named, timed cells.

Every operator keys its work on `file`, so the lines of one file never need to
meet the lines of another: the per-file dictionaries (delimiter, metadata,
headers, snapshots) are small aggregates, and the big sample side is joined
with them on keys that start with `file`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.functions.capture import (
    decimal_value, is_per_cpu, normalize_decimals_line, parse_capture_time,
    snapshot_label, split_fields,
)
from perfseries.model import (
    DEFAULT_SKIP_METRICS, DEFAULT_TZ, NON_HEADER_PREFIXES, PROCESS_MIN_FIELDS, PROCESS_SECTION,
)


def file_formats(lines: DataFrame) -> DataFrame:
    """``file, delimiter, characters``: each file's delimiter and the length of its lines.

    The candidate delimiter is taken from every line and the one of the lowest
    id kept per file. It is kept as its code point: numbers are aggregated by
    hash, texts only after sorting every line. One row per file and task is
    shuffled, so the lines themselves never move.
    """
    found = F.regexp_extract(F.col("line"), r"^\w+(\W)", 1)
    narrow = lines.select("file", "line_id", F.when(found != "", F.ascii(found)).alias("code"), F.length("line").alias("length"))
    first = narrow.groupBy("file").agg(F.min_by("code", "line_id").alias("code"), F.sum("length").alias("characters"))
    text = F.decode(F.unhex(F.lpad(F.hex("code"), 8, "0")), "UTF-32")
    return first.select("file", F.coalesce(text, F.lit(",")).alias("delimiter"), "characters")


def detect_delimiter(lines: DataFrame) -> DataFrame:
    """``file, delimiter``: the character right after the leading word of the
    file's first line (lowest line_id), ',' when there is none."""
    return file_formats(lines).select("file", "delimiter")


#: The first field of a process line that is text: its command, then its workload class.
PROCESS_TEXT_FIELD = 13


def parse_lines(lines: DataFrame, delimiters: DataFrame | None = None) -> DataFrame:
    """`lines` with ``delimiter``, ``fields`` (split on the literal delimiter,
    decimal commas normalised) and ``label`` (the snapshot label or null).
    A carriage return at the end of a line is not part of its last field."""
    if delimiters is None:
        delimiters = detect_delimiter(lines)
    joined = lines.withColumn("line", F.rtrim("line", F.lit("\r"))).join(delimiters, "file").select(*lines.columns, "delimiter")
    # Split once; the label is read from the raw fields (a label holds only T
    # and digits, so normalising commas cannot change it) and then decides
    # whether the fields are normalised.
    raw = joined.withColumn("fields", split_fields(F.col("line"), F.col("delimiter")))
    labelled = raw.withColumn("label", snapshot_label(F.col("fields")))
    normalized = F.when((F.col("delimiter") == ";") & F.col("label").isNotNull(),
                        F.transform("fields", lambda x, i: F.when((F.get("fields", 0) == "TOP") & (i >= PROCESS_TEXT_FIELD), x)
                                    .otherwise(F.translate(x, ",", ".")))).otherwise(F.col("fields"))
    return labelled.withColumn("fields", normalized).select(*joined.columns, "fields", "label")


def normalized_lines(parsed: DataFrame) -> DataFrame:
    """``line_id, line`` with decimal commas replaced on labelled lines of ';' files."""
    return parsed.select("line_id", normalize_decimals_line(F.col("line"), F.col("delimiter")).alias("line"))


def _rest_after(line: Column, prefix_len: int) -> Column:
    return F.substr(line, F.lit(prefix_len + 1))


def _first_token(text: Column) -> Column:
    return F.regexp_extract(text, r"^(\S+)", 1)


def _aaa_key(fields: Column, key: str) -> Column:
    return (F.get(fields, 0) == "AAA") & (F.get(fields, 1) == key)


def _host_line(parsed_line: Column, fields: Column) -> Column:
    return _aaa_key(fields, "host") & (_first_token(_rest_after(parsed_line, len("AAA,host,"))) != "")


def _serial_line(parsed_line: Column, fields: Column) -> Column:
    return _aaa_key(fields, "SerialNumber") & (
        _first_token(_rest_after(parsed_line, len("AAA,SerialNumber,"))) != "")


def _os_line(parsed_line: Column, fields: Column) -> Column:
    return (F.get(fields, 0).startswith("AAA") & ~_host_line(parsed_line, fields)
            & ~_serial_line(parsed_line, fields)
            & (parsed_line.contains("AIX") | parsed_line.contains("Linux")))


def _is_header(parsed_line: Column, fields: Column, label: Column, delimiter: Column) -> Column:
    """A header does not start with AAA, BBB or UARG, carries no snapshot
    label, has no two adjacent delimiters and at least 3 fields."""
    first = F.get(fields, 0)
    not_record = F.lit(True)
    for prefix in NON_HEADER_PREFIXES:
        not_record = not_record & ~first.startswith(prefix)
    return (not_record & label.isNull()
            & ~F.instr(parsed_line, F.concat(delimiter, delimiter)).cast("boolean")
            & (F.size(fields) >= 3))


def _is_snapshot(fields: Column) -> Column:
    return (F.get(fields, 0) == "ZZZZ") & F.get(fields, 1).rlike("^T[0-9]+$")


def _snapshot_text(line: Column, label: Column) -> Column:
    """What follows the label on a snapshot line: its time and date."""
    return F.substr(line, F.length(label) + 7)


def capture_dictionary(parsed: DataFrame) -> DataFrame:
    """``file, delimiter, kind, key, line``: the lines that describe a file
    rather than sample it, one per (file, kind, key).

    Kinds are host, serial and os (key ''), header (key: the section) and
    snapshot (key: the label). Among repeats the line whose text sorts last
    wins, for every kind (of snapshots, only those whose time parses), so a single aggregation over this small subset of
    the lines builds all the per-file dictionaries.
    """
    line, fields = F.col("line"), F.col("fields")
    meta = (F.when(_host_line(line, fields), "host")
            .when(_serial_line(line, fields), "serial")
            .when(_os_line(line, fields), "os"))
    header = _is_header(line, fields, F.col("label"), F.col("delimiter"))
    snapshot = _is_snapshot(fields) & parse_capture_time(_snapshot_text(line, F.get(fields, 1)), DEFAULT_TZ).isNotNull()
    # A ZZZZ line whose label is too short to be a sample label is both a
    # header and a snapshot, so a line may carry more than one kind.
    kinds = F.filter(F.array(
        F.struct(meta.alias("kind"), F.lit("").alias("key")),
        F.struct(F.when(header, "header").alias("kind"), F.get(fields, 0).alias("key")),
        F.struct(F.when(snapshot, "snapshot").alias("kind"), F.get(fields, 1).alias("key")),
    ), lambda k: k["kind"].isNotNull())
    tagged = (parsed.filter(meta.isNotNull() | header | snapshot)
              .select("file", "delimiter", "line", F.explode(kinds).alias("k"))
              .select("file", "delimiter", "line", "k.kind", "k.key"))
    return tagged.groupBy("file", "delimiter", "kind", "key").agg(F.max("line").alias("line"))


def metadata_from(dictionary: DataFrame, files: DataFrame) -> DataFrame:
    """``file, delimiter, host, serial, os`` for every row of `files`
    (``file, delimiter``), read from the dictionary's host, serial and os lines."""
    def pick(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("line"))).alias(kind + "_line")
    agg = (dictionary.filter(F.col("kind").isin("host", "serial", "os"))
           .groupBy("file").agg(pick("host"), pick("serial"), pick("os")))
    host = F.lower(_first_token(_rest_after(F.col("host_line"), len("AAA,host,"))))
    serial = F.lower(_first_token(_rest_after(F.col("serial_line"), len("AAA,SerialNumber,"))))
    os_name = F.lower(F.regexp_extract("os_line", "^.*(AIX|Linux)", 1))
    return files.select("file", "delimiter").join(agg, "file", "left").select(
        "file", "delimiter", F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(serial, F.lit("")).alias("serial"), F.coalesce(os_name, F.lit("")).alias("os"))


def headers_from(dictionary: DataFrame) -> DataFrame:
    """``file, section, columns`` from the dictionary's header lines; columns
    are fields 2 onward."""
    fields = split_fields(F.col("line"), F.col("delimiter"))
    return (dictionary.filter(F.col("kind") == "header")
            .select("file", F.col("key").alias("section"), F.slice(fields, 3, F.size(fields) - 2).alias("columns")))


def snapshots_from(dictionary: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``file, label, ts`` from the dictionary's snapshot lines; a time that
    does not parse gives no row."""
    text = _snapshot_text(F.col("line"), F.col("key"))
    return (dictionary.filter(F.col("kind") == "snapshot")
            .select("file", F.col("key").alias("label"), parse_capture_time(text, tz).alias("ts"))
            .filter(F.col("ts").isNotNull()))


def capture_metadata(parsed: DataFrame) -> DataFrame:
    """``file, delimiter, host, serial, os`` for every file.

    Host and serial are the AAA values up to the first space; os is 'aix' or
    'linux' from another AAA line naming AIX or Linux (the last one that it
    names). All lower-cased, '' when missing. Among repeats the line whose text
    sorts last wins.
    """
    files = parsed.select("file", "delimiter").distinct()
    return metadata_from(capture_dictionary(parsed), files)


def capture_info(parsed: DataFrame) -> DataFrame:
    """``file, key, value``: the free-text AAA lines, split once into key and value."""
    line, fields = F.col("line"), F.col("fields")
    info = parsed.filter(F.get(fields, 0).startswith("AAA") & ~_host_line(line, fields)
                         & ~_serial_line(line, fields) & ~_os_line(line, fields))
    parts = F.split(F.col("line"), _literal_pattern(F.col("delimiter")), 3)
    return info.select("file", F.coalesce(F.get(parts, 1), F.lit("")).alias("key"),
                       F.coalesce(F.get(parts, 2), F.lit("")).alias("value"))


def _literal_pattern(delimiter: Column) -> Column:
    from perfseries.functions.capture import delimiter_regex
    return delimiter_regex(delimiter)


def section_headers(parsed: DataFrame) -> DataFrame:
    """``file, section, columns``: header lines name a section's columns.

    A header does not start with AAA, BBB or UARG, carries no snapshot label,
    has no two adjacent delimiters and at least 3 fields. Columns are fields 2
    onward. Among repeats the line whose text sorts last wins.
    """
    return headers_from(capture_dictionary(parsed))


def snapshot_lines(parsed: DataFrame) -> DataFrame:
    """``file, line_id, line, label, time_text`` of the ZZZZ lines."""
    zz = parsed.filter(_is_snapshot(F.col("fields")))
    label = F.get(F.col("fields"), 1)
    text = F.substr(F.col("line"), F.length(label) + 7)
    return zz.select("file", "line_id", "line", label.alias("label"), text.alias("time_text"))


def parse_snapshot_lines(parsed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``line_id, ts`` for every ZZZZ line; ts is null when the text does not parse."""
    return snapshot_lines(parsed).select("line_id", parse_capture_time(F.col("time_text"), tz).alias("ts"))


def snapshot_times(parsed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``file, label, ts``: one instant per snapshot label.

    Among repeats of a label the line whose text sorts last wins; a time that
    does not parse gives no row.
    """
    return snapshots_from(capture_dictionary(parsed), tz)


def sample_lines(parsed: DataFrame) -> DataFrame:
    """``file, line_id, section, label, fields`` of the timed sample lines.

    Keeps lines with a snapshot label; drops all-zero labels, lines starting
    with Z and the process banner.
    """
    first = F.get(F.col("fields"), 0)
    banner = (first == PROCESS_SECTION) & F.get(F.col("fields"), 1).startswith("%CPU")
    kept = parsed.filter(F.col("label").isNotNull() & ~F.col("label").rlike("^T0+$")
                         & ~first.startswith("Z") & ~banner)
    return kept.select("file", "line_id", F.get(F.col("fields"), 0).alias("section"), "label", "fields")


def filter_per_cpu(samples: DataFrame, all_cpus: bool = False) -> DataFrame:
    """Drop per-CPU sections (CPU01, SCPU01, PCPU01) unless all CPUs are asked for."""
    return samples if all_cpus else samples.filter(~is_per_cpu(F.col("section")))


def filter_disks(samples: DataFrame, skip_disks: bool = False) -> DataFrame:
    """On request, drop sections starting with DISK."""
    return samples.filter(~F.col("section").startswith("DISK")) if skip_disks else samples


def skip_pattern(pattern: str | None) -> str:
    """A skip list where commas mean "or"."""
    return (pattern or "").replace(",", "|")


def skip_metrics(samples: DataFrame, pattern: str | None = DEFAULT_SKIP_METRICS) -> DataFrame:
    """Drop sections whose raw name contains a match of `pattern`; '' drops nothing."""
    regex = skip_pattern(pattern)
    return samples.filter(~F.col("section").rlike(regex)) if regex else samples


def process_lines(samples: DataFrame) -> DataFrame:
    """Process lines: TOP, an all-digit pid, and at least 14 fields."""
    return samples.filter((F.col("section") == PROCESS_SECTION)
                          & F.get(F.col("fields"), 1).rlike("^[0-9]+$")
                          & (F.size("fields") >= PROCESS_MIN_FIELDS))


def ordinary_lines(samples: DataFrame) -> DataFrame:
    """Everything but process lines, which only give per-process points."""
    return samples.filter(F.col("section") != PROCESS_SECTION)


def unpivot_samples(samples: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per value cell (field 2 onward) with its field position `pos`."""
    keep = keep or []
    base = ["file", "section", "label"] + [c for c in keep if c not in ("file", "section", "label")]
    return (samples.select(*base, F.posexplode(F.slice("fields", 3, F.size("fields") - 2)).alias("i", "cell"))
            .select(*base, (F.col("i") + 2).cast("int").alias("pos"), "cell"))


def numeric_cells(cells: DataFrame) -> DataFrame:
    """Cells holding finite decimal numbers, with their ``value``."""
    return cells.withColumn("value", decimal_value(F.col("cell"))).filter(F.col("value").isNotNull())


def resolve_timestamps(samples: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each sample with its snapshot instant; unknown labels drop."""
    return samples.join(snapshots, ["file", "label"], "inner")


def resolve_columns(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Each cell named by its section header's column at the same position."""
    named = cells.join(headers, ["file", "section"], "inner")
    return (named.withColumn("name", F.get(F.col("columns"), F.col("pos") - 2))
            .drop("columns").filter(F.col("name").isNotNull()))


def attach_host(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each row with its file's host and serial ('' when unknown)."""
    meta = metadata.select("file", "host", "serial")
    out = rows.join(meta, "file", "left")
    return (out.withColumn("host", F.coalesce(F.col("host"), F.lit("")))
            .withColumn("serial", F.coalesce(F.col("serial"), F.lit(""))))

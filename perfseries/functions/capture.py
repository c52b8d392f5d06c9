"""Column functions for the capture text format."""

from __future__ import annotations

from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from perfseries.model import LABEL_PATTERN, PER_CPU_PATTERN, PROCESS_SECTION

# A finite decimal number: optional sign, digits with an optional fraction (or
# a fraction alone) and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def delimiter_regex(delimiter: Column) -> Column:
    """The delimiter as a split pattern that matches it literally.

    A letter or digit is its own pattern; anything else is escaped with one
    backslash, which also keeps the JVM's single-character split fast path.
    """
    return F.when(delimiter.rlike("^[0-9A-Za-z]$"), delimiter).otherwise(F.concat(F.lit("\\"), delimiter))


def split_fields(line: Column, delimiter: Column) -> Column:
    """All fields of a line, split on the literal delimiter, empty ones kept."""
    return F.split(line, delimiter_regex(delimiter), -1)


def snapshot_label(fields: Column) -> Column:
    """The snapshot label of a split line, or null.

    Ordinary samples carry it in field 1; process lines (TOP, pid, label) in
    field 2. Positions count from 0.
    """
    second = F.get(fields, 1)
    third = F.get(fields, 2)
    return (F.when(second.rlike(LABEL_PATTERN), second)
            .when((F.get(fields, 0) == PROCESS_SECTION) & third.rlike(LABEL_PATTERN), third))


def normalize_decimals(fields: Column, delimiter: Column) -> Column:
    """In ';' files, decimal commas become points on labelled lines."""
    return F.when((delimiter == ";") & snapshot_label(fields).isNotNull(),
                  F.transform(fields, lambda x: F.translate(x, ",", "."))).otherwise(fields)


def normalize_decimals_line(line: Column, delimiter: Column) -> Column:
    """The same rule applied to the whole line text."""
    labelled = snapshot_label(split_fields(line, delimiter)).isNotNull()
    return F.when((delimiter == ";") & labelled, F.translate(line, ",", ".")).otherwise(line)


def is_per_cpu(section: Column) -> Column:
    return section.rlike(PER_CPU_PATTERN)


def measurement_name(section: Column) -> Column:
    """Trailing digits are stripped so continuation sections merge
    (DISKBUSY1 -> DISKBUSY); NFS and per-CPU sections keep their name."""
    keep = section.startswith("NFS") | is_per_cpu(section)
    return F.when(keep, section).otherwise(F.regexp_replace(section, "[0-9]+$", ""))


def check_zone(tz: str) -> str:
    """A zone must be a real IANA name; a bad or empty one is an error."""
    if not tz or not isinstance(tz, str):
        raise ValueError("a time zone is required")
    try:
        ZoneInfo(tz)
    except Exception as exc:
        raise ValueError(f"unknown time zone: {tz!r}") from exc
    return tz


def parse_capture_time(text: Column, tz: str) -> Column:
    """`HH:MM:SS<any one char>DD-MON-YYYY` read as wall time in `tz`.

    Month names match in any case. A wall time in the spring gap moves forward
    by the gap; in the autumn overlap the earlier offset applies. Text that
    does not parse gives null. The result does not depend on the session zone.
    """
    check_zone(tz)
    wall = F.concat(F.substring(text, 1, 8), F.lit(" "), F.substr(text, F.lit(10)), F.lit(" " + tz))
    return F.try_to_timestamp(wall, F.lit("HH:mm:ss dd-MMM-yyyy VV"))


def decimal_value(cell: Column) -> Column:
    """The cell's value when it is a finite decimal number, else null."""
    value = F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)

"""Column functions for time buckets, series labels and mirrored series."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from perfseries.functions.capture import check_zone

_UNITS = {
    "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
    "w": 604800, "week": 604800, "weeks": 604800,
}


def duration_seconds(every: str | int) -> int:
    """'5 minutes', '15m', '2d' or a number of seconds, as seconds."""
    if isinstance(every, int):
        seconds = every
    else:
        match = re.fullmatch(r"\s*(\d+)\s*([A-Za-z]+)\s*", str(every))
        if not match or match.group(2).lower() not in _UNITS:
            raise ValueError(f"bad duration: {every!r}")
        seconds = int(match.group(1)) * _UNITS[match.group(2).lower()]
    if seconds <= 0:
        raise ValueError("a duration must be positive")
    return seconds


def time_bucket(ts: Column, every: str | int) -> Column:
    """Start of the tumbling window of width `every`, aligned to the epoch in UTC."""
    micros = duration_seconds(every) * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def parse_time_bound(text: str | datetime | None, tz: str = "Europe/Paris") -> datetime | None:
    """A time bound written `HH:mm:ss,dd-MMM-yyyy` (wall time in `tz`) or in
    ISO-8601 (with an offset, else wall time in `tz`), as an aware UTC datetime."""
    if text is None:
        return None
    zone = ZoneInfo(check_zone(tz))
    if isinstance(text, datetime):
        parsed = text
    else:
        raw = text.strip()
        try:
            parsed = datetime.strptime(raw, "%H:%M:%S,%d-%b-%Y")
        except ValueError:
            parsed = datetime.fromisoformat(raw.replace("Z", "+00:00") if raw.endswith("Z") else raw)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=zone)
    return parsed.astimezone(timezone.utc)


_TAG_REF = re.compile(r"\$tag_(\w+)")


def tag_value(key: str, tags: Column | None = None) -> Column:
    """A tag's value: host and name are columns, anything else a map entry."""
    if key in ("host", "name"):
        return F.col(key)
    return F.element_at(tags if tags is not None else F.col("tags"), F.lit(key))


def series_label(pattern: str | None, group: list[str] | tuple[str, ...] = ("host", "name")) -> Column:
    """The legend label of a series.

    Each `$tag_<key>` in `pattern` is replaced by that tag's value ('' when
    absent). Without a pattern the label is the group tags' values joined by
    single spaces.
    """
    if not pattern:
        return F.concat_ws(" ", *[tag_value(k) for k in group])
    parts: list[Column] = []
    pos = 0
    for match in _TAG_REF.finditer(pattern):
        if match.start() > pos:
            parts.append(F.lit(pattern[pos:match.start()]))
        parts.append(F.coalesce(tag_value(match.group(1)), F.lit("")))
        pos = match.end()
    if pos < len(pattern):
        parts.append(F.lit(pattern[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def mirror_series(value: Column, label: Column, pattern: str | None) -> Column:
    """Negate the values of series whose label matches `pattern`."""
    if not pattern:
        return value
    return F.when(label.rlike(pattern), -value).otherwise(value)

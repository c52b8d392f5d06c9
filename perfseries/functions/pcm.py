"""Column functions for capacity-monitoring documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_pcm_time(text: Column) -> Column:
    """ISO time followed by an offset such as +0100; anything else is null."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))


def first_or_zero(values: Column) -> Column:
    """A metric's value: the first array element, 0.0 for an empty or missing array."""
    return F.coalesce(F.get(values, 0), F.lit(0.0))


def id_text(value: Column) -> Column:
    """An integer id as a tag: always present, '0' when missing."""
    return F.coalesce(value.cast("bigint").cast("string"), F.lit("0"))


def sparse_tags(pairs: list[tuple[str, Column]]) -> Column:
    """A tag map that leaves out missing and empty string values."""
    args = []
    for key, value in pairs:
        args += [F.lit(key), value]
    return F.map_filter(F.create_map(*args), lambda k, v: v.isNotNull() & (v != ""))

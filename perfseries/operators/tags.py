"""Rule-based tags: a point whose tag matches a pattern gets constant tags.

Rules are configuration (a handful of rows, like a settings file), so they are
read once and compiled into one native expression per target key. Applying
them is a projection: no shuffle, no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.functions.series import tag_value



@dataclass(frozen=True)
class TagRule:
    """Where `tag` of a point in `measurements` matches `match`, set `tags`."""
    measurements: tuple[str, ...]      # empty: every measurement
    tag: str                           # host and name mean the columns
    match: str                         # unanchored regex; '' matches all
    tags: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    order: int = 0

    @property
    def scoped(self) -> bool:
        return bool(self.measurements)


def rule(measurement: str, tag: str, match: str, tags: dict[str, str] | list, order: int = 0) -> TagRule:
    """Build a rule; `measurement` is one name, a comma list, or '' for all."""
    names = tuple(m.strip() for m in (measurement or "").split(",") if m.strip())
    pairs = tuple(tags.items()) if isinstance(tags, dict) else tuple((t[0], t[1]) for t in tags)
    return TagRule(names, tag, match or "", pairs, order)


def rules_from_table(table: DataFrame) -> list[TagRule]:
    """Read a ``rule_id, measurement, name, match, tags`` table, in rule_id order.

    A pattern Java cannot compile is rejected at once.
    """
    rows = table.orderBy("rule_id").collect()
    out = []
    for row in rows:
        pairs = [(t["name"], t["value"]) for t in (row["tags"] or [])]
        out.append(rule(row["measurement"], row["name"], row["match"], pairs, int(row["rule_id"])))
    return out


def _check_pattern(pattern: str) -> None:
    """Patterns are Java's, as `rlike` runs them."""
    try:
        SparkContext._active_spark_context._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as exc:
        raise ValueError(f"bad tag-rule pattern {pattern!r}: {exc}") from exc


def _applies(r: TagRule, tags: Column) -> Column:
    _check_pattern(r.match)
    value = tag_value(r.tag, tags)
    cond = value.isNotNull()
    if r.match:
        cond = cond & value.rlike(r.match)
    if r.scoped:
        cond = cond & F.col("measurement").isin(list(r.measurements))
    return cond


def apply_tag_rules(points: DataFrame, rules: list[TagRule]) -> DataFrame:
    """Set rule tags on matching points.

    Rules see only the original tags. For each target key, scoped rules run
    first and then rules for all measurements, each in the given order; the
    last applicable one wins. Setting `host` or `name` changes that column.
    """
    if not rules:
        return points
    tags = F.col("tags")
    ordered = sorted([r for r in rules if r.scoped], key=lambda r: r.order) + \
        sorted([r for r in rules if not r.scoped], key=lambda r: r.order)
    keys: list[str] = []
    for r in ordered:
        for key, _ in r.tags:
            if key not in keys:
                keys.append(key)
    conds = {id(r): _applies(r, tags) for r in ordered}
    new_values: dict[str, Column] = {}
    for key in keys:
        setters = [(conds[id(r)], v) for r in ordered for k, v in r.tags if k == key]
        expr = None
        for cond, v in reversed(setters):     # the last applicable rule wins
            expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
        new_values[key] = expr
    out = points
    map_keys = [k for k in keys if k not in ("host", "name")]
    if map_keys:
        args = []
        for k in map_keys:
            args += [F.lit(k), new_values[k]]
        overrides = F.map_filter(F.create_map(*args), lambda k, v: v.isNotNull())
        merged = F.map_zip_with(tags, overrides, lambda k, v1, v2: F.coalesce(v2, v1))
        # The map merge runs without code generation, so it is only evaluated
        # on points some rule sets a map key for; the rest keep their tags.
        touched = None
        for r in ordered:
            if any(k in map_keys for k, _ in r.tags):
                touched = conds[id(r)] if touched is None else touched | conds[id(r)]
        out = out.withColumn("__tags", F.when(touched, merged).otherwise(tags))
    for k in ("host", "name"):
        if k in new_values:
            out = out.withColumn(k, F.coalesce(new_values[k], F.col(k)))
    if map_keys:
        out = out.withColumn("tags", F.col("__tags")).drop("__tags")
    return out

"""Report data: the rows each panel of a host report or a template would plot.

A host report is one job over all hosts: panels apply by OS and by the
sections a host's files have; every point is tagged with the panels it
feeds by literal-regex expressions, joined with the applicable (host, panel)
pairs, bucketed and aggregated once. A template's panels match hosts and names
by regexes with variables, all of them in one pass over the points.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.functions.series import mirror_series, series_label, time_bucket
from perfseries.operators.aggregate import stack_series
from perfseries.operators.select import any_of, time_range
from perfseries.plans.panels import CATALOGS, PER_CPU_SECTION, Panel
from perfseries.sources.tables import written



def _catalog_frame(spark: SparkSession, os_name: str) -> DataFrame:
    rows = [(os_name, i, p.row, p.panel, p.measurement, list(p.needs), p.per_cpu)
            for i, p in enumerate(CATALOGS[os_name])]
    return spark.createDataFrame(rows, "os string, panel_id int, row string, panel string, measurement string,"
                                       " needs array<string>, per_cpu boolean")


def host_os(metadata: DataFrame) -> DataFrame:
    """``host, os``: each host's capture OS, from its file sorting last that names one."""
    known = metadata.filter(F.col("os").isin("aix", "linux"))
    return known.groupBy("host").agg(F.max_by("os", "file").alias("os"))


def applicable_panels(metadata: DataFrame, headers: DataFrame, all_cpus: bool = False,
                      os_names: tuple[str, ...] = ("aix", "linux")) -> DataFrame:
    """``host, os, row, panel, measurement, panel_id``: the built-in panels that
    apply to each host. Conditional panels need section headers in one of the
    host's files; with `all_cpus` each CPUnn section adds a per-CPU panel."""
    spark = metadata.sparkSession
    hosts = host_os(metadata)
    needed = sorted({s for os_name in os_names for p in CATALOGS[os_name] for s in p.needs})
    host_sections = headers.join(metadata.select("file", "host"), "file").select("host", "section")
    present = (host_sections.filter(F.col("section").isin(needed)).groupBy("host")
               .agg(F.collect_set("section").alias("present")))
    out = None
    for os_name in os_names:
        cat = _catalog_frame(spark, os_name)
        fixed = (hosts.filter(F.col("os") == os_name).join(F.broadcast(cat.filter(~F.col("per_cpu"))), "os")
                 .join(present, "host", "left")
                 .filter(F.forall("needs", lambda n: F.coalesce(F.array_contains("present", n), F.lit(False))))
                 .select("host", "os", "row", "panel", "measurement", "panel_id"))
        out = fixed if out is None else out.unionByName(fixed)
        per_cpu = [i for i, p in enumerate(CATALOGS[os_name]) if p.per_cpu]
        if all_cpus and per_cpu:
            p = CATALOGS[os_name][per_cpu[0]]
            cpus = (host_sections.filter(F.col("section").rlike(PER_CPU_SECTION)).distinct()
                    .join(hosts.filter(F.col("os") == os_name), "host")
                    .select("host", "os", F.lit(p.row).alias("row"), F.col("section").alias("panel"),
                            F.col("section").alias("measurement"), F.lit(per_cpu[0]).alias("panel_id")))
            out = out.unionByName(cpus)
    return out


def _panel_ids(panels: tuple[Panel, ...], all_cpus: bool) -> Column:
    ids = []
    for i, p in enumerate(panels):
        if p.per_cpu:
            if not all_cpus:
                continue
            cond = F.col("measurement").rlike(PER_CPU_SECTION)
        else:
            cond = F.col("measurement") == p.measurement
        if p.regex:
            cond = cond & F.col("name").rlike(p.regex)
        ids.append(F.when(cond, F.lit(i)))
    return F.filter(F.array(*ids), lambda x: x.isNotNull())


def host_report(points: DataFrame, metadata: DataFrame, headers: DataFrame, os_name: str,
                every: str = "5 minutes", all_cpus: bool = False) -> DataFrame:
    """``host, row, panel, bucket, series, value`` for every panel of the
    `os_name` catalog on every host of that OS, in one aggregate."""
    panels = CATALOGS[os_name]
    measurements = sorted({p.measurement for p in panels if p.measurement})
    cond = F.col("measurement").isin(measurements)
    if all_cpus:
        cond = cond | F.col("measurement").rlike(PER_CPU_SECTION)
    tagged = (points.filter(cond & F.col("host").isNotNull())
              .select("host", "measurement", "name", "ts", "value", "tags",
                      F.explode(_panel_ids(panels, all_cpus)).alias("panel_id")))
    applicable = applicable_panels(metadata, headers, all_cpus, (os_name,)).select(
        "host", "panel_id", "measurement", "row", "panel")
    joined = tagged.join(applicable, ["host", "panel_id", "measurement"], "inner")
    sum_ids = [i for i, p in enumerate(panels) if p.fn == "sum_by_command"]
    is_sum = F.col("panel_id").isin(sum_ids) if sum_ids else F.lit(False)
    series = F.when(is_sum, F.concat_ws(" ", "name", F.element_at("tags", F.lit("command")))).otherwise(
        F.col("name"))
    grouped = (joined.withColumn("series", series).withColumn("bucket", time_bucket(F.col("ts"), every))
               .groupBy("host", "row", "panel", "panel_id", "bucket", "series")
               .agg(F.sum("value").alias("__s"), F.count("*").alias("__n")))
    value = F.when(is_sum, F.col("__s")).otherwise(F.col("__s") / F.col("__n"))
    for i, p in enumerate(panels):
        if p.mirror:
            value = F.when(F.col("panel_id") == i, mirror_series(value, F.col("series"), p.mirror)).otherwise(value)
    return grouped.select("host", "row", "panel", "bucket", "series", value.alias("value"))


def panel_is_negated(os_name: str) -> Column:
    """True for rows (host, row, panel, series) of a mirrored panel whose series matches."""
    cond = F.lit(False)
    for p in CATALOGS[os_name]:
        if p.mirror:
            cond = cond | ((F.col("row") == p.row) & (F.col("panel") == p.panel) & F.col("series").rlike(p.mirror))
    return cond


# Template reports ---------------------------------------------------------


def bound_pattern(items: list[str] | None, variables: dict[str, list[str]], anchors: dict[str, bool]) -> str | None:
    """One regex for where any item matches, each `$variable` standing for any of its values.

    Values match literally; those of an anchored variable only at the end. No
    items, or a variable without values, match nothing.
    """
    def values(match: re.Match) -> str:
        name = match.group(1)
        if name not in variables:
            return match.group()
        found = "|".join(re.escape(v) for v in sorted(variables[name]))
        return f"(?:{found}){'$' if anchors.get(name) else ''}" if found else "(?!)"

    return any_of([re.sub(r"\$(\w+)", values, item) for item in items]) if items else None


def _fitting(values: DataFrame, column: str, patterns: list[str | None]) -> DataFrame:
    """Each distinct value of a column with ``<column>_panels``, the places of the patterns that it matches."""
    hits = [F.when(F.col(column).rlike(p), i) for i, p in enumerate(patterns) if p is not None]
    ids = F.array_compact(F.array(*hits)) if hits else F.array().cast("array<int>")
    return values.select(column).distinct().select(column, ids.alias(f"{column}_panels")).filter(F.size(f"{column}_panels") > 0)


def template_panels(panels: DataFrame, template: str) -> list[dict]:
    """The rows of one template, in panel order (templates are configuration)."""
    rows = (panels.filter(F.col("template") == template).dropDuplicates(["template", "panel"])
            .orderBy("panel").collect())
    return [r.asDict() for r in rows]


def template_report(points: DataFrame, panels: DataFrame, template: str,
                    variables: dict[str, DataFrame] | None = None, anchors: dict[str, bool] | None = None,
                    every: str = "5 minutes", start: str | datetime | None = None,
                    end: str | datetime | None = None, tz: str = "Europe/Paris",
                    series: DataFrame | None = None) -> DataFrame:
    """``template, panel, bucket, series, value, stacked`` for a user-defined template.

    Per panel: points of its measurement whose host matches any `hosts` item
    and whose name matches any `fields` item; mean per bucket and series;
    series labelled by `alias` (else 'host name'); when `stack` is set,
    `stacked` is the running sum over the bucket's series in label order among
    series matching it ('' matches all).

    The patterns of all panels are matched once against the distinct hosts and
    names, taken from `series` (by default the points themselves). One join and
    one aggregate then serve every panel. Values of variables are configuration
    and are collected.
    """
    specs = template_panels(panels, template)
    if not specs:
        raise ValueError(f"no panels for template {template!r}")
    bound = {name: [r[0] for r in df.select("value").distinct().collect()] for name, df in (variables or {}).items()}
    wanted = F.col("measurement").isin(sorted({s["measurement"] for s in specs})) & F.col("host").isNotNull()
    found = written((points if series is None else series).filter(wanted).select("host", "name").distinct(), "template-series")
    hosts, names = (written(_fitting(found, column, [bound_pattern(s[key], bound, anchors or {}) for s in specs]), "template-panels")
                    for column, key in (("host", "hosts"), ("name", "fields")))
    measured = F.array_compact(F.array(*[F.when(F.col("measurement") == s["measurement"], i) for i, s in enumerate(specs)]))
    fits = F.array_intersect(F.array_intersect("host_panels", "name_panels"), measured)

    def per_panel(value) -> Column:
        return F.coalesce(*[F.when(F.col("place") == i, value(s)) for i, s in enumerate(specs)])

    rows = (time_range(points, start, end, tz).filter(wanted).join(hosts, "host").join(names, "name")
            .withColumn("place", F.explode(fits)).withColumn("series", per_panel(lambda s: series_label(s["alias"])))
            .groupBy("place", time_bucket(F.col("ts"), every).alias("bucket"), "series").agg(F.avg("value").alias("value")))
    in_stack = per_panel(lambda s: F.lit(False) if s["stack"] is None else F.col("series").rlike(s["stack"]))
    stacked = stack_series(rows, in_stack, ("place", "bucket"), negated=F.lit(False))
    return stacked.select(F.lit(template).alias("template"), per_panel(lambda s: F.lit(int(s["panel"]))).alias("panel"),
                          "bucket", "series", "value", "stacked")

"""Report jobs over the stored points, the capture lines and the templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.jobs import frames, stored_points
from perfseries.operators.aggregate import stack_series as stack
from perfseries.operators.select import tag_values
from perfseries.plans import reports as R
from perfseries.sources.tables import read_table


def applicable_panels(spark: SparkSession, root: str) -> DataFrame:
    """The built-in panels that apply to each capture host."""
    f = frames(spark, root)
    return R.applicable_panels(f.metadata, f.headers).drop("panel_id")


def aix_report(spark: SparkSession, root: str) -> DataFrame:
    """Every AIX panel's 5-minute series for every AIX host."""
    f = frames(spark, root)
    return R.host_report(stored_points(spark, root), f.metadata, f.headers, "aix", "5 minutes")


def linux_report(spark: SparkSession, root: str) -> DataFrame:
    """Every Linux panel's 5-minute series for every Linux host."""
    f = frames(spark, root)
    return R.host_report(stored_points(spark, root), f.metadata, f.headers, "linux", "5 minutes")


def stack_series(spark: SparkSession, root: str) -> DataFrame:
    """The AIX report with running totals across the series of each panel and bucket."""
    f = frames(spark, root)
    rows = R.host_report(stored_points(spark, root), f.metadata, f.headers, "aix", "5 minutes")
    negated = R.panel_is_negated("aix")
    rows = rows.withColumn("__neg", negated).select(
        F.concat_ws("/", "host", "row", "panel").alias("panel"), "bucket", "series", "value", "__neg")
    return stack(rows, None, ("panel", "bucket"), "series", F.col("__neg")).drop("__neg")


def _template(spark, root, template, variables=None, anchors=None):
    return R.template_report(stored_points(spark, root), read_table(spark, root, "report_panels"), template,
                             variables, anchors, "5 minutes", series=read_table(spark, root, "points"))


def dual_vios_report(spark: SparkSession, root: str) -> DataFrame:
    """The two-I/O-server preset."""
    return _template(spark, root, "dual_vios")


def template_report(spark: SparkSession, root: str) -> DataFrame:
    """A user-defined template read from report_panels (the two-I/O-server one)."""
    return _template(spark, root, "dual_vios")


def all_vios_report(spark: SparkSession, root: str) -> DataFrame:
    """The any-I/O-server preset: $vios is every CPU_ALL host containing vios."""
    raw = read_table(spark, root, "points")
    return _template(spark, root, "all_vios", {"vios": tag_values(raw, "CPU_ALL", "host", "vios")})


def disk_report(spark: SparkSession, root: str) -> DataFrame:
    """The one-disk preset over every CPU_ALL host and every DISKREAD disk,
    each value anchored at the end."""
    raw = read_table(spark, root, "points")
    variables = {"host": tag_values(raw, "CPU_ALL", "host"), "disk": tag_values(raw, "DISKREAD", "name")}
    return _template(spark, root, "one_disk", variables, {"host": True, "disk": True})

"""Tables written between the steps of a job, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfseries.session import new_work_dir

#: No more than this many groups can each hold over one part in this many of all rows.
LARGE_GROUPS = 50_000


def written_in(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """`df` written once as Parquet under ``spark.checkpoint.dir`` and read back, with its folder."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table"), folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage and keeps costly steps from running twice. The files
    outlive lost executors.
    """
    return written_in(df, purpose)[0]


def small_side(ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A written table of a few narrow columns, marked for broadcast while it has at most `most` rows.

    A larger one is joined by a shuffle, with the same result.
    """
    return F.broadcast(ids) if ids.count() <= most else ids


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """`rows`, each with the columns of its group, however large a group is.

    Both sides are written tables. `groups` has one row per `key` (null is a
    key too) with its number of rows in `size`. The few large groups are
    broadcast, their number being bounded by `LARGE_GROUPS`; all others meet
    their rows in a shuffle, where no key is large.
    """
    groups = groups.withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_GROUPS > total
    joined = rows.join(F.broadcast(groups.where(large)), same)
    if total > LARGE_GROUPS:  # else every group counts as large
        rest = rows.join(F.broadcast(groups.where(large).select("_key")), same, "left_anti")
        joined = joined.unionByName(rest.join(groups.where(~large), same))
    return joined.drop("_key")


def numbered(rows: DataFrame, order: list[Column], name: str, within: str | None = None) -> DataFrame:
    """`rows` with their place (1, 2, 3...) in the given order, among all or among equal values of `within`.

    No task sees all rows: they are dealt out by ranges of that order, each
    range counts its own, and the counts of the ranges before it are added.
    """
    group = [within] if within else []
    order = [*order, F.col("_tie")]
    ranges = written(rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*group, *order)
                     .withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranges.groupBy("_range", *group).agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    here = F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order))
    return (ranges.withColumn("_here", here).join(F.broadcast(counts), ["_range", *group])
            .withColumn(name, F.col("_before") + F.col("_here")).drop("_range", "_tie", "_here", "_before"))


def without_repeats(rows: DataFrame, columns: list[str]) -> DataFrame:
    """`rows` with those that are equal in some narrow columns kept once. Only repeated rows are moved."""
    repeated = written(rows.groupBy(*columns).count().where("count > 1").select(*columns), "repeats")
    if repeated.isEmpty():
        return rows
    marked = small_side(repeated).select(*[F.col(c).alias(f"_repeated_{c}") for c in columns])
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_repeated_{c}"))
    return rows.join(marked, same, "left_anti").unionByName(rows.join(marked, same, "left_semi").dropDuplicates(columns))

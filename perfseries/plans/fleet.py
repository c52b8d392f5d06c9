"""Questions about a whole fleet: processor use by managed system, host and partition."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfseries.functions.capture import measurement_name
from perfseries.functions.pcm import first_or_zero
from perfseries.functions.series import time_bucket, utc_date
from perfseries.operators.pcm import SPECS_BY_QUERY, flatten_samples, one_per_identity, valid_pcm_samples
from perfseries.plans.captures import PROCESS_TAGS, CaptureFrames, sample_points
from perfseries.plans.pcm import pcm_samples
from perfseries.sources.tables import written


def _section_points(frames: CaptureFrames, *measurements: str) -> DataFrame:
    """Points of a few measurements; other sections are left out before anything is joined."""
    wanted = measurement_name(F.col("section")).isin(*measurements)
    return sample_points(replace(frames, samples=frames.samples.filter(wanted)))


def managed_system_cpu(frames: CaptureFrames, every: str = "5 minutes") -> DataFrame:
    """``serial, bucket, physical_cpu, hosts``: physical processors used by all partitions of a managed system.

    Captures are tied to a system by its serial number; those without one do not
    count. Each host adds its mean in the bucket, however often it was sampled.
    A point that several captures hold counts once, from the file that sorts
    last, so a partition that moved counts where it ran.
    """
    serials = frames.metadata.filter(F.col("serial") != "").select("file", "serial")
    used = _section_points(frames, "LPAR").filter(F.col("name") == "PhysicalCPU").drop("serial").join(serials, "file")
    once = (used.groupBy("host", "ts").agg(F.max_by(F.struct("serial", "value"), F.struct("file", "line_id")).alias("w"))
            .select("host", F.col("w.serial"), F.col("w.value"), time_bucket(F.col("ts"), every).alias("bucket")))
    means = once.groupBy("serial", "bucket", "host").agg(F.avg("value").alias("mean"))
    return means.groupBy("serial", "bucket").agg(F.sum("mean").alias("physical_cpu"), F.count("*").alias("hosts"))


def cpu_peaks(frames: CaptureFrames) -> DataFrame:
    """``host, day, command, ts, load, cpu, processes``: what ran when a host was busiest.

    A host's load is its User% plus its Sys%. Of each UTC day the time with the
    greatest load is taken, the earliest among equals, with one row for each
    command that has a process then. Without any the row has no command.
    `frames` must not skip the TOP section.
    """
    keys = ["measurement", "host", "ts", "name", *PROCESS_TAGS]
    points = (_section_points(frames, "CPU_ALL", "TOP").groupBy(*keys)
              .agg(F.max_by("value", F.struct("file", "line_id")).alias("value")))
    loads = (points.filter((F.col("measurement") == "CPU_ALL") & F.col("name").isin("User%", "Sys%"))
             .groupBy("host", "ts").agg(F.sum("value").alias("load"), F.count("*").alias("n")).filter("n = 2"))
    peaks = (loads.groupBy("host", utc_date(F.col("ts")).alias("day"))
             .agg(F.max(F.struct("load", (-F.unix_micros("ts")).alias("earliest"))).alias("w"))
             .select("host", "day", F.timestamp_micros(-F.col("w.earliest")).alias("ts"), "w.load"))
    commands = (points.filter((F.col("measurement") == "TOP") & (F.col("name") == "%CPU"))
                .groupBy("host", "ts", "command").agg(F.sum("value").alias("cpu"), F.count("*").alias("processes")))
    return peaks.join(commands, ["host", "ts"], "left").select(
        "host", "day", "command", "ts", "load", "cpu", F.coalesce("processes", F.lit(0).cast("long")).alias("processes"))


def _latest_first(documents: DataFrame, feeds: DataFrame) -> DataFrame:
    """Valid samples whose `doc_id` orders copies: the document fetched last counts, then the highest id."""
    samples = valid_pcm_samples(pcm_samples(documents, feeds, keep=("fetched_at",)))
    return samples.withColumn("doc_id", F.struct("fetched_at", "doc_id"))


def partition_share(documents: DataFrame, feeds: DataFrame, every: str = "5 minutes") -> DataFrame:
    """``system, bucket, partition, used, system_used, share``: how much of the
    processor units that a managed system uses goes to each partition.

    Both are means over the bucket. The system measures its use itself, so shares
    need not add up to 1; without that figure, or with 0, the share is null.
    """
    specs = tuple(replace(SPECS_BY_QUERY[q], metrics=("UtilizedProcUnits",)) for q in ("pcm_partition_processor", "pcm_system_processor"))
    points = one_per_identity(flatten_samples(_latest_first(documents, feeds), specs))
    means = (points.groupBy("measurement", F.element_at("tags", F.lit("system")).alias("system"), F.element_at("tags", F.lit("partition")).alias("partition"),
                            time_bucket(F.col("ts"), every).alias("bucket")).agg(F.avg("value").alias("used")))
    whole = means.filter("measurement = 'SystemProcessor'").select("system", "bucket", F.col("used").alias("system_used"))
    parts = means.filter("measurement = 'PartitionProcessor' and partition is not null")
    share = F.when(F.col("system_used") != 0, F.col("used") / F.col("system_used"))
    return parts.join(whole, ["system", "bucket"], "left").select("system", "bucket", "partition", "used", "system_used", share.alias("share"))


def partition_sizing(documents: DataFrame, feeds: DataFrame) -> DataFrame:
    """``system, partition, samples, entitled, used_mean, used_p95, used_peak, over``:
    each partition's processor entitlement next to what it really uses.

    `entitled` is the newest sample's entitlement, `used_p95` the least use that
    95 % of the samples do not exceed, and `over` the share of samples above
    their own entitlement. Samples without either figure do not count.
    """
    samples = _latest_first(documents, feeds).filter(F.col("ts").isNotNull())
    partitions = samples.select("system", "ts", "doc_id", F.explode("sample.lparsUtil").alias("p")).filter("p.name <> ''")
    figures = F.struct(F.get("p.processor.entitledProcUnits", 0).alias("entitled"), F.get("p.processor.utilizedProcUnits", 0).alias("used"))
    once = (partitions.groupBy("system", F.col("p.name").alias("partition"), "ts").agg(F.max_by(figures, "doc_id").alias("w"))
            .select("system", "partition", "ts", "w.entitled", "w.used").filter("entitled is not null and used is not null"))
    return once.groupBy("system", "partition").agg(
        F.count("*").alias("samples"), F.max_by("entitled", "ts").alias("entitled"), F.avg("used").alias("used_mean"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY used)").alias("used_p95"), F.max("used").alias("used_peak"),
        F.avg((F.col("used") > F.col("entitled")).cast("double")).alias("over"))


def io_server_load(documents: DataFrame, feeds: DataFrame, every: str = "5 minutes") -> DataFrame:
    """``system, bucket, vios_id, partition, vios, storage, network, share``:
    the storage and network bytes that each partition moves through each I/O server.

    Both are means over all the partition's samples in the bucket, those without
    traffic there included. `share` is the partition's part of all that goes
    through the server; `vios` is the name it had last.
    """
    samples = written(_latest_first(documents, feeds).filter(F.col("ts").isNotNull()).select("system", "ts", "doc_id", "sample.lparsUtil", "sample.viosUtil"), "io-samples")

    def adapters(path: str, metric: str, kind: str) -> Column:
        moved = F.transform(path, lambda a: F.struct(a["viosId"].alias("vios_id"), F.lit(kind).alias("kind"), first_or_zero(a[metric]).alias("bytes")))
        return F.coalesce(moved, F.array().cast("array<struct<vios_id:bigint,kind:string,bytes:double>>"))

    used = F.concat(adapters("p.storage.virtualFiberChannelAdapters", "transmittedBytes", "storage"),
                    adapters("p.storage.genericVirtualAdapters", "transmittedBytes", "storage"),
                    adapters("p.network.virtualEthernetAdapters", "transferredBytes", "network"))
    once = (samples.select("system", "ts", "doc_id", F.explode("lparsUtil").alias("p")).filter("p.name <> ''")
            .groupBy("system", F.col("p.name").alias("partition"), "ts").agg(F.max_by(used, "doc_id").alias("used"))
            .withColumn("bucket", time_bucket(F.col("ts"), every)))
    keys = ["system", "bucket", "partition"]
    total = {kind: F.sum(F.when(F.col("a.kind") == kind, F.col("a.bytes")).otherwise(0.0)).alias(kind) for kind in ("storage", "network")}
    moved = (once.select(*keys, F.explode("used").alias("a")).filter("a.vios_id <> 0").groupBy(*keys, F.col("a.vios_id").alias("vios_id")).agg(*total.values())
             .join(once.groupBy(*keys).agg(F.count("*").alias("n")), keys)
             .withColumns({kind: F.col(kind) / F.col("n") for kind in total}).withColumn("both", F.col("storage") + F.col("network")))
    server = moved.groupBy("system", "bucket", "vios_id").agg(F.sum("both").alias("whole"))
    names = (samples.select("system", "ts", "doc_id", F.explode("viosUtil").alias("v")).filter("v.name <> ''")
             .groupBy("system", F.col("v.id").alias("vios_id")).agg(F.max_by("v.name", F.struct("ts", "doc_id")).alias("vios")))
    return (moved.join(server, ["system", "bucket", "vios_id"]).join(names, ["system", "vios_id"], "left")
            .select("system", "bucket", "vios_id", "partition", "vios", "storage", "network", F.when(F.col("whole") != 0, F.col("both") / F.col("whole")).alias("share")))

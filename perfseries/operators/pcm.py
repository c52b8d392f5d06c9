"""Capacity-monitoring samples: filters, system attachment and flattening.

The 84 metrics are held as data (`PCM_SPECS`); one general routine turns a
spec into an array of elements per sample through `transform`, `flatten` and
`concat`, each element carrying its tags once and one item per metric; two
`inline` steps make the rows. No shuffle is needed until
repeated samples are collapsed to one row per point identity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perfseries.functions.pcm import first_or_zero, id_text, sparse_tags
from perfseries.model import IDENTITY, POINT_COLUMNS

SYSTEM_KIND = "ManagedSystem"
PARTITION_KIND = "LogicalPartition"

IO = ["numOfReads", "numOfWrites", "readBytes", "writeBytes"]
NET = ["receivedPackets", "sentPackets", "droppedPackets", "sentBytes", "ReceivedBytes"]


@dataclass(frozen=True)
class PcmSpec:
    """One measurement: where its elements live and which metrics and tags they give.

    `level` is 'server' (one struct per sample), 'server_list', 'vios_list'
    (a list inside each I/O server), 'lpar' (one struct per partition) or
    'lpar_list'. Metric names are stored as written; the JSON key is the same
    name with a lower-case first letter. Metrics in `optional` give no point
    when their array is empty or missing; every other one becomes 0.0.
    Tags are ``(tag, json key, 'str' | 'int')``.
    """
    query: str
    measurement: str
    level: str
    path: tuple[str, ...]
    metrics: tuple[str, ...]
    optional: tuple[str, ...] = ()
    tags: tuple[tuple[str, str, str], ...] = ()

    @property
    def kind(self) -> str:
        return PARTITION_KIND if self.level.startswith("lpar") else SYSTEM_KIND


# Metric and tag names as stored. Names keep their uneven capitals.
PCM_SPECS: tuple[PcmSpec, ...] = (
    PcmSpec("pcm_system_processor", "SystemProcessor", "server", ("processor",),
            ("TotalProcUnits", "UtilizedProcUnits", "availableProcUnits", "configurableProcUnits")),
    PcmSpec("pcm_system_memory", "SystemMemory", "server", ("memory",),
            ("TotalMem", "assignedMemToLpars", "availableMem", "ConfigurableMem")),
    PcmSpec("pcm_processor_pools", "SystemSharedProcessorPool", "server_list", ("sharedProcessorPool",),
            ("assignedProcUnits", "utilizedProcUnits", "availableProcUnits"), (), (("pool", "name", "str"),)),
    PcmSpec("pcm_vios_physical_adapters", "SystemGenericPhysicalAdapters", "vios_list",
            ("storage", "genericPhysicalAdapters"), ("transmittedBytes", *IO), (), (("device", "id", "str"),)),
    PcmSpec("pcm_vios_fibre_channel", "SystemFiberChannelAdapters", "vios_list",
            ("storage", "fiberChannelAdapters"), ("transmittedBytes", *IO), ("transmittedBytes",),
            (("device", "id", "str"),)),
    PcmSpec("pcm_vios_virtual_adapters", "SystemGenericVirtualAdapters", "vios_list",
            ("storage", "genericVirtualAdapters"), ("transmittedBytes", *IO), ("transmittedBytes",),
            (("device", "id", "str"),)),
    PcmSpec("pcm_storage_pools", "SystemSharedStoragePool", "vios_list", ("storage", "sharedStoragePools"),
            ("transmittedBytes", "totalSpace", "usedSpace", *IO), ("transmittedBytes",),
            (("pool", "id", "str"),)),
    PcmSpec("pcm_vios_network", "SystemGenericAdapters", "vios_list", ("network", "genericAdapters"),
            ("transferredBytes", *NET), ("transferredBytes",), (("device", "id", "str"), ("type", "type", "str"))),
    PcmSpec("pcm_vios_shared_ethernet", "SystemSharedAdapters", "vios_list", ("network", "sharedAdapters"),
            ("transferredBytes", *NET), ("transferredBytes",), (("device", "id", "str"), ("type", "type", "str"))),
    PcmSpec("pcm_partition_processor", "PartitionProcessor", "lpar", ("processor",),
            ("MaxVirtualProcessors", "MaxProcUnits", "EntitledProcUnits", "UtilizedProcUnits",
             "UtilizedCappedProcUnits", "UtilizedUncappedProcUnits", "IdleProcUnits", "DonatedProcUnits",
             "TimeSpentWaitingForDispatch", "TimePerInstructionExecution")),
    PcmSpec("pcm_partition_memory", "PartitionMemory", "lpar", ("memory",), ("LogicalMem", "BackedPhysicalMem")),
    PcmSpec("pcm_partition_fibre_channel", "PartitionVirtualFiberChannelAdapters", "lpar_list",
            ("storage", "virtualFiberChannelAdapters"), ("transmittedBytes", *IO), (),
            (("wwpn", "wwpn", "str"), ("PhysicalPortWWPN", "physicalPortWWPN", "str"), ("ViosID", "viosId", "int"))),
    PcmSpec("pcm_partition_vscsi", "PartitionVSCSIAdapters", "lpar_list", ("storage", "genericVirtualAdapters"),
            ("transmittedBytes", *IO), (), (("device", "id", "str"), ("ViosID", "viosId", "int"))),
    PcmSpec("pcm_partition_ethernet", "PartitionVirtualEthernetAdapters", "lpar_list",
            ("network", "virtualEthernetAdapters"),
            ("transferredBytes", *NET, "transferredPhysicalBytes", "receivedPhysicalPackets", "sentPhysicalPackets",
             "droppedPhysicalPackets", "sentPhysicalBytes", "ReceivedPhysicalBytes"), (),
            (("VlanID", "vlanId", "int"), ("VswitchID", "vswitchId", "int"),
             ("SEA", "sharedEthernetAdapterId", "str"), ("ViosID", "viosId", "int"))),
    PcmSpec("pcm_partition_sriov", "PartitionSriovLogicalPorts", "lpar_list", ("network", "sriovLogicalPorts"),
            tuple(NET), (), (("DrcIndex", "drcIndex", "str"),)),
)
SPECS_BY_QUERY = {s.query: s for s in PCM_SPECS}

# One entry per element (a server, pool, adapter or partition struct): its
# measurement, tags and JSON path once, and one item per metric.
_ENTRY_TYPE = ("array<struct<measurement:string, tags:map<string,string>, path:string,"
               " items:array<struct<name:string, value:double, key:string, first:boolean>>>>")


def json_key(metric: str) -> str:
    return metric[0].lower() + metric[1:]


def _get(col: Column, path: tuple[str, ...]) -> Column:
    for key in path:
        col = col.getField(key)
    return col


def _empty() -> Column:
    return F.array().cast(_ENTRY_TYPE)


def _nn(arr: Column) -> Column:
    return F.coalesce(arr, _empty())


def _element_entries(spec: PcmSpec, elem: Column, system: Column, partition: Column | None,
                     path: Column, keep_optional: bool) -> Column:
    pairs: list[tuple[str, Column]] = [("system", system)]
    if partition is not None:
        pairs.append(("partition", partition))
    for tag, key, kind in spec.tags:
        value = elem.getField(key)
        pairs.append((tag, id_text(value) if kind == "int" else value))
    tags = sparse_tags(pairs)
    items = []
    for i, metric in enumerate(spec.metrics):
        values = elem.getField(json_key(metric))
        item = F.struct(F.lit(metric).alias("name"), first_or_zero(values).alias("value"),
                        F.lit(json_key(metric)).alias("key"), F.lit(i == 0).alias("first"))
        if metric in spec.optional and not keep_optional:
            item = F.when(F.coalesce(F.size(values), F.lit(-1)) > 0, item)
        items.append(item)
    return F.array(F.struct(F.lit(spec.measurement).alias("measurement"), tags.alias("tags"), path.alias("path"),
                            F.array(*items).alias("items")))


def _indexed(prefix: Column, name: str, i: Column) -> Column:
    return F.concat(prefix, F.lit(f"{name}["), i.cast("string"), F.lit("]"))


def spec_entries(spec: PcmSpec, sample: Column, system: Column, keep_optional: bool = False) -> Column:
    """All entries (one per element, each with its metric items) one sample
    gives for `spec`."""
    last = spec.path[-1]
    if spec.level == "server":
        out = _element_entries(spec, _get(sample, ("serverUtil",) + spec.path), system, None,
                               F.lit("serverUtil." + ".".join(spec.path)), keep_optional)
    elif spec.level == "server_list":
        items = _get(sample, ("serverUtil",) + spec.path)
        out = F.flatten(F.transform(items, lambda e, i: _element_entries(
            spec, e, system, None, _indexed(F.lit("serverUtil."), last, i), keep_optional)))
    elif spec.level == "vios_list":
        inner = ".".join(spec.path[:-1]) + "."

        def per_vios(v, vi):
            prefix = F.concat(_indexed(F.lit(""), "viosUtil", vi), F.lit("." + inner))
            return _nn(F.flatten(F.transform(_get(v, spec.path), lambda e, i: _element_entries(
                spec, e, system, v.getField("name"), _indexed(prefix, last, i), keep_optional))))
        out = F.flatten(F.transform(sample.getField("viosUtil"), per_vios))
    elif spec.level == "lpar":
        out = F.flatten(F.transform(sample.getField("lparsUtil"), lambda p, pi: _element_entries(
            spec, _get(p, spec.path), system, p.getField("name"),
            F.concat(_indexed(F.lit(""), "lparsUtil", pi), F.lit("." + ".".join(spec.path))), keep_optional)))
    elif spec.level == "lpar_list":
        inner = ".".join(spec.path[:-1]) + "."

        def per_lpar(p, pi):
            prefix = F.concat(_indexed(F.lit(""), "lparsUtil", pi), F.lit("." + inner))
            return _nn(F.flatten(F.transform(_get(p, spec.path), lambda e, i: _element_entries(
                spec, e, system, p.getField("name"), _indexed(prefix, last, i), keep_optional))))
        out = F.flatten(F.transform(sample.getField("lparsUtil"), per_lpar))
    else:
        raise ValueError(spec.level)
    return _nn(out)


def sample_entries(samples: DataFrame, specs: tuple[PcmSpec, ...] = PCM_SPECS,
                   keep_optional: bool = False) -> DataFrame:
    """``doc_id, sample_no, ts, entries``: the entries of every spec that fits
    each sample's document kind (system or partition)."""
    sample, system, kind = F.col("sample"), F.col("system"), F.col("kind")
    sys_specs = [s for s in specs if s.kind == SYSTEM_KIND]
    lpar_specs = [s for s in specs if s.kind == PARTITION_KIND]

    def concat(group):
        arrays = [spec_entries(s, sample, system, keep_optional) for s in group]
        return arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    entries = _empty()
    if sys_specs and lpar_specs:
        entries = F.when(kind == SYSTEM_KIND, concat(sys_specs)).when(kind == PARTITION_KIND, concat(lpar_specs))
    elif sys_specs:
        entries = F.when(kind == SYSTEM_KIND, concat(sys_specs))
    elif lpar_specs:
        entries = F.when(kind == PARTITION_KIND, concat(lpar_specs))
    kinds = sorted({s.kind for s in specs})
    return samples.filter(F.col("kind").isin(kinds)).select("doc_id", "sample_no", "ts", entries.alias("entries"))


def entry_rows(entries: DataFrame, keep: list[str]) -> DataFrame:
    """One row per metric item of `entries` (from `sample_entries`):
    `keep` columns, then ``measurement, name, value, tags, metric, first``.
    Items of optional metrics left out are null and give no row."""
    elements = entries.select(*keep, F.inline("entries"))
    items = elements.select(*keep, "measurement", "tags", "path", F.inline("items"))
    return items.filter(F.col("name").isNotNull()).select(
        *keep, "measurement", "name", "value", "tags", F.concat("path", F.lit("."), "key").alias("metric"), "first")


def flatten_samples(samples: DataFrame, specs: tuple[PcmSpec, ...] = PCM_SPECS) -> DataFrame:
    """Points (with ``doc_id``) of timed samples; host is null."""
    rows = entry_rows(sample_entries(samples.filter(F.col("ts").isNotNull()), specs), ["doc_id", "ts"])
    return rows.select("doc_id", "measurement", "ts", F.lit(None).cast("string").alias("host"), "name",
                       "value", "tags")


def one_per_identity(points: DataFrame) -> DataFrame:
    """Collapse samples repeated across documents: one row per identity, the
    value of the latest document winning."""
    best = points.groupBy(*IDENTITY).agg(F.max_by("value", "doc_id").alias("value"))
    return best.select(*POINT_COLUMNS)


def valid_pcm_samples(samples: DataFrame) -> DataFrame:
    """Drop a sample only when its status is 1."""
    return samples.filter(~F.col("status").eqNullSafe(1))


def rejected_pcm_samples(samples: DataFrame) -> DataFrame:
    """``doc_id, sample_no, ts, message`` of samples with status 1 and their first error."""
    first = F.get(F.col("sample.sampleInfo.errorInfo"), 0).getField("errMsg")
    return samples.filter(F.col("status") == 1).select("doc_id", "sample_no", "ts", first.alias("message"))


def scope_pcm(samples: DataFrame, system: str | None = None, system_only: bool = False) -> DataFrame:
    """Limit samples to one managed system, or to system documents only."""
    out = samples
    if system is not None:
        out = out.filter(F.col("system") == system)
    if system_only:
        out = out.filter(F.col("kind") == SYSTEM_KIND)
    return out


def latest_samples(samples: DataFrame, n: int = 10) -> DataFrame:
    """The samples at the `n` newest distinct times of each system or partition
    (``system, kind, uuid``); n <= 0 keeps all. Null times never rank."""
    if n is None or n <= 0:
        return samples
    w = Window.partitionBy("system", "kind", "uuid").orderBy(F.col("ts").desc())
    ranked = samples.filter(F.col("ts").isNotNull()).withColumn("__rank", F.dense_rank().over(w))
    return ranked.filter(F.col("__rank") <= n).drop("__rank")


def document_targets(systems: DataFrame, links: DataFrame) -> DataFrame:
    """``path, system, kind``: every document path the link feeds reach.

    A system's link feed (uuid after /ManagedSystem/ in its path) links its
    system document and its partition feeds; partition feeds link partition
    documents. Partition feeds are reduced to distinct (feed path, system)
    before the second hop, so repeated polls never multiply.
    """
    uuid = F.regexp_extract(F.col("feed"), "/ManagedSystem/([^/]+)", 1)
    named = links.withColumn("uuid", uuid).join(systems, "uuid", "inner")
    sys_docs = (named.filter(F.col("kind") == SYSTEM_KIND)
                .select("path", "system", F.lit(SYSTEM_KIND).alias("kind")).distinct())
    lpar_feeds = (named.filter(F.col("kind") == PARTITION_KIND)
                  .select(F.col("path").alias("feed"), "system").distinct())
    lpar_docs = (links.filter(F.col("kind") == PARTITION_KIND).select("feed", "path")
                 .join(lpar_feeds, "feed", "inner")
                 .select("path", "system", F.lit(PARTITION_KIND).alias("kind")).distinct())
    return sys_docs.unionByName(lpar_docs)


def attach_system(documents: DataFrame, systems: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, system, kind`` for every document the feeds reach; a document
    reached more than once counts once."""
    targets = document_targets(systems, links)
    reached = documents.select("doc_id", "path").join(targets, "path", "inner")
    best = reached.groupBy("doc_id").agg(F.min(F.struct("kind", "system")).alias("w"))
    return best.select("doc_id", "w.system", "w.kind")

from pyspark.sql import functions as F

from perfseries.jobs import pcm as jobs
from perfseries.operators.pcm import (
    PCM_SPECS, attach_system, flatten_samples, latest_samples, one_per_identity, rejected_pcm_samples,
    valid_pcm_samples,
)
from perfseries.plans.pcm import import_pcm
from perfseries.sources.feeds import scan_managed_systems, scan_pcm_links
from perfseries.sources.pcm import scan_pcm
from tests.fixtures import PARTITION_DOC, PARTITION_LINK_FEED, SYSTEM_DOC, SYSTEM_LINK_FEED, SYSTEM_LIST_FEED


def docs(spark):
    rows = [(1, "/rest/api/pcm/ManagedSystem/u1/s1.json", SYSTEM_DOC),
            (2, "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1/d1.json", PARTITION_DOC),
            (3, "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1/d1.json", PARTITION_DOC),
            (4, "/rest/api/pcm/ManagedSystem/u1/broken.json", SYSTEM_DOC[:200])]
    return spark.createDataFrame(rows, "doc_id bigint, path string, body string")


def feeds(spark):
    rows = [(1, "/rest/api/uom/ManagedSystem", SYSTEM_LIST_FEED),
            (2, "/rest/api/pcm/ManagedSystem/u1/ProcessedMetrics", SYSTEM_LINK_FEED),
            (3, "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1", PARTITION_LINK_FEED),
            (4, "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1", PARTITION_LINK_FEED)]
    return spark.createDataFrame(rows, "feed_id bigint, path string, xml string")


def with_kind(samples, system, kind):
    return samples.withColumn("system", F.lit(system)).withColumn("kind", F.lit(kind))


def test_catalog_has_84_metrics():
    system = sum(len(s.metrics) for s in PCM_SPECS if s.kind == "ManagedSystem")
    partition = sum(len(s.metrics) for s in PCM_SPECS if s.kind == "LogicalPartition")
    assert (system, partition) == (45, 39)


def test_scan_drops_unparsable_bodies(spark):
    samples = scan_pcm(docs(spark))
    assert samples.filter("doc_id = 4").count() == 0
    assert samples.filter("doc_id = 1").count() == 3
    first = samples.filter("doc_id = 1 and sample_no = 0").first()
    assert first["uuid"] == "u1" and first["ts"] is not None


def test_system_document_points(spark):
    samples = with_kind(scan_pcm(docs(spark)).filter("doc_id = 1"), "sysA", "ManagedSystem")
    assert rejected_pcm_samples(samples).first()["message"] == "no data"
    points = one_per_identity(flatten_samples(valid_pcm_samples(samples)))
    assert points.count() == 29
    first = points.filter("ts = timestamp'2016-11-21 10:24:30'")
    by = {r["measurement"]: r["count"] for r in first.groupBy("measurement").count().collect()}
    assert by == {"SystemProcessor": 4, "SystemMemory": 4, "SystemSharedProcessorPool": 3,
                  "SystemFiberChannelAdapters": 4, "SystemSharedAdapters": 6}
    values = {r["name"]: r["value"] for r in first.filter("measurement = 'SystemProcessor'").collect()}
    assert values["UtilizedProcUnits"] == 4.5 and values["availableProcUnits"] == 0.0
    third = points.filter("ts = timestamp'2016-11-21 10:25:30'")
    assert third.count() == 8 and third.filter("value != 0").count() == 0
    assert third.filter("tags['partition'] is not null").count() == 0
    fc = first.filter("measurement = 'SystemFiberChannelAdapters'").first()["tags"]
    assert fc == {"system": "sysA", "partition": "vios1", "device": "fcs0"}


def test_partition_document_points(spark):
    samples = with_kind(scan_pcm(docs(spark)).filter("doc_id in (2, 3)"), "sysA", "LogicalPartition")
    points = one_per_identity(flatten_samples(valid_pcm_samples(samples)))
    by = {r["measurement"]: r["count"] for r in points.groupBy("measurement").count().collect()}
    assert by == {"PartitionProcessor": 10, "PartitionMemory": 2, "PartitionVirtualFiberChannelAdapters": 5,
                  "PartitionVSCSIAdapters": 5, "PartitionVirtualEthernetAdapters": 12,
                  "PartitionSriovLogicalPorts": 10}
    eth = points.filter("measurement = 'PartitionVirtualEthernetAdapters'").first()["tags"]
    assert eth["ViosID"] == "0" and "SEA" not in eth and eth["VlanID"] == "10"
    ports = points.filter("measurement = 'PartitionSriovLogicalPorts'")
    assert ports.select(F.element_at("tags", F.lit("DrcIndex")).alias("d")).distinct().count() == 2


def test_feeds_attach_systems(spark):
    f = feeds(spark)
    assert [tuple(r) for r in scan_managed_systems(f).collect()] == [("sysA", "u1")]
    links = {(r["feed_id"], r["kind"], r["path"]) for r in scan_pcm_links(f).collect()}
    assert (2, "ManagedSystem", "/rest/api/pcm/ManagedSystem/u1/s1.json") in links
    assert (2, "LogicalPartition", "/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1") in links
    assert len(links) == 4
    attached = {tuple(r) for r in attach_system(docs(spark), scan_managed_systems(f), scan_pcm_links(f)).collect()}
    assert attached == {(1, "sysA", "ManagedSystem"), (2, "sysA", "LogicalPartition"),
                        (3, "sysA", "LogicalPartition")}


def test_import_pcm_end_to_end(spark):
    points = import_pcm(docs(spark), feeds(spark))
    assert points.count() == 29 + 44
    assert import_pcm(docs(spark), feeds(spark), system_only=True).count() == 29
    assert import_pcm(docs(spark), feeds(spark), system="other").count() == 0


def test_latest_samples_keeps_ties(spark):
    rows = [(1, 0, "u", 10), (1, 1, "u", 20), (2, 0, "u", 20), (2, 1, "u", 30), (3, 0, "u", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, sample_no int, uuid string, t int").select(
        "doc_id", "sample_no", "uuid", F.timestamp_seconds("t").alias("ts"),
        F.lit("s").alias("system"), F.lit("ManagedSystem").alias("kind"))
    kept = {(r["doc_id"], r["sample_no"]) for r in latest_samples(df, 2).collect()}
    assert kept == {(1, 1), (2, 0), (2, 1)}
    assert latest_samples(df, 0).count() == 5


def test_kept_optional_metrics_read_zero_with_their_path(spark):
    from perfseries.operators.pcm import entry_rows, sample_entries
    samples = with_kind(scan_pcm(docs(spark)).filter("doc_id = 1 and sample_no = 0"), "sysA", "ManagedSystem")
    rows = entry_rows(sample_entries(samples, keep_optional=True), ["doc_id"])
    fc = {r["name"]: (r["value"], r["metric"]) for r in
          rows.filter("measurement = 'SystemFiberChannelAdapters'").collect()}
    assert fc["transmittedBytes"] == (0.0, "viosUtil[0].storage.fiberChannelAdapters[0].transmittedBytes")
    assert fc["readBytes"][0] == 2048.0
    dropped = entry_rows(sample_entries(samples), ["doc_id"]).filter("measurement = 'SystemFiberChannelAdapters'")
    assert "transmittedBytes" not in {r["name"] for r in dropped.collect()}
    # Exactly one row per element is marked first, carrying that element's tags.
    firsts = rows.filter("first and measurement = 'SystemFiberChannelAdapters'").collect()
    assert len(firsts) == 1 and firsts[0]["tags"]["device"] == "fcs0"


def test_first_values_of_documents_without_feeds(spark, tmp_path):
    docs(spark).write.parquet(str(tmp_path / "pcm_documents.parquet"))
    rows = jobs.first_or_zero(spark, str(tmp_path)).collect()
    assert {r.metric.split("[")[0].split(".")[0] for r in rows} == {"serverUtil", "viosUtil", "lparsUtil"}

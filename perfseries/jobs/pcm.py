"""Monitoring jobs over a folder holding `pcm_documents`, `console_feeds`
and `tag_rules`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.jobs import tag_rules
from perfseries.model import POINT_COLUMNS
from perfseries.operators import pcm as P
from perfseries.operators.store import read_points, write_points
from perfseries.plans.pcm import document_systems, import_pcm as run_import, pcm_samples
from perfseries.session import new_work_dir, spread
from perfseries.sources import feeds as feed_source
from perfseries.sources.pcm import scan_pcm as scan
from perfseries.sources.tables import read_table

SAMPLE_COLUMNS = ["doc_id", "uuid", "sample_no", "ts", "status"]


def _docs(spark, root):
    return read_table(spark, root, "pcm_documents")


def _feeds(spark, root):
    return read_table(spark, root, "console_feeds")


def scan_pcm(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample of every saved document."""
    return scan(_docs(spark, root)).select(*SAMPLE_COLUMNS)


def scan_managed_systems(spark: SparkSession, root: str) -> DataFrame:
    """Managed systems of the saved system-list feeds."""
    return feed_source.scan_managed_systems(_feeds(spark, root))


def scan_pcm_links(spark: SparkSession, root: str) -> DataFrame:
    """Document and partition-feed links of the saved link feeds."""
    return feed_source.scan_pcm_links(_feeds(spark, root))


def attach_system(spark: SparkSession, root: str) -> DataFrame:
    """Each reachable document's managed system and kind."""
    return document_systems(_docs(spark, root), _feeds(spark, root))


def valid_pcm_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose status is not 1."""
    return P.valid_pcm_samples(scan(_docs(spark, root))).select(*SAMPLE_COLUMNS)


def rejected_pcm_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples dropped for status 1, with their first error message."""
    return P.rejected_pcm_samples(scan(_docs(spark, root)))


def scope_pcm(spark: SparkSession, root: str) -> DataFrame:
    """Samples with their system and kind (no system chosen, partitions kept)."""
    samples = pcm_samples(_docs(spark, root), _feeds(spark, root))
    return P.scope_pcm(samples, None, False).select(*SAMPLE_COLUMNS, "system", "kind")


def latest_samples(spark: SparkSession, root: str) -> DataFrame:
    """The samples at the 10 newest times of each system or partition."""
    samples = pcm_samples(_docs(spark, root), _feeds(spark, root))
    return P.latest_samples(samples, 10).select(*SAMPLE_COLUMNS, "system", "kind")


def parse_pcm_time(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's time with its UTC offset applied."""
    return scan(_docs(spark, root)).select("doc_id", "sample_no", "ts")


def first_or_zero(spark: SparkSession, root: str) -> DataFrame:
    """Every metric of every sample: its array's first element, or 0.0.

    What a document holds tells whether it has system metrics, partition metrics or both; feeds need not link to it.
    """
    body = F.col("body")
    kinds = F.array_compact(F.array(F.when(body.rlike(r'"(serverUtil|viosUtil)"\s*:'), P.SYSTEM_KIND),
                                    F.when(body.rlike(r'"lparsUtil"\s*:'), P.PARTITION_KIND)))
    samples = (scan(spread(_docs(spark, root).select("doc_id", "body", kinds.alias("kinds"))), keep=["kinds"])
               .withColumn("kind", F.explode("kinds")).withColumn("system", F.lit(None).cast("string")))
    rows = P.entry_rows(P.sample_entries(samples, P.PCM_SPECS, keep_optional=True), ["doc_id", "sample_no"])
    return rows.select("doc_id", "sample_no", "metric", "value")


def sparse_tags(spark: SparkSession, root: str) -> DataFrame:
    """The tag map of every element that gives monitoring points, so of valid samples with a time."""
    samples = P.valid_pcm_samples(pcm_samples(_docs(spark, root), _feeds(spark, root))).filter(F.col("ts").isNotNull())
    rows = P.entry_rows(P.sample_entries(samples, P.PCM_SPECS, keep_optional=True), ["doc_id", "sample_no"])
    return rows.filter(F.col("first")).select("doc_id", "sample_no", "measurement", "tags")


def _one_spec(query: str):
    spec = P.SPECS_BY_QUERY[query]

    def job(spark: SparkSession, root: str) -> DataFrame:
        return run_import(_docs(spark, root), _feeds(spark, root), None, n=0, specs=(spec,))
    job.__name__ = query
    job.__doc__ = f"Points of measurement {spec.measurement}."
    return job


pcm_system_processor = _one_spec("pcm_system_processor")
pcm_system_memory = _one_spec("pcm_system_memory")
pcm_processor_pools = _one_spec("pcm_processor_pools")
pcm_vios_physical_adapters = _one_spec("pcm_vios_physical_adapters")
pcm_vios_fibre_channel = _one_spec("pcm_vios_fibre_channel")
pcm_vios_virtual_adapters = _one_spec("pcm_vios_virtual_adapters")
pcm_storage_pools = _one_spec("pcm_storage_pools")
pcm_vios_network = _one_spec("pcm_vios_network")
pcm_vios_shared_ethernet = _one_spec("pcm_vios_shared_ethernet")
pcm_partition_processor = _one_spec("pcm_partition_processor")
pcm_partition_memory = _one_spec("pcm_partition_memory")
pcm_partition_fibre_channel = _one_spec("pcm_partition_fibre_channel")
pcm_partition_vscsi = _one_spec("pcm_partition_vscsi")
pcm_partition_ethernet = _one_spec("pcm_partition_ethernet")
pcm_partition_sriov = _one_spec("pcm_partition_sriov")


def pcm_points(spark: SparkSession, root: str) -> DataFrame:
    """All 84 metrics of every valid sample, with the tag rules, unwritten."""
    return run_import(_docs(spark, root), _feeds(spark, root), tag_rules(spark, root), n=0)


def import_pcm(spark: SparkSession, root: str) -> DataFrame:
    """The monitoring import, written to a new points table partitioned by day;
    returns the rows read back."""
    work = new_work_dir(spark, "pcm")
    target = work + "/points"
    write_points(pcm_points(spark, root), target, source="pcm", batch_id=1)
    # The report of rejected samples sits beside the table.
    P.rejected_pcm_samples(scan(_docs(spark, root))).write.parquet(work + "/rejected_samples")
    return read_points(spark, target).select(*POINT_COLUMNS)

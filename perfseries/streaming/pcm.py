"""Import monitoring documents as they arrive, without the repeats that
overlapping polls produce.

Documents are saved records (``doc_id, path, fetched_at, body``) in
JSON-lines files. Feeds are static: each document path is resolved to one
system and kind before the stream joins them. For each point the stream keeps,
within a watermark on sample time, the copy with the highest doc_id: the one
that a batch import would take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perfseries.model import POINT_COLUMNS
from perfseries.operators.pcm import PCM_SPECS, document_targets, flatten_samples, valid_pcm_samples
from perfseries.operators.store import write_points
from perfseries.operators.tags import TagRule, apply_tag_rules
from perfseries.sources.feeds import scan_managed_systems, scan_pcm_links
from perfseries.sources.pcm import scan_pcm

SAVED_DOCUMENT_SCHEMA = "doc_id bigint, path string, fetched_at timestamp, body string"


def series_key(tags_col: str = "tags"):
    """A string that identifies a tag map regardless of key order."""
    return F.to_json(F.array_sort(F.map_entries(F.col(tags_col))))


def pcm_points_stream(spark: SparkSession, source: str, feeds: DataFrame, rules: list[TagRule] | None = None,
                      lateness: str = "2 hours", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming points of newly saved documents, with the doc_id as ``batch_id``:
    one row per point, written again when a later copy arrives within the watermark."""
    reader = spark.readStream.schema(SAVED_DOCUMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    docs = reader.json(source)
    targets = document_targets(scan_managed_systems(feeds), scan_pcm_links(feeds))
    one_target = targets.groupBy("path").agg(F.min(F.struct("kind", "system")).alias("w")).select(
        "path", "w.kind", "w.system")
    samples = scan_pcm(docs, keep=["path", "fetched_at"]).join(one_target, "path", "inner")
    points = flatten_samples(valid_pcm_samples(samples), PCM_SPECS)
    points = apply_tag_rules(points, rules or []).select(*POINT_COLUMNS, "doc_id")
    keyed = points.withColumn("series_key", series_key())
    best = (keyed.withWatermark("ts", lateness).groupBy("measurement", "name", "series_key", "ts")
            .agg(F.max_by(F.struct("host", "value", "tags"), "doc_id").alias("w"), F.max("doc_id").alias("batch_id")))
    return best.select("measurement", "ts", "w.host", "name", "w.value", "w.tags", "batch_id")


def stream_pcm(spark: SparkSession, source: str, feeds: DataFrame, table_path: str, checkpoint: str,
               rules: list[TagRule] | None = None, lateness: str = "2 hours", available_now: bool = True,
               processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream into the points table at `table_path`, partitioned by day.

    The table is read through `latest_points`, which also passes over what a
    restart writes twice.
    """
    points = pcm_points_stream(spark, source, feeds, rules, lateness, max_files_per_trigger)
    rows = points.withColumn("source", F.lit("pcm"))
    writer = (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch_id: write_points(batch, table_path)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

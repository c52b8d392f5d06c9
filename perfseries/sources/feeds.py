"""Console Atom feeds: managed systems and monitoring links.

Feeds are XML held in a string column; they are decoded with a fixed schema,
namespaces ignored, one row per entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MANAGED_SYSTEMS_PATH = "/rest/api/uom/ManagedSystem"

_FEED_SCHEMA = ("entry array<struct<id:string, link:array<struct<_href:string, _rel:string>>,"
                " category:array<struct<_term:string>>,"
                " content:struct<ManagedSystem:struct<SystemName:string>>>>")
_XML_OPTIONS = {"ignoreNamespace": "true", "rowTag": "feed", "mode": "PERMISSIVE"}


def feed_entries(feeds: DataFrame, xml: str = "xml") -> DataFrame:
    """``feed_id, feed, pos, entry``: every entry of every feed, in order."""
    decoded = feeds.select("feed_id", F.col("path").alias("feed"),
                           F.from_xml(F.col(xml), _FEED_SCHEMA, _XML_OPTIONS).alias("f"))
    return decoded.select("feed_id", "feed", F.posexplode("f.entry").alias("pos", "entry"))


def scan_managed_systems(feeds: DataFrame) -> DataFrame:
    """``system, uuid``: distinct managed systems of the system-list feeds."""
    entries = feed_entries(feeds.filter(F.col("path") == MANAGED_SYSTEMS_PATH))
    out = entries.select(F.trim(F.col("entry.content.ManagedSystem.SystemName")).alias("system"),
                         F.trim(F.col("entry.id")).alias("uuid"))
    return out.filter(F.col("system").isNotNull() & F.col("uuid").isNotNull()).distinct()


def scan_pcm_links(feeds: DataFrame) -> DataFrame:
    """``feed_id, feed, kind, path``: per feed, the last ManagedSystem entry and
    every LogicalPartition entry; `path` is the URL path of the entry's link."""
    entries = feed_entries(feeds.filter(F.col("path") != MANAGED_SYSTEMS_PATH))
    kind = F.get(F.col("entry.category"), 0).getField("_term")
    href = F.get(F.col("entry.link"), 0).getField("_href")
    links = entries.select("feed_id", "feed", "pos", kind.alias("kind"),
                           F.try_parse_url(href, F.lit("PATH")).alias("path"))
    links = links.filter(F.col("path").isNotNull())
    system = (links.filter(F.col("kind") == "ManagedSystem").groupBy("feed_id", "feed")
              .agg(F.max_by("path", "pos").alias("path"))
              .select("feed_id", "feed", F.lit("ManagedSystem").alias("kind"), "path"))
    partitions = links.filter(F.col("kind") == "LogicalPartition").select("feed_id", "feed", "kind", "path")
    return system.unionByName(partitions)

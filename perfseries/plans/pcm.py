"""The monitoring import: saved PCM documents to one table of points.

Once each document's system and kind are attached (a join on URL path), the
work is scan -> project -> generate with no shuffle, up to the final collapse
of samples that overlapping polls saved more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from perfseries.operators.pcm import (
    PCM_SPECS, PcmSpec, attach_system, flatten_samples, latest_samples, one_per_identity, scope_pcm,
    valid_pcm_samples,
)
from perfseries.operators.tags import TagRule, apply_tag_rules
from perfseries.session import spread
from perfseries.sources.feeds import scan_managed_systems, scan_pcm_links
from perfseries.sources.pcm import scan_pcm
from perfseries.sources.tables import written


def document_systems(documents: DataFrame, feeds: DataFrame) -> DataFrame:
    """``doc_id, system, kind`` of each document reached through the feeds."""
    return attach_system(documents, scan_managed_systems(feeds), scan_pcm_links(feeds))


def pcm_samples(documents: DataFrame, feeds: DataFrame, materialize: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded samples with their document's ``system``, ``kind`` and `keep` columns;
    documents the feeds do not reach give nothing.

    With `materialize` (the default) the document-to-system table (one short
    row per document, small next to the bodies) is written once as a table in
    the shared work folder. Read back, its size is known, so its join with the
    decoded samples is a broadcast while it fits and a shuffle join beyond,
    and the samples stay spread over the tasks that decoded them.
    """
    systems = document_systems(documents, feeds)
    if materialize:
        systems = written(systems, "pcm-systems")
    samples = scan_pcm(spread(documents.select("doc_id", "body", *keep)), keep=list(keep))
    return samples.join(systems, "doc_id", "inner")


def import_pcm(documents: DataFrame, feeds: DataFrame, rules: list[TagRule] | None = None,
               n: int = 0, system: str | None = None, system_only: bool = False,
               specs: tuple[PcmSpec, ...] = PCM_SPECS) -> DataFrame:
    """Tagged points of all (or the given) metrics, one row per identity."""
    samples = scope_pcm(pcm_samples(documents, feeds), system, system_only)
    samples = valid_pcm_samples(latest_samples(samples, n))
    points = flatten_samples(samples, specs)
    points = apply_tag_rules(points, rules or [])
    return one_per_identity(points)

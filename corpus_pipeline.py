"""From raw documents to token sequences for training, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perfseries.llm.copies import drop_exact_copies
from perfseries.llm.leaks import drop_leaks
from perfseries.llm.minhash import drop_near_duplicates
from perfseries.llm.quality import held_out, quality_score, train_quality
from perfseries.llm.segmentations import read_model, sample_segmentations
from perfseries.llm.storage import written
from perfseries.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.7."""
    model = train_quality(docs.where(~held_out(4, 2)), read_table(spark, sf_dir, "labels"))
    return docs if model is None else docs.where(quality_score(model) >= 0.7)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return drop_exact_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two random segmentations of each document into vocabulary pieces."""
    return sample_segmentations(docs, read_model())


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("benchmark leaks", keep_unleaked),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

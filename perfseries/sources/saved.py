"""Console responses saved as files: monitoring documents and feeds in one tree.

Each response lies at ``ROOT/SAVE/URLPATH``. SAVE is a folder of its own for
every save, so a path that is fetched often keeps all its copies. URLPATH is the
path of the URL that the response came from, by which feeds link to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _decoded(path: Column) -> Column:
    """A file path as it was named; Spark reports it as a URL, where only `+` stands for itself."""
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_saved_responses(spark: SparkSession, root: str) -> DataFrame:
    """``save, path, content`` of every file under `root`. Files that cannot be read are passed over."""
    root = root.rstrip("/")
    files = spark.read.option("ignoreCorruptFiles", True).text(root, wholetext=True, recursiveFileLookup=True)
    folder = root.split("://")[-1].removeprefix("file:").split("/")[-1]
    # The root's own name, and not its address, marks where a response's path begins.
    inside = F.substring_index(_decoded(F.col("_metadata.file_path")), f"/{folder}/", -1)
    return files.select(F.substring_index(inside, "/", 1).alias("save"),
                        F.substr(inside, F.length(F.substring_index(inside, "/", 1)) + 1).alias("path"), F.col("value").alias("content"))


def saved_documents(responses: DataFrame) -> DataFrame:
    """``doc_id, path, body`` of the saved monitoring documents.

    `doc_id` is the name of the save folder: where copies of a sample differ, the
    one in the folder that sorts last counts.
    """
    return responses.filter(~_is_feed()).select(F.concat("save", "path").alias("doc_id"), "path", F.col("content").alias("body"))


def saved_feeds(responses: DataFrame) -> DataFrame:
    """``feed_id, path, xml`` of the saved feeds."""
    return responses.filter(_is_feed()).select(F.concat("save", "path").alias("feed_id"), "path", F.col("content").alias("xml"))


def _is_feed() -> Column:
    """Feeds are XML, documents JSON."""
    return F.ltrim("content").startswith("<")

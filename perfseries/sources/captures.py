"""Capture files: listing, text scan and tail fingerprints.

`lines` is the common input of every capture operator:
``file string, line string, line_id bigint`` where `line_id` orders the lines
of one file. A scan of real files and a stored table of lines both give it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.model import CAPTURE_NAME_PATTERN

_CAPTURE_NAME = re.compile(CAPTURE_NAME_PATTERN)


def keep_capture_files(lines: DataFrame) -> DataFrame:
    """Only files whose name ends in .nmon or .gz (case-sensitive)."""
    return lines.filter(F.col("file").rlike(CAPTURE_NAME_PATTERN))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_capture_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Expand a mix of files and directories into capture file paths.

    Directories are read one level deep. Missing paths are skipped. Names must
    end in .nmon or .gz. Listing is metadata work on the driver, as for any
    Spark file source.
    """
    found: list[str] = []
    for path in paths:
        fs, jpath = _hadoop_fs(spark, path)
        if not fs.exists(jpath):
            continue
        status = fs.getFileStatus(jpath)
        if status.isDirectory():
            for child in fs.listStatus(jpath):
                if child.isFile() and _CAPTURE_NAME.search(child.getPath().getName()):
                    found.append(child.getPath().toString())
        elif _CAPTURE_NAME.search(jpath.getName()):
            found.append(status.getPath().toString())
    return sorted(set(found))


def read_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """Text lines of the given files; gzip files are decompressed by extension.

    `line_id` orders lines within a file: the split's byte offset, then the
    row's position in its task. It is unique per file, not across files.
    """
    if not files:
        return spark.createDataFrame([], "file string, line string, line_id bigint")
    raw = spark.read.option("lineSep", "\n").text(files)
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") * F.lit(1 << 24) + row_in_task).alias("line_id"),
    )


def scan_captures(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read capture files from any mix of files and directories as `lines`."""
    if isinstance(paths, str):
        paths = [paths]
    return read_lines(spark, list_capture_files(spark, paths))


def scan_gzip_captures(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """The same scan restricted to gzip files."""
    if isinstance(paths, str):
        paths = [paths]
    return read_lines(spark, [p for p in list_capture_files(spark, paths) if p.endswith(".gz")])


def read_tail(uri: str, length: int) -> bytes:
    """The last `length` bytes of a file, read from there on."""
    from pyarrow.fs import FileSystem
    system, path = FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        file.seek(max(file.size() - length, 0))
        return file.read(length)


def read_capture_tails(spark: SparkSession, paths: list[str] | str, tail_bytes: int = 1024) -> DataFrame:
    """``file, length, modified, tail`` for capture files: the last raw bytes
    (still compressed for gzip files).

    `file` is written as in a scan. Spark only lists the files; tasks then read
    the tails in place, on file systems that Arrow opens.
    """
    if isinstance(paths, str):
        paths = [paths]
    files = list_capture_files(spark, paths)
    if not files:
        return spark.createDataFrame([], "file string, length bigint, modified timestamp, tail binary")

    @F.arrow_udf("binary")
    def tail(uris: pa.Array) -> pa.Array:
        return pa.array([read_tail(uri, tail_bytes) for uri in uris.to_pylist()], pa.binary())

    listed = spark.read.format("binaryFile").load(files).select(
        F.col("_metadata.file_path").alias("file"), "length", F.col("modificationTime").alias("modified"))
    return listed.withColumn("tail", tail("file"))


def file_fingerprints(files: DataFrame) -> DataFrame:
    """Checksum of each file's tail: SHA-1 as 40 lower-case hex digits."""
    return files.select("file", F.sha1(F.col("tail")).alias("checksum"))

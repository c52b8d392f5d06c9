"""Session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here is written for. Times are instants and parsing never
# depends on the session zone, but UTC keeps displayed values unambiguous.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lines are partitioned by file once; joins keyed on (file, x) reuse it.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "perfseries",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In local
    mode, when it is unset, a fresh folder is made once per session.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="perfseries-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_made: set[str] = set()
_scope = threading.local()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the checkpoint root, for one run's outputs.

    Whoever writes there first creates it.
    """
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    if getattr(_scope, "open", None) is not None:
        _scope.open.append(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder named by `new_work_dir` in this process, once nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this process")
    _made.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end, the work folders that this thread names within the block."""
    _scope.open = []
    try:
        yield
    finally:
        made, _scope.open = _scope.open, None
        for path in made:
            remove_work_dir(spark, path)


def spread(df, spark: SparkSession | None = None, parts: int = 0, keys: tuple[str, ...] = ()):
    """Spread a narrow input over every core before CPU-heavy parsing.

    A small table is often one Parquet split, so its parsing would run in one
    task. When the frame has fewer partitions than the default parallelism it
    is repartitioned round-robin (a small shuffle, since such an input is
    small); wide inputs are returned unchanged. `df` reads files or a table: of
    a frame that shuffles, counting the partitions would run the shuffle.

    `parts` asks for more partitions than cores, for a large input. Then name
    `keys` that tell its rows apart: round-robin would sort each split first.
    """
    spark = spark or df.sparkSession
    wanted = max(spark.sparkContext.defaultParallelism, parts)
    return df.repartition(wanted, *keys) if df.rdd.getNumPartitions() < wanted else df


@contextmanager
def shuffle_shares(spark: SparkSession, size: int) -> Iterator[None]:
    """Within the block, Spark aims at tasks that read about `size` shuffled bytes at most.

    A smaller size that the session asks for is kept.
    """
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    own, usual = spark.conf.get(key, None), spark.conf.get(key)
    if spark._jsc.getConf().set(key, usual).getSizeAsBytes(key) <= size:
        yield
        return
    spark.conf.set(key, size)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, own)


def gathered(points: DataFrame, parts: int = 0) -> DataFrame:
    """`points` with the rows of one series and time in one partition, ready to be collapsed.

    Picking the newest of several rows sorts them. Without this each task that
    reads a file would first sort all that it reads, for next to no repeats; so
    its memory would grow with the file. The session's number of shuffle partitions
    is fixed, so where the points need more than that, `parts` says how many.
    """
    keys = ("measurement", "host", "name", "ts")
    usual = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.repartition(parts, *keys) if parts > usual else points.repartition(*keys)

"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perfseries.session import new_work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Its real size is then known, so joins with it are chosen well, and what
    made it runs once however often it is used.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at `path` yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)

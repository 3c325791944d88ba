"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage of an iterative job: when an executor is lost,
only the step that was running is computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.session import state_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back."""
    return read_back(df, write_new(df, name))


def write_new(df: DataFrame, name: str) -> str:
    """Write ``df`` into a new shared folder and return that folder."""
    folder = state_folder(df.sparkSession, name) + "/table"
    df.write.parquet(folder)
    return folder


def read_back(like: DataFrame, folder: str) -> DataFrame:
    return like.sparkSession.read.schema(like.schema).parquet(folder)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``write_new`` returned earlier in this job."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

"""Stored tables and small spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stored_table(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] | None = None,
    jdbc_table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A stored table: a Parquet folder, or a JDBC table read in parallel ranges
    of a numeric partition column (``source`` is then the JDBC URL)."""
    if jdbc_table is None:
        df = spark.read.parquet(source)
    else:
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", jdbc_table)
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower_bound)
                .option("upperBound", upper_bound)
                .option("numPartitions", num_partitions)
            )
        df = reader.load()
    return df.select(*columns) if columns else df


def read_sheet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A spreadsheet exported as CSV with a header row, all text unless typed."""
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    return reader.schema(schema).csv(path) if schema else reader.csv(path)


def scan_active_days(spark: SparkSession, path: str) -> DataFrame:
    """One row with ``active_days``: the first data cell of the dashboard sheet."""
    sheet = spark.read.option("header", True).csv(path)
    first = sheet.columns[0]
    return sheet.limit(1).select(F.col(f"`{first}`").try_cast("int").alias("active_days"))

"""Read the landed CRM tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from funnelkit import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table read with its explicit (nested) schema.

    Declaring the schema keeps types stable and lets the Parquet reader prune
    every nested field a query does not use.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of arriving files."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    from funnelkit.sources import fs

    path = table_path(tables_dir, name)
    if fs.exists(spark, path) and not _is_dir(spark, path):
        # A single landed file: watch it through a glob on its folder.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    from funnelkit.sources.fs import _fs

    fsys, p = _fs(spark, path)
    return bool(fsys.getFileStatus(p).isDirectory())


class CrmTables:
    """The landed tables of one data folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def leads(self) -> DataFrame:
        return self.raw("leads")

    @property
    def appointments(self) -> DataFrame:
        return self.raw("appointments")

    @property
    def gross_sales(self) -> DataFrame:
        return self.raw("gross_sales")

    @property
    def pending_quotes(self) -> DataFrame:
        return self.raw("pending_quotes")

    @property
    def payments(self) -> DataFrame:
        return self.raw("payments")

    @property
    def agent_leads(self) -> DataFrame:
        return self.raw("agent_leads")

    @property
    def agent_bookings(self) -> DataFrame:
        return self.raw("agent_bookings")

    @property
    def followup_activity(self) -> DataFrame:
        return self.raw("followup_activity")

    @property
    def roster(self) -> DataFrame:
        return self.raw("roster")

    @property
    def stores(self) -> DataFrame:
        return self.raw("stores")

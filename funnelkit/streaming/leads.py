"""Incremental lead jobs: latest-state ingest and running per-day counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import landing
from funnelkit.session import state_folder
from funnelkit.sources.tables import stream_table
from funnelkit.upkeep.versions import VersionedTable

TYPED_COLUMNS = ("lead_id", "status", "store", "source", "entered_at", "loaded_at", "seq")
TYPED_SCHEMA = (
    "lead_id bigint, status string, store string, source string, entered_at timestamp_ntz, "
    "loaded_at timestamp_ntz, seq bigint"
)
QUARANTINE_SCHEMA = "lead_id bigint, seq bigint, loaded_at timestamp_ntz, raw_created_at string"


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def lead_table(spark: SparkSession, state_dir: str) -> VersionedTable:
    """The stored latest-state lead table."""
    return VersionedTable(spark, os.path.join(state_dir, "leads"), "lead_id")


def latest_records(records: DataFrame) -> DataFrame:
    """Each lead's record with the greatest loaded_at, then seq."""
    typed = landing.type_leads(records).select(*TYPED_COLUMNS)
    row = F.max_by(F.struct(*TYPED_COLUMNS[1:]), F.struct("loaded_at", "seq"))
    return typed.groupBy("lead_id").agg(row.alias("row")).select("lead_id", "row.*")


def ingest_leads(spark: SparkSession, tables_dir: str, state_dir: str, max_files_per_trigger: int | None = None):
    """Bring the stored lead table up to date with what has arrived; returns the finished query.

    Spark's state store keeps every lead's latest record, in RocksDB on the
    executors' disks and saved with the checkpoint.  A micro-batch passes on
    only the leads that it brought records for, and these are upserted into the
    stored table.  A batch that ran before a stop is recognised by its number.
    Records whose entry time does not parse stay in the table (entered_at null)
    and are also copied, with the raw text, to the quarantine.
    """
    table = lead_table(spark, state_dir)

    def store(batch: DataFrame, number: int) -> None:
        table.upsert(batch, order=None, name=f"batch {number}")

    def records() -> DataFrame:
        return stream_table(spark, tables_dir, "leads", max_files_per_trigger)

    def checkpoint(name: str) -> str:
        return os.path.join(state_dir, "checkpoint", name)

    unparsed = landing.unparsed_lead_records(records()).writeStream.format("parquet").trigger(availableNow=True)
    quarantine = unparsed.option("checkpointLocation", checkpoint("quarantine")).start(os.path.join(state_dir, "quarantine"))
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        latest = latest_records(records()).writeStream.outputMode("update").foreachBatch(store).trigger(availableNow=True)
        query = latest.option("checkpointLocation", checkpoint("leads")).start()
    finally:
        spark.conf.set(PROVIDER, before)
    query.awaitTermination()
    quarantine.awaitTermination()
    return query


def latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest-state lead table: per lead the record with greatest loaded_at, then seq."""
    table = lead_table(spark, state_dir)
    return table.read() if table.versions() else spark.createDataFrame([], TYPED_SCHEMA)


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lead records whose entry time did not parse, repeated ones once."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(os.path.join(state_dir, "quarantine")).dropDuplicates(["seq"])


def leads_incremental_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the arriving lead records and return the latest-state table."""
    state_dir = state_folder(spark, "leads-ingest", state_dir)
    ingest_leads(spark, tables_dir, state_dir)
    return latest_state(spark, state_dir)


def daily_counts(latest: DataFrame) -> DataFrame:
    """Distinct leads per entry date and latest source."""
    return (
        latest.where(F.col("entered_at").isNotNull())
        .groupBy(F.to_date("entered_at").alias("day"), "source")
        .agg(F.count(F.lit(1)).alias("leads"))
    )


def leads_per_day_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running distinct lead counts per entry day and source over the lead stream.

    A lead re-fetched with another source moves to it, and records arriving
    months late still count, because the counts are taken over the resolved
    latest state rather than over windows of arrival time.
    """
    state_dir = state_folder(spark, "leads-per-day", state_dir)
    ingest_leads(spark, tables_dir, state_dir)
    return daily_counts(latest_state(spark, state_dir))



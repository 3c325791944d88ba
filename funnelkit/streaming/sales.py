"""Sales totals kept current: every change of a sale takes its old value out and puts its new one in.

The last state of each quote is stored.  A batch of arriving records is compared
with the states of its own quotes only, and what changed becomes signed rows: one
that takes the old value out of its day, store and consultant, one that adds the
new value.  Their sums are added to the stored totals, from which the dashboard's
tables by day, store and consultant follow without reading a sale again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.money import MONEY
from funnelkit.operators import landing
from funnelkit.session import state_folder
from funnelkit.sources.tables import stream_table
from funnelkit.upkeep.versions import VersionedTable

CELL = ("day", "store", "consultant")
STATE_SCHEMA = "quote_id long, loaded_at timestamp_ntz, seq long, day date, store string, consultant string, net_value decimal(18,2), valid boolean"
TOTALS_SCHEMA = "cell string, day date, store string, consultant string, sales long, net_value decimal(18,2)"


def sale_states(records: DataFrame) -> DataFrame:
    """The latest record of each quote: its cell of the totals, its value and whether it is a valid sale."""
    exprs = landing.sale_exprs() | {"loaded_at": F.col("loaded_at")}
    columns = ["quote_id", "loaded_at", "seq", "signed_at", "net_value", *landing.SALES_VALIDITY_COLUMNS]
    flat = landing.latest_flat(records, "quote_id", exprs, columns)
    return flat.select("quote_id", "loaded_at", "seq", F.to_date("signed_at").alias("day"), "store", "consultant", "net_value", landing.is_valid_sale().alias("valid"))


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per cell, how many valid sales and how much value the new states add to the old ones of the same quotes."""
    out = before.join(after, "quote_id", "left_semi").select(*CELL, "valid", (-F.col("net_value")).alias("net_value"), F.lit(-1).alias("sales"))
    into = after.select(*CELL, "valid", "net_value", F.lit(1).alias("sales"))
    return out.unionByName(into).where("valid").groupBy(*CELL).agg(F.sum("sales").alias("sales"), F.sum("net_value").cast(MONEY).alias("net_value"))


def add_sales(states: VersionedTable, totals: VersionedTable, records: DataFrame, name: str) -> None:
    """Bring both stored tables up to date with a batch of landed sale records.

    The two tables change one after the other.  When a job stopped in between,
    running the batch again (it has the same ``name``) compares with the states
    before it, so the totals never take a change twice or miss one.
    """
    last = states.manifest()
    if last["batch"] != name:
        arrived = sale_states(records)
        if last["version"]:
            known = states.find(arrived.select("quote_id")).select("quote_id", F.struct("loaded_at", "seq").alias("known"))
            newer = F.col("known").isNull() | (F.struct("loaded_at", "seq") > F.col("known"))
            arrived = arrived.join(known, "quote_id", "left").where(newer).drop("known")
        states.upsert(arrived, order=None, name=name)
        last = states.manifest()
    spark = records.sparkSession
    before = states.read(last["version"] - 1) if last["version"] > 1 else spark.createDataFrame([], STATE_SCHEMA)
    after = states.read().join(records.select("quote_id").distinct(), "quote_id", "left_semi")
    changes = signed_changes(before, after).withColumn("cell", F.to_json(F.struct(*CELL)))
    if totals.manifest()["version"]:
        stored = totals.find(changes.select("cell")).select("cell", F.col("sales").alias("old_sales"), F.col("net_value").alias("old_value"))
        changes = changes.join(stored, "cell", "left").select(
            "cell", *CELL, (F.col("sales") + F.coalesce("old_sales", F.lit(0))).alias("sales"),
            (F.col("net_value") + F.coalesce("old_value", F.lit(0))).cast(MONEY).alias("net_value"),
        )
    totals.upsert(changes.select("cell", *CELL, "sales", "net_value"), order=None, name=name)


def refresh_sales_totals(spark: SparkSession, tables_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the sale records that have arrived; returns day, store, consultant, sales, net_value."""
    states = VersionedTable(spark, os.path.join(state_dir, "sales"), "quote_id")
    totals = VersionedTable(spark, os.path.join(state_dir, "totals"), "cell")
    stream = stream_table(spark, tables_dir, "gross_sales", max_files_per_trigger).writeStream
    stream = stream.foreachBatch(lambda batch, number: add_sales(states, totals, batch, f"batch {number}"))
    stream.option("checkpointLocation", os.path.join(state_dir, "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    rows = totals.read() if totals.versions() else spark.createDataFrame([], TOTALS_SCHEMA)
    return rows.where("sales > 0").select(*CELL, "sales", "net_value")


def sales_totals_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Valid sales and their net value per signature day, store and consultant, from the arriving records."""
    return refresh_sales_totals(spark, tables_dir, state_folder(spark, "sales-totals", state_dir))

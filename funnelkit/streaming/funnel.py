"""Keep the marketing funnel current as leads, appointments and sales arrive.

Each refresh lands what has arrived on the three streams into restartable
change logs (``batch=<id>`` folders), then recomputes only the funnel rows a
change can touch (found through a stored lead -> contact-key index, so only
the records of those leads are de-duplicated):

* leads with a new record;
* leads whose contact keys meet a key of a new appointment or sale (a new
  visit or sale can become an earlier lead's better match);
* leads whose matched appointment or sale has a new record (it may no longer
  match, for instance with another phone);
* leads whose matched customer (taxvat) has a new sale or lost one to another
  customer (its totals change).

Those rows are recomputed against the complete latest appointments and sales
and upserted by lead_id into the stored funnel, written as a new version
together with the last batch consumed from each log.  A stopped refresh leaves
its half-written version unmarked, so the next run starts again from the last
complete version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import schemas
from funnelkit.functions.phones import clean_phone_list
from funnelkit.operators import landing, matching
from funnelkit.plans.funnel import FUNNEL_LEAD_COLUMNS, MATCH_APPOINTMENT_COLUMNS, MATCH_SALE_COLUMNS, build_funnel
from funnelkit.session import state_folder
from funnelkit.sources import fs
from funnelkit.streaming.landing import land_stream

TABLES = ("leads", "appointments", "gross_sales")
REFRESH_COLUMNS = (
    "lead_id", "category", "match_tier", "appointment_id", "appointment_status", "quote_id", "purchased",
    "customer_total", "days_to_purchase",
)
STATE_COLUMNS = (*REFRESH_COLUMNS, "sale_taxvat")
DONE = "_COMPLETE"


def land_all(spark: SparkSession, tables_dir: str, state_dir: str) -> None:
    """Land whatever has arrived on the three streams into their change logs."""
    queries = [
        land_stream(spark, tables_dir, t, os.path.join(state_dir, "log", t), os.path.join(state_dir, "checkpoint", t))
        for t in TABLES
    ]
    for q in queries:
        q.awaitTermination()


def _log(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """Landed records of a table with the micro-batch that landed them."""
    path = os.path.join(state_dir, "log", table, "records")
    schema = f"{schemas.TABLES[table]}, batch bigint"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _versions(spark: SparkSession, state_dir: str) -> list[int]:
    root = os.path.join(state_dir, "funnel")
    done = []
    for name in fs.list_names(spark, root):
        if name.startswith("version=") and fs.exists(spark, os.path.join(root, name, DONE)):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def _version_path(state_dir: str, version: int) -> str:
    return os.path.join(state_dir, "funnel", f"version={version}")


def _affected_leads(key_index: DataFrame, new_lead_ids: DataFrame, new_appts: DataFrame, new_sales: DataFrame,
                    former_sales: DataFrame, stored: DataFrame) -> DataFrame:
    """lead_ids whose funnel row a new batch can change; ``former_sales`` is the state before it of the new sales."""
    appt_keys = new_appts.select(F.explode(matching.appointment_keys()).alias("k")).select("k.kind", "k.key")
    sale_keys = new_sales.select(F.lit(matching.PHONE).alias("kind"), F.explode(clean_phone_list("phones")).alias("key"))
    touched = appt_keys.unionByName(sale_keys).distinct()
    by_keys = key_index.join(touched, ["kind", "key"], "left_semi").select("lead_id")
    taxvats = new_sales.select("taxvat").union(former_sales.select("taxvat")).toDF("sale_taxvat")
    found = new_lead_ids.unionByName(by_keys)
    for changed, key in ((taxvats, "sale_taxvat"), (new_appts, "appointment_id"), (new_sales, "quote_id")):
        found = found.unionByName(stored.join(changed, key, "left_semi").select("lead_id"))
    return found.distinct()


def refresh_funnel(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """Land new records and bring the stored funnel up to date; returns it.

    Besides the funnel rows, each version keeps the contact-key index of the
    latest leads (lead_id, kind, key), so a refresh only de-duplicates the
    records of new or affected leads.
    """
    land_all(spark, tables_dir, state_dir)
    logs = {t: _log(spark, state_dir, t) for t in TABLES}
    versions = _versions(spark, state_dir)
    previous = versions[-1] if versions else None
    prev_path = _version_path(state_dir, previous) if previous is not None else None
    consumed = (
        {r["table"]: r["batch"] for r in spark.read.parquet(os.path.join(prev_path, "consumed")).collect()}
        if prev_path else {}
    )
    last = {t: logs[t].agg(F.max("batch")).first()[0] for t in TABLES}
    if prev_path and all(last[t] == consumed.get(t) for t in TABLES):
        return spark.read.parquet(os.path.join(prev_path, "rows")).select(*REFRESH_COLUMNS)

    def new(t: str) -> DataFrame:
        seen = consumed.get(t)
        return logs[t] if seen is None else logs[t].where(F.col("batch") > F.lit(seen))

    def latest_leads(ids: DataFrame | None) -> DataFrame:
        records = logs["leads"].drop("batch")
        if ids is not None:
            # Only the records of these leads are de-duplicated.
            records = records.join(ids, "lead_id", "left_semi")
        return landing.leads_latest(records, FUNNEL_LEAD_COLUMNS)

    appts = landing.appointments_flat(logs["appointments"].drop("batch"), MATCH_APPOINTMENT_COLUMNS)
    sales_all = landing.sales_flat(logs["gross_sales"].drop("batch"), [*MATCH_SALE_COLUMNS, *landing.SALES_VALIDITY_COLUMNS])
    valid = landing.valid_sales(sales_all).select(*MATCH_SALE_COLUMNS)

    if prev_path is None:
        leads_now = latest_leads(None)
        key_index = matching.lead_contact_keys(leads_now)
        rows_base = None
    else:
        stored = spark.read.parquet(os.path.join(prev_path, "rows"))
        old_index = spark.read.parquet(os.path.join(prev_path, "keys"))
        new_ids = new("leads").select("lead_id").distinct()
        renewed = latest_leads(new_ids)
        key_index = old_index.join(new_ids, "lead_id", "left_anti").unionByName(matching.lead_contact_keys(renewed))
        new_sales = landing.sales_flat(new("gross_sales").drop("batch"), ["quote_id", "phones", "taxvat"])
        new_appts = landing.appointments_flat(new("appointments").drop("batch"), ["appointment_id", "phones", "email"])
        known_sales = logs["gross_sales"].where(F.col("batch") <= F.lit(consumed.get("gross_sales")))
        known_sales = known_sales.drop("batch").join(new_sales, "quote_id", "left_semi")
        former_sales = landing.sales_flat(known_sales, ["quote_id", "taxvat"])
        affected = _affected_leads(key_index, new_ids, new_appts, new_sales, former_sales, stored)
        leads_now = latest_leads(affected)
        rows_base = stored.join(affected, "lead_id", "left_anti")

    fresh = build_funnel(leads_now, appts, valid, with_taxvat=True).select(*STATE_COLUMNS)
    rows = fresh if rows_base is None else rows_base.unionByName(fresh)

    version = 0 if previous is None else previous + 1
    path = _version_path(state_dir, version)
    rows.write.mode("overwrite").parquet(os.path.join(path, "rows"))
    key_index.write.mode("overwrite").parquet(os.path.join(path, "keys"))
    marks = spark.createDataFrame([(t, last[t]) for t in TABLES], "table string, batch bigint")
    marks.write.mode("overwrite").parquet(os.path.join(path, "consumed"))
    fs.touch(spark, os.path.join(path, DONE))
    return spark.read.parquet(os.path.join(path, "rows")).select(*REFRESH_COLUMNS)


def current_funnel(spark: SparkSession, state_dir: str) -> DataFrame:
    """The last complete stored funnel version."""
    versions = _versions(spark, state_dir)
    if not versions:
        raise ValueError(f"no funnel version under {state_dir}")
    return spark.read.parquet(os.path.join(_version_path(state_dir, versions[-1]), "rows")).select(*REFRESH_COLUMNS)


def funnel_incremental_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state_dir = state_folder(spark, "funnel-refresh", state_dir)
    return refresh_funnel(spark, tables_dir, state_dir)

"""Lead dashboard tables.

All tables start from the latest-state leads (one row per lead_id), so a
distinct lead count is a plain row count there: no extra distinct shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import rules
from funnelkit.functions.money import percent
from funnelkit.operators.pivots import complete_grid
from funnelkit.plans.data import CrmData
from funnelkit.plans.funnel import with_category
from funnelkit.session import materialize
from funnelkit.sources import sinks

PAID_SOURCE_COLUMNS = (
    ("Facebook Leads", "facebook_leads"),
    ("Facebook Postlink", "facebook_postlink"),
    ("Google Pesquisa", "google_pesquisa"),
)
ORGANIC_SOURCE_COLUMNS = (
    ("Instagram", "instagram"),
    ("Facebook", "facebook"),
    ("CRM Bônus", "crm_bonus"),
    ("Acesso Direto ao Site", "acesso_direto_ao_site"),
)
DASHBOARD_COLUMNS = ("lead_id", "store", "source", "status", "entered_at", "utm_content", "message")


def leads_by_dimension(leads: DataFrame) -> DataFrame:
    """Leads by entry day, store, source and status (null values left out)."""
    dims = F.array(
        F.struct(F.lit("day").alias("dimension"), F.date_format(F.to_date("entered_at"), "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("store").alias("dimension"), F.col("store").alias("value")),
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
        F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
    )
    return (
        leads.select(F.explode(dims).alias("d"))
        .where(F.col("d.value").isNotNull())
        .groupBy("d.dimension", "d.value")
        .agg(F.count(F.lit(1)).alias("leads"))
    )


def lead_conversion_by_store_source(leads: DataFrame, group: str = "paid") -> DataFrame:
    """Per store and source of one source group: leads and percent converted."""
    sources = {"paid": rules.PAID_SOURCES, "organic": rules.ORGANIC_SOURCES}[group]
    return (
        leads.where(F.col("source").isin(*sources) & F.col("store").isNotNull())
        .groupBy("store", "source")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            percent(F.count_if(F.col("status") == F.lit(rules.CONVERTED_STATUS)), F.count(F.lit(1))).alias("converted_pct"),
        )
    )


def ads_leads_by_month(leads: DataFrame) -> DataFrame:
    """Monthly leads from Google search and Facebook lead ads."""
    google = F.col("source") == F.lit(rules.GOOGLE_ADS_SOURCE)
    facebook = F.col("source") == F.lit(rules.FACEBOOK_ADS_SOURCE)
    return (
        leads.where(F.col("entered_at").isNotNull() & (google | facebook))
        .groupBy(F.month("entered_at").alias("month"))
        .agg(F.count_if(google).alias("google"), F.count_if(facebook).alias("facebook"))
        .withColumn("ads_total", F.col("google") + F.col("facebook"))
    )


def sources_by_store(leads: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Store x source distinct leads, for (source, column name) pairs; empty cells stay null."""
    values = [s for s, _ in columns]
    wide = (
        leads.where(F.col("source").isin(*values) & F.col("store").isNotNull())
        .groupBy("store")
        .pivot("source", values)
        .agg(F.count(F.lit(1)))
    )
    return wide.select(
        "store",
        *[F.when(F.col(f"`{s}`") > 0, F.col(f"`{s}`")).cast("bigint").alias(c) for s, c in columns],
    )


def paid_sources_by_store(leads: DataFrame) -> DataFrame:
    """Store x paid source distinct leads; empty cells stay null."""
    return sources_by_store(leads, PAID_SOURCE_COLUMNS)


def leads_by_day_store(leads: DataFrame) -> DataFrame:
    """Leads per entry day and store, observed pairs only."""
    dated = leads.where(F.col("entered_at").isNotNull() & F.col("store").isNotNull())
    return dated.groupBy(F.to_date("entered_at").alias("day"), "store").agg(F.count(F.lit(1)).alias("leads"))


def daily_category_grid(leads_with_category: DataFrame) -> DataFrame:
    """Leads for every observed entry day x observed category, zeros included."""
    counts = (
        leads_with_category.where(F.col("entered_at").isNotNull())
        .groupBy(F.to_date("entered_at").alias("day"), "category")
        .agg(F.count(F.lit(1)).alias("leads"))
    )
    return complete_grid(counts, ["day"], "category", {"leads": F.lit(0).cast("bigint")})


def header_counts(df: DataFrame, report: str, store: str, day) -> DataFrame:
    """Rows, distinct stores, distinct days and rows per day of one report."""
    return df.agg(
        F.lit(report).alias("report"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(store)).alias("stores"),
        F.count_distinct(day).alias("days"),
    ).withColumn("rows_per_day", F.try_divide(F.col("rows").cast("double"), F.col("days").cast("double")))


def dashboard_header_counts(data: CrmData) -> DataFrame:
    """Header figures for the lead, appointment and sales dashboards."""
    return (
        header_counts(data.leads_latest(["lead_id", "store", "entered_at"]), "leads", "store", F.to_date("entered_at"))
        .unionByName(header_counts(data.appointments_flat(["appointment_id", "store", "starts_at"]), "appointments",
                                   "store", F.to_date("starts_at")))
        .unionByName(header_counts(data.sales_flat(["quote_id", "store", "signed_at"]), "sales", "store",
                                   F.to_date("signed_at")))
    )


def recent_leads(leads: DataFrame, as_of: dt.datetime, days: int | None) -> DataFrame:
    """Leads that entered within the last ``days`` days before ``as_of`` (all when 0)."""
    kept = leads
    if days:
        kept = leads.where(F.col("entered_at") >= F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz"))
    return kept.select("lead_id", "store", "source", "status", "entered_at")


def leads_export_rows(leads_with_category: DataFrame) -> DataFrame:
    """The columns of the categorised lead export."""
    return leads_with_category.select(
        "lead_id", "name", "email", "phone", "store", "source", "status", "entered_at", "category"
    )


def leads_day_store_pivot(leads: DataFrame) -> DataFrame:
    """Entry day x store distinct leads, one column per observed store.

    Store names that differ only in case stay apart: Spark would take their
    columns for one, so the later ones get a number.
    """
    dated = leads.where(F.col("entered_at").isNotNull() & F.col("store").isNotNull())
    stores = [r["store"] for r in dated.select("store").distinct().orderBy("store").collect()]
    names, taken = [], {"day"}
    for store in stores:
        name, number = store, 2
        while name.lower() in taken:
            name, number = f"{store} ({number})", number + 1
        taken.add(name.lower())
        names.append(name)
    counts = dated.groupBy(F.to_date("entered_at").alias("day")).pivot("store", stores).agg(F.count(F.lit(1)))
    return counts.toDF("day", *names).orderBy("day")


def _stack(section: str, df: DataFrame, key_cols, metrics) -> DataFrame:
    key = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    return df.select(
        F.lit(section).alias("section"),
        key.alias("key"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
    ).select("section", "key", "m.metric", "m.value")


def leads_dashboard_tables(leads: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """All lead dashboard tables over one shared, materialised input, stacked
    as (section, key, metric, value).

    With ``start`` or ``end`` only leads that entered from then, or up to and
    including then, count; those without an entry time are left out.
    """
    day = F.to_date("entered_at")
    if start:
        leads = leads.where(day >= F.lit(start))
    if end:
        leads = leads.where(day <= F.lit(end))
    narrow = [c for c in DASHBOARD_COLUMNS if c not in ("utm_content", "message")]
    shared = materialize(with_category(leads).select(*narrow, "category"))
    parts = [
        _stack("header", header_counts(shared, "leads", "store", day), ["report"], ["rows", "stores", "days", "rows_per_day"]),
        _stack("leads_by_dimension", leads_by_dimension(shared), ["dimension", "value"], ["leads"]),
        _stack("conversion_paid", lead_conversion_by_store_source(shared, "paid"), ["store", "source"], ["leads", "converted_pct"]),
        _stack("conversion_organic", lead_conversion_by_store_source(shared, "organic"), ["store", "source"], ["leads", "converted_pct"]),
        _stack("ads_by_month", ads_leads_by_month(shared), ["month"], ["google", "facebook", "ads_total"]),
        _stack("paid_sources_by_store", paid_sources_by_store(shared), ["store"], [c for _, c in PAID_SOURCE_COLUMNS]),
        _stack("organic_sources_by_store", sources_by_store(shared, ORGANIC_SOURCE_COLUMNS), ["store"], [c for _, c in ORGANIC_SOURCE_COLUMNS]),
        _stack("leads_by_day_store", leads_by_day_store(shared), ["day", "store"], ["leads"]),
        _stack("daily_category_grid", daily_category_grid(shared), ["day", "category"], ["leads"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
DEFAULT_RECENT_DAYS = 30


def leads_by_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct leads by entry day, store, source and status."""
    return leads_by_dimension(CrmData(spark, tables_dir).leads_latest(["lead_id", "entered_at", "store", "source", "status"]))


def lead_conversion_job(spark: SparkSession, tables_dir: str, group: str = "paid") -> DataFrame:
    """Leads and percent converted per store and source of a source group."""
    return lead_conversion_by_store_source(
        CrmData(spark, tables_dir).leads_latest(["lead_id", "store", "source", "status"]), group
    )


def ads_leads_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly Google search and Facebook lead-ad counts."""
    return ads_leads_by_month(CrmData(spark, tables_dir).leads_latest(["lead_id", "entered_at", "source"]))


def paid_sources_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store x paid-source distinct leads, empty cells null."""
    return paid_sources_by_store(CrmData(spark, tables_dir).leads_latest(["lead_id", "store", "source"]))


def daily_category_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads for every observed day x category, zeros included."""
    leads = CrmData(spark, tables_dir).leads_latest(["lead_id", "entered_at", "utm_content", "message", "source"])
    return daily_category_grid(with_category(leads))


def dashboard_header_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header figures of the lead, appointment and sales dashboards."""
    return dashboard_header_counts(CrmData(spark, tables_dir))


def recent_leads_job(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int | None = DEFAULT_RECENT_DAYS
) -> DataFrame:
    """Leads that entered within ``days`` days before ``as_of``."""
    return recent_leads(
        CrmData(spark, tables_dir).leads_latest(["lead_id", "store", "source", "status", "entered_at"]), as_of, days
    )


def leads_csv_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Categorised leads; written as UTF-8 CSV with a header to ``path`` when given."""
    rows = leads_export_rows(with_category(CrmData(spark, tables_dir).leads_latest()))
    if path:
        sinks.write_csv(rows, path)
    return rows


def leads_day_store_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry day x store distinct leads, one column per store."""
    return leads_day_store_pivot(CrmData(spark, tables_dir).leads_latest(["lead_id", "entered_at", "store"]))


def leads_dashboard(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """All lead dashboard tables for a period (by default all days) over one shared input, stacked."""
    return leads_dashboard_tables(CrmData(spark, tables_dir).leads_latest(DASHBOARD_COLUMNS), start, end)


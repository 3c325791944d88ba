"""The marketing funnel: one row per lead with its category, agenda outcome
and purchase, and the summaries built on it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import rules
from funnelkit.functions.dates import whole_days_between
from funnelkit.functions.money import MONEY, percent
from funnelkit.functions.phones import clean_phone, email_key, has_area_code
from funnelkit.functions.text import categorize_lead
from funnelkit.operators import matching
from funnelkit.operators.pivots import complete_grid
from funnelkit.operators.tables import exclude_stores
from funnelkit.plans.data import CrmData

FUNNEL_COLUMNS = (
    "lead_id", "email", "clean_phone", "store", "source", "category", "entered_at", "entry_month",
    "match_tier", "appointment_id", "appointment_date", "appointment_procedure", "appointment_status",
    "appointment_store", "quote_id", "sale_store", "sale_date", "first_quote", "customer_total",
    "number_of_quotes", "purchased", "days_to_purchase",
)


# ------------------------------------------------------------ lead columns


def lead_phone_keys(leads: DataFrame) -> DataFrame:
    """Each lead's digits-only phone key and exact e-mail key."""
    phone = clean_phone("phone")
    return leads.select(
        "lead_id",
        F.col("phone").alias("raw_phone"),
        phone.alias("clean_phone"),
        has_area_code(phone).alias("has_area_code"),
        email_key("email").alias("email_key"),
    )


def with_category(leads: DataFrame) -> DataFrame:
    """Leads with their treatment category added."""
    return leads.withColumn("category", categorize_lead(F.col("utm_content"), F.col("message"), F.col("source")))


def lead_categories(leads: DataFrame) -> DataFrame:
    """Each lead's treatment category."""
    return with_category(leads).select("lead_id", "category")


# ------------------------------------------------------------- the funnel


def build_funnel(
    leads: DataFrame, appts: DataFrame, valid_sales: DataFrame, with_taxvat: bool = False, state: str | None = None
) -> DataFrame:
    """One row per lead: category, agenda outcome, first sale and purchase lag.

    ``leads`` is one row per lead_id, ``appts`` one row per appointment and
    ``valid_sales`` the valid sales, one row per quote.  Leads without a
    ``category`` column get it from their ad content, message and source.
    ``with_taxvat`` adds the matched sale's customer as ``sale_taxvat``.
    ``state`` names a column that tells several states of a lead apart; each gets
    its own row, and all of them are matched in one pass.
    """
    ids = ["lead_id", *([state] if state else [])]
    rows = leads if "category" in leads.columns else with_category(leads)
    narrow = rows.select(*ids, "email", "phone", "store", "source", "entered_at", "entry_month", "category")
    matched = matching.with_matches(narrow, appts, valid_sales, ids)
    sale = F.col("sale")
    return matched.select(
        *ids,
        email_key("email").alias("email"),
        clean_phone("phone").alias("clean_phone"),
        "store",
        "source",
        "category",
        "entered_at",
        F.col("entry_month"),
        *matching.agenda_columns(F.col("visit")),
        *matching.sale_columns(sale),
        whole_days_between(F.col("entered_at"), sale["sale_date"]).alias("days_to_purchase"),
        *([sale["taxvat"].alias("sale_taxvat")] if with_taxvat else []),
    )


FUNNEL_LEAD_COLUMNS = ("lead_id", "email", "phone", "store", "source", "entered_at", "entry_month", "category")
MATCH_APPOINTMENT_COLUMNS = ("appointment_id", "seq", "starts_at", "procedure", "status", "store", "phones", "email")
MATCH_SALE_COLUMNS = ("quote_id", "seq", "store", "signed_at", "net_value", "taxvat", "phones")


def funnel_from(data: CrmData, excluded_stores: Sequence[str] = ()) -> DataFrame:
    """The funnel from typed tables, reading only the columns it needs."""
    leads = exclude_stores(data.leads_latest(FUNNEL_LEAD_COLUMNS), excluded_stores)
    return build_funnel(
        leads,
        data.appointments_flat(MATCH_APPOINTMENT_COLUMNS),
        data.valid_sales(MATCH_SALE_COLUMNS),
    )


def marketing_funnel(
    spark: SparkSession,
    tables_dir: str,
    excluded_stores: Sequence[str] = (),
    path: str | None = None,
    snapshot_date: dt.date | None = None,
) -> DataFrame:
    """The marketing funnel over a folder of landed tables.

    ``excluded_stores`` (for example ``rules.EXCLUDED_LEAD_STORES``) drops the
    leads of those stores first; leads without a store are kept.  With
    ``path`` and ``snapshot_date`` the rows are also written under
    ``snapshot_date=<date>``; a rerun for the same date replaces only that
    partition.
    """
    result = funnel_from(CrmData(spark, tables_dir), excluded_stores)
    if path is not None:
        if snapshot_date is None:
            raise ValueError("a snapshot_date is needed to write the funnel")
        write_funnel_snapshot(result, path, snapshot_date)
    return result


def write_funnel_snapshot(funnel: DataFrame, path: str, snapshot_date: dt.date) -> None:
    """Write the funnel under ``snapshot_date=<date>``; a rerun replaces only that partition."""
    (
        funnel.withColumn("snapshot_date", F.lit(snapshot_date))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def export_snapshot(funnel: DataFrame, as_of: dt.date) -> DataFrame:
    """The funnel rows stamped with the day before the run date."""
    return funnel.select(
        "lead_id", "category", "appointment_status", "purchased", "customer_total",
        F.date_sub(F.lit(as_of), 1).alias("snapshot_date"),
    )


def write_export_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write stamped rows partitioned by snapshot_date, replacing only those partitions."""
    snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path)


def funnel_snapshot_export(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, path: str | None = None) -> DataFrame:
    """A dated funnel snapshot; written partitioned when a path is given."""
    as_of = as_of or dt.date(2025, 1, 1)
    snapshot = export_snapshot(marketing_funnel(spark, tables_dir), as_of)
    if path:
        write_export_snapshot(snapshot, path)
    return snapshot


# -------------------------------------------------------------- summaries


def summarize_funnel(funnel: DataFrame) -> DataFrame:
    """Headline numbers: leads, stage counts and shares, buyers, revenue."""
    leads = F.count(F.lit(1))
    counts = funnel.agg(
        leads.alias("leads"),
        F.count_if(F.col("appointment_status") == F.lit(rules.NOT_IN_AGENDA)).alias("not_found"),
        F.count_if(F.col("match_tier") == 1).alias("other_status"),
        F.count_if(F.col("match_tier") == 0).alias("attended"),
        F.count_if(F.col("purchased")).alias("buyers"),
        F.coalesce(F.sum(F.when(F.col("purchased"), F.col("first_quote"))), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
    )
    cols = ["not_found", "other_status", "attended", "buyers"]
    out = ["leads"]
    for c in cols:
        out += [c, percent(F.col(c), F.col("leads")).alias(f"{c}_pct")]
    return counts.select(*out, "revenue")


def _blank_text(funnel: DataFrame, cols) -> DataFrame:
    return funnel.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c) for c in funnel.columns])


def funnel_crosstab(funnel: DataFrame) -> DataFrame:
    """Leads by category or source against store or agenda status, full grids.

    Each grid is observed row values x observed column values; counts come
    from one aggregate over the funnel and the grid fills empty cells with 0.
    """
    text = ["category", "source", "store", "appointment_status"]
    f = _blank_text(funnel, text).select(*text)
    # One long aggregate for all four (row, column) pairs.
    pairs = [(r, c) for r in ("category", "source") for c in ("store", "appointment_status")]
    long = f.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(r).alias("rows_by"), F.col(r).alias("row_value"), F.lit(c).alias("cols_by"), F.col(c).alias("col_value"))
                for r, c in pairs
            ])
        ).alias("p")
    ).select("p.*")
    counts = long.groupBy("rows_by", "row_value", "cols_by", "col_value").agg(F.count(F.lit(1)).alias("leads"))
    grid = complete_grid(
        counts, ["row_value"], "col_value", {"leads": F.lit(0).cast("bigint")}, group_keys=["rows_by", "cols_by"]
    )
    return grid.select("rows_by", "row_value", "cols_by", "col_value", "leads")


def funnel_buyers_by(funnel: DataFrame) -> DataFrame:
    """Buyers and first-quote revenue by lead category and by lead source."""
    f = _blank_text(funnel, ["category", "source"]).where(F.col("purchased"))
    long = f.select(
        F.explode(F.array(
            F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
            F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
        )).alias("d"),
        "first_quote",
    )
    return long.groupBy("d.dimension", "d.value").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("first_quote").cast(MONEY).alias("revenue")
    )


def funnel_buyer_split(funnel: DataFrame) -> DataFrame:
    """Per category or source: leads and customer totals of buyers and non-buyers."""
    f = _blank_text(funnel, ["category", "source"])
    long = f.select(
        F.explode(F.array(
            F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
            F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
        )).alias("d"),
        "purchased",
        "customer_total",
    )
    return long.groupBy("d.dimension", "d.value", "purchased").agg(
        F.count(F.lit(1)).alias("leads"),
        F.coalesce(F.sum("customer_total"), F.lit(0)).cast(MONEY).alias("customer_total"),
    )


# ---------------------------------------------------------------- jobs


def lead_phone_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest lead's phone key and exact e-mail key."""
    return lead_phone_keys(CrmData(spark, tables_dir).leads_latest(["lead_id", "phone", "email"]))


def lead_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest lead's treatment category."""
    return lead_categories(CrmData(spark, tables_dir).leads_latest(["lead_id", "utm_content", "message", "source"]))


def lead_attended_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's first attended funnel evaluation reached by phone or e-mail."""
    data = CrmData(spark, tables_dir)
    return matching.match_attended(data.leads_latest(["lead_id", "phone", "email"]), data.appointments_flat(MATCH_APPOINTMENT_COLUMNS))


def lead_other_status_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For leads without an attended visit, the first other-status funnel evaluation."""
    data = CrmData(spark, tables_dir)
    return matching.match_other_status(data.leads_latest(["lead_id", "phone", "email"]), data.appointments_flat(MATCH_APPOINTMENT_COLUMNS))


def lead_agenda_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's agenda outcome: attended, other status, or not in the agenda."""
    data = CrmData(spark, tables_dir)
    return matching.match_agenda(data.leads_latest(["lead_id", "phone", "email"]), data.appointments_flat(MATCH_APPOINTMENT_COLUMNS))


def lead_exact_phone_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's first five-type evaluation with an equal phone or e-mail, and its flags."""
    data = CrmData(spark, tables_dir)
    return matching.match_exact_phone(
        data.leads_latest(["lead_id", "phone", "email"]),
        data.appointments_flat(["appointment_id", "seq", "status", "procedure", "phones", "email"]),
    )


def lead_purchase_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's first valid sale by phone, with the customer's totals."""
    data = CrmData(spark, tables_dir)
    return matching.match_purchases(data.leads_latest(["lead_id", "phone", "email"]), data.valid_sales(MATCH_SALE_COLUMNS))


def unmatched_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads found in neither appointment pass, for call-centre follow-up."""
    data = CrmData(spark, tables_dir)
    return matching.unmatched_leads(
        data.leads_latest(["lead_id", "name", "email", "phone", "store", "source", "entered_at"]),
        data.appointments_flat(MATCH_APPOINTMENT_COLUMNS),
    )


def funnel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline funnel counts, shares and first-quote revenue."""
    return summarize_funnel(marketing_funnel(spark, tables_dir))


def funnel_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel leads by category or source against store or agenda status, full grids."""
    return funnel_crosstab(marketing_funnel(spark, tables_dir))


def funnel_buyers_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers and first-quote revenue by category and by source."""
    return funnel_buyers_by(marketing_funnel(spark, tables_dir))


def funnel_buyer_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and customer totals of buyers and non-buyers per category or source."""
    return funnel_buyer_split(marketing_funnel(spark, tables_dir))

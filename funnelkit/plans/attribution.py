"""Sales credited to leads: one lead per sale, so that revenue never counts twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.money import MONEY
from funnelkit.functions.phones import clean_phone, clean_phone_list
from funnelkit.operators.matching import attach
from funnelkit.plans.data import CrmData
from funnelkit.plans.funnel import funnel_from, with_category


def attribute_sales(sales: DataFrame, leads: DataFrame) -> DataFrame:
    """Each sale with the earliest lead that has one of its phones.

    The leads of a phone are reduced to their number and the earliest one
    before the join, so a phone that thousands share stays a single row.
    """
    order = F.struct(F.col("entered_at").isNull().alias("undated"), "entered_at", "lead_id", "source", "category", F.col("store").alias("lead_store"))
    keyed = with_category(leads).withColumn("key", clean_phone("phone")).where("key <> ''")
    per_phone = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("lead"))
    phones = sales.select("quote_id", F.explode(F.array_distinct(clean_phone_list("phones"))).alias("key"))
    # A lead has one phone, so the leads of a sale's phones are different ones.
    matched = attach(phones, per_phone, ["key"], "inner").groupBy("quote_id").agg(F.sum("n").alias("n"), F.min("lead").alias("lead"))
    return sales.select("quote_id", "signed_at", "net_value").join(matched, "quote_id", "left").select(
        "quote_id", "signed_at", "net_value", F.coalesce("n", F.lit(0)).cast("bigint").alias("matching_leads"),
        "lead.lead_id", "lead.entered_at", "lead.source", "lead.category", "lead.lead_store",
        (F.trunc("signed_at", "month") == F.trunc("lead.entered_at", "month")).alias("same_month"),
    )


def sale_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid sale credited to at most one lead."""
    data = CrmData(spark, tables_dir)
    leads = data.leads_latest(["lead_id", "phone", "entered_at", "source", "store", "utm_content", "message"])
    return attribute_sales(data.valid_sales(["quote_id", "signed_at", "net_value", "phones"]), leads)


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def monthly_funnel(funnel: DataFrame, credited: DataFrame) -> DataFrame:
    """Funnel leads per entry month, source, category and store, with the revenue credited to them."""
    in_month = F.coalesce("same_month", F.lit(False))
    per_lead = credited.where("lead_id is not null").groupBy("lead_id").agg(
        F.sum(F.when(in_month, F.col("net_value"))).alias("month"), F.sum(F.when(~in_month, F.col("net_value"))).alias("other"), F.lit(True).alias("buyer")
    )
    rows = funnel.select("lead_id", F.trunc("entered_at", "month").alias("entry_month"), "source", "category", "store", "match_tier")
    return (
        rows.join(per_lead, "lead_id", "left")
        .groupBy("entry_month", "source", "category", "store")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(F.col("match_tier").isNull()).alias("not_found"),
            F.count_if(F.col("match_tier") == 1).alias("other_status"),
            F.count_if(F.col("match_tier") == 0).alias("attended"),
            F.count("buyer").alias("buyers"),
            _total("month").alias("month_revenue"),
            _total("other").alias("other_revenue"),
        )
        .withColumn("revenue", (F.col("month_revenue") + F.col("other_revenue")).cast(MONEY))
    )


def monthly_sales_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, agenda outcomes, buyers and revenue by entry month, source, category and store."""
    return monthly_funnel(funnel_from(CrmData(spark, tables_dir)), sale_attribution(spark, tables_dir))


def search_sales(
    data: CrmData,
    lead_id: int | None = None,
    store: str | None = None,
    status: str | None = None,
    seller: str | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Sales that meet every filter given; a null value meets none.

    ``lead_id`` keeps the sales with that lead's phone; the dates are those of
    the signature, both included.
    """
    columns = ["quote_id", "store", "status", "consultant", "signed_at", "net_value", "customer_name", "first_item"]
    sales = data.sales_flat([*columns, "phones"])
    for column, value in (("store", store), ("status", status), ("consultant", seller)):
        if value is not None:
            sales = sales.where(F.col(column) == F.lit(value))
    if date_from is not None:
        sales = sales.where(F.col("signed_at").cast("date") >= F.lit(date_from))
    if date_to is not None:
        sales = sales.where(F.col("signed_at").cast("date") <= F.lit(date_to))
    if lead_id is not None:
        lead = data.leads_latest(["lead_id", "phone"]).where(F.col("lead_id") == F.lit(lead_id))
        phone = lead.select(clean_phone("phone").alias("key")).where("key <> ''")
        quotes = sales.select("quote_id", F.explode(clean_phone_list("phones")).alias("key")).join(phone, "key").select("quote_id")
        sales = sales.join(quotes, "quote_id", "left_semi")
    return sales.select(*columns)


def sales_search(spark: SparkSession, tables_dir: str, status: str | None = "completed", seller: str | None = "BKO VENDAS", **filters) -> DataFrame:
    """Sales by lead, store, status, seller and signature dates; by default the back office's completed ones."""
    return search_sales(CrmData(spark, tables_dir), status=status, seller=seller, **filters)


def status_history(raw_leads: DataFrame) -> DataFrame:
    """The unbroken runs of equal status of every lead, from its repeated fetches.

    A null status is a value of its own; copies of a record (equal ``seq``) count once.
    """
    records = raw_leads.select("lead_id", F.col("status.label").alias("status"), "loaded_at", "seq").dropDuplicates(["seq"])
    order = Window.partitionBy("lead_id").orderBy("loaded_at", "seq")
    before = records.withColumn("version", F.row_number().over(order)).withColumn("last", F.lag("status").over(order))
    runs = before.where((F.col("version") == 1) | ~F.col("status").eqNullSafe(F.col("last")))
    return runs.select(
        "lead_id",
        F.row_number().over(order).cast("bigint").alias("version"),
        "status",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(order).alias("valid_to"),
        F.lead("seq").over(order).isNull().alias("is_current"),
    )


def lead_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's status over time."""
    return status_history(CrmData(spark, tables_dir).raw.leads)

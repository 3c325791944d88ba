"""Reports as staff read them in a spreadsheet: headers and labels in Portuguese, amounts and days as text."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.dates import month_bounds
from funnelkit.functions.money import format_brl, format_count_share
from funnelkit.functions.text import presence_label
from funnelkit.operators import tables
from funnelkit.operators.metrics import rank_report
from funnelkit.plans.data import CrmData
from funnelkit.plans.funnel import marketing_funnel

FUNNEL_HEADERS = {
    "lead_id": "ID do lead", "clean_phone": "Telefone", "email": "Email", "store": "Unidade", "source": "Fonte", "category": "Categoria",
    "entered_at": "Dia da entrada", "appointment_status": "Status da agenda", "appointment_date": "Dia do agendamento",
    "purchased": "Comprou", "sale_date": "Dia da compra", "first_quote": "Primeiro orçamento", "customer_total": "Total do cliente",
}
FUNNEL_SHEET = ", ".join(f"`{header}` {'bigint' if column == 'lead_id' else 'string'}" for column, header in FUNNEL_HEADERS.items())


def funnel_sheet(funnel: DataFrame, only: Sequence[str] = ()) -> DataFrame:
    """Funnel rows as a spreadsheet; ``only`` names flags (such as ``purchased``) that must be true.

    Days are ``dd-MM-yyyy`` and amounts ``R$ 1.234,56``.  A lead without phone,
    visit or purchase says so; other missing values stay empty.
    """
    rows = tables.filter_by_flags(funnel, only)
    rows = rows.withColumns({c: tables.format_day(F.col(c)) for c in ("entered_at", "appointment_date", "sale_date")})
    rows = rows.withColumns({c: format_brl(F.col(c)) for c in ("first_quote", "customer_total")})
    rows = rows.withColumns({"purchased": presence_label(F.col("purchased")), "clean_phone": F.nullif("clean_phone", F.lit(""))})
    labels = {
        "clean_phone": tables.NO_PHONE_LABEL, "appointment_status": tables.NO_APPOINTMENT_LABEL,
        "sale_date": tables.NO_PURCHASE_LABEL, "first_quote": tables.NO_PURCHASE_LABEL,
    }
    return tables.conform_columns(tables.rename_columns(tables.fill_defaults(rows, labels), FUNNEL_HEADERS), FUNNEL_SHEET)


def funnel_sheet_job(spark: SparkSession, tables_dir: str, only: Sequence[str] = ()) -> DataFrame:
    """The marketing funnel as a spreadsheet."""
    return funnel_sheet(marketing_funnel(spark, tables_dir), only)


def seller_month(valid: DataFrame, day: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """Valid sales of the month around ``day`` by seller, highest value first.

    consultant, sales, net_value, value (as ``R$ 1.234,56``), share (the sales
    and their percentage of all, as ``12 (3.4%)``), and the report's period.
    """
    first, last = month_bounds(F.lit(day))
    month = valid.where(F.to_date("signed_at").between(first, last) & F.col("consultant").isNotNull())
    sellers = tables.count_and_sum_by(month, "consultant", ["net_value"])
    total = tables.filtered_count(month).scalar()
    share = F.col("count") * F.lit(100.0) / total
    report = sellers.select(
        "consultant", F.col("count").alias("sales"), F.col("net_value").cast("decimal(18,2)").alias("net_value"),
        format_brl(F.col("net_value")).alias("value"), format_count_share(F.col("count"), share).alias("share"),
    )
    start = day.replace(day=1)
    end = (start + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    return rank_report(tables.stamp_report_period(report, start, end, loaded_at), "net_value", "consultant")


def seller_month_report(
    spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2024, 7, 1), loaded_at: dt.datetime = dt.datetime(2025, 1, 1)
) -> DataFrame:
    """Sales, value and share of each seller in the month around a day."""
    return seller_month(CrmData(spark, tables_dir).valid_sales(["signed_at", "consultant", "net_value"]), day, loaded_at)

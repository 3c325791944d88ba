"""Staff scorecards for the customer operations centre.

CRM user names and roster names differ in case, accents and spacing, so both
sides are normalised before any join.  Activity and roster tables are small
dimension-sized inputs; adaptive execution broadcasts them after measuring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import rules
from funnelkit.functions.money import MONEY
from funnelkit.functions.text import normalize_name
from funnelkit.operators.appointments import in_cohort
from funnelkit.operators.metrics import section_totals
from funnelkit.plans.data import CrmData

DEFAULT_DAY = dt.date(2024, 7, 1)
DEFAULT_PERIOD = (dt.date(2024, 7, 1), dt.date(2024, 7, 31))

AGENT_NUMBERS = ("shift_number", "leads_pulled", "unique_leads", "bookings_by_lead", "bookings_in_agenda")
SECTIONS = (rules.SHIFT_MORNING, rules.SHIFT_AFTERNOON, rules.ALL_SHIFTS_SECTION)


def roster_sheet(roster: DataFrame, sheet: str) -> DataFrame:
    """One sheet of the cleaned roster as (name, store, shift, size)."""
    return roster.where(F.col("sheet") == F.lit(sheet)).select(
        F.col("person").alias("name"), "store", "shift", "size"
    )


def agents_on_roster(activity: DataFrame, roster: DataFrame) -> DataFrame:
    """Activity rows of rostered agents with their store, shift and size.

    A person on both shifts appears once per roster row.
    """
    agents = roster_sheet(roster, rules.AGENT_SHEET)
    return activity.join(agents, activity["agent"] == agents["name"]).drop("name")


def bookings_in_agenda(appts: DataFrame, day: dt.date) -> DataFrame:
    """Distinct agent-credited appointments first booked on ``day``, per normalised booker."""
    return (
        appts.where(in_cohort("agent_credited") & (F.to_date("first_booked_at") == F.lit(day)))
        .groupBy(normalize_name("first_agent").alias("agent"))
        .agg(F.count_distinct("appointment_id").alias("bookings_in_agenda"))
    )


def agent_day_rows(activity: DataFrame, appts: DataFrame, roster: DataFrame, day: dt.date) -> DataFrame:
    """One row per rostered agent activity row of ``day``, under its roster shift."""
    today = activity.where((F.col("report_start") == F.lit(day)) & (F.col("report_end") == F.lit(day)))
    rows = agents_on_roster(today, roster)
    booked = bookings_in_agenda(appts, day)
    return rows.join(booked, "agent", "left").select(
        F.col("shift").alias("section"),
        "agent",
        "shift_number",
        "store",
        "size",
        F.col("messages_count").alias("leads_pulled"),
        F.col("unique_messages_count").alias("unique_leads"),
        "bookings_by_lead",
        F.col("success_rate").alias("conversion"),
        F.coalesce("bookings_in_agenda", F.lit(0).cast("bigint")).alias("bookings_in_agenda"),
    )


def agent_scorecard(activity: DataFrame, appts: DataFrame, roster: DataFrame, day: dt.date) -> DataFrame:
    """Per shift and combined ('Geral'), each section closed by a Total row."""
    rows = agent_day_rows(activity, appts, roster, day)
    both = rows.unionByName(rows.withColumn("section", F.lit(rules.ALL_SHIFTS_SECTION)))
    totals = section_totals(both, "section", SECTIONS, "agent", AGENT_NUMBERS)
    return both.unionByName(totals)


def store_scorecard(
    activity: DataFrame, appts: DataFrame, roster: DataFrame, day: dt.date, active_days: int | Column
) -> DataFrame:
    """Per store: the day's agent totals beside month-to-date daily averages."""
    rows = agent_day_rows(activity, appts, roster, day)
    day_totals = rows.groupBy("store").agg(
        F.min_by("size", F.struct((-F.col("leads_pulled")).alias("l"), F.col("agent"))).alias("size"),
        F.count(F.lit(1)).alias("agents"),
        F.sum("leads_pulled").alias("leads_pulled"),
        F.sum("bookings_by_lead").alias("bookings_by_lead"),
        F.sum("bookings_in_agenda").alias("bookings_in_agenda"),
    )
    month_start = F.trunc(F.lit(day), "month")
    month = activity.where(
        (F.col("report_start") == F.col("report_end"))
        & F.col("report_start").between(month_start, F.lit(day))
    )
    month_rows = agents_on_roster(month, roster).groupBy("store").agg(
        F.sum("messages_count").alias("month_leads"), F.sum("bookings_by_lead").alias("month_bookings")
    )

    days = active_days if isinstance(active_days, Column) else F.lit(active_days)

    def average(total: str):
        # Truncated daily average; null when no day has elapsed.
        return F.when(
            F.coalesce(days, F.lit(0)) != 0, (F.coalesce(F.col(total), F.lit(0)) / days).cast("bigint")
        ).cast("bigint")

    return day_totals.join(month_rows, "store", "left").select(
        "store",
        "size",
        "agents",
        "leads_pulled",
        "bookings_by_lead",
        "bookings_in_agenda",
        average("month_leads").alias("month_leads_avg"),
        average("month_bookings").alias("month_bookings_avg"),
    )


FOLLOWUP_NUMBERS = ("new_followups", "comments", "net_value", "orders")


def followup_scorecard(
    followups: DataFrame, sales: DataFrame, roster: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Per rostered consultant over a period, by shift and combined, with totals."""
    period = followups.where(
        (F.col("report_start") >= F.lit(start)) & (F.col("report_end") <= F.lit(end))
    )
    per_consultant = (
        period.groupBy("consultant")
        .agg(
            F.count_if(F.col("report") == F.lit(rules.FOLLOWUP_ENTRIES)).alias("_entry_rows"),
            F.coalesce(F.sum(F.when(F.col("report") == F.lit(rules.FOLLOWUP_ENTRIES), F.col("count"))), F.lit(0)).alias("new_followups"),
            F.coalesce(F.sum(F.when(F.col("report") == F.lit(rules.FOLLOWUP_COMMENTS), F.col("count"))), F.lit(0)).alias("comments"),
        )
        .where(F.col("_entry_rows") > 0)
        .drop("_entry_rows")
    )
    revenue = (
        sales.where(
            (F.col("status_label") == F.lit(rules.SALE_FINALISED_LABEL))
            & F.to_date("signed_at").between(F.lit(start), F.lit(end))
        )
        .groupBy(normalize_name("consultant").alias("consultant"))
        .agg(F.sum("net_value").cast(MONEY).alias("net_value"), F.count_distinct("quote_id").alias("orders"))
    )
    # The roster may list a consultant several times on a shift: once counts, under the first store.
    consultants = roster_sheet(roster, rules.CONSULTANT_SHEET).groupBy("name", "shift").agg(F.min("store").alias("store"))
    rows = (
        per_consultant.join(consultants, per_consultant["consultant"] == consultants["name"])
        .join(revenue, "consultant", "left")
        .select(
            F.col("shift").alias("section"),
            "consultant",
            "store",
            "new_followups",
            "comments",
            F.coalesce("net_value", F.lit(0).cast(MONEY)).alias("net_value"),
            F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        )
    )
    both = rows.unionByName(rows.withColumn("section", F.lit(rules.ALL_SHIFTS_SECTION)))
    totals = section_totals(both, "section", SECTIONS, "consultant", FOLLOWUP_NUMBERS)
    return both.unionByName(totals)


def consultant_store_mapping(roster: DataFrame) -> DataFrame:
    """One store and shift per consultant: the afternoon row overrides the morning one."""
    consultants = roster_sheet(roster, rules.CONSULTANT_SHEET)
    priority = F.when(F.col("shift") == F.lit(rules.SHIFT_AFTERNOON), F.lit(0)).otherwise(F.lit(1))
    chosen = consultants.groupBy(F.col("name").alias("consultant")).agg(
        F.min_by(F.struct("store", "shift"), F.struct(priority.alias("p"), F.col("store"))).alias("c")
    )
    return chosen.select("consultant", "c.store", "c.shift", F.lit("P").alias("size"))


def consultant_revenue(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Finalised sales per consultant text in a period: net value and distinct orders."""
    return (
        sales.where(
            (F.col("status_label") == F.lit(rules.SALE_FINALISED_LABEL))
            & F.to_date("signed_at").between(F.lit(start), F.lit(end))
        )
        .groupBy("consultant")
        .agg(F.sum("net_value").cast(MONEY).alias("net_value"), F.count_distinct("quote_id").alias("orders"))
    )


# ---------------------------------------------------------------- jobs


def agent_scorecard_job(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The daily agent scorecard for ``day``."""
    data = CrmData(spark, tables_dir)
    return agent_scorecard(data.agent_leads_flat(), data.appointments_flat(["appointment_id", "status", "procedure", "first_agent", "first_booked_at"]), data.roster_clean(), day)


def store_scorecard_job(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, active_days: int | None = None
) -> DataFrame:
    """Store scorecard; ``active_days`` defaults to the days elapsed in the month.

    With a dashboard sheet, pass ``active_days=scan_active_days(spark, path)
    .scalar()`` to read the count inside the same plan.
    """
    data = CrmData(spark, tables_dir)
    days = day.day if active_days is None else active_days
    return store_scorecard(
        data.agent_leads_flat(), data.appointments_flat(["appointment_id", "status", "procedure", "first_agent", "first_booked_at"]), data.roster_clean(), day, days
    )


def followup_scorecard_job(
    spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1]
) -> DataFrame:
    """The follow-up scorecard for the period ``start``..``end``."""
    data = CrmData(spark, tables_dir)
    return followup_scorecard(data.followup_flat(), data.sales_flat(["quote_id", "status_label", "signed_at", "consultant", "net_value"]), data.roster_clean(), start, end)


def consultant_store_mapping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One store and shift per rostered consultant."""
    return consultant_store_mapping(CrmData(spark, tables_dir).roster_clean())


def consultant_revenue_job(
    spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1]
) -> DataFrame:
    """Finalised sales per consultant in the period."""
    return consultant_revenue(CrmData(spark, tables_dir).sales_flat(["quote_id", "status_label", "signed_at", "consultant", "net_value"]), start, end)

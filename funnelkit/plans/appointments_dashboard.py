"""Appointment dashboard tables: booked, attended and upcoming evaluations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import rules
from funnelkit.functions.text import normalize_name
from funnelkit.operators.appointments import in_cohort
from funnelkit.plans.data import CrmData
from funnelkit.session import materialize

DEFAULT_AS_OF = dt.date(2024, 7, 1)
AGENDA_DAYS = 4


def evaluations_by_day_store(appts: DataFrame) -> DataFrame:
    """Distinct booked and attended evaluations by appointment day and store."""
    cohorts = F.array_compact(
        F.array(*[F.when(in_cohort(c), F.lit(c)) for c in ("booked", "attended")])
    )
    return (
        appts.select(F.explode(cohorts).alias("cohort"), F.to_date("starts_at").alias("day"), "store", "appointment_id")
        .groupBy("cohort", "day", "store")
        .agg(F.count_distinct("appointment_id").alias("appointments"))
    )


def attendance_yesterday_today(appts: DataFrame, as_of: dt.date) -> DataFrame:
    """Attended evaluations per store on the day before and on the as-of date."""
    day = F.to_date("starts_at")
    yesterday = F.date_sub(F.lit(as_of), 1)
    return (
        appts.where(in_cohort("attended") & day.between(yesterday, F.lit(as_of)))
        .groupBy("store")
        .agg(
            F.count_distinct(F.when(day == yesterday, F.col("appointment_id"))).alias("yesterday"),
            F.count_distinct(F.when(day == F.lit(as_of), F.col("appointment_id"))).alias("today"),
        )
    )


def agenda_next_days(appts: DataFrame, as_of: dt.date) -> DataFrame:
    """Upcoming evaluations per store x day (as_of..as_of+3) x status, zeros included.

    Each store with a booking gets the fixed 4 x 2 grid by exploding a literal
    array, then the counts are joined in.
    """
    day = F.to_date("starts_at")
    start = F.lit(as_of)
    end = F.date_add(start, AGENDA_DAYS - 1)
    upcoming = appts.where(in_cohort("upcoming") & day.between(start, end))
    counts = upcoming.groupBy("store", day.alias("day"), F.col("status")).agg(
        F.count_distinct("appointment_id").alias("appointments")
    )
    statuses = rules.COHORTS["upcoming"][0]
    cells = F.array(*[
        F.struct(F.date_add(start, i).alias("day"), F.lit(s).alias("status"))
        for i in range(AGENDA_DAYS) for s in statuses
    ])
    grid = upcoming.select("store").distinct().select("store", F.explode(cells).alias("c")).select("store", "c.day", "c.status")
    cond = grid["store"].eqNullSafe(counts["store"]) & (grid["day"] == counts["day"]) & (grid["status"] == counts["status"])
    return grid.join(counts, cond, "left").select(
        grid["store"], grid["day"], grid["status"], F.coalesce(counts["appointments"], F.lit(0).cast("bigint")).alias("appointments")
    )


def bookings_by_first_agent(appts: DataFrame) -> DataFrame:
    """Agent-credited bookings per original booker and booking day."""
    return (
        appts.where(in_cohort("agent_credited"))
        .groupBy(normalize_name("first_agent").alias("agent"), F.to_date("first_booked_at").alias("booked_on"))
        .agg(F.count_distinct("appointment_id").alias("bookings"))
    )


def appointments_dashboard_tables(data: CrmData, as_of: dt.date) -> DataFrame:
    """Header, booked/attended by day and store, attendance and agenda, stacked
    as (section, key, metric, value)."""
    from funnelkit.plans.leads_dashboard import header_counts
    from funnelkit.plans.sales_dashboard import _stack

    appts = materialize(data.appointments_flat())
    parts = [
        _stack("header", header_counts(appts, "appointments", "store", F.to_date("starts_at")), ["report"], ["rows", "stores", "days", "rows_per_day"]),
        _stack("evaluations", evaluations_by_day_store(appts), ["cohort", "day", "store"], ["appointments"]),
        _stack("attendance", attendance_yesterday_today(appts, as_of), ["store"], ["yesterday", "today"]),
        _stack("agenda", agenda_next_days(appts, as_of), ["store", "day", "status"], ["appointments"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def evaluations_by_day_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct booked and attended evaluations by day and store."""
    return evaluations_by_day_store(CrmData(spark, tables_dir).appointments_flat(["appointment_id", "starts_at", "store", "status", "procedure"]))


def attendance_yesterday_today_job(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Attended evaluations per store on the day before and on the as-of date."""
    return attendance_yesterday_today(CrmData(spark, tables_dir).appointments_flat(["appointment_id", "starts_at", "store", "status", "procedure"]), as_of)


def agenda_next_days_job(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Upcoming evaluations per store, day and status for four days, zeros included."""
    return agenda_next_days(CrmData(spark, tables_dir).appointments_flat(["appointment_id", "starts_at", "store", "status", "procedure"]), as_of)


def bookings_by_first_agent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent-credited bookings per original booker and booking day."""
    return bookings_by_first_agent(
        CrmData(spark, tables_dir).appointments_flat(["appointment_id", "status", "procedure", "first_agent", "first_booked_at"])
    )


def appointments_dashboard(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Booked, attended and upcoming evaluation tables, stacked."""
    return appointments_dashboard_tables(CrmData(spark, tables_dir), as_of)

"""Appointment labels: loose flags and the exact business cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit import rules
from funnelkit.functions.text import contains_any_ci


def flag_columns(status: Column, procedure: Column) -> dict[str, Column]:
    """Loose, case-insensitive (Unicode-aware) label tests; null gives false.

    These are substring tests, so 'Não Atendido' counts as attended and
    'Reagendado' as scheduled.
    """
    return {
        "is_evaluation": contains_any_ci(procedure, [rules.EVALUATION_WORD]),
        "is_booked": contains_any_ci(status, rules.BOOKED_WORDS),
        "is_attended": contains_any_ci(status, rules.ATTENDED_WORDS),
        "is_scheduled": contains_any_ci(status, rules.SCHEDULED_WORDS),
        "is_missed": contains_any_ci(status, rules.MISSED_WORDS),
    }


def in_cohort(name: str, status: Column | None = None, procedure: Column | None = None) -> Column:
    """Exact, case-sensitive membership of one cohort; null is in no list."""
    statuses, procedures = rules.COHORTS[name]
    status = F.col("status") if status is None else status
    procedure = F.col("procedure") if procedure is None else procedure
    return F.coalesce(status.isin(*statuses) & procedure.isin(*procedures), F.lit(False))


def appointment_flags(appts: DataFrame) -> DataFrame:
    """One row per appointment with its five loose flags."""
    flags = flag_columns(F.col("status"), F.col("procedure"))
    return appts.select("appointment_id", *[c.alias(n) for n, c in flags.items()])


def appointment_cohorts(appts: DataFrame) -> DataFrame:
    """One row per appointment with its membership of the six cohorts."""
    return appts.select("appointment_id", *[in_cohort(n).alias(n) for n in rules.COHORT_NAMES])


def filter_cohort(appts: DataFrame, name: str) -> DataFrame:
    """Appointments of one cohort."""
    return appts.where(in_cohort(name))


def open_or_missed(appts: DataFrame) -> DataFrame:
    """Five-type evaluations still scheduled (not rescheduled), missed or cancelled."""
    status = F.col("status")
    still_open = F.coalesce(status.rlike("(?iu)(?<!re)agendado"), F.lit(False))
    missed = contains_any_ci(status, ["falta", "cancelado"])
    return appts.where(F.col("procedure").isin(*rules.EVAL_5) & (still_open | missed)).select(
        "appointment_id", "status", "procedure", "store"
    )

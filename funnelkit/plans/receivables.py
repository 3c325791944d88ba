"""Amounts that customers still owe, by how long they have been due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.money import MONEY
from funnelkit.plans.data import CrmData

CANCELLED = "Cancelado"
# The open parts by days since they were due: column, first and last day (None: no end).
AGES = (("not_due", None, 0), ("overdue_30", 1, 30), ("overdue_60", 31, 60), ("overdue_90", 61, 90), ("overdue_more", 91, None))


def aging(payments: DataFrame, on: dt.date) -> DataFrame:
    """Per store and payment method: what is due, received, and open by age on a day.

    What was received is ``paid_amount``; where that is unknown, all of a payment
    marked as paid and nothing of others.  An open part is negative after an
    overpayment, and ``undated`` if the payment has no due date.  Payments of
    cancelled quotes are left out.  ``due`` is ``received`` plus the open parts.
    """
    nothing = F.lit(0).cast(MONEY)
    amount = F.coalesce(F.col("amount"), nothing)
    received = F.coalesce("paid_amount", F.when(F.col("is_paid"), amount).otherwise(nothing))
    age = F.date_diff(F.lit(on), F.to_date("due_at"))
    rows = payments.where(~F.col("quote_status").eqNullSafe(F.lit(CANCELLED)))
    rows = rows.select("store", "method", amount.alias("due"), received.alias("received"), (amount - received).alias("open"), age.alias("age"))

    def part(first: int | None, last: int | None):
        inside = F.lit(True) if first is None else F.col("age") >= first
        return inside if last is None else inside & (F.col("age") <= last)

    ages = {name: part(first, last) for name, first, last in AGES} | {"undated": F.col("age").isNull()}
    return rows.groupBy("store", "method").agg(
        F.count(F.lit(1)).alias("payments"), *[F.sum(c).cast(MONEY).alias(c) for c in ("due", "received")],
        *[F.coalesce(F.sum(F.when(inside, F.col("open"))), nothing).cast(MONEY).alias(name) for name, inside in ages.items()],
    )


def receivables_aging(spark: SparkSession, tables_dir: str, on: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Amounts due from customers on a day, by store and payment method."""
    return aging(CrmData(spark, tables_dir).payments_flat(), on)

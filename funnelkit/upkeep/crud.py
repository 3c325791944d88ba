"""Stored-table operations: lookup, insert, partial update and cascading delete."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.numbering import number_rows
from funnelkit.upkeep.versions import VersionedTable


def lookup_by_key(table: DataFrame, keys: DataFrame, key: str = "lead_id") -> DataFrame:
    """Rows whose key is requested; absent keys give nothing, repeats give one row."""
    return table.join(keys.select(key).distinct(), key, "left_semi")


def new_rows(
    stored: DataFrame, batch: DataFrame, now: dt.datetime, order: str = "seq", id_col: str = "id",
    defaults: dict | None = None,
) -> DataFrame:
    """The batch as rows of ``stored``, with ids max(stored id) + 1, + 2, ... in
    ``order``, ``created_at`` = now and column defaults."""
    defaults = {"appointment_count": F.lit(0).cast("int")} if defaults is None else defaults
    top = stored.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    new = number_rows(batch, [order], start=top + F.lit(1), name=id_col)
    new = new.withColumn(
        "created_at", F.lit(now).cast("timestamp_ntz")
    )
    for col, value in defaults.items():
        new = new.withColumn(col, value)
    return new.select(*stored.columns)


def insert_rows(stored: DataFrame, batch: DataFrame, now: dt.datetime, order: str = "seq", id_col: str = "id", defaults: dict | None = None) -> DataFrame:
    """The stored rows followed by the batch as ``new_rows``."""
    return stored.unionByName(new_rows(stored, batch, now, order, id_col, defaults))


def insert_into(table: VersionedTable, batch: DataFrame, now: dt.datetime, name: str | None = None) -> int:
    """Add the batch with new ids to a stored table, as its next version.

    Stored rows are neither read nor rewritten, but for their largest id.
    """
    return table.append(new_rows(table.read(), batch, now, id_col=table.key), name=name)


def patch_rows(
    stored: DataFrame, patches: DataFrame, fields: Sequence[str], now: dt.datetime, key: str = "lead_id", order: str = "seq"
) -> DataFrame:
    """Apply partial updates in ``order``: per field the last patch that sent it
    wins, an explicit null clears, unknown keys change nothing, and patched
    rows get ``updated_at`` = now.

    ``patches`` holds the key, ``order``, ``set_fields`` (names sent) and one
    column per field.
    """
    per_key = patches.groupBy(key).agg(
        *[
            F.max_by(F.struct(F.col(f).alias("v")), F.when(F.array_contains("set_fields", f), F.col(order))).alias(f"_p_{f}")
            for f in fields
        ]
    )
    joined = stored.join(per_key, key, "left")
    out = []
    for c in stored.columns:
        if c in fields:
            out.append(F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            continue
        else:
            out.append(F.col(c))
    touched = None
    for f in fields:
        t = F.col(f"_p_{f}").isNotNull()
        touched = t if touched is None else touched | t
    out.append(F.when(touched, F.lit(now).cast("timestamp_ntz")).otherwise(
        F.col("updated_at") if "updated_at" in stored.columns else F.lit(None).cast("timestamp_ntz")
    ).alias("updated_at"))
    return joined.select(*out)


def delete_cascade(
    leads: DataFrame, appointments: DataFrame, sales: DataFrame, lead_deletes: DataFrame, appointment_deletes: DataFrame
) -> DataFrame:
    """Remaining rows after deletes, as (table, record_id, lead_id, appointment_id).

    Deleting a lead removes its appointments and sales; deleting an
    appointment removes it and clears the link on its sales.
    """
    gone_leads = lead_deletes.select("lead_id").distinct()
    gone_appts = appointment_deletes.select("appointment_id").distinct().withColumn("_gone", F.lit(True))
    kept_leads = leads.join(gone_leads, "lead_id", "left_anti")
    kept_appts = appointments.join(gone_leads, "lead_id", "left_anti").join(
        gone_appts.drop("_gone"), "appointment_id", "left_anti"
    )
    kept_sales = sales.join(gone_leads, "lead_id", "left_anti").join(gone_appts, "appointment_id", "left")
    return (
        kept_leads.select(F.lit("lead").alias("table"), F.col("lead_id").alias("record_id"), "lead_id",
                          F.lit(None).cast("bigint").alias("appointment_id"))
        .unionByName(kept_appts.select(F.lit("appointment").alias("table"), F.col("appointment_id").alias("record_id"),
                                       "lead_id", "appointment_id"))
        .unionByName(kept_sales.select(F.lit("sale").alias("table"), F.col("quote_id").alias("record_id"), "lead_id",
                                       F.when(F.col("_gone").isNull(), F.col("appointment_id")).alias("appointment_id")))
    )


SHIFT_VALUES = ("Manhã", "Tarde")
SIZE_VALUES = ("P", "M", "G")


def split_dimension(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a staff batch.

    A row is accepted when its shift is exactly Manhã or Tarde and its size
    exactly P, M or G; there is no duplicate check.
    """
    ok = F.coalesce(F.col("shift").isin(*SHIFT_VALUES) & F.col("size").isin(*SIZE_VALUES), F.lit(False))
    return batch.where(ok), batch.where(~ok)


def append_dimension(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(target plus accepted batch rows, rejected batch rows)."""
    accepted, rejected = split_dimension(batch)
    return target.unionByName(accepted.select(*target.columns)), rejected


def append_to(table: VersionedTable, batch: DataFrame, name: str | None = None) -> int:
    """Add the accepted rows of a staff batch to a stored table, as its next
    version; the rejected ones are its report ``rejected``."""
    accepted, rejected = split_dimension(batch)
    return table.append(accepted, rejected, name)

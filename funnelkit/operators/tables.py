"""Table-shaping helpers shared by the jobs: renames, conformed columns,
default labels, exclusions, unions and report-period stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit import rules


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exist; absent ones are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def conform_columns(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Exactly the schema's columns in its order; missing ones as typed nulls."""
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields
    ])


# Labels shown for missing values in funnel exports.
NO_APPOINTMENT_LABEL = rules.NOT_IN_AGENDA
NO_PURCHASE_LABEL = "Não comprou"
NO_PHONE_LABEL = "Cliente sem telefone"


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the listed columns by their default value."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c) for c in df.columns
    ])


def exclude_stores(df: DataFrame, stores: Sequence[str], col: str = "store") -> DataFrame:
    """Drop the listed stores; a null store is kept."""
    if not stores:
        return df
    return df.where(~F.coalesce(F.col(col).isin(*stores), F.lit(False)))


def filter_lead_sources(df: DataFrame, group: str) -> DataFrame:
    """Leads of one source group: paid, organic, google, facebook or ads (both)."""
    groups = {
        "paid": rules.PAID_SOURCES,
        "organic": rules.ORGANIC_SOURCES,
        "google": (rules.GOOGLE_ADS_SOURCE,),
        "facebook": (rules.FACEBOOK_ADS_SOURCE,),
        "ads": rules.ADS_SOURCES,
    }
    return df.where(F.col("source").isin(*groups[group]))


def filter_by_flags(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Rows where every named boolean flag is true."""
    cond: Column = F.lit(True)
    for flag in flags:
        cond = cond & F.coalesce(F.col(flag), F.lit(False))
    return df.where(cond)


def union_shifts(*frames: DataFrame) -> DataFrame:
    """Union all by column name; a column missing from a frame is null there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def stamp_report_period(df: DataFrame, start: dt.date, end: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """Add the report's start, end and load time."""
    return df.withColumns({
        "report_start": F.lit(start).cast("date"),
        "report_end": F.lit(end).cast("date"),
        "loaded_at": F.lit(loaded_at).cast("timestamp_ntz"),
    })


def format_day(col: Column, pattern: str = "dd-MM-yyyy") -> Column:
    """A timestamp's day as text (dd-MM-yyyy, or dd/MM/yyyy HH:mm)."""
    return F.date_format(col, pattern)


def filtered_count(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One row: the count of rows passing the predicate."""
    return (df if predicate is None else df.where(predicate)).agg(F.count(F.lit(1)).alias("total"))


def total_value(df: DataFrame, value: str, predicate: Column | None = None) -> DataFrame:
    """One row: the filtered sum of a value column, 0 when nothing passes."""
    kept = df if predicate is None else df.where(predicate)
    dtype = df.schema[value].dataType
    return kept.agg(F.coalesce(F.sum(value), F.lit(0).cast(dtype)).cast(dtype).alias("total_value"))


def count_and_sum_by(df: DataFrame, dim: str, values: Sequence[str]) -> DataFrame:
    """Row count and the sums of the value columns per dimension value
    (sales by store; count, final value and commission by seller)."""
    return df.groupBy(dim).agg(F.count(F.lit(1)).alias("count"), *[F.sum(v).alias(v) for v in values])

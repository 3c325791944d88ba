"""Filtered, paged views of stored funnel rows and their summaries."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import rules
from funnelkit.functions.money import MONEY, percent
from funnelkit.plans.data import CrmData
from funnelkit.plans.funnel import marketing_funnel


@dataclass(frozen=True)
class FunnelFilter:
    """Optional criteria, ANDed; unset ones do not filter.

    Dates are inclusive whole days on the lead's entry time.
    """

    store: str | None = None
    source: str | None = None
    category: str | None = None
    appointment_status: str | None = None
    purchased: bool | None = None
    date_from: dt.date | None = None
    date_to: dt.date | None = None

    def predicate(self, entered: str = "entered_at") -> Column:
        cond = F.lit(True)
        for name in ("store", "source", "category", "appointment_status", "purchased"):
            value = getattr(self, name)
            if value is not None:
                cond = cond & (F.col(name) == F.lit(value))
        day = F.to_date(entered)
        if self.date_from is not None:
            cond = cond & (day >= F.lit(self.date_from))
        if self.date_to is not None:
            cond = cond & (day <= F.lit(self.date_to))
        return cond


def history_summary(funnel: DataFrame, criteria: FunnelFilter = FunnelFilter()) -> DataFrame:
    """Stage counts, buyers, customer revenue and conversion over the whole filtered set."""
    f = funnel.where(criteria.predicate())
    buyers = F.count_if(F.col("purchased"))
    return f.agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("match_tier") == 0).alias("attended"),
        F.count_if(F.col("appointment_status").isin(*rules.HISTORY_OTHER_STATUSES)).alias("other_status"),
        F.count_if(F.col("appointment_status") == F.lit(rules.NOT_IN_AGENDA)).alias("not_found"),
        buyers.alias("buyers"),
        F.coalesce(F.sum(F.when(F.col("purchased"), F.col("customer_total"))), F.lit(0)).cast(MONEY).alias("revenue"),
    ).withColumn("conversion_pct", percent(F.col("buyers"), F.col("leads")))


def top_values(funnel: DataFrame) -> DataFrame:
    """Most frequent non-null source and category (ties: smallest value)."""

    def most(col: str) -> DataFrame:
        counts = funnel.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
        best = counts.agg(F.min_by(F.struct("value", "occurrences"), F.struct((-F.col("occurrences")).alias("n"), F.col("value"))).alias("b"))
        return best.select(F.lit(col).alias("dimension"), F.col("b.value").alias("value"), F.col("b.occurrences").alias("occurrences"))

    return most("source").unionByName(most("category"))


def filter_options(funnel: DataFrame) -> DataFrame:
    """Distinct non-empty sources, stores and categories."""
    long = funnel.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in ("source", "store", "category")
        ])).alias("o")
    ).select("o.*")
    return long.where(F.col("value").isNotNull() & (F.col("value") != F.lit(""))).distinct()


def history_page(
    funnel: DataFrame, criteria: FunnelFilter = FunnelFilter(), offset: int = 0, limit: int = rules.PAGE_SIZE
) -> DataFrame:
    """Rows O+1..O+L of the filtered rows by lead_id descending, with the page count.

    ``orderBy().offset().limit()`` is a distributed top-(O+L); the total is one
    aggregate over the filtered set, attached to the page's rows.
    """
    f = funnel.where(criteria.predicate())
    page = f.orderBy(F.desc("lead_id")).offset(offset).limit(limit).select(
        "lead_id", "store", "source", "category", "appointment_status", "purchased", "customer_total"
    )
    # The total is a scalar subquery: computed once, attached without a join.
    total = f.agg(F.count(F.lit(1))).scalar()
    return page.withColumn("total_rows", total).withColumn(
        "pages", F.ceil(F.col("total_rows") / F.lit(limit)).cast("bigint")
    )


def preview_sample(funnel: DataFrame, n: int = rules.PREVIEW_ROWS, seed: int = rules.PREVIEW_SEED) -> DataFrame:
    """A repeatable preview: the n rows with the smallest seeded hash of lead_id.

    The choice depends only on the seed and the lead ids, never on the
    partitioning, and is a distributed top-n.
    """
    order = [F.xxhash64(F.lit(seed), F.col("lead_id")), F.col("lead_id")]
    return funnel.orderBy(*order).limit(n).select(
        "lead_id", "store", "source", "category", "appointment_status", "purchased"
    )


def lead_counts_by_source_status(
    leads: DataFrame, store: str | None = None, source: str | None = None, status: str | None = None,
    date_from: dt.date | None = None, date_to: dt.date | None = None,
) -> DataFrame:
    """The filtered lead count, then counts by source and by status (nulls kept)."""
    crit = FunnelFilter(store=store, source=source, date_from=date_from, date_to=date_to)
    f = leads.where(crit.predicate())
    if status is not None:
        f = f.where(F.col("status") == F.lit(status))
    long = f.select(F.explode(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
        F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
    )).alias("d"))
    counts = long.groupBy("d.dimension", "d.value").agg(F.count(F.lit(1)).alias("leads"))
    # The overall row exists even when nothing passes the filter.
    overall = f.agg(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"), F.count(F.lit(1)).alias("leads"))
    return counts.where(F.col("dimension") != F.lit("all")).unionByName(overall)


def history_view(funnel: DataFrame, criteria: FunnelFilter = FunnelFilter(), offset: int = 0, limit: int = rules.PAGE_SIZE) -> DataFrame:
    """The history page, summaries and cross-tabs stacked as (section, key, metric, value)."""
    from funnelkit.plans.funnel import funnel_buyer_split, funnel_crosstab
    from funnelkit.plans.sales_dashboard import _stack
    from funnelkit.session import materialize

    f = materialize(funnel.where(criteria.predicate()))
    parts = [
        _stack("summary", history_summary(f), [], ["leads", "attended", "other_status", "not_found", "buyers", "revenue", "conversion_pct"]),
        _stack("page", history_page(f, FunnelFilter(), offset, limit), ["lead_id"], ["customer_total", "total_rows", "pages"]),
        _stack("top_values", top_values(f), ["dimension", "value"], ["occurrences"]),
        _stack("crosstab", funnel_crosstab(f), ["rows_by", "row_value", "cols_by", "col_value"], ["leads"]),
        _stack("buyer_split", funnel_buyer_split(f), ["dimension", "value", "purchased"], ["leads", "customer_total"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def funnel_history_summary(spark: SparkSession, tables_dir: str, criteria: FunnelFilter = FunnelFilter()) -> DataFrame:
    """Stage counts, buyers, revenue and conversion of the filtered funnel."""
    return history_summary(marketing_funnel(spark, tables_dir), criteria)


def funnel_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent lead source and category of the funnel."""
    return top_values(marketing_funnel(spark, tables_dir))


def funnel_filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty sources, stores and categories of the funnel."""
    return filter_options(marketing_funnel(spark, tables_dir))


def funnel_history_page(
    spark: SparkSession, tables_dir: str, criteria: FunnelFilter = FunnelFilter(), offset: int = 0, limit: int = rules.PAGE_SIZE
) -> DataFrame:
    """One page of filtered funnel rows, newest lead ids first, with the page count."""
    return history_page(marketing_funnel(spark, tables_dir), criteria, offset, limit)


def funnel_preview_sample(spark: SparkSession, tables_dir: str, seed: int = rules.PREVIEW_SEED) -> DataFrame:
    """A repeatable five-row preview of the funnel."""
    return preview_sample(marketing_funnel(spark, tables_dir), seed=seed)


def lead_counts_by_source_status_job(spark: SparkSession, tables_dir: str, **criteria) -> DataFrame:
    """Filtered lead count, then counts by source and by status."""
    leads = CrmData(spark, tables_dir).leads_latest(["lead_id", "store", "source", "status", "entered_at"])
    return lead_counts_by_source_status(leads, **criteria)


def funnel_history(spark: SparkSession, tables_dir: str, criteria: FunnelFilter = FunnelFilter()) -> DataFrame:
    """The history page, summaries and cross-tabs of the funnel, stacked."""
    return history_view(marketing_funnel(spark, tables_dir), criteria)


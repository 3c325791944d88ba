"""Person-level views of leads: identity clusters and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.identity import contact_components
from funnelkit.operators.landing import type_leads
from funnelkit.plans.data import CrmData

APPROX_RSD = 0.01


def contact_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads linked by an equal phone key or e-mail, transitively, as clusters."""
    return contact_components(CrmData(spark, tables_dir).leads_latest(["lead_id", "phone", "email"]))


def approx_distinct_leads(raw: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct leads per entry day and store over raw
    records: mergeable sketches, so the cost is one pass with map-side
    combining and no distinct shuffle."""
    typed = type_leads(raw).where(F.col("entered_at").isNotNull())
    return typed.groupBy(F.to_date("entered_at").alias("day"), "store").agg(
        F.approx_count_distinct("lead_id", rsd).cast("double").alias("approx_leads")
    )


def approx_daily_distinct_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct leads per entry day and store over raw records."""
    return approx_distinct_leads(CrmData(spark, tables_dir).raw.leads)

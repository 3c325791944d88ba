"""Sales dashboard tables over valid sales (one row per quote)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.money import MONEY
from funnelkit.operators.matching import customer_totals
from funnelkit.operators.metrics import rank_small, top_k
from funnelkit.operators.pivots import complete_grid
from funnelkit.plans.data import CrmData
from funnelkit.session import materialize


def _zero():
    return F.lit(0).cast(MONEY)


def sales_net_by_day(valid: DataFrame) -> DataFrame:
    """Net value by signature date (a null date is one group)."""
    return valid.groupBy(F.to_date("signed_at").alias("day")).agg(F.sum("net_value").cast(MONEY).alias("net_value"))


def sales_net_by_day_store(valid: DataFrame) -> DataFrame:
    """Signature day x store net value, every observed day and store, zeros included."""
    counts = (
        valid.where(F.col("signed_at").isNotNull())
        .groupBy(F.to_date("signed_at").alias("day"), "store")
        .agg(F.sum("net_value").cast(MONEY).alias("net_value"))
    )
    return complete_grid(counts, ["day"], "store", {"net_value": _zero()})


def sales_by_store_ranked(valid: DataFrame) -> DataFrame:
    """Net value and sales per store, ranked 1..n from the highest."""
    per_store = valid.groupBy("store").agg(
        F.sum("net_value").cast(MONEY).alias("net_value"), F.count(F.lit(1)).alias("sales")
    )
    return rank_small(per_store, [F.desc("net_value"), F.asc_nulls_last("store")])


def sales_kpis(valid: DataFrame) -> DataFrame:
    """Total, sale count and mean ticket of valid sales."""
    return valid.agg(
        F.coalesce(F.sum("net_value"), _zero()).cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("sales"),
    ).withColumn("mean_ticket", F.try_divide(F.col("total").cast("double"), F.col("sales").cast("double")))


def consultant_sales_stats(valid: DataFrame) -> DataFrame:
    """Per consultant: total, distinct quotes and mean value per sale (half-even)."""
    return valid.groupBy("consultant").agg(
        F.sum("net_value").cast(MONEY).alias("total"),
        F.count_distinct("quote_id").alias("quotes"),
        F.bround(F.sum("net_value") / F.count(F.lit(1)), 2).cast(MONEY).alias("mean_value"),
    )


def _top(valid: DataFrame, col: str, label: str, k: int, ascending: bool) -> DataFrame:
    sums = valid.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(label)).agg(
        F.sum("net_value").cast(MONEY).alias("net_value")
    )
    order = [F.asc("net_value") if ascending else F.desc("net_value"), F.asc(label)]
    return top_k(sums, order, k).select("rank", label, "net_value")


def top_occupations(valid: DataFrame, k: int = 10) -> DataFrame:
    """The k customer occupations with the highest valid sales value."""
    return _top(valid, "occupation", "occupation", k, False)


def top_consultants(valid: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    """The k consultants with the highest (or lowest) valid sales value."""
    return _top(valid, "consultant", "consultant", k, ascending)


def top_procedures(valid: DataFrame, k: int = 10) -> DataFrame:
    """Procedures by value, each sale credited whole to its first item."""
    return _top(valid, "first_item", "procedure", k, False)


def customer_sales_totals(valid: DataFrame) -> DataFrame:
    """Each valid sale with its customer's total value and distinct quotes.

    Totals are one aggregate per taxvat joined back by key (not a window), so
    a customer with a huge share of the sales is pre-aggregated map-side.
    """
    totals = customer_totals(valid).withColumnRenamed("number_of_quotes", "customer_quotes")
    return valid.select("quote_id", "taxvat", "net_value").join(totals, "taxvat", "left").select(
        "quote_id", "taxvat", "net_value", "customer_total", "customer_quotes"
    )


def _stack(section: str, df: DataFrame, key_cols, metrics) -> DataFrame:
    key = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    return df.select(
        F.lit(section).alias("section"),
        key.alias("key"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
    ).select("section", "key", "m.metric", "m.value")


def sales_dashboard_tables(data: CrmData) -> DataFrame:
    """Both sales pages stacked as (section, key, metric, value)."""
    from funnelkit.plans.leads_dashboard import header_counts

    sales = data.sales_flat()
    valid = materialize(data.valid_sales())
    parts = [
        _stack("header", header_counts(sales, "sales", "store", F.to_date("signed_at")), ["report"], ["rows", "stores", "days", "rows_per_day"]),
        _stack("kpis", sales_kpis(valid), [], ["total", "sales", "mean_ticket"]),
        _stack("net_by_day", sales_net_by_day(valid), ["day"], ["net_value"]),
        _stack("net_by_day_store", sales_net_by_day_store(valid), ["day", "store"], ["net_value"]),
        _stack("by_store", sales_by_store_ranked(valid), ["store"], ["net_value", "sales", "rank"]),
        _stack("consultants", consultant_sales_stats(valid), ["consultant"], ["total", "quotes", "mean_value"]),
        _stack("top_occupations", top_occupations(valid), ["rank", "occupation"], ["net_value"]),
        _stack("top_consultants", top_consultants(valid), ["rank", "consultant"], ["net_value"]),
        _stack("bottom_consultants", top_consultants(valid, ascending=True), ["rank", "consultant"], ["net_value"]),
        _stack("top_procedures", top_procedures(valid), ["rank", "procedure"], ["net_value"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def _valid(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    return CrmData(spark, tables_dir).valid_sales(columns)


def sales_net_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net value of valid sales by signature day."""
    return sales_net_by_day(_valid(spark, tables_dir, ["signed_at", "net_value"]))


def sales_net_by_day_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signature day x store net value of valid sales, zeros included."""
    return sales_net_by_day_store(_valid(spark, tables_dir, ["signed_at", "store", "net_value"]))


def sales_by_store_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales value per store, ranked."""
    return sales_by_store_ranked(_valid(spark, tables_dir, ["store", "net_value"]))


def sales_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, count and mean ticket of valid sales."""
    return sales_kpis(_valid(spark, tables_dir, ["net_value"]))


def consultant_sales_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consultant: total, distinct quotes and mean value per sale."""
    return consultant_sales_stats(_valid(spark, tables_dir, ["consultant", "net_value"]))


def top_occupations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten occupations with the highest valid sales value."""
    return top_occupations(_valid(spark, tables_dir, ["occupation", "net_value"]))


def top_consultants_job(spark: SparkSession, tables_dir: str, ascending: bool = False) -> DataFrame:
    """The ten consultants with the highest (or lowest) valid sales value."""
    return top_consultants(_valid(spark, tables_dir, ["consultant", "net_value"]), ascending=ascending)


def top_procedures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten first-item procedures with the highest valid sales value."""
    return top_procedures(_valid(spark, tables_dir, ["first_item", "net_value"]))


def customer_sales_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid sale with its customer's total value and quote count."""
    return customer_sales_totals(_valid(spark, tables_dir, ["taxvat", "net_value"]))


def sales_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sales dashboard pages, stacked."""
    return sales_dashboard_tables(CrmData(spark, tables_dir))

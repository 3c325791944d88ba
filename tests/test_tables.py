import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from funnelkit.operators import tables
from funnelkit.sources.stored import read_stored_table, scan_active_days


def test_rename_and_conform(spark):
    df = spark.createDataFrame([(1, "a")], "ID long, Nome string")
    renamed = tables.rename_columns(df, {"ID": "lead_id", "Nome": "name", "Absent": "x"})
    conformed = tables.conform_columns(renamed, "lead_id long, name string, store string")
    assert conformed.columns == ["lead_id", "name", "store"] and conformed.first()["store"] is None


def test_exclude_stores_keeps_null(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "store string")
    assert sorted(r[0] or "" for r in tables.exclude_stores(df, ["A"]).collect()) == ["", "B"]


def test_fill_and_flags_and_union(spark):
    df = spark.createDataFrame([(None, True, None), ("x", True, True)], "status string, a boolean, b boolean")
    filled = tables.fill_defaults(df, {"status": tables.NO_APPOINTMENT_LABEL})
    assert filled.first()["status"] == "Não está na agenda"
    assert tables.filter_by_flags(df, ["a", "b"]).count() == 1
    other = spark.createDataFrame([("y", 1)], "status string, extra int")
    assert tables.union_shifts(df, other).count() == 3


def test_filtered_totals(spark):
    df = spark.createDataFrame([("S1", "ana", Decimal("10.00")), ("S1", "bia", Decimal("5.50")), ("S2", "ana", Decimal("1.00"))],
                               "store string, seller string, final_value decimal(10,2)")
    assert tables.total_value(df, "final_value", F.col("store") == "S9").first()[0] == Decimal("0.00")
    assert tables.filtered_count(df, F.col("store") == "S1").first()[0] == 2
    by_seller = {r["seller"]: (r["count"], r["final_value"]) for r in tables.count_and_sum_by(df, "seller", ["final_value"]).collect()}
    assert by_seller["ana"] == (2, Decimal("11.00"))


def test_stamp_and_format(spark):
    df = tables.stamp_report_period(spark.range(1), dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.datetime(2024, 1, 3, 6))
    row = df.select("report_start", "report_end", "loaded_at", tables.format_day(F.col("loaded_at")).alias("d")).first()
    assert row["d"] == "03-01-2024" and row["report_end"] == dt.date(2024, 1, 2)


def test_stored_table_and_active_days(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(path)
    assert read_stored_table(spark, path, ["name"]).columns == ["name"]
    sheet = os.path.join(scratch, "days.csv")
    with open(sheet, "w", encoding="utf-8") as fh:
        fh.write("Dias corridos,obs\n10,x\n")
    assert scan_active_days(spark, sheet).first()["active_days"] == 10


def test_funnel_store_exclusion_keeps_null_store(spark, sf_small):
    from funnelkit import rules
    from funnelkit.plans.funnel import marketing_funnel

    full = marketing_funnel(spark, sf_small)
    cut = marketing_funnel(spark, sf_small, rules.EXCLUDED_LEAD_STORES)
    assert cut.where(F.col("store").isin(*rules.EXCLUDED_LEAD_STORES)).count() == 0
    assert cut.where(F.col("store").isNull()).count() == full.where(F.col("store").isNull()).count()
    assert cut.count() < full.count()


def test_rank_report(spark):
    from funnelkit.operators.metrics import rank_report

    df = spark.createDataFrame([("b", 3), ("a", None), ("c", 3), ("d", 5)], "agent string, leads int")
    assert [r["agent"] for r in rank_report(df, "leads", "agent").collect()] == ["d", "b", "c", "a"]

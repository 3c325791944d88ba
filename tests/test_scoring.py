import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from funnelkit.plans import expected_sql
from funnelkit.plans.scoring import lead_scoring
from funnelkit.sources.tables import read_table
from tests.compare import duckdb_views


def test_later_records_change_no_score(spark, sf_mid, scratch):
    """Without the sales and appointments from October on, the same leads get the same scores."""
    scored = {r["lead_id"]: r for r in lead_scoring(spark, sf_mid, folder=os.path.join(scratch, "all")).collect()}
    earlier = os.path.join(scratch, "earlier")
    read_table(spark, sf_mid, "leads").write.parquet(f"{earlier}/leads.parquet")
    signed = F.col("customer_signed_at")
    later = signed.rlike("^2024-1[0-2]|^2025|^[0-9]{2}/1[0-2]/2024")
    read_table(spark, sf_mid, "gross_sales").where(~F.coalesce(later, F.lit(False))).write.parquet(f"{earlier}/gross_sales.parquet")
    read_table(spark, sf_mid, "appointments").where("loaded_at < '2024-10-01'").write.parquet(f"{earlier}/appointments.parquet")
    again = lead_scoring(spark, earlier, folder=os.path.join(scratch, "cut")).collect()
    assert {r["lead_id"]: r["score"] for r in again} == {i: r["score"] for i, r in scored.items()}
    assert any(r["bought"] for r in scored.values()) and not any(r["bought"] for r in again)
    assert all(0 <= r["score"] <= 1 for r in again)

    quality = spark.read.parquet(os.path.join(scratch, "all", "quality")).first()
    assert quality["leads"] == len(scored) and quality["buyers"] == sum(r["bought"] for r in scored.values())
    assert PipelineModel.load(os.path.join(scratch, "all", "model")).stages

    expected = duckdb_views(sf_mid).sql(expected_sql.LEAD_PURCHASES_SINCE).fetchall()
    assert sorted((i, r["entered_at"], r["bought"]) for i, r in scored.items()) == sorted(expected)


def test_no_earlier_leads(spark, sf_small, scratch):
    later = os.path.join(scratch, "later")
    read_table(spark, sf_small, "leads").where("created_at LIKE '2024-1_-%' AND created_at >= '2024-11'").write.parquet(f"{later}/leads.parquet")
    for table in ("gross_sales", "appointments"):
        read_table(spark, sf_small, table).limit(0).write.parquet(f"{later}/{table}.parquet")
    scores = {r["score"] for r in lead_scoring(spark, later).collect()}
    assert scores == {0.5}

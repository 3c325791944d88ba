import os

from pyspark.sql import functions as F

from funnelkit.plans.data import CrmData
from funnelkit.sources.tables import read_table
from funnelkit.streaming import leads as leads_stream
from funnelkit.streaming.funnel import refresh_funnel
from funnelkit.plans.funnel import marketing_funnel


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_ingest_resumes_after_stop(spark, sf_mid, scratch):
    raw = read_table(spark, sf_mid, "leads")
    src = os.path.join(scratch, "src")
    # Later records arrive first, so older loads come late and must not win.
    raw.where(F.col("seq") % 2 == 1).write.parquet(os.path.join(src, "leads.parquet"))
    state = os.path.join(scratch, "state")
    leads_stream.ingest_leads(spark, src, state)
    raw.where(F.col("seq") % 2 == 0).write.mode("append").parquet(os.path.join(src, "leads.parquet"))
    leads_stream.ingest_leads(spark, src, state)
    # A rerun with nothing new changes nothing.
    leads_stream.ingest_leads(spark, src, state)
    got = leads_stream.latest_state(spark, state)
    want = CrmData(spark, sf_mid).leads_latest()
    cols = list(leads_stream.TYPED_COLUMNS)
    assert _rows(got, cols) == _rows(want, cols)
    assert leads_stream.quarantined(spark, state).count() > 0


def test_per_day_counts_follow_latest_source(spark, sf_mid, scratch):
    got = leads_stream.leads_per_day_stream(spark, sf_mid, os.path.join(scratch, "s"))
    want = leads_stream.daily_counts(CrmData(spark, sf_mid).leads_latest())
    assert _rows(got, ["day", "source", "leads"]) == _rows(want, ["day", "source", "leads"])


def test_funnel_refresh_equals_batch_funnel(spark, sf_small, scratch):
    got = refresh_funnel(spark, sf_small, os.path.join(scratch, "f"))
    want = marketing_funnel(spark, sf_small).select(*got.columns)
    assert _rows(got, got.columns) == _rows(want, got.columns)


def test_funnel_refresh_updates_earlier_leads(spark, sf_mid, scratch):
    """Records arrive in two rounds; appointments and sales of the second round
    change rows of leads that arrived in the first."""
    src = os.path.join(scratch, "src")
    state = os.path.join(scratch, "state")
    for table in ("leads", "appointments", "gross_sales"):
        raw = read_table(spark, sf_mid, table)
        raw.where(F.col("seq") % 3 != 0).write.parquet(os.path.join(src, f"{table}.parquet"))
    first = refresh_funnel(spark, src, state)
    for table in ("leads", "appointments", "gross_sales"):
        raw = read_table(spark, sf_mid, table)
        raw.where(F.col("seq") % 3 == 0).write.mode("append").parquet(os.path.join(src, f"{table}.parquet"))
    second = refresh_funnel(spark, src, state)
    want = marketing_funnel(spark, sf_mid).select(*second.columns)
    assert _rows(second, second.columns) == _rows(want, second.columns)
    assert _rows(first, first.columns) != _rows(second, second.columns)
    # Nothing new: the same version is returned.
    again = refresh_funnel(spark, src, state)
    assert _rows(again, again.columns) == _rows(second, second.columns)


def test_funnel_refresh_follows_changed_contacts(spark, sf_small, scratch):
    """Appointments and sales come again with other phones or another customer; these values are made up for the test."""
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    raw = {table: read_table(spark, sf_small, table) for table in ("leads", "appointments", "gross_sales")}
    for table, rows in raw.items():
        rows.write.parquet(os.path.join(src, f"{table}.parquet"))
    first = _rows(refresh_funnel(spark, src, state), ["lead_id", "appointment_id", "quote_id", "customer_total"])
    customer = F.col("customer")
    elsewhere = customer.withField("telephones", F.array(F.struct(F.lit("11900000001").alias("number")))).withField("email", F.lit(None).cast("string"))
    later = F.col("loaded_at") + F.expr("interval 900 days")
    visits = raw["appointments"].where("appointment_id % 3 = 0").withColumn("customer", elsewhere)
    sales = raw["gross_sales"].where("quote_id % 3 < 2").withColumn(
        "customer", F.when(F.expr("quote_id % 3 = 0"), elsewhere).otherwise(customer.withField("taxvat", F.lit("00000000191")))
    )
    for table, rows in (("appointments", visits), ("gross_sales", sales)):
        rows.withColumn("loaded_at", later).write.mode("append").parquet(os.path.join(src, f"{table}.parquet"))
    second = refresh_funnel(spark, src, state)
    want = marketing_funnel(spark, src).select(*second.columns)
    assert _rows(second, second.columns) == _rows(want, second.columns)
    assert _rows(second, ["lead_id", "appointment_id", "quote_id", "customer_total"]) != first

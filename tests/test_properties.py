import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from funnelkit.plans import funnel, history, leads_dashboard
from funnelkit.plans.data import CrmData


@pytest.fixture(scope="module")
def stored_funnel(spark, sf_mid):
    return funnel.marketing_funnel(spark, sf_mid).cache()


def test_stages_sum_to_leads(stored_funnel):
    s = funnel.summarize_funnel(stored_funnel).first()
    assert s["not_found"] + s["other_status"] + s["attended"] == s["leads"]
    assert s["leads"] == stored_funnel.select("lead_id").distinct().count()


def test_every_crosstab_grid_sums_to_the_funnel(stored_funnel):
    n = stored_funnel.count()
    sums = funnel.funnel_crosstab(stored_funnel).groupBy("rows_by", "cols_by").agg(F.sum("leads").alias("s")).collect()
    assert len(sums) == 4 and all(r["s"] == n for r in sums)


def test_pivot_cells_sum_to_long_form(spark, sf_mid):
    leads = CrmData(spark, sf_mid).leads_latest()
    wide = leads_dashboard.paid_sources_by_store(leads)
    total = wide.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in ("facebook_leads", "facebook_postlink", "google_pesquisa"))).groupBy().sum().first()[0]
    long = leads.where(F.col("source").isin("Facebook Leads", "Facebook Postlink", "Google Pesquisa") & F.col("store").isNotNull()).count()
    assert total == long


def test_history_filters_equal_brute_force(stored_funnel):
    crit = history.FunnelFilter(purchased=True, date_from=dt.date(2024, 3, 1), date_to=dt.date(2024, 6, 30))
    got = history.history_summary(stored_funnel, crit).first()
    rows = [r for r in stored_funnel.collect()
            if r["purchased"] and r["entered_at"] is not None and dt.date(2024, 3, 1) <= r["entered_at"].date() <= dt.date(2024, 6, 30)]
    assert got["leads"] == len(rows) == got["buyers"]
    assert got["attended"] == sum(1 for r in rows if r["match_tier"] == 0)
    page = history.history_page(stored_funnel, crit, offset=5, limit=7).collect()
    want = sorted((r["lead_id"] for r in rows), reverse=True)[5:12]
    assert [r["lead_id"] for r in page] == want
    assert all(r["total_rows"] == len(rows) and r["pages"] == -(-len(rows) // 7) for r in page)


def test_preview_sample_ignores_partitioning(stored_funnel):
    a = [r["lead_id"] for r in history.preview_sample(stored_funnel).collect()]
    b = [r["lead_id"] for r in history.preview_sample(stored_funnel.repartition(5)).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 5

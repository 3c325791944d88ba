import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from funnelkit.plans import attribution
from funnelkit.plans.data import CrmData


def day(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def credited(spark):
    """People, phones and sales made up for these tests."""
    leads = spark.createDataFrame(
        [
            (1, "(11) 90000-0001", day("2024-03-05"), "Facebook", "A", None, None),
            (2, "11900000001", day("2024-02-01"), "Google", "B", None, None),
            (3, "11 90000-0002", None, "Google", "B", None, None),
            (4, "  ", day("2024-01-01"), None, None, None, None),
        ],
        "lead_id long, phone string, entered_at timestamp_ntz, source string, store string, utm_content string, message string",
    )
    sales = spark.createDataFrame(
        [
            (10, day("2024-02-20"), Decimal("100.00"), ["+55 11 90000-0001", "11 90000-0001", "11 90000-0002"]),
            (11, day("2024-03-20"), Decimal("50.00"), ["11900000002"]),
            (12, None, Decimal("7.00"), ["", "11 90000-0009"]),
            (13, day("2024-05-01"), Decimal("5.50"), ["11 90000-0001"]),
        ],
        "quote_id long, signed_at timestamp_ntz, net_value decimal(18,2), phones array<string>",
    )
    return attribution.attribute_sales(sales, leads), leads


def test_a_sale_goes_to_the_earliest_lead_of_its_phones(credited):
    got = {r.quote_id: (r.matching_leads, r.lead_id, r.lead_store, r.same_month) for r in credited[0].collect()}
    assert got == {10: (3, 2, "B", True), 11: (1, 3, "B", None), 12: (0, None, None, None), 13: (2, 2, "B", False)}


def test_monthly_funnel_splits_revenue_by_the_leads_month(credited):
    sales, leads = credited
    funnel = leads.select("lead_id", "entered_at", "source", "store", F.lit("x").alias("category"), F.lit(None).cast("int").alias("match_tier"))
    got = {(r.entry_month, r.source): (r.leads, r.not_found, r.buyers, r.month_revenue, r.other_revenue, r.revenue) for r in attribution.monthly_funnel(funnel, sales).collect()}
    zero = Decimal("0.00")
    assert got == {
        (dt.date(2024, 3, 1), "Facebook"): (1, 1, 0, zero, zero, zero),
        (dt.date(2024, 2, 1), "Google"): (1, 1, 1, Decimal("100.00"), Decimal("5.50"), Decimal("105.50")),
        (None, "Google"): (1, 1, 1, zero, Decimal("50.00"), Decimal("50.00")),
        (dt.date(2024, 1, 1), None): (1, 1, 0, zero, zero, zero),
    }


def test_status_history_keeps_runs_apart(spark):
    rows = [(1, "new", "2024-01-01", 1), (1, "new", "2024-01-01", 1), (1, "new", "2024-01-02", 2), (1, None, "2024-01-03", 3), (1, "new", "2024-01-04", 4), (2, None, "2024-01-01", 5)]
    raw = spark.createDataFrame(
        [(lead, (status,), day(loaded), seq) for lead, status, loaded, seq in rows],
        "lead_id long, status struct<label:string>, loaded_at timestamp_ntz, seq long",
    )
    got = [tuple(r) for r in attribution.status_history(raw).orderBy("lead_id", "version").collect()]
    first, third, fourth = day("2024-01-01"), day("2024-01-03"), day("2024-01-04")
    assert got == [(1, 1, "new", first, third, False), (1, 2, None, third, fourth, False), (1, 3, "new", fourth, None, True), (2, 1, None, first, None, True)]


def test_current_status_is_that_of_the_latest_leads(spark, odd_dir):
    current = attribution.lead_status_history(spark, odd_dir).where("is_current").select("lead_id", "status")
    latest = CrmData(spark, odd_dir).leads_latest(["lead_id", "status"])
    assert sorted(map(repr, current.collect())) == sorted(map(repr, latest.collect()))


def test_revenue_is_credited_once(spark, sf_small):
    total = CrmData(spark, sf_small).valid_sales(["net_value"]).agg(F.sum("net_value")).first()[0]
    sales = attribution.sale_attribution(spark, sf_small)
    assert sales.agg(F.sum("net_value")).first()[0] == total
    months = attribution.monthly_sales_funnel(spark, sf_small).agg(F.sum("revenue")).first()[0]
    assert months == sales.where("lead_id is not null").agg(F.sum("net_value")).first()[0]


def test_sales_search_filters(spark, sf_small):
    data = CrmData(spark, sf_small)
    every = attribution.search_sales(data)
    assert every.count() == data.sales_flat(["quote_id"]).count()
    assert attribution.search_sales(data, lead_id=-1).isEmpty()
    one = attribution.sale_attribution(spark, sf_small).where("lead_id is not null").orderBy("quote_id").first()
    found = attribution.search_sales(data, lead_id=one.lead_id, date_from=one.signed_at.date(), date_to=one.signed_at.date())
    assert one.quote_id in {r.quote_id for r in found.collect()}

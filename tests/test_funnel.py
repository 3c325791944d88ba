import pytest

from funnelkit.plans import expected_sql as sql
from funnelkit.plans import funnel
from funnelkit.plans.data import CrmData
from tests.compare import assert_same


@pytest.fixture(scope="module")
def data(spark, sf_mid):
    return CrmData(spark, sf_mid)


def test_leads_latest_matches_sql(data, sf_mid):
    assert_same(data.leads_latest(), sql.LEADS_LATEST, sf_mid)


def test_lead_phone_keys_matches_sql(data, sf_mid):
    assert_same(funnel.lead_phone_keys(data.leads_latest()), sql.LEAD_PHONE_KEYS, sf_mid)


def test_lead_categories_matches_sql(data, sf_mid):
    assert_same(funnel.lead_categories(data.leads_latest()), sql.LEAD_CATEGORIES, sf_mid)


def test_marketing_funnel_matches_or_join(spark, sf_mid):
    assert_same(funnel.marketing_funnel(spark, sf_mid), sql.MARKETING_FUNNEL, sf_mid)


def test_attended_match_matches_sql(spark, sf_mid):
    assert_same(funnel.lead_attended_match(spark, sf_mid), sql.LEAD_ATTENDED_MATCH, sf_mid)


def test_purchase_match_matches_sql(spark, sf_mid):
    assert_same(funnel.lead_purchase_match(spark, sf_mid), sql.LEAD_PURCHASE_MATCH, sf_mid)


def test_summary_matches_sql(spark, sf_mid):
    assert_same(funnel.funnel_summary(spark, sf_mid), sql.FUNNEL_SUMMARY, sf_mid)


def test_funnel_on_odd_rows(spark, odd_dir):
    assert_same(funnel.marketing_funnel(spark, odd_dir), sql.MARKETING_FUNNEL, odd_dir)

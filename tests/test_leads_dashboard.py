import datetime as dt

from funnelkit.plans.leads_dashboard import leads_dashboard_tables


def test_period_limits_every_table(spark):
    """Made-up leads around the ends of a period."""
    rows = [(1, dt.datetime(2024, 5, 1), "A", "Instagram"), (2, dt.datetime(2024, 5, 31, 23, 59), "A", "Google Pesquisa"),
            (3, dt.datetime(2024, 6, 1), "B", "Instagram"), (4, dt.datetime(2024, 4, 30, 23, 59), "A", "Instagram"), (5, None, "A", "Instagram")]
    leads = spark.createDataFrame(
        [(i, s, source, "Novo", at, None, None) for i, at, s, source in rows],
        "lead_id long, store string, source string, status string, entered_at timestamp_ntz, utm_content string, message string",
    )
    found = {(r["section"], r["key"], r["metric"]): r["value"] for r in leads_dashboard_tables(leads, dt.date(2024, 5, 1), dt.date(2024, 5, 31)).collect()}
    assert found["header", "leads", "rows"] == 2 and found["header", "leads", "rows_per_day"] == 1
    assert found["organic_sources_by_store", "A", "instagram"] == 1 and found["paid_sources_by_store", "A", "google_pesquisa"] == 1
    assert {k: v for (section, k, _), v in found.items() if section == "leads_by_day_store"} == {"2024-05-01 | A": 1, "2024-05-31 | A": 1}
    everything = {(r["section"], r["key"], r["metric"]): r["value"] for r in leads_dashboard_tables(leads).collect()}
    assert everything["header", "leads", "rows"] == 5

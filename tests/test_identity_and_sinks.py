import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from funnelkit.functions.phones import clean_phone
from funnelkit.operators import identity as operators_identity
from funnelkit.operators.identity import contact_components
from funnelkit.operators.numbering import number_rows
from funnelkit.plans import funnel, identity, leads_dashboard
from funnelkit.plans.data import CrmData
from funnelkit.sources.tables import read_table


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for lead, _, _ in rows:
        parent[lead] = lead
    first_by_key = {}
    for lead, phone, email in rows:
        for key in ((("p", phone) if phone else None), (("e", email) if email else None)):
            if key is None:
                continue
            if key in first_by_key:
                a, b = find(lead), find(first_by_key[key])
                parent[max(a, b)] = min(a, b)
            else:
                first_by_key[key] = lead
    groups = {}
    for lead in parent:
        groups.setdefault(find(lead), []).append(lead)
    return {lead: (min(g), len(g)) for g in groups.values() for lead in g}


def test_clusters_match_union_find(spark, sf_small):
    leads = CrmData(spark, sf_small).leads_latest()
    rows = [(r[0], r[1], r[2]) for r in leads.select("lead_id", clean_phone("phone"), "email").collect()]
    want = _union_find(rows)
    got = {r["lead_id"]: (r["cluster_id"], r["cluster_size"]) for r in contact_components(leads).collect()}
    assert got == want
    assert max(size for _, size in got.values()) > 1


def test_clusters_on_a_chain(spark):
    # Made-up contacts: a chain a-b-c-d linked alternately by phone and e-mail.
    leads = spark.createDataFrame(
        [(4, "11111111", None), (3, "11111111", "x@y.z"), (2, "22222222", "x@y.z"), (1, "22222222", None), (9, None, "")],
        "lead_id long, phone string, email string",
    )
    got = {r["lead_id"]: (r["cluster_id"], r["cluster_size"]) for r in contact_components(leads).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 9: (9, 1)}


def test_approx_distinct_within_bounds(spark, sf_mid):
    raw = read_table(spark, sf_mid, "leads")
    approx = identity.approx_distinct_leads(raw)
    from funnelkit.operators.landing import type_leads

    exact = type_leads(raw).where(F.col("entered_at").isNotNull()).groupBy(
        F.to_date("entered_at").alias("day"), "store"
    ).agg(F.count_distinct("lead_id").alias("exact"))
    cond = (approx["day"] == exact["day"]) & approx["store"].eqNullSafe(exact["store"])
    rows = approx.join(exact, cond).select("approx_leads", "exact").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        if r["exact"] >= 100:
            assert abs(r["approx_leads"] - r["exact"]) <= 0.05 * r["exact"]
        else:
            assert abs(r["approx_leads"] - r["exact"]) <= 2


def test_csv_export_round_trip(spark, sf_small, scratch):
    path = os.path.join(scratch, "csv")
    rows = leads_dashboard.leads_csv_export(spark, sf_small, path)
    leads_dashboard.leads_csv_export(spark, sf_small, path)  # a rerun replaces the folder
    files = glob.glob(os.path.join(path, "*.csv"))
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert text.count("lead_id,name,email") == len(files)
    back = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    assert back.count() == rows.count()
    got = {r["lead_id"]: r["name"] for r in back.collect()}
    want = {str(r["lead_id"]): r["name"] for r in rows.collect()}
    assert got == want


def test_snapshot_rerun_replaces_only_its_partition(spark, sf_small, scratch):
    path = os.path.join(scratch, "snap")
    funnel.funnel_snapshot_export(spark, sf_small, dt.date(2025, 1, 2), path)
    funnel.funnel_snapshot_export(spark, sf_small, dt.date(2025, 1, 3), path)
    funnel.funnel_snapshot_export(spark, sf_small, dt.date(2025, 1, 2), path)
    back = spark.read.parquet(path)
    n = funnel.marketing_funnel(spark, sf_small).count()
    counts = {r["snapshot_date"]: r["count"] for r in back.groupBy("snapshot_date").count().collect()}
    assert counts == {dt.date(2025, 1, 1): n, dt.date(2025, 1, 2): n}


def test_funnel_snapshot_write_is_restartable(spark, sf_small, scratch):
    path = os.path.join(scratch, "funnel")
    day = dt.date(2024, 12, 31)
    n = funnel.marketing_funnel(spark, sf_small, path=path, snapshot_date=day).count()
    funnel.marketing_funnel(spark, sf_small, path=path, snapshot_date=dt.date(2025, 1, 1))
    funnel.marketing_funnel(spark, sf_small, path=path, snapshot_date=day)
    back = spark.read.parquet(path)
    assert back.where(F.col("snapshot_date") == F.lit(day)).count() == n
    assert back.count() == 2 * n


def test_sheets_require_their_columns(spark):
    import pytest

    from funnelkit.operators.landing import roster_clean, stores_clean

    roster = spark.createDataFrame([("a", "p", "s", "Manhã")], "sheet string, person string, store string, shift string")
    with pytest.raises(ValueError, match="size"):
        roster_clean(roster)
    with pytest.raises(ValueError, match="size"):
        stores_clean(spark.createDataFrame([("s",)], "store string"))


def test_only_groups_linked_by_email_enter_the_rounds(spark, monkeypatch):
    # Made-up contacts: 1 and 2 share a phone, 3 shares an e-mail with 2, the others stand alone.
    rows = [(1, "11111111", "a@b.c"), (2, "11111111", "d@e.f"), (3, None, "d@e.f"), (4, "22222222", "g@h.i"), (5, None, None)]
    seen = []

    def noted(edges):
        seen.extend(map(tuple, edges.collect()))
        return smallest_linked(edges)

    smallest_linked = operators_identity.smallest_linked
    monkeypatch.setattr(operators_identity, "smallest_linked", noted)
    found = contact_components(spark.createDataFrame(rows, "lead_id long, phone string, email string")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)}
    assert sorted(seen) == [(1, "d@e.f"), (3, "d@e.f")]


def test_numbering_needs_no_second_shuffle_of_the_rows(spark):
    numbered = number_rows(spark.range(1000).selectExpr("(id * 7) % 1000 AS k"), ["k"], start=5)
    assert all(r.position == r.k + 5 for r in numbered.collect()) and numbered.count() == 1000
    assert "row_number" not in numbered._jdf.queryExecution().optimizedPlan().toString()

"""The contact matcher on a hand-worked example and on its plan."""

import datetime as dt
from decimal import Decimal

import pytest

from funnelkit.plans.funnel import build_funnel, funnel_buyers_by, summarize_funnel

P = {i: f"1190000000{i}" for i in range(1, 10)}
EVAL = "AVALIAÇÃO ESTÉTICA"


@pytest.fixture(scope="module")
def example(spark):
    # Made-up contacts for the test: pN and eN are distinct phones and e-mails.
    leads = spark.createDataFrame(
        [
            (1, "e1", P[1], "S1", "Instagram", None, None, dt.datetime(2024, 1, 1, 10), 1),
            (2, None, P[2], "S1", "Instagram", None, None, dt.datetime(2024, 1, 1, 10), 1),
            (3, None, P[3], "S1", "Instagram", None, None, dt.datetime(2024, 1, 1, 10), 1),
            (4, None, None, "S1", "Instagram", None, None, dt.datetime(2024, 1, 1, 10), 1),
            (5, "", "+55 " + P[1], "S1", "Instagram", None, None, dt.datetime(2024, 1, 1, 10), 1),
        ],
        "lead_id long, email string, phone string, store string, source string, utm_content string, "
        "message string, entered_at timestamp_ntz, entry_month int",
    )
    appts = spark.createDataFrame(
        [
            (11, 1, "Falta", [P[1]], None),
            (12, 2, "Atendido", [P[9]], "e1"),
            (13, 3, "Atendido", [P[1]], None),
            (14, 4, "Cancelado", [P[8], P[2]], None),
            (15, 5, "Reagendado", [P[3]], None),
        ],
        "appointment_id long, seq long, status string, phones array<string>, email string",
    ).selectExpr("*", f"'{EVAL}' AS procedure", "CAST(NULL AS timestamp_ntz) AS starts_at", "'S1' AS store")
    sales = spark.createDataFrame(
        [
            (21, 1, "A", [P[1]], Decimal("100.00")),
            (22, 2, "A", [P[1]], Decimal("50.00")),
            (23, 3, "B", [P[8], P[2]], Decimal("70.00")),
        ],
        "quote_id long, seq long, taxvat string, phones array<string>, net_value decimal(18,2)",
    ).selectExpr("*", "'S1' AS store", "TIMESTAMP_NTZ'2024-01-05 00:00:00' AS signed_at")
    return build_funnel(leads, appts, sales)


def test_hand_worked_funnel(example):
    rows = {r["lead_id"]: r for r in example.collect()}
    assert rows[1]["appointment_id"] == 12 and rows[1]["quote_id"] == 21 and rows[1]["customer_total"] == Decimal("150.00")
    assert rows[2]["appointment_id"] == 14 and rows[2]["quote_id"] == 23 and rows[2]["customer_total"] == Decimal("70.00")
    assert rows[3]["appointment_id"] is None and not rows[3]["purchased"]
    assert rows[4]["appointment_id"] is None and rows[4]["quote_id"] is None
    assert rows[5]["appointment_id"] == 13 and rows[5]["quote_id"] == 21
    assert rows[1]["days_to_purchase"] == 3


def test_hand_worked_summary(example):
    s = summarize_funnel(example).first()
    assert (s["leads"], s["attended"], s["other_status"], s["not_found"], s["buyers"]) == (5, 2, 1, 2, 3)
    assert s["revenue"] == Decimal("270.00")


def test_matching_plan_has_no_nested_loop(example):
    plan = example._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_result_survives_repartitioning(spark, example):
    again = example.repartition(3, "lead_id")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, example.collect()))


def test_summaries_carry_only_the_lead_columns_they_read(example):
    plan = funnel_buyers_by(example)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "any_value" in line and "entry_month" in line]


def test_visits_are_not_shuffled_again_to_meet_the_sales(example):
    assert "FullOuter" not in example._jdf.queryExecution().optimizedPlan().toString()


def test_each_state_of_a_lead_has_its_own_match(spark):
    # Made-up contacts for the test: lead 1 changed its phone between two fetches.
    leads = spark.createDataFrame(
        [(1, "old", P[1]), (1, "new", P[2]), (2, "new", None)], "lead_id long, fetch string, phone string"
    ).selectExpr("*", "'' AS email", "'S1' AS store", "'Google' AS source", "'x' AS category", "CAST(NULL AS timestamp_ntz) AS entered_at", "1 AS entry_month")
    appts = spark.createDataFrame([(11, 1, [P[1]]), (12, 2, [P[2]])], "appointment_id long, seq long, phones array<string>").selectExpr(
        "*", f"'{EVAL}' AS procedure", "'Atendido' AS status", "'' AS email", "CAST(NULL AS timestamp_ntz) AS starts_at", "'S1' AS store"
    )
    sales = spark.createDataFrame(
        [(21, 1, "A", [P[2]], Decimal("9.00"))], "quote_id long, seq long, taxvat string, phones array<string>, net_value decimal(18,2)"
    ).selectExpr("*", "'S1' AS store", "CAST(NULL AS timestamp_ntz) AS signed_at")
    rows = build_funnel(leads, appts, sales, state="fetch").select("lead_id", "fetch", "appointment_id", "quote_id").collect()
    assert {tuple(r) for r in rows} == {(1, "old", 11, None), (1, "new", 12, 21), (2, "new", None, None)} and len(rows) == 3

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from funnelkit.upkeep import crud

NOW = dt.datetime(2025, 1, 1)


def test_insert_numbers_after_max_id(spark):
    stored = spark.createDataFrame([(10, "a", 0, None)], "id long, name string, appointment_count int, created_at timestamp_ntz")
    batch = spark.createDataFrame([("c", 30), ("b", 20), ("d", 40)], "name string, seq long")
    out = {r["name"]: r for r in crud.insert_rows(stored, batch, NOW).collect()}
    assert (out["b"]["id"], out["c"]["id"], out["d"]["id"]) == (11, 12, 13)
    assert out["b"]["created_at"] == NOW and out["a"]["created_at"] is None


def test_patch_last_wins_null_clears_unknown_ignored(spark):
    stored = spark.createDataFrame([(1, "Novo", None), (2, "Novo", None)], "lead_id long, status string, updated_at timestamp_ntz")
    patches = spark.createDataFrame(
        [(1, 1, "Perdido"), (1, 2, None), (99, 3, "X")], "lead_id long, seq long, status string"
    ).withColumn("set_fields", F.array(F.lit("status")))
    out = {r["lead_id"]: r for r in crud.patch_rows(stored, patches, ["status"], NOW).collect()}
    assert out[1]["status"] is None and out[1]["updated_at"] == NOW
    assert out[2]["status"] == "Novo" and out[2]["updated_at"] is None
    assert 99 not in out


def test_delete_cascade(spark):
    leads = spark.createDataFrame([(1,), (2,)], "lead_id long")
    appts = spark.createDataFrame([(7, 1), (8, 2)], "appointment_id long, lead_id long")
    sales = spark.createDataFrame([(70, 1, 7), (80, 2, 8), (81, 2, 7)], "quote_id long, lead_id long, appointment_id long")
    out = crud.delete_cascade(leads, appts, sales, leads.where("lead_id = 1"), appts.where("appointment_id = 8").select("appointment_id"))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("lead", 2, 2, None), ("sale", 80, 2, None), ("sale", 81, 2, 7)]


def test_append_dimension_domain_check(spark):
    roster = spark.createDataFrame([("s", "A", "X", "Manhã", "P")], "sheet string, person string, store string, shift string, size string")
    batch = spark.createDataFrame([("s", "A", "X", "Manhã", "P"), ("s", "B", "X", "manhã", "P"), ("s", "C", "X", "Tarde", None)],
                                  "sheet string, person string, store string, shift string, size string")
    out, rejected = crud.append_dimension(roster, batch)
    assert out.count() == 2 and rejected.count() == 2


def test_lookup_by_key(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "lead_id long, name string")
    keys = spark.createDataFrame([(1,), (1,), (5,)], "lead_id long")
    assert [tuple(r) for r in crud.lookup_by_key(table, keys).collect()] == [(1, "a")]

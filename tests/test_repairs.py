"""Worked examples for cases that are rare in real tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from funnelkit.functions.dates import parse_typed_date, parse_wall_clock
from funnelkit.functions.nested import shortest_double
from funnelkit.operators import matching
from funnelkit.operators.identity import contact_components
from funnelkit.plans.leads_dashboard import leads_day_store_pivot
from funnelkit.sources import crm_reports
from funnelkit.sources.crm_reports import read_report, scan_report_pages


def test_store_names_that_differ_in_case_keep_their_columns(spark, scratch):
    day = dt.datetime(2024, 3, 5, 9)
    rows = [(1, day, "Alto"), (2, day, "ALTO"), (3, day, "ALTO"), (4, day, "Day"), (5, None, "Alto")]
    leads = spark.createDataFrame(rows, "lead_id long, entered_at timestamp_ntz, store string")
    leads_day_store_pivot(leads).write.parquet(f"{scratch}/pivot")
    (row,) = spark.read.parquet(f"{scratch}/pivot").collect()
    assert row.asDict() == {"day": day.date(), "ALTO": 2, "Alto (2)": 1, "Day (2)": 1}


def test_report_times_are_read_strictly(spark):
    texts = ["2024-03-05T14:22:10-03:00", "05/03/2024 14:22", "05/03/2024", "5/3/2024 9:05", "2024", "NaT", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select(parse_wall_clock("t").isNotNull().alias("report"), parse_typed_date("t").isNotNull().alias("sheet")).collect()
    assert [r.report for r in found] == [True, True, False, False, False, False, False]
    assert [r.sheet for r in found][:4] == [True] * 4


def test_amounts_print_without_exponent(spark):
    df = spark.createDataFrame([(12000000.0,), (150.0,), (0.0001,), (None,), (12345678.25,)], "x double")
    assert [r[0] for r in df.select(shortest_double(F.col("x"))).collect()] == ["12000000.0", "150.0", "0.0001", "None", "12345678.25"]


def test_two_fetches_in_one_folder_keep_their_records(spark, scratch):
    def page(fetch, ids, errors=None):
        return {"fetch": fetch, "page": 1, "data": {"records": [{"lead_id": i} for i in ids]}, "errors": errors}

    lines = [page("a", [1, 2]), page("a", [1, 2]), page("b", [3]), page(None, [4]), page(None, [5]), page("c", [], [{"message": "late"}])]
    with open(f"{scratch}/pages.json", "w", encoding="utf-8") as file:
        file.write("\n".join(map(json.dumps, lines)))
    records, failed = scan_report_pages(spark, f"{scratch}/pages.json", "leads")
    assert sorted(r.lead_id for r in records.collect()) == [1, 2, 3, 4, 5]
    assert [tuple(r) for r in failed.collect()] == [(1, "late")]


def test_report_pages_leave_little_garbage_to_look_through(spark):
    """Workers that read pages set loaded libraries apart; a page with a number as text is read all the same."""

    def fetch(report, page, options):
        import gc

        # Made-up leads for the test; page 2 has a name that is not text.
        lead = {"lead_id": page, "seq": gc.get_freeze_count(), "name": 7 if page == 2 else "Ana", "store": {"name": "Alto"}, "loaded_at": "2024-03-05T09:00:00"}
        return {"data": {"records": [lead, None], "meta": {"lastPage": 3}}}

    rows = sorted(read_report(spark, fetch, "leads").collect(), key=lambda r: r.lead_id)
    assert [(r.lead_id, r.name, r.store.name, r.loaded_at) for r in rows] == [
        (page, name, "Alto", dt.datetime(2024, 3, 5, 9)) for page, name in ((1, "Ana"), (2, "7"), (3, "Ana"))
    ]
    assert all(r.seq > 0 for r in rows)


def test_a_task_reads_several_report_pages(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(crm_reports, "TASKS_PER_CORE", 1)

    def fetch(report, page, options):
        return {"data": {"records": [{"lead_id": page}], "meta": {"lastPage": 3 * cores}}}

    leads = read_report(spark, fetch, "leads").select("lead_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.lead_id for r in leads) == list(range(1, 3 * cores + 1))
    assert len({r.task for r in leads}) == cores


def test_a_frequent_phone_is_dealt_over_parts(spark):
    """Three quarters of the rows share a phone; no task joins more than twice its even share."""
    small = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1", "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 40_000, 1, 40).selectExpr("id AS lead_id", "'phone' AS kind", "if(id < 30000, '119', string(id)) AS key", "sha2(string(id), 256) AS name")
        candidates = spark.createDataFrame([("phone", "119", 7), ("phone", "35000", 8)], "kind string, key string, hit int")
        candidates = candidates.groupBy("kind", "key").agg(F.min("hit").alias("hit"))
        joined = matching.attach(rows, candidates, ["kind", "key"]).withColumn("task", F.spark_partition_id())
        counts = joined.groupBy("task").agg(F.count("name").alias("rows"), F.count_if(F.col("hit") == 7).alias("hot"), F.count_if(F.col("hit") == 8).alias("one")).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(r["rows"] for r in counts) == 40_000 and sum(r["hot"] for r in counts) == 30_000 and sum(r["one"] for r in counts) == 1
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(r["rows"] for r in counts) <= 2 * 40_000 / partitions and sum(r["hot"] > 0 for r in counts) > partitions


def test_a_long_chain_of_contacts_is_one_person(spark):
    # Made-up leads: each shares its e-mail with one neighbour and its phone with the other.
    rows = [(i, f"1190000{(i + 1) // 2:04d}", f"a{i // 2}@x.com") for i in range(64)]
    found = contact_components(spark.createDataFrame(rows, "lead_id long, phone string, email string")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in found} == {(0, 64)}

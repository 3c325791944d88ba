"""How likely a new lead is to buy, learned from the leads before it.

What is known about a lead when it enters: its own fields and what its phone did
up to that day.  Phones are summed up by day first, so a number that thousands of
leads share costs one row a day and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit import rules
from funnelkit.functions.phones import clean_phone, clean_phone_list
from funnelkit.operators import landing
from funnelkit.plans.data import CrmData
from funnelkit.plans.funnel import with_category
from funnelkit.session import materialize, state_folder

LEAD_COLUMNS = ("lead_id", "phone", "email", "message", "source", "utm_content", "entered_at")
FEATURES = ("time_left", "phone_kind", "bought_before", "visited_before", "asked_before", "source_group", "category")
COMMON_SOURCES = 30  # further sources count as one


def phone_days(leads: DataFrame, known_sales: DataFrame, visits: DataFrame, sales: DataFrame, since: dt.datetime) -> DataFrame:
    """Per phone and day with an event: known sales, visits and leads of earlier days, and the last sale.

    ``known_sales`` and ``visits`` are those on record before ``since``, ``sales``
    all of them.  Events from ``since`` on are not counted.  ``last_known_sale``
    is the phone's last sale on record before ``since``, ``last_sale`` of all.
    """
    each = F.explode(F.array_distinct(clean_phone_list("phones")))
    kinds = ("sales", "visits", "leads")

    def events(rows: DataFrame, phone: Column, at: str, kind: str) -> DataFrame:
        return rows.select(phone.alias("key"), F.to_date(at).alias("day"), F.lit(kind).alias("kind"), F.col(at).alias("at"))

    every = events(known_sales, each, "signed_at", "sales").unionByName(events(visits, each, "starts_at", "visits"))
    every = every.unionByName(events(leads, F.col("key"), "entered_at", "leads")).unionByName(events(sales, each, "signed_at", "any sale"))
    known = F.col("at") < F.lit(since)
    days = every.where(F.col("key") != F.lit("")).groupBy("key", "day").agg(
        *[F.count_if(known & (F.col("kind") == k)).alias(k) for k in kinds],
        F.max(F.when(F.col("kind") == "any sale", F.col("at"))).alias("sale"),
        F.max(F.when(known & (F.col("kind") == "sales"), F.col("at"))).alias("known_sale"),
    )
    phone = Window.partitionBy("key")
    before = phone.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "key", "day", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"earlier_{k}") for k in kinds],
        F.max("sale").over(phone).alias("last_sale"), F.max("known_sale").over(phone).alias("last_known_sale"),
    )


def lead_features(
    leads: DataFrame, known_sales: DataFrame, visits: DataFrame, sales: DataFrame, since: dt.datetime, until: dt.datetime
) -> DataFrame:
    """lead_id, entered_at, teaches, bought and the features of every lead with an entry time.

    ``time_left`` tells how long a lead could be seen to buy: up to ``since`` for
    those that teach, up to ``until`` for the others.  A lead that teaches
    bought if its sale was signed before ``since``.
    """
    keyed = with_category(leads.where(F.col("entered_at").isNotNull())).withColumn("key", clean_phone("phone"))
    history = phone_days(keyed, known_sales, visits, sales, since)
    # A lead without a phone gets a key of its own, so that such leads don't pile up in one task.
    own = F.when(F.col("key") != F.lit(""), F.col("key")).otherwise(F.concat(F.lit("lead "), F.col("lead_id").cast("string")))
    known = keyed.withColumn("key", own).withColumn("day", F.to_date("entered_at")).join(history, ["key", "day"], "left")

    teaches = F.col("entered_at") < F.lit(since)
    end = F.when(teaches, F.lit(since)).otherwise(F.lit(until)).cast("timestamp_ntz")
    days_left = F.greatest(F.date_diff(end, "entered_at"), F.lit(0))

    def few(column: str, most: int) -> Column:
        return F.least(F.coalesce(column, F.lit(0)), F.lit(most)).cast("string")

    features = {
        "time_left": F.floor(F.log2(days_left / 7 + 1) * 2).cast("string"),
        "phone_kind": F.when(F.col("key").startswith("lead "), "none").when(F.length("key") < 10, "short").otherwise("whole"),
        "bought_before": few("earlier_sales", 2),
        "visited_before": few("earlier_visits", 2),
        # The power of ten of the leads that came with this phone: placeholders stand out.
        "asked_before": F.floor(F.log10(F.coalesce("earlier_leads", F.lit(0)) + 1)).cast("string"),
        "source_group": F.concat(F.lit("from "), F.coalesce("source", F.lit(""))),
        "category": F.col("category"),
    }
    last = F.when(teaches, F.col("last_known_sale")).otherwise(F.col("last_sale"))
    bought = F.coalesce(last >= F.col("entered_at"), F.lit(False))
    return known.select("lead_id", "entered_at", teaches.alias("teaches"), bought.alias("bought"), *[c.alias(f) for f, c in features.items()])


def fit_purchase_model(teaching: DataFrame) -> PipelineModel | None:
    """A logistic regression over the features, or None without leads to learn from.

    Equal leads are one weighted row.  The features have a few hundred thousand
    combinations at most, so the rows fit into one sorted partition, and the
    same leads always give the same model.
    """
    common = [r["source_group"] for r in teaching.groupBy("source_group").count().orderBy(F.desc("count"), "source_group").limit(COMMON_SOURCES).collect()]
    if not common:
        return None
    group = F.when(F.col("source_group").isin(common), F.col("source_group")).otherwise("other")
    rows = teaching.withColumn("source_group", group).groupBy(*FEATURES, F.col("bought").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("leads"))
    rows = materialize(rows.repartition(1).sortWithinPartitions(*FEATURES, "label"))
    indexed, encoded = [f"{f}_index" for f in FEATURES], [f"{f}_vector" for f in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(FEATURES), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(weightCol="leads", regParam=0.001, maxIter=50),
    ]).fit(rows)


def score_leads(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """lead_id, entered_at, score, bought; without a model every score is 0.5."""
    if model is None:
        return features.select("lead_id", "entered_at", F.lit(0.5).alias("score"), "bought")
    return model.transform(features).select("lead_id", "entered_at", vector_to_array("probability")[1].alias("score"), "bought")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row: scored leads, buyers, and the chance that a buyer scores higher than a non-buyer (null without either)."""
    counts = scored.agg(F.count(F.lit(1)).alias("leads"), F.count_if("bought").alias("buyers"))
    found = counts.first()
    area = None
    if 0 < found["buyers"] < found["leads"]:
        rows = scored.select("score", F.col("bought").cast("double").alias("label"))
        area = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(rows)
    return counts.withColumn("buyer_ranks_higher", F.lit(area).cast("double"))


def lead_scoring(
    spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2024, 10, 1), until: dt.datetime = dt.datetime(2025, 1, 1), folder: str | None = None
) -> DataFrame:
    """The probability that each lead since a date buys by ``until``, and whether it did.

    Leads before ``since`` teach the model, with the appointments and sales that
    were on record by then; what was recorded later touches no score.  A lead bought if a valid sale with its phone was signed at
    or after its entry.  Leads without an entry time take no part.  The model is
    saved as ``model`` and its quality on the scored leads as ``quality`` in
    ``folder`` (new), by default below the session's shared folder.
    """
    folder = state_folder(spark, "lead-scoring", folder)
    data = CrmData(spark, tables_dir)
    on_record = F.col("loaded_at") < F.lit(since)
    visits = landing.appointments_flat(data.raw.appointments.where(on_record), ["appointment_id", "starts_at", "status", "phones"])
    visits = visits.where(F.col("status").isin(*rules.ATTENDED_WORDS))
    known_sales = landing.valid_sales(landing.sales_flat(data.raw.gross_sales.where(on_record), ["signed_at", "phones", *landing.SALES_VALIDITY_COLUMNS]))
    sales = data.valid_sales(["signed_at", "phones"])
    features = materialize(lead_features(data.leads_latest(LEAD_COLUMNS), known_sales, visits, sales, since, until))
    model = fit_purchase_model(features.where("teaches"))
    if model is not None:
        model.write().save(os.path.join(folder, "model"))
    scored = materialize(score_leads(features.where("NOT teaches"), model))
    ranking_quality(scored).write.parquet(os.path.join(folder, "quality"))
    return scored

"""Contact matching: link leads to appointments and sales through phone or e-mail.

The three facts share no key, so identity comes from contact details: a lead
matches an appointment when the e-mails are equal, or when the lead's phone
occurs inside one of the appointment's phones.  Written naively that is an OR
join with a substring test, which Spark can only run as a nested loop over
leads x appointments.  Instead:

1. every candidate (appointment or sale) is exploded into tagged keys
   ``(kind, key)``: its e-mail, and every phone substring of 8+ digits under
   which a lead phone could find it (an exact phone for short numbers);
2. candidates are reduced to the best one per key with an aggregate, so a
   phone shared by thousands of visits (a front-desk placeholder) becomes a
   single row and cannot multiply the join; Spark pre-aggregates map-side,
   so such a hot key never lands whole in one task;
3. each lead's keys are equi-joined to the reduced candidates, and the best
   candidate per lead is again a ``min`` aggregate.

The result is exactly "the first candidate (by tier, then seq) reachable by
any key", i.e. the OR join, with two hash shuffles and no nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit import rules
from funnelkit.functions.phones import clean_phone, clean_phone_list, contained_keys, email_key
from funnelkit.operators.appointments import flag_columns, in_cohort

PHONE = "phone"
EMAIL = "email"

APPOINTMENT_FIELDS = ("appointment_id", "appointment_date", "appointment_procedure", "appointment_status", "appointment_store")


def lead_contact_keys(leads: DataFrame) -> DataFrame:
    """(lead_id, kind, key) for every non-blank phone key and non-empty e-mail."""
    phone = clean_phone("phone")
    email = email_key("email")
    keys = F.array(
        F.when(phone != F.lit(""), F.struct(F.lit(PHONE).alias("kind"), phone.alias("key"))),
        F.when(email.isNotNull(), F.struct(F.lit(EMAIL).alias("kind"), email.alias("key"))),
    )
    return (
        leads.select("lead_id", F.explode(F.array_compact(keys)).alias("k"))
        .select("lead_id", "k.kind", "k.key")
    )


def appointment_keys(substring_phones: bool = True) -> Column:
    """Tagged contact keys of an appointment row: its phone keys (every 8+ digit
    substring, or the exact phones) and its non-empty e-mail."""
    phones = clean_phone_list("phones")
    if substring_phones:
        phone_keys = F.array_distinct(F.flatten(F.transform(phones, contained_keys)))
    else:
        phone_keys = F.array_distinct(phones)
    tagged = F.transform(phone_keys, lambda k: F.struct(F.lit(PHONE).alias("kind"), k.alias("key")))
    email = email_key("email")
    return F.concat(
        tagged,
        F.array_compact(F.array(F.when(email.isNotNull(), F.struct(F.lit(EMAIL).alias("kind"), email.alias("key"))))),
    )


def visits_by_key(appts: DataFrame) -> DataFrame:
    """Every funnel appointment as ``visit``, once for each of its contact keys.

    Tier 0 is an attended evaluation (cohort funnel_attended), tier 1 any other
    funnel status (cohort funnel_other).  The best visit is the smallest: the lower
    tier wins, then the smallest ``seq`` (first in the feed).
    """
    attended = in_cohort("funnel_attended")
    other = in_cohort("funnel_other")
    visit = F.struct(
        F.when(attended, F.lit(0)).otherwise(F.lit(1)).alias("tier"),
        F.col("seq"),
        F.col("appointment_id"),
        F.col("starts_at").alias("appointment_date"),
        F.col("procedure").alias("appointment_procedure"),
        F.col("status").alias("appointment_status"),
        F.col("store").alias("appointment_store"),
    )
    exploded = appts.where(attended | other).select(
        visit.alias("visit"), F.explode(appointment_keys(substring_phones=True)).alias("k")
    )
    return exploded.select("k.kind", "k.key", "visit")


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per customer (taxvat): total net value and distinct quote count."""
    return (
        sales.where(F.col("taxvat").isNotNull())
        .groupBy("taxvat")
        .agg(F.sum("net_value").cast("decimal(18,2)").alias("customer_total"), F.countDistinct("quote_id").alias("number_of_quotes"))
    )


SALE_COLUMNS = ("quote_id", "seq", "store", "signed_at", "net_value", "taxvat", "phones")


def sale_candidates(valid: DataFrame) -> DataFrame:
    """Best valid sale per exact phone key, with its customer's totals.

    Both branches start from the same projection of the valid sales, so
    Spark computes the de-duplicated sales once and reuses the exchange.
    """
    sales = valid.select(*SALE_COLUMNS)
    exploded = sales.select(
        F.struct(
            "seq",
            "quote_id",
            F.col("store").alias("sale_store"),
            F.col("signed_at").alias("sale_date"),
            F.col("net_value").alias("first_quote"),
            "taxvat",
        ).alias("sale"),
        F.explode(F.array_distinct(clean_phone_list("phones"))).alias("key"),
    )
    best = exploded.groupBy(F.lit(PHONE).alias("kind"), "key").agg(F.min("sale").alias("sale"))
    totals = customer_totals(sales)
    return best.join(totals, best["sale.taxvat"] == totals["taxvat"], "left").select(
        "kind",
        "key",
        F.struct(
            "sale.*",
            totals["customer_total"].alias("customer_total"),
            totals["number_of_quotes"].alias("number_of_quotes"),
        ).alias("sale"),
    )


def lead_keys_with_attributes(leads: DataFrame) -> DataFrame:
    """Every lead column plus one (kind, key) row per contact key.

    A lead without any key keeps one row under a key unique to it, so such
    leads spread evenly over the join instead of piling up on a null key.
    """
    phone = clean_phone("phone")
    email = email_key("email")
    keys = F.array_compact(F.array(
        F.when(phone != F.lit(""), F.struct(F.lit(PHONE).alias("kind"), phone.alias("key"))),
        F.when(email.isNotNull(), F.struct(F.lit(EMAIL).alias("kind"), email.alias("key"))),
    ))
    own = F.array(F.struct(F.lit("none").alias("kind"), F.col("lead_id").cast("string").alias("key")))
    exploded = leads.select("*", F.explode(F.when(F.size(keys) > 0, keys).otherwise(own)).alias("_k"))
    return exploded.select(*leads.columns, F.col("_k.kind").alias("kind"), F.col("_k.key").alias("key"))


def attach(rows: DataFrame, found: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``rows`` to ``found``, which holds one row for each value of ``keys``.

    The keys are joined as one new column, so Spark deals both sides out anew
    just before the join.  That lets adaptive execution measure the parts and
    split those that a hot key fills (a phone that a tenth of all leads share)
    to the usual size, however large the table is.  Null keys find nothing.
    """
    key = F.concat_ws(" ", *keys) if len(keys) > 1 else F.concat(F.lit("="), F.col(keys[0]))
    return rows.withColumn("_key", key).join(found.withColumn("_key", key).drop(*keys), "_key", how).drop("_key")


def contact_candidates(appts: DataFrame, valid: DataFrame | None = None) -> DataFrame:
    """Best visit (and valid sale) per contact key.

    Visits and sales meet in one aggregate, so the visits, which have many keys
    each, are shuffled once and not again for a join with the sales.
    """
    found, best = visits_by_key(appts), [F.min("visit").alias("visit")]
    if valid is not None:
        found = found.unionByName(sale_candidates(valid), allowMissingColumns=True)
        best.append(F.min("sale").alias("sale"))
    return found.groupBy("kind", "key").agg(*best)


def with_matches(
    leads: DataFrame, appts: DataFrame, valid: DataFrame | None = None, ids: Sequence[str] = ("lead_id",)
) -> DataFrame:
    """Leads (one row per ``ids``) with their visit (and sale) match structs.

    The lead's own columns ride along through the key join and come back in
    the per-lead aggregate, so the leads are shuffled once per stage and never
    joined back to themselves.  Each column has its own aggregate, so those that
    nothing downstream reads are left out from the start.
    """
    aggs = [F.min(c).alias(c) for c in (("visit",) if valid is None else ("visit", "sale"))]
    joined = attach(lead_keys_with_attributes(leads), contact_candidates(appts, valid), ["kind", "key"])
    attrs = [c for c in leads.columns if c not in ids]
    return joined.groupBy(*ids).agg(*[F.any_value(c).alias(c) for c in attrs], *aggs)


def best_matches(leads: DataFrame, appts: DataFrame, valid: DataFrame | None = None) -> DataFrame:
    """Per lead: best visit (and sale) match structs."""
    return with_matches(leads.select("lead_id", "phone", "email"), appts, valid).drop("phone", "email")


def _appointment_columns(match: Column) -> list[Column]:
    return [match[f].alias(f) for f in APPOINTMENT_FIELDS]


def agenda_columns(visit: Column) -> list[Column]:
    """Agenda outcome: attended beats any other status, else not in the agenda."""
    return [
        visit["tier"].alias("match_tier"),
        visit["appointment_id"].alias("appointment_id"),
        visit["appointment_date"].alias("appointment_date"),
        visit["appointment_procedure"].alias("appointment_procedure"),
        F.coalesce(visit["appointment_status"], F.lit(rules.NOT_IN_AGENDA)).alias("appointment_status"),
        visit["appointment_store"].alias("appointment_store"),
    ]


def sale_columns(sale: Column) -> list[Column]:
    """The matched sale's fields and the buying customer's totals."""
    return [
        sale["quote_id"].alias("quote_id"),
        sale["sale_store"].alias("sale_store"),
        sale["sale_date"].alias("sale_date"),
        sale["first_quote"].alias("first_quote"),
        sale["customer_total"].alias("customer_total"),
        sale["number_of_quotes"].alias("number_of_quotes"),
        sale.isNotNull().alias("purchased"),
    ]


def match_attended(leads: DataFrame, appts: DataFrame) -> DataFrame:
    """Each lead's first attended funnel evaluation (nulls when none)."""
    m = best_matches(leads, appts)
    return m.select("lead_id", *_appointment_columns(F.when(F.col("visit.tier") == 0, F.col("visit"))))


def match_other_status(leads: DataFrame, appts: DataFrame) -> DataFrame:
    """For leads with no attended match: the first other-status evaluation."""
    m = best_matches(leads, appts)
    return m.where(F.col("visit").isNull() | (F.col("visit.tier") == 1)).select("lead_id", *_appointment_columns(F.col("visit")))


def match_agenda(leads: DataFrame, appts: DataFrame) -> DataFrame:
    """Every lead's agenda outcome (tiered match)."""
    m = best_matches(leads, appts)
    return m.select("lead_id", *agenda_columns(F.col("visit")))


def match_purchases(leads: DataFrame, valid: DataFrame) -> DataFrame:
    """Each lead's first valid sale by exact phone, with the customer's totals."""
    keys = lead_contact_keys(leads).where(F.col("kind") == F.lit(PHONE))
    best = attach(keys, sale_candidates(valid), ["kind", "key"], "inner").groupBy("lead_id").agg(F.min("sale").alias("sale"))
    return leads.select("lead_id").join(best, "lead_id", "left").select("lead_id", *sale_columns(F.col("sale")))


def unmatched_leads(leads: DataFrame, appts: DataFrame) -> DataFrame:
    """Leads found in neither appointment pass."""
    cols = ["lead_id", "name", "email", "phone", "store", "source", "entered_at"]
    m = with_matches(leads.select(*cols), appts)
    return m.where(F.col("visit").isNull()).select(*cols)


def match_exact_phone(leads: DataFrame, appts: DataFrame) -> DataFrame:
    """Variant: equal phone (one of the listed ones) or equal e-mail, five evaluation types, any status."""
    flags = flag_columns(F.col("status"), F.col("procedure"))
    payload = F.struct(
        "seq",
        "appointment_id",
        F.col("status").alias("appointment_status"),
        flags["is_attended"].alias("is_attended"),
        flags["is_scheduled"].alias("is_scheduled"),
        flags["is_missed"].alias("is_missed"),
    )
    candidates = (
        appts.where(F.col("procedure").isin(*rules.EVAL_5))
        .select(payload.alias("m"), F.explode(appointment_keys(substring_phones=False)).alias("k"))
        .groupBy(F.col("k.kind").alias("kind"), F.col("k.key").alias("key"))
        .agg(F.min("m").alias("m"))
    )
    best = attach(lead_contact_keys(leads), candidates, ["kind", "key"], "inner").groupBy("lead_id").agg(F.min("m").alias("m"))
    m = F.col("m")
    return leads.select("lead_id").join(best, "lead_id", "left").select(
        "lead_id",
        m["appointment_id"].alias("appointment_id"),
        m["appointment_status"].alias("appointment_status"),
        m["is_attended"].alias("is_attended"),
        m["is_scheduled"].alias("is_scheduled"),
        m["is_missed"].alias("is_missed"),
    )

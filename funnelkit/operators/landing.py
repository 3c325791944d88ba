"""Landing: type, flatten and de-duplicate the landed CRM report records.

Reports are fetched page by page and re-fetched later, so a record may land
several times.  Each table keeps one row per business key: the record with the
greatest ``loaded_at``, then the greatest ``seq`` (its position in the feed).
The choice is an aggregate (``max_by``) rather than a window: Spark combines
it map-side before the shuffle, so a key holding a huge share of the records
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit import rules
from funnelkit.functions.dates import full_weekday, parse_wall_clock
from funnelkit.functions.money import cents_to_amount, round_money
from funnelkit.functions.nested import (
    compose_address,
    entries_to_count_map,
    format_bill_items,
    join_field,
    non_empty,
    sum_map_keys,
)
from funnelkit.functions.text import categorize_lead, first_item_name, normalize_name, trim_spaces


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("loaded_at", "seq")) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Rows tied on ``order`` must be copies; any one of them is kept.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*payload), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*")


def latest_flat(
    raw: DataFrame,
    key: str,
    exprs: dict[str, Column],
    columns: Sequence[str] | None = None,
    order: Sequence[str] = ("loaded_at", "seq"),
) -> DataFrame:
    """Flatten to the requested columns only, then keep the latest row per key.

    Catalyst cannot prune fields out of the struct a ``max_by`` carries, so the
    projection happens first: the Parquet scan then reads only the nested
    fields the caller asked for.
    """
    wanted = [c for c in exprs if columns is None or c in columns or c == key]
    extra = [o for o in order if o not in wanted]
    flat = raw.select(*[exprs[c].alias(c) for c in wanted], *extra)
    return latest_per_key(flat, [key], order).select(*wanted)


# ---------------------------------------------------------------- leads


def type_leads(raw: DataFrame) -> DataFrame:
    """Lead records with report fields renamed and created_at parsed."""
    entered = parse_wall_clock("created_at")
    return raw.select(
        "lead_id",
        "name",
        "email",
        F.col("telephone").alias("phone"),
        "message",
        F.col("store.name").alias("store"),
        F.col("source.title").alias("source"),
        F.col("status.label").alias("status"),
        "utm_source",
        "utm_medium",
        "utm_term",
        "utm_content",
        "utm_campaign",
        "search_term",
        entered.alias("entered_at"),
        "created_at",
        "loaded_at",
        "seq",
    )


LEADS_LATEST_COLUMNS = (
    "lead_id", "name", "email", "phone", "message", "store", "source", "status",
    "utm_source", "utm_medium", "utm_term", "utm_content", "utm_campaign", "search_term",
    "entered_at", "entry_day", "entry_month", "entry_weekday", "loaded_at", "seq",
)


DERIVED_ENTRY_COLUMNS = ("entry_day", "entry_month", "entry_weekday")


def leads_latest(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per lead_id: its latest fetched state, typed.

    ``columns`` limits the output (and what is read) to those columns.  They may
    name ``category`` too: it is found record by record, so that the long message
    text never travels through a shuffle.
    """
    known = (*LEADS_LATEST_COLUMNS, "category")
    wanted = list(LEADS_LATEST_COLUMNS) if columns is None else [c for c in known if c in columns or c == "lead_id"]
    needs_entered = "entered_at" in wanted or any(c in wanted for c in DERIVED_ENTRY_COLUMNS)
    base = [c for c in wanted if c not in DERIVED_ENTRY_COLUMNS]
    if needs_entered and "entered_at" not in base:
        base.append("entered_at")
    typed = type_leads(raw)
    if "category" in wanted:
        typed = typed.withColumn("category", categorize_lead(F.col("utm_content"), F.col("message"), F.col("source")))
    order = [o for o in ("loaded_at", "seq") if o not in base]
    latest = latest_per_key(typed.select(*base, *order), ["lead_id"])
    derived = {
        "entry_day": F.dayofmonth("entered_at"),
        "entry_month": F.month("entered_at"),
        "entry_weekday": full_weekday("entered_at"),
    }
    return latest.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in wanted])


def unparsed_lead_records(raw: DataFrame) -> DataFrame:
    """Lead records whose created_at does not parse, with the raw text; copies stay."""
    unparsed = raw.where(parse_wall_clock("created_at").isNull())
    return unparsed.select("lead_id", "seq", "loaded_at", F.col("created_at").alias("raw_created_at"))


# ---------------------------------------------------------- appointments


def _chosen_booker() -> tuple[Column, Column]:
    """The original booker (the oldest parent's creator when named, else this
    booking's creator) and its group; '_não disponível' when neither is named."""
    parent = F.col("oldest_parent.created_by")
    own = F.col("created_by")
    use_parent = F.coalesce(parent["name"] != F.lit(""), F.lit(False))
    use_own = F.coalesce(own["name"] != F.lit(""), F.lit(False))
    chosen = F.when(use_parent, parent).when(use_own, own)
    name = F.coalesce(chosen["name"], F.lit(rules.NO_AGENT))
    group = F.coalesce(non_empty(chosen["group"]["name"]), F.lit(rules.NO_AGENT))
    return name, group


def appointment_exprs() -> dict[str, Column]:
    phones = F.filter(F.transform("customer.telephones", lambda t: t["number"]), lambda n: n.isNotNull())
    first_agent, first_agent_group = _chosen_booker()
    parent_created = F.col("oldest_parent.created_at")
    first_booked = F.when(
        F.coalesce(parent_created != F.lit(""), F.lit(False)), parse_wall_clock(parent_created)
    ).otherwise(parse_wall_clock("updated_at"))
    return {
        "appointment_id": F.col("appointment_id"),
        "customer_id": F.col("customer.id"),
        "customer_name": F.col("customer.name"),
        "email": F.col("customer.email"),
        "phones": F.coalesce(phones, F.array().cast("array<string>")),
        "phones_text": F.coalesce(F.array_join(phones, ", "), F.lit("")),
        "store": F.col("store.name"),
        "procedure": F.col("procedure.name"),
        "procedure_group": F.col("procedure.group_label"),
        "status": F.col("status.label"),
        "status_code": F.col("status.code"),
        "starts_at": parse_wall_clock("start_date"),
        "first_agent": first_agent,
        "first_agent_group": first_agent_group,
        "first_booked_at": first_booked,
        "comments_text": F.coalesce(join_field(F.col("comments"), "comment", "; "), F.lit("")),
        "has_before_photo": F.coalesce(F.col("before_photo_url") != F.lit(""), F.lit(False)),
        "has_after_photo": F.coalesce(F.col("after_photo_url") != F.lit(""), F.lit(False)),
        "seq": F.col("seq"),
    }


def appointments_flat(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per appointment_id with its original booker."""
    return latest_flat(raw, "appointment_id", appointment_exprs(), columns)


# ----------------------------------------------------------------- sales


def sale_exprs() -> dict[str, Column]:
    items = F.col("bill.items")
    items_text = format_bill_items(items)
    evaluators = F.filter(F.transform("evaluations", lambda e: e["employee"]["name"]), lambda n: n.isNotNull())
    return {
        "quote_id": F.col("quote_id"),
        "status": F.col("status"),
        "status_label": F.col("status_label"),
        "store": F.col("store.name"),
        "consultant": F.col("created_by.name"),
        "evaluators": F.when(F.size(evaluators) > 0, F.array_join(evaluators, ", ")),
        "signed_at": parse_wall_clock("customer_signed_at"),
        "created_ts": parse_wall_clock("created_at"),
        "net_value": cents_to_amount("bill.chargable_total"),
        "items_text": items_text,
        "first_item": first_item_name(items_text),
        "procedure_groups": F.coalesce(
            F.filter(F.transform(items, lambda i: i["procedure"]["group_label"]), lambda g: g.isNotNull()),
            F.array().cast("array<string>"),
        ),
        "customer_name": F.col("customer.name"),
        "email": F.col("customer.email"),
        "taxvat": F.col("customer.taxvat"),
        "occupation": F.col("customer.occupation.title"),
        "phones": F.coalesce(
            F.filter(F.transform("customer.telephones", lambda t: t["number"]), lambda n: n.isNotNull()),
            F.array().cast("array<string>"),
        ),
        "seq": F.col("seq"),
    }


SALES_VALIDITY_COLUMNS = ("status", "consultant", "store")


def sales_flat(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per sold quote: net value, item text, customer contacts."""
    return latest_flat(raw, "quote_id", sale_exprs(), columns)


def is_valid_sale() -> Column:
    """Whether a sale is completed, not by the back office and not from the excluded store.

    A null consultant or store is kept (only the listed values are excluded).
    """
    return (
        F.coalesce(F.col("status") == F.lit(rules.SALE_COMPLETED_STATUS), F.lit(False))
        & ~F.col("consultant").eqNullSafe(F.lit(rules.BACK_OFFICE_SELLER))
        & ~F.col("store").eqNullSafe(F.lit(rules.EXCLUDED_SALE_STORE))
    )


def valid_sales(sales: DataFrame) -> DataFrame:
    """The valid ones of flattened sales."""
    return sales.where(is_valid_sale())


# ------------------------------------------------------ quotes, payments


def pending_quotes_flat(raw: DataFrame) -> DataFrame:
    """Open quotes with money amounts, procedure lists and a composed address."""
    names = F.filter(F.transform("procedures", lambda p: p["name"]), lambda n: n != F.lit(""))
    groups = F.filter(F.transform("procedures", lambda p: p["group_label"]), lambda n: n != F.lit(""))
    return raw.select(
        "quote_id",
        parse_wall_clock("created_at").alias("created_ts"),
        parse_wall_clock("expiration_date").alias("expires_at"),
        "status_label",
        F.col("store.name").alias("store"),
        F.col("created_by.name").alias("consultant"),
        round_money("subtotal").alias("subtotal"),
        round_money("discount_amount").alias("discount"),
        round_money("total").alias("total"),
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("procedure_names"),
        F.when(F.size(groups) > 0, F.array_join(groups, ", ")).alias("procedure_groups"),
        F.col("customer.name").alias("customer_name"),
        F.col("customer.email").alias("email"),
        F.col("customer.primary_telephone").alias("phone"),
        compose_address(F.col("customer.address"), F.col("customer.address_line")).alias("address"),
    )


def payments_flat(raw: DataFrame) -> DataFrame:
    """Amounts due on sold quotes with the parent quote's fields.

    A null item procedure is simply skipped; it never fails the job.
    """
    quote = F.col("bill.quote")
    items = F.col("bill.items")
    groups = F.filter(F.transform(items, lambda i: i["procedure"]["group_label"]), lambda g: g.isNotNull())
    return raw.select(
        quote["id"].alias("quote_id"),
        round_money("amount").alias("amount"),
        round_money("paid_amount").alias("paid_amount"),
        "is_paid",
        parse_wall_clock("due_at").alias("due_at"),
        F.col("payment_method.name").alias("method"),
        quote["status_label"].alias("quote_status"),
        quote["store"]["name"].alias("store"),
        quote["created_by"]["name"].alias("consultant"),
        quote["cancelled_by"]["name"].alias("cancelled_by"),
        F.when(F.size(items) > 0, join_field(items, "description", "; ")).alias("item_names"),
        F.when(F.size(groups) > 0, F.array_join(groups, "; ")).alias("item_groups"),
        F.col("bill.customer.name").alias("customer_name"),
        compose_address(F.col("bill.customer.address"), F.col("bill.customer.address_line")).alias("address"),
    )


# ------------------------------------------------------ staff activity


def _latest_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(df, keys, order=("loaded_at",))


def agent_leads_flat(raw: DataFrame) -> DataFrame:
    """Daily agent lead-handling reports, one per agent, shift and period."""
    typed = raw.select(
        normalize_name("name").alias("agent"),
        "shift_number",
        "report_start",
        "report_end",
        F.coalesce("messages_count", F.lit(0).cast("bigint")).alias("messages_count"),
        F.coalesce("unique_messages_count", F.lit(0).cast("bigint")).alias("unique_messages_count"),
        "success_rate",
        "messages_count_by_status",
        "loaded_at",
    )
    latest = _latest_report(typed, ["agent", "shift_number", "report_start", "report_end"])
    counts = entries_to_count_map(F.col("messages_count_by_status"))
    return latest.select(
        "agent",
        "shift_number",
        "report_start",
        "report_end",
        "messages_count",
        "unique_messages_count",
        "success_rate",
        counts.alias("status_counts"),
        sum_map_keys(counts, rules.BOOKING_STATUS_CODES).alias("bookings_by_lead"),
        "loaded_at",
    )


def agent_bookings_flat(raw: DataFrame) -> DataFrame:
    """Daily agent booking reports with procedure-group counts."""
    typed = raw.select(
        normalize_name("name").alias("agent"),
        "shift_number",
        "report_start",
        "report_end",
        F.coalesce("appointments_count", F.lit(0).cast("bigint")).alias("appointments_count"),
        "count_by_procedure_group",
        "loaded_at",
    )
    latest = _latest_report(typed, ["agent", "shift_number", "report_start", "report_end"])
    counts = entries_to_count_map(F.col("count_by_procedure_group"))
    return latest.select(
        "agent",
        "shift_number",
        "report_start",
        "report_end",
        "appointments_count",
        counts.alias("group_counts"),
        *[F.try_element_at(counts, F.lit(code)).alias(code) for code, _ in rules.PROCEDURE_GROUPS],
        "loaded_at",
    )


def followup_flat(raw: DataFrame) -> DataFrame:
    """Daily follow-up entry and comment reports per consultant."""
    typed = raw.select(
        "report",
        normalize_name("name").alias("consultant"),
        "report_start",
        "report_end",
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
        F.coalesce("customer_ids", F.array().cast("array<bigint>")).alias("customer_ids"),
        "loaded_at",
    )
    latest = _latest_report(typed, ["report", "consultant", "report_start", "report_end"])
    return latest.select(
        "report",
        "consultant",
        "report_start",
        "report_end",
        "count",
        "customer_ids",
        F.size("customer_ids").alias("n_customers"),
    )


# ----------------------------------------------------------- spreadsheets


def _require(df: DataFrame, columns: Sequence[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def roster_clean(raw: DataFrame) -> DataFrame:
    """Staff roster rows on the morning or afternoon shift, names normalised."""
    _require(raw, ("person", "store", "shift", "size"), "roster")
    shift = F.lower(trim_spaces(F.col("shift")))
    return raw.where(shift.isin("manhã", "tarde")).select(
        "sheet",
        normalize_name("person").alias("person"),
        trim_spaces(F.col("store")).alias("store"),
        F.when(shift == F.lit("manhã"), F.lit(rules.SHIFT_MORNING)).otherwise(F.lit(rules.SHIFT_AFTERNOON)).alias("shift"),
        "size",
    )


def stores_clean(raw: DataFrame) -> DataFrame:
    """Store sheet rows with trimmed store names (repeats kept)."""
    _require(raw, ("store", "size"), "stores")
    return raw.select(trim_spaces(F.col("store")).alias("store"), "size")

"""Helpers for the nested fields of CRM report records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(col: Column) -> Column:
    """The text, or null when it is null or ''."""
    return F.when(col != F.lit(""), col)


def join_field(array: Column, field: str, sep: str, drop_blank: bool = False) -> Column:
    """Join one field of an array of structs; null elements are skipped."""
    values = F.transform(array, lambda x: x[field])
    if drop_blank:
        values = F.filter(values, lambda v: v != F.lit(""))
    return F.array_join(values, sep)


def list_or_null(text: Column) -> Column:
    """'' (nothing to join) becomes null."""
    return F.when(text != F.lit(""), text)


def shortest_double(col: Column) -> Column:
    """A double printed the way Python prints it: 150.0, 15.5, 0.1."""
    short = col.cast("string")
    # Spark writes large and small values with an exponent; these are spelled out.
    plain = F.regexp_replace(col.cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(col.isNull(), F.lit("None")).when(short.contains("E"), F.coalesce(plain, short)).otherwise(short)


def format_bill_items(items: Column) -> Column:
    """'<description> (Q:<quantity>, V:<amount>, D:<discount> - <percent>%)' joined by '; '."""

    def one(item: Column) -> Column:
        return F.concat(
            F.coalesce(item["description"], F.lit("None")),
            F.lit(" (Q:"),
            F.coalesce(item["quantity"].cast("string"), F.lit("None")),
            F.lit(", V:"),
            shortest_double(item["amount"]),
            F.lit(", D:"),
            shortest_double(item["discount_amount"]),
            F.lit(" - "),
            shortest_double(item["discount_percentage"]),
            F.lit("%)"),
        )

    return F.when(F.size(items) > 0, F.array_join(F.transform(items, one), "; "))


def compose_address(address: Column, address_line: Column) -> Column:
    """Non-empty street, number, additional, neighbourhood, city, state, postcode
    joined by ', '; else the non-empty address line; else null."""
    parts = [
        address["street"],
        address["number"],
        address["additional"],
        address["neighborhood"],
        address["city"],
        address["state"]["name"],
        address["postcode"],
    ]
    joined = F.array_join(F.filter(F.array(*parts), lambda p: p != F.lit("")), ", ")
    return F.coalesce(non_empty(joined), non_empty(address_line))


def entries_to_count_map(entries: Column) -> Column:
    """[{code, label}] to code -> count.

    A label that is not all ASCII digits counts 0; for a repeated code the
    last entry in list order wins.  Entries with a null code are skipped.
    """
    counted = F.transform(
        F.filter(entries, lambda e: e["code"].isNotNull()),
        lambda e, i: F.struct(
            e["code"].alias("code"),
            i.alias("pos"),
            F.when(e["label"].rlike("^[0-9]+$"), e["label"].try_cast("bigint"))
            .otherwise(F.lit(0).cast("bigint"))
            .alias("n"),
        ),
    )
    # Keep, per code, the entry that no later entry with the same code follows.
    last = F.filter(
        counted,
        lambda e: ~F.exists(counted, lambda o: (o["code"] == e["code"]) & (o["pos"] > e["pos"])),
    )
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["code"], F.coalesce(e["n"], F.lit(0).cast("bigint")))))


def sum_map_keys(counts: Column, keys) -> Column:
    """Sum of the listed keys of a count map; a missing key counts 0."""
    total = F.lit(0).cast("bigint")
    for key in keys:
        total = total + F.coalesce(F.try_element_at(counts, F.lit(key)), F.lit(0).cast("bigint"))
    return total

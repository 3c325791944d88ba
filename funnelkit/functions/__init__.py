"""Column functions: every function returns a Column expression, so it runs
inside Spark's generated code on the executors (no Python per row)."""

from funnelkit.functions.dates import month_bounds, parse_wall_clock, whole_days_between
from funnelkit.functions.money import cents_to_amount, parse_decimal_comma, percent, round_money
from funnelkit.functions.nested import (
    compose_address,
    entries_to_count_map,
    format_bill_items,
    join_field,
    sum_map_keys,
)
from funnelkit.functions.phones import clean_phone, contained_keys, email_key, split_phones
from funnelkit.functions.text import categorize_lead, first_item_name, keyword_category, normalize_name

__all__ = [
    "categorize_lead",
    "cents_to_amount",
    "clean_phone",
    "compose_address",
    "contained_keys",
    "email_key",
    "entries_to_count_map",
    "first_item_name",
    "format_bill_items",
    "join_field",
    "keyword_category",
    "month_bounds",
    "normalize_name",
    "parse_decimal_comma",
    "parse_wall_clock",
    "percent",
    "round_money",
    "split_phones",
    "sum_map_keys",
    "whole_days_between",
]

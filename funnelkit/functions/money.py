"""Money and number formatting.

Amounts are decimals (never doubles) once typed, so sums are exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents_to_amount(col: Column | str) -> Column:
    """Cents to an amount; null or non-numeric gives 0.00."""
    c = F.col(col) if isinstance(col, str) else col
    cents = F.coalesce(c.cast("string").try_cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    return (cents / F.lit(100)).cast(MONEY)


def parse_decimal_comma(col: Column | str) -> Column:
    """Comma-decimal text to an amount; '1.234,56' and other junk give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(","), F.lit(".")).try_cast(MONEY)


def round_money(col: Column | str) -> Column:
    """A double rounded half-even to cents."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c.cast("decimal(38,10)"), 2).cast(MONEY)


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 x part / whole rounded to ``digits``; null when whole is 0."""
    return F.round(F.try_divide(part * F.lit(100.0), whole.cast("double")), digits)


def format_brl(col: Column) -> Column:
    """'R$ 1.234,56': thousands with dots, decimals with a comma."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(col, 2), ",.", ".,"))


def format_count_share(count: Column, share: Column) -> Column:
    """'12 (3.4%)'."""
    return F.format_string("%d (%.1f%%)", count, share)

"""Phone and e-mail contact keys.

A phone key keeps ASCII digits only and drops one leading country code
``55`` (once, even when 55 is really the area code).  Blank keys never match
anything, so they are mapped to ``''`` here and filtered out by the matchers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A phone of this many digits or more matches any appointment phone that
# contains it; shorter phones only match an equal phone.
MIN_CONTAINED_DIGITS = 8


def clean_phone(col: Column | str) -> Column:
    """Digits-only phone key; null or digit-free text gives ''."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "")
    return F.regexp_replace(digits, "^55", "")


def split_phones(col: Column | str, sep: str = "/") -> Column:
    """Split a separated phone list and clean each entry (blank entries kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.split(c, sep), clean_phone)


def clean_phone_list(col: Column | str) -> Column:
    """Clean an array of phone strings, dropping entries that clean to ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.transform(c, clean_phone), lambda p: p != F.lit(""))


def has_area_code(col: Column | str) -> Column:
    """A clean phone of 10 or 11 digits carries its area code."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c).between(10, 11)


def email_key(col: Column | str) -> Column:
    """E-mail matching is exact: keep the text, but '' becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(""), c)


def contained_keys(phone: Column) -> Column:
    """Every key under which a clean phone can be found by another phone.

    A phone of 8+ digits is found by any substring of 8+ digits (a number
    written without its area code still matches); a shorter one only by
    itself.  An n-digit phone yields (n-7)(n-6)/2 keys: 10 for 11 digits.
    """
    n = F.length(phone)
    starts = F.sequence(F.lit(1), n - F.lit(MIN_CONTAINED_DIGITS - 1))
    long_keys = F.flatten(
        F.transform(
            starts,
            lambda s: F.transform(
                F.sequence(F.lit(MIN_CONTAINED_DIGITS), n - s + F.lit(1)),
                lambda length: F.substring(phone, s, length),
            ),
        )
    )
    return (
        F.when(n >= MIN_CONTAINED_DIGITS, long_keys)
        .when(n > 0, F.array(phone))
        .otherwise(F.array().cast("array<string>"))
    )

"""Text functions: name folding, keyword classification, item names."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelkit import rules

# Code points folded to ASCII: Latin-1 supplement through Latin Extended-B,
# Latin Extended Additional, and the general punctuation and letterlike
# blocks.  The table is built from Unicode's own compatibility decomposition.
_FOLD_RANGES = ((0x00A0, 0x0250), (0x1E00, 0x1F00), (0x2000, 0x2200), (0xFB00, 0xFB07))


@lru_cache(maxsize=1)
def _ascii_folding() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(single-char sources, single-char targets, multi-char replacements)."""
    src, dst, multi = [], [], []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode()
            if not folded or folded == ch:
                continue
            if len(folded) == 1:
                src.append(ch)
                dst.append(folded)
            else:
                multi.append((ch, folded))
    return "".join(src), "".join(dst), tuple(multi)


def fold_to_ascii(col: Column) -> Column:
    """Strip accents (NFKD) and drop whatever is still not ASCII."""
    src, dst, multi = _ascii_folding()
    out = col
    for ch, folded in multi:
        out = F.replace(out, F.lit(ch), F.lit(folded))
    out = F.translate(out, src, dst)
    return F.regexp_replace(out, "[^\\x00-\\x7F]", "")


def title_letter_runs(col: Column) -> Column:
    """Capitalise the first letter of each run of letters, lower the rest.

    ``initcap`` only starts words after spaces; splitting the lower-cased text
    after every non-letter gives ``D'Avila-Luz`` and ``3Rd`` like str.title().
    """
    pieces = F.split(F.lower(col), "(?<=[^a-z])")
    return F.array_join(F.transform(pieces, F.initcap), "")


def normalize_name(col: Column | str) -> Column:
    """Trim, collapse white space, fold to ASCII and title-case; null gives ''."""
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(c, "(?U)\\s+", " ")
    trimmed = F.regexp_replace(collapsed, "^ | $", "")
    return F.coalesce(title_letter_runs(fold_to_ascii(trimmed)), F.lit(""))


def trim_spaces(col: Column | str) -> Column:
    """Trim surrounding white space (any Unicode space), case unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "(?U)^\\s+|\\s+$", "")


def _first_keyword(text: Column, labels: Sequence[tuple[str, Column]]) -> Column:
    """The label of the first keyword, in the given order, found in the text; null without one.

    The text is made lower-case once, as the only element of an array: written
    out in every branch, Spark would repeat that for each keyword.
    """

    def found(lowered: Column) -> Column:
        (keyword, label), *rest = labels
        expr = F.when(F.contains(lowered, F.lit(keyword.lower())), label)
        for keyword, label in rest:
            expr = expr.when(F.contains(lowered, F.lit(keyword.lower())), label)
        return expr

    return F.get(F.transform(F.array(F.lower(text)), found), F.lit(0))


def keyword_category(col: Column | str, keywords=rules.CATEGORY_KEYWORDS) -> Column:
    """The category of the first keyword, in rule order, found in the text.

    The test ignores case but not accents; null text or no hit gives
    'Indefinido'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_first_keyword(c, [(k, F.lit(category)) for k, category in keywords]), F.lit(rules.UNDEFINED_CATEGORY))


def categorize_lead(utm_content: Column, message: Column, source: Column) -> Column:
    """Lead treatment category from ad content, then message, then exact fallbacks.

    Each text is searched once, and the message only if the content says nothing.
    """
    base, marker, override = rules.CATEGORY_OVERRIDE
    marked = F.coalesce(F.contains(utm_content, F.lit(marker)), F.lit(False))
    labels = [(k, F.when(marked, F.lit(override)).otherwise(F.lit(base)) if c == base else F.lit(c)) for k, c in rules.CATEGORY_KEYWORDS]
    fields = {"source": source, "message": message}
    fallbacks = [F.when(fields[field] == F.lit(value), F.lit(label)) for field, value, label in rules.CATEGORY_FALLBACKS]
    return F.coalesce(_first_keyword(utm_content, labels), _first_keyword(message, labels), *fallbacks, F.lit(rules.UNDEFINED_CATEGORY))


def first_item_name(col: Column | str) -> Column:
    """Item text before the first '(' (a trailing space is kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "(", 1)


def contains_any_ci(col: Column, words) -> Column:
    """Unicode-aware case-insensitive substring test; null gives false."""
    import re

    pattern = "(?iu)(" + "|".join(re.escape(w) for w in words) + ")"
    return F.coalesce(col.rlike(pattern), F.lit(False))


def presence_label(col: Column) -> Column:
    """Non-empty text or true gives 'Sim', anything else 'Não'."""
    return F.when(F.coalesce(col.cast("string"), F.lit("")).isin("", "false"), F.lit("Não")).otherwise(
        F.lit("Sim")
    )

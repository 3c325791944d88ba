"""Wall-clock time parsing and calendar parts.

CRM times arrive as ISO text with a ``-03:00`` offset, as day-first
``dd/MM/yyyy HH:mm`` text, or as junk (``''``, ``NaT``).  The business works in
local wall-clock time, so the offset is ignored and everything is a
``timestamp_ntz``; unparseable text becomes null rather than failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?\s*$"


_ISO = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}.*)?\s*$"
_REPORT_DAY_FIRST = r"^\s*\d{2}/\d{2}/\d{4} \d{2}:\d{2}\s*$"


def parse_wall_clock(col: Column | str) -> Column:
    """Report times: ISO text (offset ignored) or exactly dd/MM/yyyy HH:mm to timestamp_ntz; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_ISO) | c.rlike(_REPORT_DAY_FIRST), parse_typed_date(c))


def parse_typed_date(col: Column | str) -> Column:
    """Dates as people type them in sheets: also d/M/yyyy and without a time."""
    c = F.col(col) if isinstance(col, str) else col
    iso = c.try_cast("timestamp_ntz")
    day_first = F.try_make_timestamp_ntz(
        F.regexp_extract(c, _DAY_FIRST, 3).try_cast("int"),
        F.regexp_extract(c, _DAY_FIRST, 2).try_cast("int"),
        F.regexp_extract(c, _DAY_FIRST, 1).try_cast("int"),
        F.coalesce(F.regexp_extract(c, _DAY_FIRST, 4).try_cast("int"), F.lit(0)),
        F.coalesce(F.regexp_extract(c, _DAY_FIRST, 5).try_cast("int"), F.lit(0)),
        F.coalesce(F.regexp_extract(c, _DAY_FIRST, 6).try_cast("int"), F.lit(0)),
    )
    return F.coalesce(iso, F.when(c.rlike(_DAY_FIRST), day_first))


def full_weekday(col: Column | str) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "EEEE")


def date_parts(ts: Column) -> dict[str, Column]:
    """Day of month, month number and weekday name of a timestamp."""
    return {
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "weekday": full_weekday(ts),
    }


def month_bounds(col: Column) -> tuple[Column, Column]:
    """First and last day of the month of a date."""
    return F.trunc(col, "month"), F.last_day(col)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, floored (may be negative)."""
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.floor(seconds / F.lit(86400)).cast("bigint")

"""Date and period expressions.

All labels and bounds are UTC; jobs pin the session time zone before they
build these expressions (see ``retailscope.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH = "yyyy-MM"
DAY = "yyyy-MM-dd"


def ts_literal(text: str) -> Column:
    """An ISO date or date-time text as a timestamp literal (midnight for a date).

    The cast folds to a constant, so a comparison with a timestamp column
    reaches the Parquet scan as a pushed filter.
    """
    return F.lit(text).cast("timestamp")


def in_period(ts: Column | str, start: str, end: str, whole_end_day: bool = False) -> Column:
    """``start <= ts <= end``, both ends inclusive.

    An ``end`` given as a bare date means midnight at the start of that day,
    so the rest of that day is outside the period. ``whole_end_day=True``
    keeps the whole day of ``end`` instead (``ts`` before the next midnight).
    Both bounds fold to constants, so either form reaches the scan.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if whole_end_day:
        next_midnight = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp")
        return (c >= ts_literal(start)) & (c < next_midnight)
    return c.between(ts_literal(start), ts_literal(end))


def period_label(ts: Column | str, grain: str = "month") -> Column:
    """``yyyy-MM`` (grain ``month``) or ``yyyy-MM-dd`` (grain ``day``)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, MONTH if grain == "month" else DAY)


def month_index(ts: Column | str, first: Column | str) -> Column:
    """1-based calendar-month offset of ``ts`` from ``first``.

    ``12 x year difference + month difference + 1``; unlike
    ``months_between`` it ignores the day of the month, so 2020-12-31 and
    2021-01-01 are one month apart.
    """
    a = F.col(ts) if isinstance(ts, str) else ts
    b = F.col(first) if isinstance(first, str) else first
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b)) + 1).cast("bigint")


def iso_text_to_date(text: Column | str) -> Column:
    """Parse ISO ``yyyy-MM-dd`` text; text that does not parse becomes NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(c, "yyyy-MM-dd")

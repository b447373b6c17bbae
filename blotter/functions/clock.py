"""Times of day given as HHMM integers (``1530`` is 15:30, ``1`` is 00:01)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day, as inclusive HHMM ranges; any other non-NULL value,
# including impossible times, is night.
DAY_PARTS = (
    ("morning", 500, 1159),
    ("afternoon", 1200, 1659),
    ("evening", 1700, 2059),
)
NIGHT = "night"


def day_part(hhmm: str | Column) -> Column:
    """Part of the day of an HHMM time; NULL for a NULL time."""
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    label = F.when(c.isNull(), F.lit(None).cast("string"))
    for name, lo, hi in DAY_PARTS:
        label = label.when(c.between(lo, hi), F.lit(name))
    return label.otherwise(F.lit(NIGHT))


def valid_hhmm(hhmm: str | Column) -> Column:
    """True for a real clock time 0000-2359 with minutes below 60."""
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return c.isNotNull() & (c >= 0) & (c <= 2359) & (c % 100 < 60)


def hour_of(hhmm: str | Column) -> Column:
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return (c / 100).cast("int")

"""Report dates: text such as ``03/01/2015 12:00:00 AM`` to a date.

The extracts stamp every date with a literal midnight.  Only text of exactly
that form (two-digit month and day, four-digit year, a real calendar date)
is a date; any other text, including other times of day, single-digit
fields, impossible days and ISO dates, is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The one accepted form of a report date.
REPORT_DATE_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} 12:00:00 AM$"
REPORT_DATE_FORMAT = "MM/dd/yyyy"


def parse_report_date(text: str | Column) -> Column:
    """Date of a report-date text, or NULL unless it has the exact form."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when((F.length(c) == 22) & c.rlike(REPORT_DATE_REGEX),
                  F.try_to_date(F.substring(c, 1, 10), REPORT_DATE_FORMAT))


def require_report_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with a check that stops the job on non-NULL text that is no date.

    The check is a filter, so it also runs where later steps need no dates."""
    for name in columns:
        text = F.col(name)
        df = df.where(F.when(text.isNull() | parse_report_date(text).isNotNull(), True).otherwise(
            F.raise_error(F.concat(F.lit(f"unparseable {name}: "), text)).cast("boolean")))
    return df


def delay_days(reported: Column, occurred: Column) -> Column:
    """Days from occurrence to report (negative when reported earlier)."""
    return F.datediff(reported, occurred)


def iso_weekday(d: Column) -> Column:
    """Day of the week, 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1

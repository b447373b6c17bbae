"""Currency text such as ``$52,806`` to a number that sorts correctly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
# What is left after removing `$` and `,` and trimming must be digits with an
# optional decimal fraction.
_AMOUNT = r"^[0-9]+(\.[0-9]+)?$"


def parse_currency(text: str | Column) -> Column:
    """Dollar amount of a currency text, NULL when it is not a plain amount
    (``---``, ``N/A``, ``$250,000+``, ``$48,3OO``, NULL)."""
    c = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(F.regexp_replace(c, r"[$,]", ""), r"^\s+|\s+$", "")
    return F.when(bare.rlike(_AMOUNT), bare.try_cast(MONEY_TYPE))

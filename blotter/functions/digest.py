"""Digests that stand for whole rows where these would be shuffled or kept."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Iterable[str]) -> Column:
    """SHA-256 of the row's values; NULL differs from every text.

    Rows get the same digest when their values have the same text."""
    return F.unhex(F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256))

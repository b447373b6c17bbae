"""Ranking: top-k per group, global top-k and bottom-k.

Orders are given as ``(column, ascending)`` pairs so that bottom-k can
reverse every key.  An order should be total (end it with a key column) so
that ties are broken the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[tuple[str, bool]]


def sort_columns(order: Order) -> list[Column]:
    return [F.col(c).asc_nulls_first() if up else F.col(c).desc_nulls_last()
            for c, up in order]


def top_k_per_group(df: DataFrame, partition: Sequence[str], order: Order,
                    k: int, rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, numbered from 1 in ``order``.

    Spark plans the rank filter as a group limit applied before and after
    the window's shuffle, so only k rows per group and map task travel.
    """
    w = Window.partitionBy(*partition).orderBy(*sort_columns(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a sorted take, not a full sort)."""
    return df.orderBy(*sort_columns(order)).limit(k)

"""Reverse geocoding: incident points to ZIP codes, ZIP codes to income.

The incident table is large and a few block points hold a large share of
its rows (one station's front desk, malls, transit hubs), so a join on the
point would send all of a hot point's rows to one task.  Reports that only
need counts therefore aggregate incidents per point (and report keys)
first: partial aggregation on every executor collapses a hot point to one
row per task before anything is shuffled, and the join then moves counts,
not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.money import parse_currency

POINT = ["lat", "lon"]
BUSY_SHARE = 1000  # a point with more than one in so many rows is busy
BUSY_ROWS = 1_000_000  # a point with fewer rows never is
SAMPLED = 50  # rows of a busy point that a sample should hold
SALTS = 64  # tasks that a busy point's rows are dealt over


def point_zips(geocodes: DataFrame, mode: str = "all") -> DataFrame:
    """(lat, lon, zip_code) with a ZIP.

    ``all`` keeps every geocode row, so repeated rows and two-ZIP points fan
    out; ``one`` keeps each point's smallest ZIP."""
    rows = geocodes.where(F.col("zip_code").isNotNull()).select("lat", "lon", "zip_code")
    if mode == "all":
        return rows
    if mode == "one":
        return rows.groupBy(*POINT).agg(F.min("zip_code").alias("zip_code"))
    raise ValueError(f"geocode mode must be 'all' or 'one', not {mode!r}")


def dedupe_points(geocodes: DataFrame) -> DataFrame:
    """One row per distinct point with its smallest ZIP (NULL if none)."""
    return geocodes.groupBy(*POINT).agg(F.min("zip_code").alias("zip_code"))


def income_values(income: DataFrame) -> DataFrame:
    """Income rows with the currency text parsed (repeats kept)."""
    return income.select("zip_code", "community",
                         parse_currency("estimated_median_income").alias("median_income"))


def income_per_zip(income: DataFrame) -> DataFrame:
    """One row per ZIP: its largest parsed income and smallest community."""
    return (income_values(income).groupBy("zip_code")
            .agg(F.max("median_income").alias("median_income"),
                 F.min("community").alias("community")))


def counts_by_point(df: DataFrame, keys: Sequence[str] = (),
                    sums: dict | None = None) -> DataFrame:
    """Rows per (point, keys), with optional extra summed columns."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(expr).alias(name) for name, expr in (sums or {}).items()]
    return df.groupBy(*POINT, *keys).agg(*aggs)


def busy_points(table: DataFrame) -> DataFrame | None:
    """The points with so many rows of ``table`` that one task should not hold them.

    They are found in a sample; missing one costs time, never rows.  Fewer than
    BUSY_SHARE points can be busy, so their list stays small."""
    rows = table.count()
    if rows <= BUSY_ROWS:
        return None
    share = min(1.0, BUSY_SHARE * SAMPLED / rows)
    often = counts_by_point(table.sample(share, seed=1)).where(F.col("n") >= SAMPLED)
    return often.orderBy(F.desc("n")).limit(BUSY_SHARE).select(*POINT)


def join_on_point(rows: DataFrame, zips: DataFrame, spread: str, busy: DataFrame | None, how: str = "inner") -> DataFrame:
    """Join on the point, with ``busy`` points and rows without a point dealt over
    SALTS keys by the column ``spread``."""
    if busy is None:
        return rows.join(zips, POINT, how)
    marked = F.broadcast(busy.withColumn("busy", F.lit(True)))
    dealt = rows.join(marked, POINT, "left").withColumn("salt", F.when(
        F.col("busy") | F.col("lat").isNull(), F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")).otherwise(0))
    copies = zips.join(marked, POINT, "left").withColumn("salt", F.explode(
        F.when(F.col("busy"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.drop("busy").join(copies.drop("busy"), [*POINT, "salt"], how).drop("salt")

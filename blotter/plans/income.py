"""Incidents by ZIP code and income: reverse geocoding and income ranking.

Incidents are reduced to counts per block point and report key before any
join (see :mod:`blotter.operators.geocoding`), the ZIP-income candidates are
a handful of rows, and the chosen ZIP codes (at most 2k per year) are
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.operators.geocoding import (
    POINT, busy_points, counts_by_point, dedupe_points, income_per_zip, income_values, join_on_point, point_zips,
)
from blotter.operators.joins import with_strategy
from blotter.operators.ranking import Order, sort_columns
from blotter.plans.common import DUCKDB_FIREARM, DUCKDB_INCOME, DUCKDB_OCCURRED, occurred_on
from blotter.sources.tables import geocodes, income, incidents

TOP_ORDER: Order = [("median_income", False), ("zip_code", True)]
BOTTOM_ORDER: Order = [("median_income", True), ("zip_code", False)]


def clean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income rows with the currency text as a number."""
    return income_values(income(spark, data_dir))


# DuckDB oracle: parsed income.
CLEAN_INCOME_SQL = f"SELECT zip_code, community, {DUCKDB_INCOME} AS median_income FROM income"


def dedupe_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point with its smallest ZIP."""
    return dedupe_points(geocodes(spark, data_dir))


# DuckDB oracle: one ZIP per point.
DEDUPE_GEOCODES_SQL = "SELECT lat, lon, MIN(zip_code) AS zip_code FROM geocodes GROUP BY 1, 2"


def geocode_incidents(spark: SparkSession, data_dir: str, geocode: str = "all") -> DataFrame:
    """Every incident row with its point's ZIP, community and income.

    The busiest points' rows are dealt over several tasks."""
    rows = incidents(spark, data_dir).select("dr_no", "lat", "lon")
    joined = (join_on_point(rows, point_zips(geocodes(spark, data_dir), geocode), "dr_no", busy_points(rows))
                  .join(income_values(income(spark, data_dir)), "zip_code"))
    return joined.select("dr_no", "lat", "lon", "zip_code", "community", "median_income")


# DuckDB oracle: enriched incidents, every geocode row.
GEOCODE_INCIDENTS_SQL = f"""
SELECT i.dr_no, i.lat, i.lon, g.zip_code, m.community, {DUCKDB_INCOME} AS median_income
FROM incidents i JOIN geocodes g ON g.lat = i.lat AND g.lon = i.lon
JOIN income m ON m.zip_code = g.zip_code
"""


def victim_point_counts(df: DataFrame, year: int | None) -> DataFrame:
    """Victims per (point, descent[, year]) for one year, or every dated year."""
    occ = occurred_on()
    victims = df.where(F.col("vict_descent").isNotNull())
    if year is None:
        victims = victims.select(*POINT, "vict_descent", F.year(occ).alias("year"))
        return counts_by_point(victims.where(F.col("year").isNotNull()),
                               ["vict_descent", "year"])
    victims = victims.where(F.year(occ) == year).select(*POINT, "vict_descent")
    return counts_by_point(victims, ["vict_descent"])


def victims_joined(spark: SparkSession, data_dir: str, year: int | None,
                   strategies: dict[str, str] | None = None) -> DataFrame:
    """Victim counts joined to every ZIP of their point and every income row
    of the ZIP: (point, vict_descent[, year], n, zip_code, median_income)."""
    s = strategies or {}
    counts = victim_point_counts(incidents(spark, data_dir), year)
    zips = point_zips(geocodes(spark, data_dir), "all")
    incomes = income_values(income(spark, data_dir)).select("zip_code", "median_income")
    return (counts.join(with_strategy(zips, s.get("geocodes")), POINT)
                  .join(with_strategy(incomes, s.get("income")), "zip_code"))


def chosen_zips(joined: DataFrame, order: Order, k: int) -> DataFrame:
    """ZIPs of the first k distinct (ZIP, income) pairs in ``order``."""
    pairs = (joined.where(F.col("median_income").isNotNull())
                   .select("zip_code", "median_income").distinct())
    return pairs.orderBy(*sort_columns(order)).limit(k).select("zip_code").distinct()


def victims_by_income(spark: SparkSession, data_dir: str, year: int | None) -> DataFrame:
    """Victims per ZIP, income value and descent[, year]: a few thousand rows a year."""
    joined = victims_joined(spark, data_dir, year)
    return (joined.groupBy(*[c for c in joined.columns if c not in (*POINT, "n")])
                  .agg(F.sum("n").alias("n")))


def in_end_zips(rows: DataFrame, order: Order, k: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows in the ZIPs of the first k distinct (ZIP, income) pairs in ``order``."""
    known = F.col("median_income").isNotNull()
    pair = F.dense_rank().over(Window.partitionBy(*keys).orderBy(~known, *sort_columns(order)))
    first = F.min("slot").over(Window.partitionBy(*keys, "zip_code"))
    return (rows.withColumn("slot", F.when(known, pair)).withColumn("slot", first)
                .where(F.col("slot") <= k).drop("slot"))


def victims_at_income_end(spark: SparkSession, data_dir: str, order: Order,
                          year: int, k: int) -> DataFrame:
    return (in_end_zips(victims_by_income(spark, data_dir, year), order, k)
            .groupBy(F.col("vict_descent").alias("victim_descent"))
            .agg(F.sum("n").alias("victim_count"))
            .orderBy(F.col("victim_count").desc(), "victim_descent"))


def victims_at_income_end_by_joins(spark: SparkSession, data_dir: str, order: Order, year: int,
                                   k: int, strategies: dict[str, str]) -> DataFrame:
    """The same report with the chosen ZIPs joined back, each join by its strategy."""
    joined = victims_joined(spark, data_dir, year, strategies)
    chosen = with_strategy(chosen_zips(joined, order, k), strategies["chosen"])
    return (joined.join(chosen, "zip_code")  # chosen ZIPs are distinct
                  .groupBy(F.col("vict_descent").alias("victim_descent"))
                  .agg(F.sum("n").alias("victim_count"))
                  .orderBy(F.col("victim_count").desc(), "victim_descent"))


def victims_top_income(spark: SparkSession, data_dir: str, year: int = 2015,
                       k: int = 3) -> DataFrame:
    """Victims by descent in the k highest-income ZIPs with victims that year."""
    return victims_at_income_end(spark, data_dir, TOP_ORDER, year, k)


def victims_bottom_income(spark: SparkSession, data_dir: str, year: int = 2015,
                          k: int = 3) -> DataFrame:
    """Victims by descent in the k lowest-income ZIPs with victims that year."""
    return victims_at_income_end(spark, data_dir, BOTTOM_ORDER, year, k)


def _victims_end_sql(year: int, order: str, k: int = 3) -> str:
    return f"""
WITH j AS (
  SELECT i.vict_descent, g.zip_code, {DUCKDB_INCOME} AS median_income
  FROM incidents i JOIN geocodes g ON g.lat = i.lat AND g.lon = i.lon
  JOIN income m ON m.zip_code = g.zip_code
  WHERE i.vict_descent IS NOT NULL AND year({DUCKDB_OCCURRED}) = {year}
), p AS (SELECT DISTINCT zip_code, median_income FROM j WHERE median_income IS NOT NULL),
c AS (SELECT DISTINCT zip_code FROM (SELECT zip_code FROM p ORDER BY {order} LIMIT {k}))
SELECT vict_descent AS victim_descent, COUNT(*) AS victim_count
FROM j WHERE zip_code IN (SELECT zip_code FROM c) GROUP BY 1 ORDER BY 2 DESC
"""


# DuckDB oracles: victims in the top- and bottom-income ZIPs of 2015.
VICTIMS_TOP_INCOME_SQL = _victims_end_sql(2015, "median_income DESC, zip_code ASC")
VICTIMS_BOTTOM_INCOME_SQL = _victims_end_sql(2015, "median_income ASC, zip_code DESC")


def victims_income_hinted(spark: SparkSession, data_dir: str, year: int = 2015,
                          k: int = 3, geocodes_join: str = "none",
                          income_join: str = "none",
                          chosen_join: str = "none") -> DataFrame:
    """Both income ends with a caller-chosen strategy for each of the three
    joins (none, broadcast, merge, shuffle_hash, nested_loop); the rows do
    not depend on the strategies."""
    s = {"geocodes": geocodes_join, "income": income_join, "chosen": chosen_join}
    top = victims_at_income_end_by_joins(spark, data_dir, TOP_ORDER, year, k, s)
    bottom = victims_at_income_end_by_joins(spark, data_dir, BOTTOM_ORDER, year, k, s)
    return (top.select(F.lit("top").alias("income_end"), "*")
               .unionByName(bottom.select(F.lit("bottom").alias("income_end"), "*")))


# DuckDB oracle: both income ends.
VICTIMS_INCOME_HINTED_SQL = (
    f"SELECT 'top' AS income_end, * FROM ({VICTIMS_TOP_INCOME_SQL}) UNION ALL "
    f"SELECT 'bottom', * FROM ({VICTIMS_BOTTOM_INCOME_SQL})")


def zip_income_ranking(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """ZIPs with victims that year, ranked by parsed income, richest first,
    with the joined victim rows of each ZIP."""
    pairs = (victims_by_income(spark, data_dir, year)
             .groupBy("zip_code", "median_income").agg(F.sum("n").alias("n"))
             .withColumn("victim_rows", F.sum("n").over(Window.partitionBy("zip_code")))
             .where(F.col("median_income").isNotNull()))
    w = Window.orderBy(*sort_columns(TOP_ORDER))
    return (pairs.withColumn("income_rank", F.row_number().over(w))
                 .select("zip_code", "median_income", "income_rank", "victim_rows"))


# DuckDB oracle: ZIP income ranking for 2015.
ZIP_INCOME_RANKING_SQL = f"""
WITH j AS (
  SELECT g.zip_code, {DUCKDB_INCOME} AS median_income
  FROM incidents i JOIN geocodes g ON g.lat = i.lat AND g.lon = i.lon
  JOIN income m ON m.zip_code = g.zip_code
  WHERE i.vict_descent IS NOT NULL AND year({DUCKDB_OCCURRED}) = 2015
), p AS (SELECT DISTINCT zip_code, median_income FROM j WHERE median_income IS NOT NULL),
r AS (SELECT zip_code, COUNT(*) AS victim_rows FROM j GROUP BY 1)
SELECT p.zip_code, p.median_income,
       CAST(row_number() OVER (ORDER BY p.median_income DESC, p.zip_code) AS INTEGER) AS income_rank,
       r.victim_rows
FROM p JOIN r USING (zip_code)
"""


def victims_income_by_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The top- and bottom-income victim breakdown for every year at once."""
    rows = victims_by_income(spark, data_dir, None)
    ends = [in_end_zips(rows, order, k, ("year",)).withColumn("income_end", F.lit(end))
            for end, order in (("top", TOP_ORDER), ("bottom", BOTTOM_ORDER))]
    return (ends[0].unionByName(ends[1])
            .groupBy("year", "income_end", F.col("vict_descent").alias("victim_descent"))
            .agg(F.sum("n").alias("victim_count")))


# DuckDB oracle: both income ends for every year.
VICTIMS_INCOME_BY_YEAR_SQL = f"""
WITH j AS (
  SELECT CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year, i.vict_descent, g.zip_code,
         {DUCKDB_INCOME} AS median_income
  FROM incidents i JOIN geocodes g ON g.lat = i.lat AND g.lon = i.lon
  JOIN income m ON m.zip_code = g.zip_code
  WHERE i.vict_descent IS NOT NULL AND {DUCKDB_OCCURRED} IS NOT NULL
), p AS (SELECT DISTINCT year, zip_code, median_income FROM j WHERE median_income IS NOT NULL),
t AS (SELECT DISTINCT year, zip_code FROM (SELECT *, row_number() OVER (PARTITION BY year
        ORDER BY median_income DESC, zip_code) AS s FROM p) WHERE s <= 3),
b AS (SELECT DISTINCT year, zip_code FROM (SELECT *, row_number() OVER (PARTITION BY year
        ORDER BY median_income ASC, zip_code DESC) AS s FROM p) WHERE s <= 3)
SELECT year, 'top' AS income_end, vict_descent AS victim_descent, COUNT(*) AS victim_count
FROM j WHERE (year, zip_code) IN (SELECT (year, zip_code) FROM t) GROUP BY 1, 2, 3
UNION ALL
SELECT year, 'bottom', vict_descent, COUNT(*)
FROM j WHERE (year, zip_code) IN (SELECT (year, zip_code) FROM b) GROUP BY 1, 2, 3
"""


def victims_by_zip_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per year, ZIP and descent (every geocode row of a point)."""
    counts = victim_point_counts(incidents(spark, data_dir), None)
    return (counts.join(point_zips(geocodes(spark, data_dir), "all"), POINT)
                  .groupBy("year", "zip_code", "vict_descent")
                  .agg(F.sum("n").alias("victim_count")))


# DuckDB oracle: victims per year, ZIP and descent.
VICTIMS_BY_ZIP_DESCENT_SQL = f"""
SELECT CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year, g.zip_code, i.vict_descent,
       COUNT(*) AS victim_count
FROM incidents i JOIN geocodes g ON g.lat = i.lat AND g.lon = i.lon
WHERE i.vict_descent IS NOT NULL AND {DUCKDB_OCCURRED} IS NOT NULL AND g.zip_code IS NOT NULL
GROUP BY 1, 2, 3
"""


def zip_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per ZIP (smallest ZIP of the point) and year, with the
    ZIP's community and income."""
    occ = occurred_on()
    rows = (incidents(spark, data_dir).select(*POINT, F.year(occ).alias("year"))
            .where(F.col("year").isNotNull()))
    counts = (counts_by_point(rows, ["year"])
              .join(point_zips(geocodes(spark, data_dir), "one"), POINT)
              .groupBy("zip_code", "year").agg(F.sum("n").alias("incident_count")))
    return (counts.join(income_per_zip(income(spark, data_dir)), "zip_code", "left")
                  .select("zip_code", "year", "incident_count", "community",
                          "median_income"))


_ONE_ZIP = ("(SELECT lat, lon, MIN(zip_code) AS zip_code FROM geocodes "
            "WHERE zip_code IS NOT NULL GROUP BY 1, 2)")
_ZIP_INCOME = (f"(SELECT zip_code, MAX({DUCKDB_INCOME}) AS median_income, "
               "MIN(community) AS community FROM income GROUP BY 1)")
# DuckDB oracle: incidents per ZIP and year.
ZIP_INCIDENT_COUNTS_SQL = f"""
WITH c AS (
  SELECT z.zip_code, CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year, COUNT(*) AS incident_count
  FROM incidents i JOIN {_ONE_ZIP} z ON z.lat = i.lat AND z.lon = i.lon
  WHERE {DUCKDB_OCCURRED} IS NOT NULL GROUP BY 1, 2
)
SELECT c.zip_code, c.year, c.incident_count, m.community, m.median_income
FROM c LEFT JOIN {_ZIP_INCOME} m USING (zip_code)
"""


def zip_income_firearm_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP with an income: incidents, firearm incidents and their share."""
    rows = incidents(spark, data_dir).select(
        *POINT, F.when(is_firearm("weapon_used_cd"), 1).otherwise(0).alias("firearm"))
    counts = (counts_by_point(rows, sums={"firearms": F.col("firearm")})
              .join(point_zips(geocodes(spark, data_dir), "one"), POINT)
              .groupBy("zip_code")
              .agg(F.sum("n").alias("incident_count"),
                   F.sum("firearms").alias("firearm_count")))
    incomes = income_per_zip(income(spark, data_dir)).where(
        F.col("median_income").isNotNull())
    return (counts.join(incomes, "zip_code")
                  .select("zip_code", "median_income", "incident_count", "firearm_count",
                          (F.col("firearm_count") / F.col("incident_count"))
                          .alias("firearm_share")))


# DuckDB oracle: firearm rates by ZIP.
ZIP_INCOME_FIREARM_RATES_SQL = f"""
WITH c AS (
  SELECT z.zip_code, COUNT(*) AS incident_count,
         COUNT(*) FILTER (WHERE {DUCKDB_FIREARM}) AS firearm_count
  FROM incidents i JOIN {_ONE_ZIP} z ON z.lat = i.lat AND z.lon = i.lon GROUP BY 1
)
SELECT c.zip_code, m.median_income, c.incident_count, c.firearm_count,
       c.firearm_count / c.incident_count AS firearm_share
FROM c JOIN {_ZIP_INCOME} m USING (zip_code) WHERE m.median_income IS NOT NULL
"""

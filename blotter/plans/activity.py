"""What kind of incidents happen where: day parts, weapons, statuses,
victims, method codes, offence pairs and map hot spots."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.clock import DAY_PARTS, NIGHT, day_part
from blotter.functions.codes import has_known_point, is_firearm
from blotter.operators.ranking import top_k
from blotter.plans.common import DUCKDB_DAY_PART, DUCKDB_FIREARM, DUCKDB_OCCURRED, occurred_on
from blotter.sources.tables import incidents


def day_part_counts_of(df: DataFrame, premise: str = "STREET") -> DataFrame:
    """Incidents at one premise (exact text) per part of the day."""
    return (df.where(F.col("premis_desc") == premise)
              .groupBy(day_part("time_occ").alias("day_part"))
              .agg(F.count(F.lit(1)).alias("incident_count"))
              .orderBy(F.col("incident_count").desc(), F.col("day_part")))


def day_part_counts(spark: SparkSession, data_dir: str,
                    premise: str = "STREET") -> DataFrame:
    """Street incidents by part of the day."""
    return day_part_counts_of(incidents(spark, data_dir), premise)


# DuckDB oracle: street incidents by day part.
DAY_PART_COUNTS_SQL = f"""
SELECT {DUCKDB_DAY_PART} AS day_part, COUNT(*) AS incident_count
FROM incidents WHERE premis_desc = 'STREET' GROUP BY 1 ORDER BY 2 DESC
"""


def _label_hhmm(t):
    """Plain-Python day part of an HHMM value (same rule as the column)."""
    if t is None:
        return None
    for name, lo, hi in DAY_PARTS:
        if lo <= t <= hi:
            return name
    return NIGHT


def day_part_counts_rdd(spark: SparkSession, data_dir: str,
                        premise: str = "STREET") -> DataFrame:
    """The street day-part counts through the record-level RDD interface.

    Only the two needed fields leave the columnar scan; records are
    filtered, labelled, summed with a map-side combine and sorted by count,
    reading fields by name."""
    records = incidents(spark, data_dir).select("premis_desc", "time_occ").rdd
    counts = (records.filter(lambda r: r["premis_desc"] == premise)
                     .map(lambda r: (_label_hhmm(r["time_occ"]), 1))
                     .reduceByKey(lambda a, b: a + b)
                     .sortBy(lambda kv: kv[1], ascending=False))
    rows = counts.map(lambda kv: Row(day_part=kv[0], incident_count=kv[1]))
    return spark.createDataFrame(rows, "day_part string, incident_count bigint")


def day_part_by_premise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per premise (exact text, NULL included) and day part."""
    return (incidents(spark, data_dir)
            .groupBy("premis_desc", day_part("time_occ").alias("day_part"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


# DuckDB oracle: day parts for every premise.
DAY_PART_BY_PREMISE_SQL = f"""
SELECT premis_desc, {DUCKDB_DAY_PART} AS day_part, COUNT(*) AS incident_count
FROM incidents GROUP BY 1, 2
"""


def firearm_share_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year: incidents, those with a weapon, those with a firearm."""
    occ = occurred_on()
    return (incidents(spark, data_dir)
            .select("area", F.year(occ).alias("year"), "weapon_used_cd")
            .where(F.col("year").isNotNull())
            .groupBy("area", "year")
            .agg(F.count(F.lit(1)).alias("incident_count"),
                 F.count("weapon_used_cd").alias("weapon_count"),
                 F.count(F.when(is_firearm("weapon_used_cd"), 1)).alias("firearm_count"))
            .withColumn("firearm_share",
                        F.col("firearm_count") / F.col("incident_count")))


# DuckDB oracle: firearm share by area and year.
FIREARM_SHARE_BY_AREA_YEAR_SQL = f"""
SELECT area, CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year, COUNT(*) AS incident_count,
       COUNT(weapon_used_cd) AS weapon_count,
       COUNT(*) FILTER (WHERE {DUCKDB_FIREARM}) AS firearm_count,
       COUNT(*) FILTER (WHERE {DUCKDB_FIREARM}) / COUNT(*) AS firearm_share
FROM incidents WHERE {DUCKDB_OCCURRED} IS NOT NULL GROUP BY 1, 2
"""


def status_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case status counts per area, with each status's share of the area."""
    counts = (incidents(spark, data_dir).groupBy("area", "status")
              .agg(F.count(F.lit(1)).alias("incident_count")))
    total = F.sum("incident_count").over(Window.partitionBy("area"))
    return counts.withColumn("area_share", F.col("incident_count") / total)


# DuckDB oracle: status counts by area.
STATUS_COUNTS_BY_AREA_SQL = """
SELECT area, status, COUNT(*) AS incident_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY area) AS area_share
FROM incidents GROUP BY 1, 2
"""


def victim_age_by_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims and their mean known age (ages of 0 or below are unknown)."""
    known = F.when(F.col("vict_age") > 0, F.col("vict_age"))
    return (incidents(spark, data_dir)
            .where(F.col("vict_descent").isNotNull())
            .groupBy("vict_descent")
            .agg(F.count(F.lit(1)).alias("victim_count"),
                 F.count(known).alias("known_age_count"),
                 F.avg(known).alias("avg_age")))


# DuckDB oracle: victim age by descent.
VICTIM_AGE_BY_DESCENT_SQL = """
SELECT vict_descent, COUNT(*) AS victim_count,
       COUNT(*) FILTER (WHERE vict_age > 0) AS known_age_count,
       AVG(vict_age) FILTER (WHERE vict_age > 0) AS avg_age
FROM incidents WHERE vict_descent IS NOT NULL GROUP BY 1
"""


def mocode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports carrying each method-of-operation code (once per report)."""
    codes = F.array_distinct(F.filter(F.split(F.col("mocodes"), r"\s+"),
                                      lambda c: c != ""))
    return (incidents(spark, data_dir)
            .select(F.explode(codes).alias("mocode"))
            .groupBy("mocode")
            .agg(F.count(F.lit(1)).alias("report_count")))


# DuckDB oracle: method codes.
MOCODE_COUNTS_SQL = """
WITH c AS (
  SELECT list_distinct(list_filter(regexp_split_to_array(mocodes, '\\s+'), lambda x: x <> '')) AS codes
  FROM incidents
)
SELECT mocode, COUNT(*) AS report_count FROM (SELECT unnest(codes) AS mocode FROM c)
GROUP BY 1
"""


def offence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct offence codes recorded on the same report.

    A report has at most four codes, so at most six pairs; the pairs are
    built per row from the sorted distinct codes."""
    codes = F.array_sort(F.array_distinct(F.filter(
        F.array("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"),
        lambda c: c.isNotNull())))
    df = incidents(spark, data_dir).select(codes.alias("codes"))
    pairs = F.filter(F.array(*[
        F.when(F.size("codes") > j, F.struct(F.col("codes")[i].alias("code_a"),
                                             F.col("codes")[j].alias("code_b")))
        for i, j in combinations(range(4), 2)]), lambda p: p.isNotNull())
    return (df.select(F.inline(pairs))
              .groupBy("code_a", "code_b")
              .agg(F.count(F.lit(1)).alias("report_count")))


# DuckDB oracle: offence pairs.
OFFENCE_PAIRS_SQL = """
WITH c AS (
  SELECT list_distinct(list_filter([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4], lambda x: x IS NOT NULL)) AS codes
  FROM incidents
), p AS (
  SELECT a.code AS code_a, b.code AS code_b
  FROM (SELECT row_number() OVER () AS rid, codes FROM c) r,
       LATERAL (SELECT unnest(r.codes) AS code) a,
       LATERAL (SELECT unnest(r.codes) AS code) b
  WHERE a.code < b.code
)
SELECT code_a, code_b, COUNT(*) AS report_count FROM p GROUP BY 1, 2
"""


def grid_hotspots(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` map cells (a hundredth of a degree) with the most incidents."""
    cells = (incidents(spark, data_dir)
             .where(has_known_point())
             .select(F.floor(F.col("lat") * 100).cast("int").alias("cell_lat"),
                     F.floor(F.col("lon") * 100).cast("int").alias("cell_lon"))
             .groupBy("cell_lat", "cell_lon")
             .agg(F.count(F.lit(1)).alias("incident_count")))
    order = [("incident_count", False), ("cell_lat", True), ("cell_lon", True)]
    best = top_k(cells, order, k)
    w = Window.orderBy(F.col("incident_count").desc(), "cell_lat", "cell_lon")
    return best.select(F.row_number().over(w).alias("hotspot_rank"),
                       "cell_lat", "cell_lon", "incident_count")


# DuckDB oracle: grid hot spots.
GRID_HOTSPOTS_SQL = """
WITH c AS (
  SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon,
         COUNT(*) AS incident_count
  FROM incidents WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 GROUP BY 1, 2
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, cell_lat, cell_lon) AS INTEGER)
         AS hotspot_rank, cell_lat, cell_lon, incident_count FROM c
) WHERE hotspot_rank <= 50
"""


def approx_distinct_points_by_area(spark: SparkSession, data_dir: str,
                                   lg_config_k: int = 14) -> DataFrame:
    """Incidents and an estimate of their distinct locations per area and year.

    Each point is hashed to 64 bits and fed to a DataSketches HLL sketch
    (exact for small groups, about 0.8% error at lgK 14); partial sketches
    merge across executors, so no task ever holds the set of points."""
    occ = occurred_on()
    return (incidents(spark, data_dir)
            .where(has_known_point())
            .select("area", F.year(occ).alias("year"),
                    F.xxhash64("lat", "lon").alias("point"))
            .where(F.col("year").isNotNull())
            .groupBy("area", "year")
            .agg(F.count(F.lit(1)).alias("incident_count"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("point", lg_config_k))
                 .alias("estimate"))
            .select("area", "year", "incident_count",
                    F.least("estimate", "incident_count").alias("distinct_points")))

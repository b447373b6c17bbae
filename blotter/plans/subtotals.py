"""Counts with all their subtotals in one table."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.plans.common import DUCKDB_FIREARM, DUCKDB_OCCURRED, occurred_on
from blotter.sources.tables import incidents

DIMENSIONS = ["area", "year", "premise"]
COUNTS = ["incident_count", "report_count", "firearm_count"]
# Level names by grouping number, whose bits tell which columns are left out.
LEVELS = [",".join(c for c, out in zip(DIMENSIONS, left_out) if not out) or "total"
          for left_out in product((0, 1), repeat=len(DIMENSIONS))]


def subtotals_of(rows: DataFrame) -> DataFrame:
    """See :func:`incident_subtotals`; takes the incidents themselves."""
    reports = (rows.select("dr_no", "area", F.year(occurred_on()).alias("year"), F.col("premis_desc").alias("premise"),
                           is_firearm("weapon_used_cd").cast("int").alias("firearm"))
               .groupBy("dr_no", *DIMENSIONS).agg(F.count("*").alias("incident_count"), F.sum("firearm").alias("firearm_count"))
               .withColumn("places", F.count("*").over(Window.partitionBy("dr_no"))))
    # Reports found under one combination only can be counted early and added up.
    single = F.when((F.col("places") == 1) & F.col("dr_no").isNotNull(), 1).otherwise(0)
    added = (reports.groupBy(*DIMENSIONS).agg(F.sum("incident_count").alias("incident_count"),
                                              F.sum(single).alias("report_count"), F.sum("firearm_count").alias("firearm_count"))
             .cube(*DIMENSIONS).agg(F.grouping_id().alias("level"), *(F.sum(c).alias(c) for c in COUNTS)))
    spread = (reports.where("places > 1").cube(*DIMENSIONS)
              .agg(F.grouping_id().alias("level"), F.lit(0).cast("long").alias("incident_count"),
                   F.count_distinct("dr_no").alias("report_count"), F.lit(0).cast("long").alias("firearm_count")))
    return (added.unionByName(spread).groupBy("level", *DIMENSIONS).agg(*(F.sum(c).alias(c) for c in COUNTS))
            .where("incident_count > 0")  # an empty table has no total
            .withColumn("level", F.element_at(F.array(*map(F.lit, LEVELS)), F.col("level").cast("int") + 1)))


def incident_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, distinct reports and firearm incidents by area, year and premise,
    with every subtotal and the grand total.

    ``level`` names the columns that a row is counted by; the others are NULL.  A NULL
    in a column that is counted by is a value of its own.  Only the few reports that
    appear under several combinations are counted apart on every level."""
    return subtotals_of(incidents(spark, data_dir))


INCIDENT_SUBTOTALS_SQL = f"""
WITH r AS (SELECT dr_no, area, CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year, premis_desc AS premise,
                  {DUCKDB_FIREARM} AS firearm FROM incidents)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN GROUPING(area) = 0 THEN 'area' END, CASE WHEN GROUPING(year) = 0 THEN 'year' END,
                                 CASE WHEN GROUPING(premise) = 0 THEN 'premise' END), ''), 'total') AS level,
       area, year, premise, COUNT(*) AS incident_count, COUNT(DISTINCT dr_no) AS report_count,
       COUNT(*) FILTER (WHERE firearm) AS firearm_count
FROM r GROUP BY CUBE (area, year, premise)
"""

"""How complete the latest months are, given how late incidents get reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import month_index
from blotter.plans.common import DUCKDB_OCCURRED, DUCKDB_REPORTED, occurred_on, reported_on
from blotter.sources.tables import incidents


def eventual_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents on record for each offence and month of occurrence, and how many
    to expect once late reports are in.

    Past months tell by which share an offence's count still grows in the d-th month
    after the month of occurrence.  A month's count is multiplied by that growth for every
    d that it has not yet reached at the latest month of report.  Rows without two valid
    dates and rows reported before they occurred don't count; repeated rows do.

    The growth needs no table of months by delay: all rows reported with delay d are
    new in that step, and the rows that it starts from are those with a shorter delay
    less those of months that are not d months old yet."""
    return eventual_counts(incidents(spark, data_dir))


def eventual_counts(rows: DataFrame) -> DataFrame:
    """See :func:`eventual_monthly_counts`; takes the incidents themselves."""
    occurred, reported = occurred_on(), reported_on()
    counts = (rows.where(reported >= occurred)
              .groupBy("crm_cd", month_index(occurred).alias("month"), month_index(reported).alias("reported"))
              .agg(F.count("*").alias("n")))
    now = counts.agg(F.max("reported")).scalar()
    none = F.lit(0).cast("long")
    steps = (counts.select("crm_cd", F.inline(F.array(
                F.struct((F.col("reported") - F.col("month")).alias("months"), F.col("n").alias("late"), none.alias("here")),
                F.struct((now - F.col("month")).alias("months"), none.alias("late"), F.col("n").alias("here")))))
             .groupBy("crm_cd", "months").agg(F.sum("late").alias("late"), F.sum("here").alias("here")))
    offence = Window.partitionBy("crm_cd")
    others = (Window.unboundedPreceding, -1)
    base = F.sum(F.col("late") - F.col("here")).over(offence.orderBy("months").rowsBetween(*others))
    grown = steps.withColumn("growth", F.when(base > 0, 1 + F.col("late") / base).otherwise(1.0))
    to_come = F.product("growth").over(offence.orderBy(F.desc("months")).rowsBetween(*others))
    month = now - F.col("months")
    return grown.withColumn("to_come", F.coalesce(to_come, F.lit(1.0))).where("here > 0").select(
        "crm_cd", F.floor(month / 12).cast("int").alias("year"), (month % 12 + 1).cast("int").alias("month"),
        F.col("here").alias("incident_count"), (F.col("here") * F.col("to_come")).alias("expected_count"))


# Written from the definition: every month's count at every delay.
EVENTUAL_MONTHLY_COUNTS_SQL = f"""
WITH r AS (SELECT crm_cd, year(o) * 12 + month(o) - 1 AS m, year(p) * 12 + month(p) - 1 AS q
           FROM (SELECT crm_cd, {DUCKDB_OCCURRED} AS o, {DUCKDB_REPORTED} AS p FROM incidents) WHERE p >= o),
t AS (SELECT MAX(q) AS now, MIN(m) AS first FROM r),
d AS (SELECT now, unnest(range(1, now - first + 1)) AS d FROM t),
g AS (SELECT crm_cd, d, COUNT(*) FILTER (q - m <= d) AS later, COUNT(*) FILTER (q - m < d) AS before
      FROM r JOIN d ON m <= now - d GROUP BY ALL),
c AS (SELECT crm_cd, m, COUNT(*) AS n FROM r GROUP BY ALL)
SELECT c.crm_cd, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, n AS incident_count,
       n * coalesce(product(CASE WHEN before > 0 THEN later / before ELSE 1 END), 1) AS expected_count
FROM c CROSS JOIN t LEFT JOIN g ON g.crm_cd = c.crm_cd AND d > now - m GROUP BY c.crm_cd, m, n
"""

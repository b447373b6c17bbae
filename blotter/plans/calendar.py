"""When incidents happen and when they are reported.

Every job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame.  Aggregations run partially on each executor
before the shuffle, so only one row per group and task crosses the network;
windows then run over the small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import (
    REPORT_DATE_FORMAT, REPORT_DATE_REGEX, delay_days, iso_weekday,
    month_index, require_report_dates,
)
from blotter.operators.ranking import top_k_per_group
from blotter.plans.common import (
    DUCKDB_OCCURRED, DUCKDB_REPORTED, occurred_on, reported_on,
)
from blotter.sources.tables import incidents


def peak_months_of(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest months of each year; NULL dates form one group."""
    occ = occurred_on()
    counts = (df.select(F.year(occ).alias("year"), F.month(occ).alias("month"))
                .groupBy("year", "month")
                .agg(F.count(F.lit(1)).alias("incident_count")))
    ranked = top_k_per_group(counts, ["year"],
                             [("incident_count", False), ("month", True)],
                             k, "month_rank")
    return (ranked.select("year", "month", "incident_count", "month_rank")
                  .orderBy(F.col("year").asc_nulls_first(),
                           F.col("incident_count").desc(), F.col("month")))


def peak_months(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every year, the k months with the most incidents."""
    return peak_months_of(incidents(spark, data_dir), k)


# Spark SQL of the peak-months report over a named view of the incidents.
PEAK_MONTHS_SPARK_SQL = f"""
SELECT year, month, incident_count, month_rank
FROM (
  SELECT year(d) AS year, month(d) AS month, COUNT(*) AS incident_count,
         ROW_NUMBER() OVER (PARTITION BY year(d)
                            ORDER BY COUNT(*) DESC, month(d)) AS month_rank
  FROM (
    SELECT CASE WHEN length(date_occ) = 22 AND date_occ RLIKE '{REPORT_DATE_REGEX}'
                THEN try_to_date(substring(date_occ, 1, 10), '{REPORT_DATE_FORMAT}')
           END AS d
    FROM {{view}}
  )
  GROUP BY year(d), month(d)
)
WHERE month_rank <= :k
ORDER BY year NULLS FIRST, incident_count DESC, month
"""


def peak_months_sql(spark: SparkSession, data_dir: str, k: int = 3,
                    view_name: str = "incidents") -> DataFrame:
    """The peak-months report as one SQL statement over a session view."""
    incidents(spark, data_dir).createOrReplaceTempView(view_name)
    return spark.sql(PEAK_MONTHS_SPARK_SQL.replace("{view}", f"`{view_name}`"),
                     args={"k": k})


# DuckDB oracle: peak months.
PEAK_MONTHS_SQL = f"""
WITH c AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         COUNT(*) AS incident_count
  FROM (SELECT {DUCKDB_OCCURRED} AS d FROM incidents) GROUP BY 1, 2
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY incident_count DESC, month)
                 AS INTEGER) AS month_rank FROM c
)
SELECT year, month, incident_count, month_rank FROM r WHERE month_rank <= 3
ORDER BY year, incident_count DESC
"""


def top_offences_per_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent offence codes of each year."""
    occ = occurred_on()
    counts = (incidents(spark, data_dir)
              .select(F.year(occ).alias("year"), "crm_cd", "crm_cd_desc")
              .where(F.col("year").isNotNull())
              .groupBy("year", "crm_cd")
              .agg(F.count(F.lit(1)).alias("incident_count"),
                   F.min("crm_cd_desc").alias("crm_cd_desc")))
    ranked = top_k_per_group(counts, ["year"],
                             [("incident_count", False), ("crm_cd", True)],
                             k, "offence_rank")
    return ranked.select("year", "offence_rank", "crm_cd", "crm_cd_desc",
                         "incident_count")


# DuckDB oracle: top offences per year.
TOP_OFFENCES_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year, crm_cd,
         COUNT(*) AS incident_count, MIN(crm_cd_desc) AS crm_cd_desc
  FROM incidents WHERE {DUCKDB_OCCURRED} IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY incident_count DESC, crm_cd)
                 AS INTEGER) AS offence_rank FROM c
)
SELECT year, offence_rank, crm_cd, crm_cd_desc, incident_count FROM r WHERE offence_rank <= 5
"""


def top_premises_per_area(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent premise descriptions (exact text) of each area."""
    counts = (incidents(spark, data_dir)
              .where(F.col("premis_desc").isNotNull())
              .groupBy("area", "premis_desc")
              .agg(F.count(F.lit(1)).alias("incident_count")))
    ranked = top_k_per_group(counts, ["area"],
                             [("incident_count", False), ("premis_desc", True)],
                             k, "premise_rank")
    return ranked.select("area", "premise_rank", "premis_desc", "incident_count")


# DuckDB oracle: top premises per area (binary order of the text).
TOP_PREMISES_PER_AREA_SQL = """
WITH c AS (
  SELECT area, premis_desc, COUNT(*) AS incident_count
  FROM incidents WHERE premis_desc IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY area
                 ORDER BY incident_count DESC, premis_desc) AS INTEGER)
            AS premise_rank FROM c
)
SELECT area, premise_rank, premis_desc, incident_count FROM r WHERE premise_rank <= 3
"""


def hour_of_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year and hour of the day (valid HHMM times only)."""
    from blotter.functions.clock import hour_of, valid_hhmm
    occ = occurred_on()
    return (incidents(spark, data_dir)
            .select(F.year(occ).alias("year"), "time_occ")
            .where(F.col("year").isNotNull() & valid_hhmm("time_occ"))
            .groupBy("year", hour_of("time_occ").alias("hour"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


# DuckDB oracle: incidents per year and hour.
HOUR_OF_DAY_COUNTS_SQL = f"""
SELECT CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year, CAST(time_occ // 100 AS INTEGER) AS hour,
       COUNT(*) AS incident_count
FROM incidents
WHERE {DUCKDB_OCCURRED} IS NOT NULL AND time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60
GROUP BY 1, 2
"""


def weekday_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area and weekday (1 Monday .. 7 Sunday), with the
    weekday's share of the area's dated incidents."""
    occ = occurred_on()
    counts = (incidents(spark, data_dir)
              .select("area", iso_weekday(occ).alias("weekday"))
              .where(F.col("weekday").isNotNull())
              .groupBy("area", "weekday")
              .agg(F.count(F.lit(1)).alias("incident_count")))
    total = F.sum("incident_count").over(Window.partitionBy("area"))
    return counts.withColumn("area_share", F.col("incident_count") / total)


# DuckDB oracle: weekday counts by area.
WEEKDAY_COUNTS_BY_AREA_SQL = f"""
WITH c AS (
  SELECT area, CAST(isodow({DUCKDB_OCCURRED}) AS INTEGER) AS weekday, COUNT(*) AS incident_count
  FROM incidents WHERE {DUCKDB_OCCURRED} IS NOT NULL GROUP BY 1, 2
)
SELECT area, weekday, incident_count,
       incident_count / SUM(incident_count) OVER (PARTITION BY area) AS area_share
FROM c
"""


def monthly_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents per area over a gap-free run of months, with the
    previous month's count and a trailing twelve-month total."""
    occ = occurred_on()
    counts = (incidents(spark, data_dir)
              .select("area", month_index(occ).alias("mi"))
              .where(F.col("mi").isNotNull())
              .groupBy("area", "mi")
              .agg(F.count(F.lit(1)).alias("incident_count")))
    months = (counts.groupBy("area")
              .agg(F.min("mi").alias("lo"), F.max("mi").alias("hi"))
              .select("area", F.explode(F.sequence("lo", "hi")).alias("mi")))
    full = (months.join(counts, ["area", "mi"], "left")
                  .fillna(0, subset=["incident_count"]))
    w = Window.partitionBy("area").orderBy("mi")
    return full.select(
        "area",
        F.floor(F.col("mi") / 12).cast("int").alias("year"),
        (F.col("mi") % 12 + 1).cast("int").alias("month"),
        "incident_count",
        F.lag("incident_count", 1).over(w).alias("prev_month_count"),
        F.sum("incident_count").over(w.rowsBetween(-11, 0)).alias("trailing_12m_count"),
    )


# DuckDB oracle: monthly trend by area.
MONTHLY_TREND_BY_AREA_SQL = f"""
WITH c AS (
  SELECT area, year(d) * 12 + month(d) - 1 AS mi, COUNT(*) AS incident_count
  FROM (SELECT area, {DUCKDB_OCCURRED} AS d FROM incidents) WHERE d IS NOT NULL GROUP BY 1, 2
), b AS (SELECT area, MIN(mi) AS lo, MAX(mi) AS hi FROM c GROUP BY area),
m AS (SELECT area, unnest(range(lo, hi + 1)) AS mi FROM b),
f AS (SELECT m.area, m.mi, coalesce(c.incident_count, 0) AS incident_count
      FROM m LEFT JOIN c USING (area, mi))
SELECT area, CAST(mi // 12 AS INTEGER) AS year, CAST(mi % 12 + 1 AS INTEGER) AS month,
       incident_count,
       LAG(incident_count) OVER (PARTITION BY area ORDER BY mi) AS prev_month_count,
       CAST(SUM(incident_count) OVER (PARTITION BY area ORDER BY mi
            ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_12m_count
FROM f
"""


def parse_incident_dates(spark: SparkSession, data_dir: str,
                         strict: bool = False) -> DataFrame:
    """Both report dates of every row as dates, and the reporting delay.

    With ``strict`` the job fails on the first non-NULL date text that does
    not have the exact midnight form."""
    rows = incidents(spark, data_dir)
    if strict:
        rows = require_report_dates(rows, ["date_occ", "date_rptd"])
    return (rows.select("dr_no", occurred_on().alias("occurred_on"), reported_on().alias("reported_on"))
            .withColumn("report_delay_days",
                        delay_days(F.col("reported_on"), F.col("occurred_on"))))


# DuckDB oracle: parsed dates.
PARSE_INCIDENT_DATES_SQL = f"""
SELECT dr_no, {DUCKDB_OCCURRED} AS occurred_on, {DUCKDB_REPORTED} AS reported_on,
       CAST({DUCKDB_REPORTED} - {DUCKDB_OCCURRED} AS INTEGER) AS report_delay_days
FROM incidents
"""


def reporting_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late reports come, per year of occurrence."""
    occ, rep = occurred_on(), reported_on()
    delays = (incidents(spark, data_dir)
              .select(F.year(occ).alias("year"), delay_days(rep, occ).alias("delay"))
              .where(F.col("delay").isNotNull()))
    return delays.groupBy("year").agg(
        F.count(F.lit(1)).alias("report_count"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count(F.when(F.col("delay") >= 30, 1)).alias("late_count"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative_count"),
    )


# DuckDB oracle: reporting delay by year.
REPORTING_DELAY_BY_YEAR_SQL = f"""
WITH d AS (
  SELECT CAST(year({DUCKDB_OCCURRED}) AS INTEGER) AS year,
         CAST({DUCKDB_REPORTED} - {DUCKDB_OCCURRED} AS INTEGER) AS delay
  FROM incidents
)
SELECT year, COUNT(*) AS report_count, AVG(delay) AS avg_delay_days,
       MAX(delay) AS max_delay_days, COUNT(*) FILTER (WHERE delay >= 30) AS late_count,
       COUNT(*) FILTER (WHERE delay < 0) AS negative_count
FROM d WHERE delay IS NOT NULL GROUP BY year
"""


def late_reports(spark: SparkSession, data_dir: str, min_days: int = 365) -> DataFrame:
    """Every report filed at least ``min_days`` after the incident."""
    occ, rep = occurred_on(), reported_on()
    return (incidents(spark, data_dir)
            .select("dr_no", occ.alias("occurred_on"), rep.alias("reported_on"),
                    "area", "crm_cd")
            .withColumn("delay_days", delay_days(F.col("reported_on"),
                                                 F.col("occurred_on")))
            .where(F.col("delay_days") >= min_days)
            .select("dr_no", "occurred_on", "reported_on", "delay_days", "area",
                    "crm_cd"))


# DuckDB oracle: late reports.
LATE_REPORTS_SQL = f"""
SELECT * FROM (
  SELECT dr_no, {DUCKDB_OCCURRED} AS occurred_on, {DUCKDB_REPORTED} AS reported_on,
         CAST({DUCKDB_REPORTED} - {DUCKDB_OCCURRED} AS INTEGER) AS delay_days, area, crm_cd
  FROM incidents
) WHERE delay_days >= 365
"""

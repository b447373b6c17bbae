"""Profiling and validating the raw incident extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import valid_hhmm
from blotter.functions.codes import has_known_point
from blotter.functions.digest import row_digest
from blotter.plans.common import DUCKDB_OCCURRED, DUCKDB_REPORTED, occurred_on, reported_on
from blotter.sources.tables import INCIDENT_COLUMNS, geocodes, incidents

ROWS_A_TASK = 250_000


def typed_dates(df: DataFrame) -> DataFrame:
    """The extract with both date texts replaced by dates, names unchanged."""
    return df.withColumns({"date_rptd": reported_on(), "date_occ": occurred_on()})


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and position of every column of the typed extract, with
    the extract's row count on every row (one counting pass)."""
    typed = typed_dates(incidents(spark, data_dir))
    fields = F.array(*[
        F.struct(F.lit(i + 1).alias("column_position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(typed.schema.fields)])
    total = typed.agg(F.count(F.lit(1)).alias("row_count"))
    return (total.select(F.inline(fields), "row_count")
                 .select("column_position", "column_name", "data_type", "row_count"))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers on two or more rows, with how many distinct versions.

    One shuffle on the report number, of a digest for each row: then both the
    per-version and the per-report counts run in place."""
    df = incidents(spark, data_dir).select("dr_no", row_digest(INCIDENT_COLUMNS).alias("version"))
    versions = df.repartition("dr_no").groupBy("dr_no", "version").agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("dr_no")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
            .where(F.col("row_count") >= 2)
            .withColumn("has_conflict", F.col("version_count") > 1))


_ALL = ", ".join(INCIDENT_COLUMNS)
# DuckDB oracle: repeated report numbers.
DUPLICATE_REPORTS_SQL = f"""
WITH v AS (SELECT {_ALL}, COUNT(*) AS n FROM incidents GROUP BY ALL)
SELECT dr_no, SUM(n)::BIGINT AS row_count, COUNT(*) AS version_count, COUNT(*) > 1 AS has_conflict
FROM v GROUP BY dr_no HAVING SUM(n) >= 2
"""


def distinct_rows(rows: DataFrame, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """One copy of each distinct row, with about ``rows_a_task`` rows to a task.

    Rows are dealt out before they are told apart.  The tasks that read a table may get
    millions of rows each from well-packed files, and would keep all of them in memory."""
    # Zero has two forms that count as equal, so numbers with a point deal nothing out.
    keys = [c for c, kind in rows.dtypes if kind not in ("double", "float")]
    return rows.repartition(1 + rows.count() // rows_a_task, *keys).distinct()


def distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct row (NULLs compare equal)."""
    return distinct_rows(incidents(spark, data_dir))


# DuckDB oracle: distinct rows.
DISTINCT_REPORTS_SQL = "SELECT DISTINCT * FROM incidents"


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each validity check of the raw extract.

    Row-level checks are one aggregation pass; the geocode check counts
    points (not rows) against the geocode table, so the busiest points cost
    one row each; repeats come from counts of row digests."""
    df = incidents(spark, data_dir)
    occ, rep = occurred_on(), reported_on()
    names = ["bad_occurred_date", "bad_reported_date", "reported_before_occurred",
             "bad_time", "unknown_location", "no_victim"]
    flags = [occ.isNull(), rep.isNull(), rep < occ, ~valid_hhmm("time_occ"),
             ~has_known_point(), F.col("vict_descent").isNull()]
    row_checks = df.agg(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.count(F.when(f, 1)).alias("failing_rows"))
        for n, f in zip(names, flags)]).alias("c")).select(F.inline("c"))
    points = (df.where(has_known_point()).groupBy("lat", "lon")
                .agg(F.count(F.lit(1)).alias("n")))
    known = geocodes(spark, data_dir).select("lat", "lon").distinct()
    no_geo = (points.join(known, ["lat", "lon"], "left_anti")
                    .agg(F.lit("no_geocode").alias("check_name"),
                         F.coalesce(F.sum("n"), F.lit(0)).alias("failing_rows")))
    repeated = (df.groupBy(row_digest(INCIDENT_COLUMNS)).agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.lit("repeated_row").alias("check_name"),
                       F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failing_rows")))
    return row_checks.unionByName(no_geo).unionByName(repeated)


# DuckDB oracle: validity checks.
DATA_QUALITY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT COUNT(*) FILTER (WHERE {DUCKDB_OCCURRED} IS NULL) AS bad_occurred_date,
         COUNT(*) FILTER (WHERE {DUCKDB_REPORTED} IS NULL) AS bad_reported_date,
         COUNT(*) FILTER (WHERE {DUCKDB_REPORTED} < {DUCKDB_OCCURRED}) AS reported_before_occurred,
         COUNT(*) FILTER (WHERE time_occ IS NULL OR time_occ < 0 OR time_occ > 2359
                          OR time_occ % 100 >= 60) AS bad_time,
         COUNT(*) FILTER (WHERE lat IS NULL OR lat = 0 OR lon IS NULL OR lon = 0) AS unknown_location,
         COUNT(*) FILTER (WHERE vict_descent IS NULL) AS no_victim,
         COUNT(*) AS total
  FROM incidents
), g AS (
  SELECT COUNT(*) AS no_geocode FROM incidents i
  WHERE i.lat IS NOT NULL AND i.lon IS NOT NULL AND i.lat <> 0 AND i.lon <> 0
    AND NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.lat = i.lat AND g.lon = i.lon)
), d AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM incidents))
SELECT * FROM (
  SELECT 'bad_occurred_date' AS check_name, bad_occurred_date AS failing_rows FROM r UNION ALL
  SELECT 'bad_reported_date', bad_reported_date FROM r UNION ALL
  SELECT 'reported_before_occurred', reported_before_occurred FROM r UNION ALL
  SELECT 'bad_time', bad_time FROM r UNION ALL
  SELECT 'unknown_location', unknown_location FROM r UNION ALL
  SELECT 'no_geocode', no_geocode FROM g UNION ALL
  SELECT 'repeated_row', total - n FROM r, d UNION ALL
  SELECT 'no_victim', no_victim FROM r
)
"""


def ungeocoded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident points with no geocode row giving a ZIP, and their incidents.

    Incidents are counted per point before the anti-join, so the busiest
    points travel as one row each."""
    points = (incidents(spark, data_dir).where(has_known_point())
              .groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("incident_count")))
    resolved = (geocodes(spark, data_dir).where(F.col("zip_code").isNotNull())
                .select("lat", "lon").distinct())
    return points.join(resolved, ["lat", "lon"], "left_anti")


# DuckDB oracle: points without a ZIP.
UNGEOCODED_POINTS_SQL = """
SELECT lat, lon, COUNT(*) AS incident_count FROM incidents i
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
  AND NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.lat = i.lat AND g.lon = i.lon
                  AND g.zip_code IS NOT NULL)
GROUP BY 1, 2
"""

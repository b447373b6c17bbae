"""Pieces shared by the report jobs: typed columns and oracle SQL snippets.

Each job module keeps, beside the job, the SQL that states its result for
DuckDB over the four tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import Column

from blotter.functions.dates import parse_report_date

# DuckDB: the report-date rule (exact `MM/dd/yyyy 12:00:00 AM`, real date).
DUCKDB_DATE_TEMPLATE = (
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} 12:00:00 AM') "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%m/%d/%Y') AS DATE) END)")
DUCKDB_OCCURRED = DUCKDB_DATE_TEMPLATE.format(c="date_occ")
DUCKDB_REPORTED = DUCKDB_DATE_TEMPLATE.format(c="date_rptd")
# DuckDB: a point that can be measured from.
DUCKDB_MAPPED = "(lat <> 0 AND lon <> 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"
# DuckDB: the day-part rule.
DUCKDB_DAY_PART = (
    "(CASE WHEN time_occ IS NULL THEN NULL "
    "WHEN time_occ BETWEEN 500 AND 1159 THEN 'morning' "
    "WHEN time_occ BETWEEN 1200 AND 1659 THEN 'afternoon' "
    "WHEN time_occ BETWEEN 1700 AND 2059 THEN 'evening' ELSE 'night' END)")
# DuckDB: the firearm rule.
DUCKDB_FIREARM = "coalesce(starts_with(CAST(weapon_used_cd AS VARCHAR), '1'), false)"
# DuckDB: the income-text rule.
DUCKDB_INCOME = (
    "(CASE WHEN regexp_full_match(trim(regexp_replace(estimated_median_income, '[$,]', '', 'g'), "
    "' \t\n\r'), '[0-9]+(\\.[0-9]+)?') THEN CAST(trim(regexp_replace(estimated_median_income, "
    "'[$,]', '', 'g'), ' \t\n\r') AS DECIMAL(18,2)) END)")


def occurred_on() -> Column:
    return parse_report_date("date_occ")


def reported_on() -> Column:
    return parse_report_date("date_rptd")

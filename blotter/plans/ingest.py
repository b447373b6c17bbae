"""Ingest jobs: raw CSV extracts to typed, published tables.

These take storage paths, not the table folder: they read extracts as the
source system delivers them and publish Parquet tables for the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_date
from blotter.sources.csv import (
    read_csv_by_name, read_csv_by_position, read_csv_inferred, read_csv_with_one_header,
    write_csv_with_one_header,
)
from blotter.sources.snapshots import publish_snapshot, read_snapshot
from blotter.sources.tables import (
    GEOCODE_FIELDS, INCIDENT_FIELDS, INCOME_FIELDS, STATION_FIELDS,
)

# Source column -> published column, for the columns the reports rename.
RENAMES = {
    "dr_no": "incident_id", "date_rptd": "reported_on", "date_occ": "occurred_on",
    "time_occ": "time_hhmm", "area": "area_id", "vict_descent": "victim_descent",
    "premis_desc": "premise", "weapon_used_cd": "weapon_code",
}
# Station extracts list longitude first: X, Y, FID, DIVISION, LOCATION, PREC.
STATION_FILE_FIELDS = (
    ("station_lon", "double"), ("station_lat", "double"), ("station_id", "int"),
    ("division", "string"), ("address", "string"), ("area_id", "int"),
)
# Columns of the quoted-text scan.
QUOTED_FIELDS = (
    ("dr_no", "bigint"), ("crm_cd_desc", "string"), ("premis_desc", "string"),
    ("weapon_desc", "string"), ("location", "string"), ("cross_street", "string"),
    ("mocodes", "string"),
)


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Typed, renamed incident rows with both dates parsed and the year."""
    cols = []
    for name, _ in INCIDENT_FIELDS:
        c = F.col(name)
        if name in ("date_rptd", "date_occ"):
            c = parse_report_date(c)
        cols.append(c.alias(RENAMES.get(name, name)))
    typed = raw.select(*cols)
    return typed.withColumn("year", F.year("occurred_on"))


def ingest_incidents(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Read the incident extract (declared types bound by header name),
    clean it and publish it partitioned by year; returns the table."""
    raw = read_csv_by_name(spark, source_path, INCIDENT_FIELDS)
    publish_snapshot(clean_incidents(raw), target_path, partition_by="year")
    return read_snapshot(spark, target_path)


def union_extracts(spark: SparkSession, path_a: str, path_b: str,
                   target_path: str) -> DataFrame:
    """Merge two period extracts by column position under the first's names
    and the declared types (never inferred across files), keeping every
    row; each file's own header line is skipped.  Publishes the merged
    extract as gzip-compressed CSV with a single header and returns it."""
    a = read_csv_by_position(spark, path_a, INCIDENT_FIELDS)
    b = read_csv_by_position(spark, path_b, INCIDENT_FIELDS)
    write_csv_with_one_header(a.union(b), target_path, "gzip")
    return read_csv_with_one_header(spark, target_path, INCIDENT_FIELDS)


def load_lookups(spark: SparkSession, geocodes_csv: str, income_csv: str,
                 stations_csv: str, target_dir: str) -> DataFrame:
    """Read the three lookup extracts with declared schemas bound by
    position, publish each as Parquet and report the rows read."""
    station_cols = [n for n, _ in STATION_FIELDS]
    tables = {
        "geocodes": read_csv_by_position(spark, geocodes_csv, GEOCODE_FIELDS),
        "income": read_csv_by_position(spark, income_csv, INCOME_FIELDS),
        "stations": read_csv_by_position(spark, stations_csv, STATION_FILE_FIELDS)
                    .select(*station_cols),
    }
    counts = None
    for name, df in tables.items():
        path = f"{target_dir.rstrip('/')}/{name}.parquet"
        publish_snapshot(df, path)
        one = (read_snapshot(spark, path)
               .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """An incident extract with names from its header and inferred types."""
    return read_csv_inferred(spark, path)


def csv_scan_quoted(spark: SparkSession, path: str) -> DataFrame:
    """Free-text incident fields, read without splitting or trimming."""
    return read_csv_by_name(spark, path, QUOTED_FIELDS)

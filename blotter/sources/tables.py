"""The four tables of the incident model, as Parquet tables in one folder.

``incidents`` is the merged report extract (one row per report version; it
grows with the data); ``geocodes`` maps block points to ZIP codes (grows with
the number of distinct points); ``income`` (about 290 rows) and ``stations``
(21 rows) are fixed lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.sources.snapshots import latest_snapshot

# Columns of the raw incident extract, in file order, with their types.
INCIDENT_FIELDS = (
    ("dr_no", "bigint"), ("date_rptd", "string"), ("date_occ", "string"),
    ("time_occ", "int"), ("area", "int"), ("area_name", "string"),
    ("rpt_dist_no", "int"), ("part_1_2", "int"), ("crm_cd", "int"),
    ("crm_cd_desc", "string"), ("mocodes", "string"), ("vict_age", "int"),
    ("vict_sex", "string"), ("vict_descent", "string"), ("premis_cd", "int"),
    ("premis_desc", "string"), ("weapon_used_cd", "int"),
    ("weapon_desc", "string"), ("status", "string"), ("status_desc", "string"),
    ("crm_cd_1", "int"), ("crm_cd_2", "int"), ("crm_cd_3", "int"),
    ("crm_cd_4", "int"), ("location", "string"), ("cross_street", "string"),
    ("lat", "double"), ("lon", "double"),
)
GEOCODE_FIELDS = (("lat", "double"), ("lon", "double"), ("zip_code", "int"))
INCOME_FIELDS = (("zip_code", "int"), ("community", "string"),
                 ("estimated_median_income", "string"))
STATION_FIELDS = (("station_id", "int"), ("division", "string"),
                  ("address", "string"), ("area_id", "int"),
                  ("station_lon", "double"), ("station_lat", "double"))

INCIDENT_COLUMNS = tuple(n for n, _ in INCIDENT_FIELDS)


def schema_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), True)
                         for n, t in fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the model, stored as ``<data_dir>/<name>.parquet``: plain Parquet,
    or snapshots, of which the latest complete one is read."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.parquet(latest_snapshot(spark, path) or path)


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocodes")


def income(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "income")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")

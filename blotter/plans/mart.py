"""One clean, enriched incident table for other reports to start from."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import has_known_point
from blotter.functions.digest import row_digest
from blotter.functions.geodesy import in_range
from blotter.operators.geocoding import busy_points, join_on_point, point_zips
from blotter.operators.nearest import Sites, collect_sites, nearest_of, with_nearest_site
from blotter.plans.common import DUCKDB_MAPPED, DUCKDB_OCCURRED, occurred_on
from blotter.plans.distance_sql import geodesic_km_duckdb
from blotter.sources.snapshots import complete_snapshot, read_snapshot, stage_snapshot
from blotter.sources.tables import INCIDENT_COLUMNS, schema_of

MART_FIELDS = (
    ("dr_no", "bigint"), ("occurred_on", "date"), ("year", "int"), ("time_occ", "int"), ("area", "int"),
    ("crm_cd", "int"), ("premis_desc", "string"), ("weapon_used_cd", "int"), ("vict_descent", "string"),
    ("lat", "double"), ("lon", "double"), ("zip_code", "int"), ("assigned_km", "double"),
    ("nearest_station_id", "int"), ("nearest_km", "double"),
)
MART_COLUMNS = [n for n, _ in MART_FIELDS]


def unusable_reason() -> Column:
    """Why an incident can't be placed in time and on the map; NULL if it can."""
    return (F.when(occurred_on().isNull(), "no valid date")
            .when(~F.coalesce(has_known_point(), F.lit(False)), "unknown point")
            .when(~in_range("lat", "lon"), "point out of range"))


def _assigned_km(stations: DataFrame) -> Column:
    """Distance to the nearest of the area's own stations."""
    by_area = {r.area_id: collect_sites(stations.where(F.col("area_id") == r.area_id))
               for r in stations.where("area_id IS NOT NULL").select("area_id").distinct().collect()}

    @F.pandas_udf("double")
    def own(areas: pd.Series, lats: pd.Series, lons: pd.Series) -> pd.Series:
        km, a, b = np.full(len(areas), np.nan), lats.to_numpy(np.float64), lons.to_numpy(np.float64)
        for area, rows in areas.groupby(areas).indices.items():
            sites: Sites | None = by_area.get(int(area))
            if sites is not None and len(sites.ids):
                km[rows] = nearest_of(a[rows], b[rows], sites)[0]
        return pd.Series(km)

    return own("area", "lat", "lon")


def enriched_incidents(rows: DataFrame, geocodes: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct usable incidents with date, ZIP and distances to police stations.

    A point with several ZIPs gets the smallest.  The busiest points' rows are dealt
    over several tasks when they meet their ZIP."""
    usable = (rows.where(unusable_reason().isNull()).select(*INCIDENT_COLUMNS).distinct()
              .withColumn("occurred_on", occurred_on()).withColumn("year", F.year("occurred_on")))
    placed = join_on_point(usable.select([c for c in MART_COLUMNS if c in usable.columns]), point_zips(geocodes, "one"),
                           "dr_no", busy_points(rows.select("dr_no", "lat", "lon")), "left")
    near = with_nearest_site(placed, collect_sites(stations), out_id="nearest_station_id")
    return near.withColumn("assigned_km", _assigned_km(stations)).select(*MART_COLUMNS)


def publish_incident_mart(spark: SparkSession, rows: DataFrame, geocodes: DataFrame, stations: DataFrame,
                          table: str, quarantine: str) -> DataFrame:
    """Publish the enriched incidents at ``table``, in folders by year, and return them.

    Incidents without a valid date or point go to ``quarantine`` whole, with the
    reason.  Both tables are replaced only after their rows have been found to add up
    to the distinct incidents; otherwise the job stops and the old tables stay."""
    left_out = rows.withColumn("reason", unusable_reason()).where("reason IS NOT NULL").distinct()
    usable = enriched_incidents(rows, geocodes, stations).hint("rebalance", "year")
    staged = {stage_snapshot(left_out, quarantine): left_out.schema,
              stage_snapshot(usable, table, "year"): schema_of(MART_FIELDS)}
    written = sum(spark.read.schema(schema).parquet(folder).count() for folder, schema in staged.items())
    # Adding zero makes both zeros one, as they are when rows are compared.
    same = rows.withColumns({c: F.col(c) + F.lit(0.0) for c in ("lat", "lon")})
    expected = same.select(row_digest(INCIDENT_COLUMNS)).distinct().count()
    if written != expected:
        raise RuntimeError(f"{written} rows written of {expected} distinct incidents")
    for folder in staged:
        complete_snapshot(spark, folder)
    return read_incident_mart(spark, table)


def read_incident_mart(spark: SparkSession, table: str) -> DataFrame:
    """The table that :func:`publish_incident_mart` wrote; a filter on year skips other years' files."""
    return read_snapshot(spark, table, schema_of(MART_FIELDS)).select(*MART_COLUMNS)


_PAIRS_SQL = geodesic_km_duckdb("SELECT rid, area, lat, lon, station_id, area_id, station_lat, station_lon FROM d, stations",
                                "lat", "lon", "station_lat", "station_lon", "km")
INCIDENT_MART_SQL = f"""
WITH d AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *, {DUCKDB_OCCURRED} AS occurred_on FROM (SELECT DISTINCT * FROM incidents)
  WHERE {DUCKDB_OCCURRED} IS NOT NULL AND {DUCKDB_MAPPED}),
p AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY km, station_id) AS place,
             MIN(km) FILTER (area_id = area) OVER (PARTITION BY rid) AS assigned_km FROM ({_PAIRS_SQL})),
z AS (SELECT lat, lon, MIN(zip_code) AS zip_code FROM geocodes GROUP BY ALL)
SELECT dr_no, occurred_on, CAST(year(occurred_on) AS INTEGER) AS year, time_occ, d.area, crm_cd, premis_desc, weapon_used_cd,
       vict_descent, d.lat, d.lon, zip_code, assigned_km, station_id AS nearest_station_id, km AS nearest_km
FROM d LEFT JOIN p ON p.rid = d.rid AND place = 1 LEFT JOIN z ON z.lat = d.lat AND z.lon = d.lon
"""

"""Incidents with their missing points and ZIP codes filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_mapped
from blotter.operators.geocoding import POINT, busy_points, join_on_point, point_zips
from blotter.operators.proximity import nearest_point_values
from blotter.sources.tables import geocodes, incidents


def usual_points(rows: DataFrame) -> DataFrame:
    """The most frequent point of each address in its area, from rows (area,
    address, lat, lon); of equally frequent ones the southernmost, then westernmost."""
    counts = rows.groupBy("area", "address", *POINT).agg(F.count("*").alias("n"))
    best = counts.groupBy("area", "address").agg(F.min(F.struct(-F.col("n"), *POINT)).alias("best"))
    return best.select("area", "address", "best.lat", "best.lon")


def zips_of_points(points: DataFrame, codes: DataFrame, max_km: float) -> DataFrame:
    """ZIP of each distinct point: its own or that of the nearest point with one."""
    zips = point_zips(codes, "one")
    own = points.join(zips, POINT).select(*POINT, "zip_code", F.lit("exact").alias("zip_source"))
    places = zips.withColumnsRenamed({"lat": "other_lat", "lon": "other_lon"})
    near = nearest_point_values(points.join(zips, POINT, "left_anti"), places, max_km, "zip_code")
    return own.union(near.select(*POINT, "zip_code", F.lit("nearest")))


def completed(rows: DataFrame, codes: DataFrame, max_km: float = 1.0) -> DataFrame:
    """See :func:`complete_incident_zips`; takes incidents and geocodes themselves."""
    address = F.regexp_replace(F.trim("location"), " +", " ").alias("address")
    known = rows.where(is_mapped())
    reported = known.select("dr_no", *POINT, F.lit("reported").alias("point_source"))
    usual = usual_points(known.select("area", address, *POINT).where("address != ''"))
    recovered = (rows.where(~is_mapped()).select("dr_no", "area", address).join(usual, ["area", "address"], "left")
                 .select("dr_no", *POINT, F.when(F.col("lat").isNotNull(), "address")))
    placed = reported.union(recovered)
    # Every recovered point is also some row's reported one.
    zips = zips_of_points(reported.select(*POINT).distinct(), codes, max_km)
    return (join_on_point(placed, zips, "dr_no", busy_points(rows), "left")
            .select("dr_no", *POINT, "point_source", "zip_code", "zip_source"))


def complete_incident_zips(spark: SparkSession, data_dir: str, max_km: float = 1.0) -> DataFrame:
    """Every incident row with a point and a ZIP code where they can be told.

    An unknown point is taken from other incidents at the same address of the area
    (point_source ``address``).  A point without a ZIP takes that of the nearest point
    that has one, at most ``max_km`` away (zip_source ``nearest``).  What stays unknown
    is NULL.  The search runs once for each distinct point, not for each incident."""
    return completed(incidents(spark, data_dir), geocodes(spark, data_dir), max_km)

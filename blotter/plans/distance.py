"""How far incidents are from police stations.

Stations are a small lookup (21 rows).  It is joined by area (assigned station)
or travels with the function that finds the nearest one (see
:mod:`blotter.operators.nearest`), so the incident table is never shuffled to
pair rows with stations.  The only large shuffle is on the report number, where a
report's several rows must share one minimum; report numbers are nearly unique,
so it carries no skew.  Reports that only count per station or per area aggregate
incidents per point first, so the busiest points are measured once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.codes import has_known_point, is_firearm, is_located
from blotter.functions.geodesy import distance_km, in_range, straight_km, surface_point
from blotter.operators.joins import with_strategy
from blotter.operators.nearest import collect_sites, sites_within, with_nearest_site
from blotter.plans.common import occurred_on
from blotter.sources.tables import incidents, stations

STATION_COLUMNS = ["station_id", "division", "area_id", "station_lat", "station_lon"]


def _weapon_filter(kind: str) -> Column:
    if kind == "firearm":
        return is_firearm("weapon_used_cd")
    if kind == "any":
        return F.col("weapon_used_cd").isNotNull()
    return F.lit(True)


# ---------------------------------------------------------------- assigned

def assigned_rows(spark: SparkSession, data_dir: str, weapon: str = "all",
                  strategy: str | None = None) -> DataFrame:
    """Located incidents joined to their own area's station, with distance.

    With a strategy, the join uses it; otherwise Spark chooses by size."""
    occ = occurred_on()
    rows = (incidents(spark, data_dir)
            .where(is_located("lat") & _weapon_filter(weapon))
            .select("dr_no", "area", "lat", "lon", F.year(occ).alias("year")))
    st = with_strategy(stations(spark, data_dir).select(*STATION_COLUMNS), strategy)
    return (rows.join(st, rows.area == st.area_id)
            .withColumn("distance_km", distance_km("lat", "lon", "station_lat", "station_lon")))


def _mean_by(df: DataFrame, key: str, km: str) -> DataFrame:
    """Mean and number of the non-NULL distances per non-NULL key."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.avg(km).alias("avg_distance_km"),
                   F.count(km).alias("incident_count"))
              .where(F.col("incident_count") > 0))


def assigned_distance_by_year(spark: SparkSession, data_dir: str,
                              strategy: str | None = None) -> DataFrame:
    """Mean distance of located firearm incidents to their area's station, per year."""
    return _mean_by(assigned_rows(spark, data_dir, "firearm", strategy),
                    "year", "distance_km").orderBy("year")


def assigned_distance_by_division(spark: SparkSession, data_dir: str,
                                  strategy: str | None = None) -> DataFrame:
    """Mean distance of located weapon incidents to their area's station, per division."""
    return (_mean_by(assigned_rows(spark, data_dir, "any", strategy),
                     "division", "distance_km")
            .orderBy(F.col("incident_count").desc(), "division"))


def _both_groupings(by_year: DataFrame, by_division: DataFrame) -> DataFrame:
    return (by_year.select(F.lit("year").alias("grouping"),
                           F.col("year").cast("string").alias("group_value"),
                           "avg_distance_km", "incident_count")
            .unionByName(by_division.select(F.lit("division").alias("grouping"),
                                            F.col("division").alias("group_value"),
                                            "avg_distance_km", "incident_count")))


def assigned_distance_hinted(spark: SparkSession, data_dir: str,
                             strategy: str = "none") -> DataFrame:
    """Both assigned-station reports with a chosen station-join strategy
    (none, broadcast, merge, shuffle_hash, nested_loop)."""
    return _both_groupings(assigned_distance_by_year(spark, data_dir, strategy),
                           assigned_distance_by_division(spark, data_dir, strategy))


def assigned_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located incident row with its area's station and the distance."""
    return assigned_rows(spark, data_dir).select("dr_no", "area", "station_id",
                                                 "division", "distance_km")


# ---------------------------------------------------------------- nearest

def with_nearest_station(df: DataFrame, station_table: DataFrame, ties: bool = False) -> DataFrame:
    """Add nearest_km, station_id, division and area_id of the nearest station.

    Rows whose point is missing or out of range are left out, and so are all
    rows where there are no stations.  With ``ties``, each of several equally
    near stations gives a row."""
    sites = collect_sites(station_table)
    if not len(sites.ids):
        df = df.where(F.lit(False))
    near = with_nearest_site(df.where(in_range("lat", "lon")), sites, out_id="station_id",
                             out_ids="tie_ids" if ties else None)
    if ties:
        near = near.withColumn("station_id", F.explode_outer("tie_ids")).drop("tie_ids")
    # Every id is in the table; a left join adds no filter on the computed id.
    return near.join(station_table.select("station_id", "division", "area_id"), "station_id", "left")


def located_rows(spark: SparkSession, data_dir: str, weapon: str = "all") -> DataFrame:
    return (incidents(spark, data_dir).where(is_located("lat") & _weapon_filter(weapon))
            .select("dr_no", "area", "lat", "lon", F.year(occurred_on()).alias("year")))


def _report_minimum(df: DataFrame) -> DataFrame:
    """Each row with ``m``: the least distance over all rows of its report."""
    return df.withColumn("m", F.min("nearest_km").over(Window.partitionBy("dr_no")))


def nearest_distance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance of located firearm incidents to the nearest station, per
    year; every row of a report counts with the report's minimum."""
    rows = with_nearest_site(located_rows(spark, data_dir, "firearm"), collect_sites(stations(spark, data_dir)))
    return _mean_by(_report_minimum(rows), "year", "m").orderBy("year")


def _mean_by_division(entries: DataFrame) -> DataFrame:
    return (_mean_by(entries, "division", "m")
            .orderBy(F.col("incident_count").desc(), "division"))


def nearest_distance_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance of located weapon incidents to the nearest station, per
    nearest station's division; equidistant stations each count."""
    rows = with_nearest_station(located_rows(spark, data_dir, "any"), stations(spark, data_dir), ties=True)
    return _mean_by_division(_report_minimum(rows).where("nearest_km = m"))


def _paired_rows(spark: SparkSession, data_dir: str, weapon: str, strategy: str) -> DataFrame:
    """Incident rows joined by ``strategy`` with every station that may be nearest,
    with the distance to it as nearest_km.

    Stations stand within one join condition: no farther in a straight line than
    the nearest one by more than the way over the surface can add."""
    posts = stations(spark, data_dir).where(in_range("station_lat", "station_lon"))
    posts = posts.withColumn("_to", surface_point("station_lat", "station_lon"))
    rows = located_rows(spark, data_dir, weapon).where(in_range("lat", "lon")).withColumn("_from", surface_point("lat", "lon"))
    spots = F.array(*(F.array(*map(F.lit, r[0])) for r in posts.select("_to").collect())).cast("array<array<double>>")
    rows = rows.withColumn("_least", F.array_min(F.transform(spots, lambda to: straight_km(F.col("_from"), to))))
    most = F.col("_least") * (1 + F.col("_least") * F.col("_least") / 1e8) + 1e-6
    pairs = rows.join(with_strategy(posts, strategy), straight_km(F.col("_from"), F.col("_to")) <= most)
    return pairs.withColumn("nearest_km", distance_km("lat", "lon", "station_lat", "station_lon"))


def nearest_distance_hinted(spark: SparkSession, data_dir: str, strategy: str = "none") -> DataFrame:
    """Both nearest-station reports with a chosen strategy for pairing incidents
    with stations: none (Spark's choice), broadcast or nested_loop."""
    if strategy in (None, "none"):
        return _both_groupings(nearest_distance_by_year(spark, data_dir),
                               nearest_distance_by_division(spark, data_dir))
    if strategy not in ("broadcast", "nested_loop"):
        raise ValueError("pairing strategy must be none, broadcast or nested_loop")
    # By year, each qualifying row counts once with its report's minimum.
    least = (_paired_rows(spark, data_dir, "firearm", strategy)
             .groupBy("dr_no").agg(F.min("nearest_km").alias("m")))
    by_year = _mean_by(located_rows(spark, data_dir, "firearm").join(least, "dr_no"), "year", "m")
    pairs = _report_minimum(_paired_rows(spark, data_dir, "any", strategy))
    return _both_groupings(by_year, _mean_by_division(pairs.where("nearest_km = m")))


def nearest_station_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located incident row with its nearest station (ties to the
    lowest id) and the distance, measured from the row's own point."""
    return (with_nearest_station(located_rows(spark, data_dir), stations(spark, data_dir))
            .select("dr_no", "station_id", "division", F.col("nearest_km").alias("distance_km")))


def nearest_vs_assigned_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assigned division: mean distance to the assigned and to the
    nearest station, and how many incidents lie nearer to another one."""
    assigned = assigned_rows(spark, data_dir).where(in_range("lat", "lon") & in_range("station_lat", "station_lon"))
    both = with_nearest_site(assigned, collect_sites(stations(spark, data_dir)))
    return (both.groupBy("division")
                .agg(F.count(F.lit(1)).alias("incident_count"),
                     F.avg("distance_km").alias("avg_assigned_km"),
                     F.avg("nearest_km").alias("avg_nearest_km"),
                     F.count_if(F.col("nearest_km") < F.col("distance_km")).alias("nearer_elsewhere")))


def _point_counts(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Located incidents, and those with a firearm, per point."""
    return (incidents(spark, data_dir).where(is_located("lat")).groupBy("lat", "lon", *keys)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_firearm("weapon_used_cd")).alias("firearms")))


def assignment_mismatch_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: located incidents, and those nearer to another area's station."""
    table = stations(spark, data_dir)
    points = with_nearest_site(_point_counts(spark, data_dir, "area"), collect_sites(table), out_id="station_id")
    points = points.join(table.select("station_id", "area_id"), "station_id", "left")
    located = F.col("station_id").isNotNull()
    other = located & (F.col("area_id") != F.col("area"))
    return (points.groupBy("area")
                  .agg(F.sum(F.when(located, F.col("n")).otherwise(0)).alias("located_count"),
                       F.sum(F.when(other, F.col("n")).otherwise(0)).alias("mismatched_count"))
                  .withColumn("mismatch_share",
                              F.try_divide(F.col("mismatched_count").cast("double"),
                                           F.col("located_count").cast("double"))))


def distance_histogram_by_division(spark: SparkSession, data_dir: str,
                                   width: float = 0.5) -> DataFrame:
    """Incidents per nearest station's division and distance bin of ``width`` km."""
    points = with_nearest_station(_point_counts(spark, data_dir), stations(spark, data_dir))
    start = (F.floor(F.col("nearest_km") / width) * width).cast("double")
    return points.groupBy("division", start.alias("bin_start_km")).agg(F.sum("n").alias("incident_count"))


def incidents_near_stations(spark: SparkSession, data_dir: str,
                            radius_km: float = 1.0) -> DataFrame:
    """Per station: located incidents (and firearm incidents) within the radius."""
    table = stations(spark, data_dir)
    near = sites_within("lat", "lon", collect_sites(table), radius_km)
    counts = (_point_counts(spark, data_dir).select("n", "firearms", F.explode_outer(near).alias("station_id"))
              .groupBy("station_id")
              .agg(F.sum("n").alias("incident_count"), F.sum("firearms").alias("firearm_count")))
    return (table.select("station_id", "division").join(counts, "station_id", "left")
            .fillna(0, subset=["incident_count", "firearm_count"]))


def approx_distance_quantiles(spark: SparkSession, data_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the nearest-station distance
    per nearest station's division (rank error at most n / accuracy)."""
    rows = with_nearest_station(located_rows(spark, data_dir), stations(spark, data_dir))
    q = F.percentile_approx("nearest_km", [0.5, 0.9], accuracy)
    return (rows.groupBy("division").agg(F.count(F.lit(1)).alias("incident_count"), q.alias("q"))
                .select("division", "incident_count", F.col("q")[0].alias("median_km"),
                        F.col("q")[1].alias("p90_km")))


def station_coverage_gaps(spark: SparkSession, data_dir: str, max_km: float = 6.0) -> DataFrame:
    """Per year, the areas whose incidents lie on average more than ``max_km``
    from even the nearest station: candidates for a new one."""
    points = (incidents(spark, data_dir).where(has_known_point())
              .groupBy("lat", "lon", "area", F.year(occurred_on()).alias("year"))
              .agg(F.count(F.lit(1)).alias("n")).where("year IS NOT NULL"))
    mean = F.sum(F.col("nearest_km") * F.col("n")) / F.sum("n")
    return (with_nearest_station(points, stations(spark, data_dir)).groupBy("year", "area")
            .agg(F.sum("n").alias("incident_count"), mean.alias("avg_nearest_km"))
            .where(F.col("avg_nearest_km") > max_km))

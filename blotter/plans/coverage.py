"""Where new police stations would bring most incidents within reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_mapped
from blotter.functions.geodesy import distance_km
from blotter.operators.nearest import collect_sites, with_nearest_site
from blotter.operators.proximity import join_within
from blotter.session import new_work_dir
from blotter.sources.tables import incidents, stations

SITE, CELL = ["site_cell_lat", "site_cell_lon"], ["cell_lat", "cell_lon"]
CELL_KM = 0.8  # no point of a cell lies farther from its centre
PLAN = "site_rank int, site_lat double, site_lon double, new_count bigint, covered_share double"


def centre(cell: str) -> Column:
    return (F.col(cell) + 0.5) / 100


def within(lat: Column | str, lon: Column | str, max_km: float) -> Column:
    """Whether a row's point lies at most ``max_km`` from another, to the millimetre."""
    return F.round(distance_km("lat", "lon", lat, lon), 6) <= max_km


def sites_near_cells(cells: DataFrame, max_km: float) -> DataFrame:
    """The sites that may reach a point of each cell, and whether they reach all of it."""
    # A cell at the edge of the map holds nothing beyond it.
    here = cells.select(*CELL, F.least(centre("cell_lat"), F.lit(90.0)).alias("lat"),
                        F.least(centre("cell_lon"), F.lit(180.0)).alias("lon"))
    sites = cells.select(*(F.col(c).alias(s) for c, s in zip(CELL, SITE)), centre("cell_lat").alias("other_lat"),
                         centre("cell_lon").alias("other_lon"))
    return join_within(here, sites, max_km + CELL_KM).select(
        *CELL, *SITE, (F.col("km") <= max_km - CELL_KM).alias("whole"))


def reached_by_site(points: DataFrame, near: DataFrame, max_km: float) -> DataFrame:
    """How many incidents of ``points`` each site reaches.  Points are only measured
    where a site reaches a part of their cell."""
    whole = near.where("whole").join(points.groupBy(*CELL).agg(F.sum("n").alias("n")), CELL)
    part = near.where("NOT whole").join(points, CELL).where(within(centre("site_cell_lat"), centre("site_cell_lon"), max_km))
    return whole.select(*SITE, "n").union(part.select(*SITE, "n")).groupBy(*SITE).agg(F.sum("n").alias("gain"))


def cover_plan(rows: DataFrame, posts: DataFrame, sites: int = 5, max_km: float = 6.0) -> DataFrame:
    """See :func:`station_cover_plan`; takes incidents and stations themselves."""
    spark = rows.sparkSession

    def written(df: DataFrame, label: str) -> DataFrame:
        path = new_work_dir(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    points = rows.where(is_mapped()).groupBy("lat", "lon").agg(F.count("*").alias("n"))
    reached = F.coalesce(F.round("nearest_km", 6) <= max_km, F.lit(False))
    points = written(with_nearest_site(points, collect_sites(posts)).select(
        "lat", "lon", "n", *(F.floor(F.col(c) * 100).alias(f"cell_{c}") for c in ("lat", "lon")), reached.alias("reached")), "points")
    total, covered = points.agg(F.sum("n"), F.coalesce(F.sum(F.when(F.col("reached"), F.col("n"))), F.lit(0))).first()
    near = written(sites_near_cells(points.select(*CELL).distinct(), max_km), "near")
    waiting = points.where("NOT reached")
    gains = written(reached_by_site(waiting, near, max_km), "gains")
    plan = []
    while len(plan) < sites and (best := gains.where("gain > 0").orderBy(F.desc("gain"), *SITE).first()):
        covered += best.gain
        lat, lon = (best.site_cell_lat + 0.5) / 100, (best.site_cell_lon + 0.5) / 100
        plan.append((len(plan) + 1, lat, lon, best.gain, covered / total))
        if len(plan) == sites:
            break
        points = written(waiting.withColumn("reached", within(F.lit(lat), F.lit(lon), max_km)), "points")
        waiting = points.where("NOT reached")
        # Only sites that also reach a newly covered point lose something.
        lost = reached_by_site(points.where("reached"), near, max_km).withColumnRenamed("gain", "lost")
        gains = written(gains.join(lost, SITE, "left").select(
            *SITE, (F.col("gain") - F.coalesce("lost", F.lit(0))).alias("gain")), "gains")
    return spark.createDataFrame(plan, PLAN)


def station_cover_plan(spark: SparkSession, data_dir: str, sites: int = 5, max_km: float = 6.0) -> DataFrame:
    """Up to ``sites`` places for new stations, chosen one after another so that each
    brings the most incidents within ``max_km`` of a station that were not before.

    Places are the centres of map cells of a hundredth of a degree that had incidents.
    Incidents travel as counts by point, and each cell's points are compared with the
    places around it, so a task never holds a whole town.  Intermediate tables are kept in new folders
    below ``spark.checkpoint.dir``."""
    return cover_plan(incidents(spark, data_dir), stations(spark, data_dir), sites, max_km)

"""Where and when incidents of one kind bunch together."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.codes import has_known_point
from blotter.functions.geodesy import in_range
from blotter.plans.common import DUCKDB_OCCURRED, occurred_on
from blotter.sources.tables import incidents

HISTORY_WEEKS = 52


def _clusters(cells: pd.DataFrame) -> pd.DataFrame:
    """Number the cells of one group by the first cell of their cluster."""
    counts = {(r.cell_lat, r.cell_lon): r.incident_count for r in cells.itertuples()}
    left, rows = set(counts), []
    for first in sorted(counts):
        if first not in left:
            continue
        left.discard(first)
        members = [first]
        for lat, lon in members:  # grows while it is read
            around = {(lat + i, lon + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= around
            members += around
        total = sum(counts[m] for m in members)
        rows += [(*first, *m, counts[m], len(members), total) for m in members]
    out = pd.DataFrame(rows, columns=["cluster_lat", "cluster_lon", "cell_lat", "cell_lon", "incident_count",
                                      "cluster_cells", "cluster_incidents"])
    out.insert(0, "year", cells["year"].iloc[0])
    out.insert(1, "crm_cd", cells["crm_cd"].iloc[0])
    return out


def incident_clusters_by_offence(spark: SparkSession, data_dir: str, factor: float = 2) -> DataFrame:
    """For each year and offence, the busy map cells of a hundredth of a degree,
    merged with their busy neighbours: hot areas larger than one cell.

    A cell is busy with at least ``factor`` times the mean of its group's cells.
    Incidents are counted per cell first, so a group is never larger than the map."""
    rows = incidents(spark, data_dir).where(has_known_point() & in_range("lat", "lon"))
    cells = (rows.select(F.year(occurred_on()).alias("year"), "crm_cd",
                         F.floor(F.col("lat") * 100).cast("int").alias("cell_lat"),
                         F.floor(F.col("lon") * 100).cast("int").alias("cell_lon"))
             .where("year IS NOT NULL").groupBy("year", "crm_cd", "cell_lat", "cell_lon")
             .agg(F.count(F.lit(1)).alias("incident_count")))
    group = Window.partitionBy("year", "crm_cd")
    busy = F.col("incident_count") * F.count(F.lit(1)).over(group) >= factor * F.sum("incident_count").over(group)
    return (cells.withColumn("busy", busy).where("busy").drop("busy").groupBy("year", "crm_cd")
            .applyInPandas(_clusters, "year int, crm_cd int, cluster_lat int, cluster_lon int, cell_lat int, "
                           "cell_lon int, incident_count long, cluster_cells long, cluster_incidents long"))


def weekly_offence_surges(spark: SparkSession, data_dir: str, min_count: int = 3, deviations: int = 3) -> DataFrame:
    """Weeks in which an area had far more incidents of an offence than in the
    year before: above the mean by more than ``deviations`` standard deviations.

    Weeks without incidents count as 0; a table's first year only serves as history."""
    week = F.date_trunc("week", occurred_on()).cast("date")
    counts = (incidents(spark, data_dir).select("area", "crm_cd", week.alias("week_start"))
              .where("week_start IS NOT NULL").groupBy("area", "crm_cd", "week_start")
              .agg(F.count(F.lit(1)).alias("incident_count"))
              .withColumn("day", F.unix_date("week_start")))
    before = (Window.partitionBy("area", "crm_cd").orderBy("day").rangeBetween(-7 * HISTORY_WEEKS, -7))
    n = F.col("incident_count")
    judged = counts.withColumns({"s": F.coalesce(F.sum(n).over(before), F.lit(0)),
                                 "q": F.coalesce(F.sum(n * n).over(before), F.lit(0))})
    # Multiplied by the number of weeks, all but the root are whole numbers.
    above, spread = HISTORY_WEEKS * n - F.col("s"), HISTORY_WEEKS * F.col("q") - F.col("s") * F.col("s")
    first = counts.agg(F.min("day").alias("first"))
    return (judged.where((n >= min_count) & (above > 0) & (above * above > deviations ** 2 * spread))
            .join(first, F.col("day") >= F.col("first") + 7 * HISTORY_WEEKS)
            .select("area", "crm_cd", "week_start", "incident_count",
                    (F.col("s") / HISTORY_WEEKS).alias("usual_count")))


# DuckDB: every judged week beside its whole history, empty weeks written out.
WEEKLY_OFFENCE_SURGES_SQL = f"""
WITH c AS (SELECT area, crm_cd, CAST(date_trunc('week', {DUCKDB_OCCURRED}) AS DATE) AS week_start,
                  COUNT(*) AS incident_count
           FROM incidents WHERE {DUCKDB_OCCURRED} IS NOT NULL GROUP BY ALL),
w AS (SELECT c.*, coalesce(h.incident_count, 0) AS n
      FROM c CROSS JOIN range(1, 53) r(k)
      LEFT JOIN c h ON h.area = c.area AND h.crm_cd = c.crm_cd AND h.week_start = c.week_start - CAST(7 * k AS INTEGER)
      WHERE c.week_start >= (SELECT MIN(week_start) FROM c) + 364 AND c.incident_count >= 3)
SELECT area, crm_cd, week_start, incident_count, AVG(n) AS usual_count
FROM w GROUP BY ALL HAVING incident_count > AVG(n) + 3 * stddev_pop(n) + 1e-9
"""

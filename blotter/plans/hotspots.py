"""Map cells whose surroundings hold more incidents than chance explains."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from blotter.functions.codes import is_mapped
from blotter.plans.common import occurred_on
from blotter.sources.tables import incidents

CELL = ["cell_lat", "cell_lon"]


@F.pandas_udf(DoubleType())
def _above(z: pd.Series) -> pd.Series:
    """Standard normal probability above z."""
    return z.map(lambda x: 0.5 * math.erfc(x / math.sqrt(2)), na_action="ignore")


def hotspots_of(rows: DataFrame, level: float = 0.05) -> DataFrame:
    """See :func:`significant_hotspots`; takes the incidents themselves."""
    cells = (rows.where(is_mapped())
             .select(F.year(occurred_on()).alias("year"), *(F.floor(F.col(c) * 100).cast("int").alias(f"cell_{c}") for c in ("lat", "lon")))
             .where("year IS NOT NULL").groupBy("year", *CELL).agg(F.count("*").alias("incident_count")))
    # Each cell hands its count to itself and its eight neighbours.
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    handed = (cells.withColumn("i", F.explode(steps)).withColumn("j", F.explode(steps))
              .select("year", (F.col("cell_lat") + F.col("i")).alias("cell_lat"), (F.col("cell_lon") + F.col("j")).alias("cell_lon"),
                      "incident_count", ((F.col("i") == 0) & (F.col("j") == 0)).alias("own")))
    around = handed.groupBy("year", *CELL).agg(
        F.max(F.when(F.col("own"), F.col("incident_count"))).alias("incident_count"),
        F.sum("incident_count").alias("nearby_count"), F.count("*").alias("k")).where("incident_count IS NOT NULL")
    whole = Window.partitionBy("year")
    n, k = F.col("n"), F.col("k")
    spread = F.col("s") * F.sqrt(k * (n - k) / F.nullif(n - 1, F.lit(0)))
    z = (F.col("nearby_count") - k * F.col("m")) / F.nullif(spread, F.lit(0.0))
    judged = (around.withColumns({"n": F.count("*").over(whole), "m": F.avg("incident_count").over(whole),
                                  "s": F.stddev_pop("incident_count").over(whole)})
              .withColumn("z_score", z).withColumn("p", F.coalesce(_above("z_score"), F.lit(1.0))))
    # Benjamini-Hochberg: all cells up to the last whose p is small enough for its place.
    place = F.row_number().over(whole.orderBy("p"))
    last = F.max(F.when(F.col("p") <= level * F.col("place") / n, F.col("p"))).over(whole)
    return (judged.withColumn("place", place).withColumn("last", last).where("p <= last")
            .select("year", *CELL, "incident_count", "nearby_count", "z_score"))


def significant_hotspots(spark: SparkSession, data_dir: str, level: float = 0.05) -> DataFrame:
    """For each year, the map cells of a hundredth of a degree that with their
    neighbours hold significantly more incidents than the year's other cells
    (Getis-Ord statistic), with at most a share ``level`` of false alarms expected.

    Incidents are counted by cell first; the statistics see only the map's cells."""
    return hotspots_of(incidents(spark, data_dir), level)

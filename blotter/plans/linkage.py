"""Incidents that were filed under two report numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import is_mapped
from blotter.operators.linkage import compare, match_probability
from blotter.session import new_work_dir

# Recorded alike whenever an incident is filed again.
SAME = ["date_occ", "crm_cd", "rpt_dist_no"]
COMPARED = ["time_occ", "point", "place", "premis_cd", "vict_age", "vict_sex", "vict_descent", "weapon_used_cd",
            "cross_street", "date_rptd", "mocodes", "crm_cd_2"]
YEARS_CLOSE = 1


def compared_pairs(reports: DataFrame) -> DataFrame:
    """The pairs of reports that are compared, each with the outcome of every field.

    Reports are dealt out once, for telling rows apart as well as for meeting each other."""
    derived = {"point": F.when(is_mapped(), F.concat_ws(" ", "lat", "lon")),
               "place": F.nullif(F.regexp_replace(F.trim("location"), " +", " "), F.lit(""))}
    alike = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SAME)).alias("alike")
    full = reports.withColumns(derived)
    # Text is only compared for equality, so a number of 64 bits can stand for it.
    compared = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) if kind == "string" else F.col(c)
                for c, kind in full.select(*COMPARED).dtypes]
    rows = full.select("report_id", alike, *compared).repartition("alike").distinct()
    other = rows.withColumnsRenamed({c: f"{c}_2nd" for c in ["report_id", *COMPARED]})
    outcomes = [compare(c, f"{c}_2nd", YEARS_CLOSE * (c == "vict_age")).alias(f"{c}_is") for c in COMPARED]
    in_order = F.col("report_id") < F.col("report_id_2nd")
    meet = (F.col("time_occ") == F.col("time_occ_2nd")) | (F.col("point") == F.col("point_2nd"))
    return rows.join(other, "alike").where(in_order & meet).select(
        F.col("report_id").alias("first_id"), F.col("report_id_2nd").alias("second_id"), *outcomes)


def link_duplicate_reports(reports: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of reports (report_id and the incident columns) that tell of one incident:
    first_id, second_id and match_probability, for at least ``least``.

    Reports are compared when day, offence and district agree and so does the hour or
    the point; their numbers are never looked at.  How much the other fields tell is
    learned from these reports.  A missing day, offence or district agrees with another
    missing one; reports without both hour and point are not compared.  Of several rows
    of a report, the most alike count.  The compared pairs are kept in a new folder below
    ``spark.checkpoint.dir``."""
    spark = reports.sparkSession
    path = new_work_dir(spark, "compared-reports")
    compared_pairs(reports).write.parquet(path)
    pairs = spark.read.parquet(path)
    likely = match_probability(pairs, [f"{c}_is" for c in COMPARED]).alias("match_probability")
    return (pairs.select("first_id", "second_id", likely).where(F.col("match_probability") >= least)
            .groupBy("first_id", "second_id").agg(F.max("match_probability").alias("match_probability")))

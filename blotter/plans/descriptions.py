"""One description for each code of the incident extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import new_work_dir
from blotter.sources.tables import incidents

# Code columns and the columns that describe them.
DESCRIBED = {"area": "area_name", "crm_cd": "crm_cd_desc", "premis_cd": "premis_desc",
             "weapon_used_cd": "weapon_desc", "status": "status_desc"}


def agreed_descriptions(df: DataFrame) -> DataFrame:
    """Each code with its most frequent description (ties to the first in binary
    order), its rows and the number of its descriptions."""
    pairs = F.array(*[F.struct(F.lit(c).alias("code_type"), F.col(c).cast("string").alias("code"),
                               F.col(d).alias("description")) for c, d in DESCRIBED.items()])
    counts = (df.select(F.inline(pairs)).where("code IS NOT NULL")
              .groupBy("code_type", "code", "description").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.when(F.col("description").isNotNull(), F.struct(-F.col("n"), "description")))
    return (counts.groupBy("code_type", "code")
            .agg(best["description"].alias("description"), F.sum("n").alias("row_count"),
                 F.count("description").alias("variant_count")))


def with_agreed_descriptions(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Incidents with each description replaced by its code's agreed one; rows
    without a code keep theirs."""
    columns = df.columns
    for code, description in DESCRIBED.items():
        own = codes.where(F.col("code_type") == code).select(
            F.col("code").cast(df.schema[code].dataType).alias(code), F.col("description").alias("_agreed"))
        agreed = F.when(F.col(code).isNull(), F.col(description)).otherwise(F.col("_agreed"))
        df = df.join(own, code, "left").withColumn(description, agreed).drop("_agreed")
    return df.select(columns)


def standardise_descriptions(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the list of codes (codes.parquet) and the incidents with the agreed
    descriptions (incidents.parquet); return the list.

    Without ``target_dir`` they go to a new folder in the shared one."""
    target = (target_dir or new_work_dir(spark, "descriptions")).rstrip("/")
    df = incidents(spark, data_dir)
    agreed_descriptions(df).write.mode("overwrite").parquet(f"{target}/codes.parquet")
    codes = spark.read.parquet(f"{target}/codes.parquet")
    with_agreed_descriptions(df, codes).write.mode("overwrite").parquet(f"{target}/incidents.parquet")
    return codes


# DuckDB: the list of codes.
STANDARDISE_DESCRIPTIONS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS code_type, code, arg_min(d, (-n, d)) FILTER (WHERE d IS NOT NULL) AS description,
       CAST(SUM(n) AS BIGINT) AS row_count, COUNT(d) AS variant_count
FROM (SELECT CAST({c} AS VARCHAR) AS code, {d} AS d, COUNT(*) AS n FROM incidents WHERE {c} IS NOT NULL GROUP BY ALL)
GROUP BY code""" for c, d in DESCRIBED.items())

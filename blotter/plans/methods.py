"""Methods of operation that go together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import incidents


def frequent_sets(rows: DataFrame, min_share: float = 0.005) -> DataFrame:
    """See :func:`method_code_sets`; takes the incidents themselves."""
    codes = F.array_distinct(F.filter(F.split("mocodes", r"\s+"), lambda c: c != "")).alias("items")
    carried = rows.select(codes).where(F.size("items") > 0)
    total = carried.count()
    schema = "code_set string, code_count int, report_count bigint, lift double"
    if not total:
        return rows.sparkSession.createDataFrame([], schema)
    least = math.ceil(min_share * total - 1e-6)
    # Half a report less keeps rounding from asking for one more than that.
    found = FPGrowth(minSupport=max(least - 0.5, 0) / total).fit(carried).freqItemsets
    # Rows carry a few codes on average, so only a few hundred can each be in one
    # of two hundred rows, whatever the number of rows.
    single = {r["items"][0]: r["freq"] / total for r in found.where(F.size("items") == 1).collect()}
    if not single:
        return rows.sparkSession.createDataFrame([], schema)
    shares = F.create_map(*(F.lit(x) for pair in single.items() for x in pair))
    by_chance = F.aggregate("items", F.lit(1.0), lambda p, code: p * F.element_at(shares, code))
    return (found.where(F.size("items") > 1).withColumn("items", F.array_sort("items"))
            .select(F.array_join("items", " ").alias("code_set"), F.size("items").alias("code_count"),
                    F.col("freq").alias("report_count"), (F.col("freq") / total / by_chance).alias("lift")))


def method_code_sets(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """All sets of two or more method codes that at least ``min_share`` of the
    incidents with codes carry together.

    lift tells how much more often than if the codes had nothing to do with each
    other.  Sets are grown from common prefixes (parallel FP-growth), each frequent
    code's part of the incidents in a task of its own."""
    return frequent_sets(incidents(spark, data_dir), min_share)

"""Alerts while reports arrive: a firearm incident that follows another close by.

What has arrived is kept as one folder for each batch, with the reports that were new
in it and the alerts that it raised.  A batch that is repeated after a stop writes its
folder anew, and readers take one complete folder for each batch; so nothing is lost
and no alert is published twice.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm, is_mapped
from blotter.operators.proximity import join_within
from blotter.plans.common import occurred_on
from blotter.plans.repeats import days_before
from blotter.sources.snapshots import complete_folders
from blotter.streaming.jobs import incident_files, run_to_end

REPORT = ["dr_no", "occurred_on", "lat", "lon"]
LOG = "dr_no long, occurred_on date, lat double, lon double, is_alert boolean"


def read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Reports and alerts of all batches, or of those before a given one."""
    batches = {}
    for folder in complete_folders(spark, f"{path.rstrip('/')}/batch-*"):
        number = int(re.search(r"batch-(\d+)-", folder)[1])
        if before is None or number < before:
            batches[number] = max(folder, batches.get(number, ""))
    return spark.read.schema(LOG).parquet(*batches.values()) if batches else spark.createDataFrame([], LOG)


def followers(later: DataFrame, earlier: DataFrame, radius_km: float, days: int) -> DataFrame:
    """The reports of ``later`` that follow another one of ``earlier``.

    Reports of one day and point are compared as one; their least and greatest number
    tell whether one of them is another report."""
    spots = earlier.groupBy("occurred_on", "lat", "lon").agg(F.min("dr_no").alias("low"), F.max("dr_no").alias("high"))
    day = F.unix_date("occurred_on")
    there = spots.select("low", "high", day.alias("other_day"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
                         F.floor(day / days).alias("period"))
    here = later.withColumn("day", day).withColumn("period", F.explode(days_before(F.col("day"), days, days)))
    before = (F.col("other_day").between(F.col("day") - days, F.col("day") - 1)
              & ((F.col("low") != F.col("dr_no")) | (F.col("high") != F.col("dr_no"))))
    return join_within(here, there, radius_km, ["period"], before).select(*REPORT).distinct()


def streaming_repeat_alerts(spark: SparkSession, source_dir: str, target_path: str, checkpoint: str,
                            radius_km: float = 0.4, days: int = 14, files_per_batch: int | None = None) -> DataFrame:
    """Flag each firearm incident that follows one of another report by 1 to ``days``
    days within ``radius_km``, whichever of the two arrives first.

    Returns all alerts so far: dr_no, occurred_on, lat and lon, each once.  No report is
    too late to raise or cause one, so all are remembered."""
    rows = incident_files(spark, source_dir, files_per_batch=files_per_batch)
    armed = (rows.where(is_firearm("weapon_used_cd") & is_mapped())
             .select("dr_no", occurred_on().alias("occurred_on"), "lat", "lon").where("occurred_on IS NOT NULL"))

    def raise_alerts(batch: DataFrame, number: int) -> None:
        log = read_log(spark, target_path, number)
        known, alerted = log.where("NOT is_alert").drop("is_alert"), log.where("is_alert").drop("is_alert")
        new = batch.distinct().join(known, REPORT, "left_anti")
        waiting = known.join(alerted, REPORT, "left_anti")
        raised = followers(new, known.union(new), radius_km, days).union(followers(waiting, new, radius_km, days))
        (new.withColumn("is_alert", F.lit(False)).union(raised.withColumn("is_alert", F.lit(True)))
         .write.parquet(f"{target_path.rstrip('/')}/batch-{number:012d}-{uuid.uuid4().hex[:8]}"))

    run_to_end(armed.writeStream.foreachBatch(raise_alerts).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    return read_log(spark, target_path).where("is_alert").drop("is_alert")

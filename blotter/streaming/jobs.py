"""Structured Streaming jobs over incident extracts that keep arriving.

Every job reads files as they land in a folder, with the declared schema
(no inference), keeps its progress and state in a checkpoint folder, and
can be stopped and restarted at any time: the file source records which
files each batch read, and sinks commit once per batch, so no row is lost
or written twice.  No watermark is set: reports arrive months or years
late and must still count, so aggregation state is kept for every group;
the groups are calendar months, day parts or areas, which stay few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.clock import day_part
from blotter.functions.codes import is_located
from blotter.functions.digest import row_digest
from blotter.operators.ranking import top_k_per_group
from blotter.plans.common import occurred_on
from blotter.plans.distance import with_nearest_station
from blotter.plans.ingest import clean_incidents
from blotter.sources.batches import append_batch, read_batches
from blotter.sources.csv import read_csv_as_declared
from blotter.sources.snapshots import publish_snapshot, read_snapshot
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_FIELDS, schema_of

# What Spark tells about a file; its content is only read where it is selected.
FILE_FIELDS = "path string, modificationTime timestamp, length long, content binary"


def _arriving(spark: SparkSession, source_dir: str, fmt: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def incident_files(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of incident rows from Parquet files landing in ``source_dir``.

    A batch takes all new files, or ``files_per_batch`` of them."""
    return _arriving(spark, source_dir, "parquet", schema_of(INCIDENT_FIELDS), files_per_batch)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def streaming_ingest_incidents(spark: SparkSession, source_dir: str, target_path: str,
                               checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append cleaned rows of every new CSV extract file to the
    year-partitioned table; returns the table.

    The stream itself only names the new files.  Each batch then reads its files like
    any extract, so that large ones are cut among tasks.  A file whose header differs
    from the declared columns stops the stream."""
    files = _arriving(spark, source_dir, "binaryFile", FILE_FIELDS, files_per_batch).select("path", "length")

    def append(batch: DataFrame, number: int) -> None:
        raw = read_csv_as_declared(spark, {f.path: f.length for f in batch.collect()}, INCIDENT_FIELDS)
        append_batch(clean_incidents(raw), target_path, number, partition_by="year")

    run_to_end(files.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return ingested_incidents(spark, target_path)


def ingested_incidents(spark: SparkSession, target_path: str) -> DataFrame:
    """The table that :func:`streaming_ingest_incidents` fills, as of its last finished batch."""
    no_rows = spark.createDataFrame([], schema_of(INCIDENT_FIELDS))
    return read_batches(spark, target_path, clean_incidents(no_rows).schema)


def _complete_to_table(counts: DataFrame, finish, target_path: str,
                       checkpoint: str) -> None:
    """Run a complete-mode aggregation; after every batch, publish
    ``finish(all groups)`` as the table at ``target_path``."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        publish_snapshot(finish(batch), target_path)

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def streaming_peak_months(spark: SparkSession, source_dir: str, target_path: str,
                          checkpoint: str, k: int = 3) -> DataFrame:
    """Keep the k busiest months of each year current as rows arrive."""
    occ = occurred_on()
    counts = (incident_files(spark, source_dir)
              .select(F.year(occ).alias("year"), F.month(occ).alias("month"))
              .groupBy("year", "month").agg(F.count(F.lit(1)).alias("incident_count")))

    _complete_to_table(counts, lambda groups: _rank_counts(groups, k),
                       target_path, checkpoint)
    return read_snapshot(spark, target_path).orderBy(
        F.col("year").asc_nulls_first(), F.col("incident_count").desc(), "month")


def _rank_counts(counts: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(counts, ["year"], [("incident_count", False), ("month", True)],
                           k, "month_rank").select("year", "month", "incident_count",
                                                   "month_rank")


def streaming_day_part_counts(spark: SparkSession, source_dir: str, target_path: str,
                              checkpoint: str, premise: str = "STREET") -> DataFrame:
    """Street incidents per part of the day, kept current as rows arrive."""
    counts = (incident_files(spark, source_dir)
              .where(F.col("premis_desc") == premise)
              .groupBy(day_part("time_occ").alias("day_part"))
              .agg(F.count(F.lit(1)).alias("incident_count")))
    _complete_to_table(counts, lambda b: b, target_path, checkpoint)
    return read_snapshot(spark, target_path)


def streaming_monthly_counts_by_area(spark: SparkSession, source_dir: str,
                                     changes_path: str, checkpoint: str) -> DataFrame:
    """Running incidents per area and month of occurrence.

    Update mode emits only the groups a batch changed; each batch appends
    them, tagged with the batch id, to a change table.  A late report for
    an old month therefore publishes an amended count for that month.
    Returns the current counts: the latest change of every group."""
    occ = occurred_on()
    counts = (incident_files(spark, source_dir)
              .select("area", F.year(occ).alias("year"), F.month(occ).alias("month"))
              .where(F.col("year").isNotNull())
              .groupBy("area", "year", "month")
              .agg(F.count(F.lit(1)).alias("incident_count")))

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
              .write.mode("append").parquet(changes_path))

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(append)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return current_monthly_counts(spark, changes_path)


def current_monthly_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest published count of every (area, year, month).  A batch
    replayed after a failure appends the same counts again, so taking the
    count of the highest batch id is unaffected."""
    return (spark.read.parquet(changes_path).groupBy("area", "year", "month")
            .agg(F.max_by("incident_count", "batch_id").alias("incident_count")))


def streaming_nearest_station(spark: SparkSession, source_dir: str, stations: DataFrame,
                              target_path: str, checkpoint: str) -> DataFrame:
    """Append every arriving located incident with its nearest station and
    the distance; the static station table is bound once at start."""
    rows = incident_files(spark, source_dir).where(is_located("lat")).select("dr_no", "lat", "lon")
    out = with_nearest_station(rows, stations).select(
        "dr_no", "station_id", "division", F.col("nearest_km").alias("distance_km"))
    run_to_end(out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", target_path).trigger(availableNow=True).start())
    return spark.read.parquet(target_path)


def streaming_dedupe_reports(spark: SparkSession, source_dir: str, target_path: str,
                             checkpoint: str) -> DataFrame:
    """Append only the first copy of every distinct row.

    The set of rows seen is streaming state in the checkpoint, so a repeat
    arriving in a later batch or after a restart is dropped.  With no
    watermark the state holds one digest per distinct row; on a cluster use
    the RocksDB state store so it lives on disk."""
    rows = incident_files(spark, source_dir)
    firsts = rows.withColumn("_digest", row_digest(INCIDENT_COLUMNS)).dropDuplicates(["_digest"]).drop("_digest")
    run_to_end(firsts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", target_path).trigger(availableNow=True).start())
    return spark.read.parquet(target_path)

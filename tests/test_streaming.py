"""Streaming jobs that stop and go on with later files end where a batch job does."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_date
from blotter.plans import activity, distance_sql, ingest
from blotter.session import new_work_dir
from blotter.sources import csv
from blotter.sources.csv import write_csv
from blotter.sources.tables import INCIDENT_FIELDS, incidents, schema_of, stations
from blotter.streaming import jobs
from conftest import assert_same_rows, check_against_sql


@pytest.fixture
def in_two_runs(spark, small_dir):
    """Runs a job on a part of the incidents' files, then again once the others are there."""
    def run(job, write):
        source, paths = new_work_dir(spark, "arriving"), (new_work_dir(spark, "result"), new_work_dir(spark, "progress"))
        early = F.xxhash64("dr_no") % 3 == 0
        for part in (early, ~early):
            write(incidents(spark, small_dir).where(part).repartition(2), source)
            got = job(source, *paths)
        return got
    return run


def add_parquet(df, path):
    df.write.mode("append").parquet(path)


def add_csv(df, path):
    write_csv(df, path, mode="append")


def test_day_parts_go_on(spark, small_dir, in_two_runs):
    got = in_two_runs(lambda *paths: jobs.streaming_day_part_counts(spark, *paths), add_parquet)
    check_against_sql(got, activity.DAY_PART_COUNTS_SQL, small_dir)


def test_monthly_counts_are_amended(spark, small_dir, in_two_runs):
    got = in_two_runs(lambda *paths: jobs.streaming_monthly_counts_by_area(spark, *paths), add_parquet)
    day = parse_report_date("date_occ")
    expected = incidents(spark, small_dir).where(day.isNotNull()).groupBy("area", F.year(day), F.month(day)).count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_nearest_stations_are_appended(spark, small_dir, in_two_runs):
    posts = stations(spark, small_dir)
    got = in_two_runs(lambda source, *paths: jobs.streaming_nearest_station(spark, source, posts, *paths), add_parquet)
    check_against_sql(got, distance_sql.NEAREST_STATION_PER_INCIDENT_SQL, small_dir)


def test_extracts_are_ingested_once(spark, small_dir, in_two_runs):
    got = in_two_runs(lambda *paths: jobs.streaming_ingest_incidents(spark, *paths), add_csv)
    extract = os.path.join(new_work_dir(spark, "extract"), "all")
    write_csv(incidents(spark, small_dir), extract)
    expected = ingest.ingest_incidents(spark, extract, new_work_dir(spark, "table")).select(got.columns)
    assert_same_rows([tuple(map(str, r)) for r in got.collect()], [tuple(map(str, r)) for r in expected.collect()])


def same_as_at_once(spark, got, rows):
    extract = os.path.join(new_work_dir(spark, "extract"), "all")
    write_csv(rows, extract)
    expected = ingest.ingest_incidents(spark, extract, new_work_dir(spark, "table")).select(got.columns)
    assert_same_rows([tuple(map(str, r)) for r in got.collect()], [tuple(map(str, r)) for r in expected.collect()])


@pytest.mark.parametrize("street", ["1 ROAD", '1 "ROAD",\n UPSTAIRS'])
def test_large_arriving_extracts_are_cut_unless_a_quoted_field_breaks_the_line(spark, small_dir, tmp_path, monkeypatch, street):
    monkeypatch.setattr(csv, "LARGE_BYTES", 1000)
    # Some incidents get a made-up address.
    rows = incidents(spark, small_dir).withColumn("location", F.when(F.col("dr_no") % 50 == 0, street).otherwise(F.col("location")))
    write_csv(rows.coalesce(1), f"{tmp_path}/written")
    os.mkdir(tmp_path / "arriving")
    (file,) = (tmp_path / "written").glob("part-*.csv")
    os.link(file, tmp_path / "arriving" / "new [1], 100% {a,b}.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        got = jobs.streaming_ingest_incidents(spark, f"{tmp_path}/arriving", f"{tmp_path}/table", f"{tmp_path}/progress")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    tasks = {name.split("-")[1] for _, _, names in os.walk(tmp_path / "table") for name in names if name.startswith("part-")}
    assert (len(tasks) > 1) == ("\n" not in street)
    same_as_at_once(spark, got, rows)


def test_tables_of_the_file_sink_are_continued(spark, small_dir, tmp_path):
    source, table, progress = (f"{tmp_path}/{n}" for n in ("arriving", "table", "progress"))
    rows = incidents(spark, small_dir)
    add_csv(rows.where("area < 9"), source)
    stream = spark.readStream.schema(schema_of(INCIDENT_FIELDS)).options(**csv.CSV_OPTIONS).csv(source)
    jobs.run_to_end(ingest.clean_incidents(stream).writeStream.partitionBy("year").option("checkpointLocation", progress)
                    .trigger(availableNow=True).start(table, "parquet"))
    for noted in ("0", ".0.crc"):  # as if stopped after writing, before noting it
        os.remove(f"{progress}/commits/{noted}")
    add_csv(rows.where("area >= 9"), source)
    for _ in range(2):
        same_as_at_once(spark, jobs.streaming_ingest_incidents(spark, source, table, progress), rows)


def test_an_extract_with_another_column_order_stops_the_stream(spark, small_dir, tmp_path):
    rows = incidents(spark, small_dir)
    add_csv(rows.select("lon", "lat", *rows.drop("lon", "lat").columns), f"{tmp_path}/arriving")
    with pytest.raises(StreamingQueryException, match="header"):
        jobs.streaming_ingest_incidents(spark, *(f"{tmp_path}/{n}" for n in ("arriving", "table", "progress")))
    assert jobs.ingested_incidents(spark, f"{tmp_path}/table").isEmpty()

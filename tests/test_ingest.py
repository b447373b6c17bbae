"""Extracts as they arrive: mixed column order, line breaks, one header."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import descriptions, ingest, patterns, quality
from blotter.sources import csv
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_FIELDS, geocodes, incidents, schema_of, stations

FIELDS = (("a", "int"), ("b", "string"), ("c", "double"))


def test_files_are_bound_by_their_own_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b,c\n1,"x, ""y""\nz",0.5\n')
    (tmp_path / "2.csv").write_text(' c ,extra,b,a\n1.5,9,  two ,2\n,9,,3\n')
    (tmp_path / "3.csv").write_text("")
    found = csv.read_csv_by_name(spark, str(tmp_path), FIELDS)
    assert sorted(map(tuple, found.collect())) == [(1, 'x, "y"\nz', 0.5), (2, "  two ", 1.5), (3, None, None)]
    (tmp_path / "4.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="lacks columns"):
        csv.read_csv_by_name(spark, str(tmp_path), FIELDS)


def test_large_files_are_cut_unless_a_quoted_field_breaks_the_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "LARGE_BYTES", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    rows = [(i, ["", None, 'a "b", c', "  d "][i % 4], i / 2) for i in range(1000)]
    try:
        for name, text in (("plain", ""), ("broken", "line\nbreak")):
            folder = tmp_path / name
            spark.createDataFrame([*rows, (-1, text, None)], schema_of(FIELDS)).coalesce(1).write.options(
                **csv.CSV_OPTIONS | {"nullValue": ""}).csv(str(folder))
            for found in (csv.read_csv_by_name(spark, str(folder), FIELDS), csv.read_csv_by_position(spark, str(folder), FIELDS),
                          csv.read_csv_inferred(spark, str(folder))):
                assert set(map(tuple, found.collect())) == {*rows, (-1, text, None)}
                assert (found.select(F.spark_partition_id()).distinct().count() > 1) == (name == "plain")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_merged_extract_is_one_file_in_parts(spark, tmp_path):
    rows = [(i, f'text "{i}",\n', i / 4) for i in range(40)] + [(None, None, None)]
    df = spark.createDataFrame(rows, schema_of(FIELDS)).repartition(5)
    csv.write_csv_with_one_header(df, f"{tmp_path}/out")
    parts = sorted(p for p in os.listdir(tmp_path / "out") if p.startswith("part"))
    assert len(parts) > 2
    whole = "".join((tmp_path / "out" / p).read_text() for p in parts)
    assert whole.startswith("a,b,c\n") and whole.count("a,b,c") == 1
    (tmp_path / "whole.csv").write_text(whole)
    for found in (csv.read_csv_with_one_header(spark, f"{tmp_path}/out", FIELDS),
                  csv.read_csv_by_name(spark, f"{tmp_path}/whole.csv", FIELDS)):
        assert set(map(tuple, found.collect())) == set(rows)


def test_merged_extracts_are_one_compressed_file(spark, small_dir, tmp_path):
    rows = incidents(spark, small_dir)
    for name, part in (("a", F.col("area") < 9), ("b", F.col("area") >= 9)):
        csv.write_csv(rows.where(part), f"{tmp_path}/{name}")
    merged = ingest.union_extracts(spark, *(f"{tmp_path}/{n}" for n in ("a", "b", "merged")))
    assert merged.exceptAll(rows).isEmpty() and merged.count() == rows.count()
    parts = sorted(p for p in os.listdir(tmp_path / "merged") if p.startswith("part"))
    whole = gzip.decompress(b"".join((tmp_path / "merged" / p).read_bytes() for p in parts)).decode()
    assert whole.startswith("dr_no,date_rptd,") and whole.count("dr_no,date_rptd,") == 1


def test_distinct_rows_are_dealt_out_by_number(spark):
    rows = [(i % 70, "x" if i % 2 else None, zero) for i in range(140) for zero in (0.0, -0.0)]
    found = quality.distinct_rows(spark.createDataFrame(rows, "a int, b string, c double"), rows_a_task=20)
    assert found.rdd.getNumPartitions() == 15
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(
        [(i, "x" if i % 2 else None, 0.0) for i in range(70)], "a int, b string, c double").collect()))


def test_lookups_keep_latitude_and_longitude_apart(spark, tmp_path):
    for name, text in (("g", "lat,lon,zip\n34.1,-118.2,90001\n"), ("i", 'z,c,m\n90001,Here,"$52,806"\n'),
                       ("s", "X,Y,FID,DIVISION,LOCATION,PREC\n-118.3,34.05,7,MADE UP,1 ROAD,3\n")):
        (tmp_path / f"{name}.csv").write_text(text)
    counts = ingest.load_lookups(spark, *(f"{tmp_path}/{n}.csv" for n in "gis"), f"{tmp_path}/out")
    assert {tuple(r) for r in counts.collect()} == {("geocodes", 1), ("income", 1), ("stations", 1)}
    station = stations(spark, f"{tmp_path}/out").first()
    assert (station.station_lat, station.station_lon, station.area_id) == (34.05, -118.3, 3)
    assert tuple(geocodes(spark, f"{tmp_path}/out").first()) == (34.1, -118.2, 90001)


def test_profile_lists_typed_columns(spark, small_dir):
    found = quality.ingest_profile(spark, small_dir).orderBy("column_position").collect()
    assert [r.column_name for r in found] == list(INCIDENT_COLUMNS)
    types = dict(INCIDENT_FIELDS) | {"date_rptd": "date", "date_occ": "date"}
    assert {r.column_name: r.data_type for r in found} == types
    assert {r.row_count for r in found} == {incidents(spark, small_dir).count()}


def test_agreed_descriptions_reach_the_incidents(spark, small_dir, tmp_path):
    codes = descriptions.standardise_descriptions(spark, small_dir, str(tmp_path))
    new, old = incidents(spark, str(tmp_path)), incidents(spark, small_dir)
    assert new.count() == old.count() and new.schema == old.schema
    agreed = {(r.code_type, r.code): r.description for r in codes.collect()}
    for r in new.select("premis_cd", "premis_desc").distinct().collect():
        assert r.premis_cd is None or r.premis_desc == agreed["premis_cd", str(r.premis_cd)]


def test_busy_cells_form_clusters(spark, tmp_path):
    # Made-up incidents: cells (0..2, 5) touch, (4, 5) stands alone, others are quiet.
    cells = {(3400, -11805): 9, (3401, -11804): 9, (3402, -11803): 9, (3404, -11805): 9} | {
        (3410 + 2 * i, -11805): 1 for i in range(12)}
    base = dict.fromkeys(INCIDENT_COLUMNS) | {"crm_cd": 510, "date_occ": "03/01/2015 12:00:00 AM"}
    rows = [base | {"lat": a / 100 + 0.005, "lon": b / 100 + 0.005} for (a, b), n in cells.items() for _ in range(n)]
    spark.createDataFrame([tuple(r[c] for c in INCIDENT_COLUMNS) for r in rows], schema_of(INCIDENT_FIELDS)).write.parquet(
        f"{tmp_path}/incidents.parquet")
    found = patterns.incident_clusters_by_offence(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {
        (2015, 510, 3400, -11805, *c, 9, 3, 27) for c in list(cells)[:3]} | {(2015, 510, 3404, -11805, 3404, -11805, 9, 1, 9)}

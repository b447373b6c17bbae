"""The published incident mart and its quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import mart
from blotter.sources.snapshots import read_snapshot
from blotter.sources.tables import INCIDENT_COLUMNS, geocodes, incidents, stations
from conftest import check_against_sql


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    found = os.path.join(data_root, request.param)
    return found if os.path.isdir(found) else os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)


def test_mart_and_quarantine_hold_every_distinct_incident_once(spark, folder, tmp_path):
    rows, table, aside = incidents(spark, folder), f"{tmp_path}/mart", f"{tmp_path}/quarantine"
    tables = geocodes(spark, folder), stations(spark, folder)
    for _ in range(2):  # a second run replaces both tables
        got = mart.publish_incident_mart(spark, rows, *tables, table, aside)
    check_against_sql(got, mart.INCIDENT_MART_SQL, folder)
    left_out = read_snapshot(spark, aside)
    assert got.count() + left_out.count() == rows.distinct().count()
    assert left_out.where("reason IS NULL").isEmpty()
    assert left_out.select(*INCIDENT_COLUMNS).exceptAll(rows.distinct()).isEmpty()


def test_nothing_is_published_unless_rows_add_up(spark, small_dir, tmp_path, monkeypatch):
    rows, table, aside = incidents(spark, small_dir), f"{tmp_path}/mart", f"{tmp_path}/quarantine"
    tables = geocodes(spark, small_dir), stations(spark, small_dir)
    good = mart.publish_incident_mart(spark, rows.limit(0), *tables, table, aside)
    assert good.count() == 0 and good.columns == mart.MART_COLUMNS
    enriched = mart.enriched_incidents
    monkeypatch.setattr(mart, "enriched_incidents", lambda *a: enriched(*a).where("area <> 1"))
    with pytest.raises(RuntimeError, match="rows written of"):
        mart.publish_incident_mart(spark, rows, *tables, table, aside)
    assert mart.read_incident_mart(spark, table).count() == 0


def test_zeros_of_either_sign_are_one_incident(spark, small_dir, tmp_path):
    one = incidents(spark, small_dir).limit(1).withColumn("lat", F.lit(0.0))
    both = one.union(one.withColumn("lat", F.lit(-0.0)))
    mart.publish_incident_mart(spark, both, geocodes(spark, small_dir), stations(spark, small_dir),
                               f"{tmp_path}/mart", f"{tmp_path}/quarantine")
    assert [r.reason for r in read_snapshot(spark, f"{tmp_path}/quarantine").collect()] == ["unknown point"]

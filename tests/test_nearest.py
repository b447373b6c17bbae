"""Nearest sites against brute force over all sites."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import nearest as N
from blotter.plans import distance
from conftest import python_geodesic_km

SITE_SCHEMA = "station_id int, station_lat double, station_lon double"


def brute(lat, lon, sites):
    if lat is None or lon is None:
        return None, None
    found = [(python_geodesic_km(lat, lon, a, b), i) for i, a, b in sites]
    least = min(km for km, _ in found)
    return least, sorted(i for km, i in found if abs(km - least) < 1e-9)


@pytest.mark.parametrize("at_once", [2, 256])
def test_matches_brute_force_with_ties(spark, monkeypatch, at_once):
    monkeypatch.setattr(N, "SITES_AT_ONCE", at_once)
    rng = random.Random(7)
    # Made-up station layout: sites 3 and 4 share a position (equidistant).
    sites = [(5, 34.05, -118.3), (1, 34.0, -118.4), (2, 34.1, -118.2), (4, 33.9, -118.25), (3, 33.9, -118.25)]
    points = [(round(rng.uniform(33.8, 34.2), 4), round(rng.uniform(-118.5, -118.1), 4))
              for _ in range(300)]
    points += [(33.9, -118.25), (34.0, -118.325), (None, -118.3), (34.0, 0.0), (-33.9, 61.7)]
    table = N.collect_sites(spark.createDataFrame(sites, SITE_SCHEMA))
    assert table.ids.tolist() == [1, 2, 3, 4, 5]
    lat, lon = (np.array(x, float) for x in zip(*points))
    km, ids = N.nearest_of(lat, lon, table)
    for point, found, own in zip(points[:-1], km, ids):
        least, tied = brute(*point, sites)
        if least is None:
            assert np.isnan(found) and not len(own)
        else:
            assert abs(found - least) < 1e-9 and own.tolist() == tied
    rows = N.with_nearest_site(spark.createDataFrame(points, "lat double, lon double"), table, out_ids="ids").collect()
    assert [r.nearest_km for r in rows] == [None if np.isnan(x) else x for x in km]
    assert [r.nearest_site_id for r in rows] == [i[0] if len(i) else None for i in ids]
    assert rows[300].ids == [3, 4]


def test_no_sites(spark, tmp_path, small_dir):
    none = spark.createDataFrame([], SITE_SCHEMA)
    df = spark.createDataFrame([(34.0, -118.0)], "lat double, lon double")
    r = N.with_nearest_site(df, N.collect_sites(none)).first()
    assert r.nearest_km is None and r.nearest_site_id is None
    spark.read.parquet(f"{small_dir}/stations.parquet").limit(0).write.parquet(f"{tmp_path}/stations.parquet")
    spark.read.parquet(f"{small_dir}/incidents.parquet").limit(50).write.parquet(f"{tmp_path}/incidents.parquet")
    for report in (distance.nearest_station_per_incident, distance.incidents_near_stations,
                   distance.distance_histogram_by_division, distance.station_coverage_gaps):
        assert report(spark, str(tmp_path)).count() == 0
    assert distance.nearest_distance_hinted(spark, str(tmp_path), "broadcast").count() == 0


@pytest.mark.parametrize("report", [distance.nearest_station_per_incident, distance.assigned_station_distance])
def test_filters_reach_the_scan(spark, small_dir, report):
    plan = report(spark, small_dir).where("dr_no = 7")._jdf.queryExecution().optimizedPlan().toString()
    below = next(x for x in plan.split("\n")[::-1] if "Filter" in x and "dr_no" in x)
    assert "= 7" in below and plan.index("Eval") < plan.index(below)


def test_coverage_gaps_shrink_with_the_limit(spark, small_dir):
    near, far = ({tuple(r) for r in distance.station_coverage_gaps(spark, small_dir, km).collect()} for km in (2.0, 4.0))
    assert far < near and all(r[3] > 4 for r in far)

"""Equivalences and laws that hold whatever the data: strategy choices do not
change rows, nearest is never farther than assigned, estimates stay within
their bounds, and the studies behave on held-out data."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import geocoding
from blotter.plans import activity, calendar, distance, distance_sql, income, models
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_FIELDS, incidents, schema_of
from conftest import assert_same_rows, check_against_sql, duck


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_peak_months_sql_equals_dataframe(spark, small_dir):
    assert rows(calendar.peak_months_sql(spark, small_dir)) == \
        rows(calendar.peak_months(spark, small_dir))


def test_rdd_day_parts_equal_dataframe(spark, odd_dir):
    assert rows(activity.day_part_counts_rdd(spark, odd_dir)) == \
        rows(activity.day_part_counts(spark, odd_dir))


def test_day_part_by_premise_contains_street_report(spark, small_dir):
    street = (activity.day_part_by_premise(spark, small_dir)
              .where(F.col("premis_desc") == "STREET").drop("premis_desc"))
    assert_same_rows(rows(street), rows(activity.day_part_counts(spark, small_dir)))


@pytest.mark.parametrize("strategy", ["broadcast", "merge", "shuffle_hash", "nested_loop"])
def test_assigned_strategies_same_rows(spark, small_dir, strategy):
    base = rows(distance.assigned_distance_hinted(spark, small_dir, "none"))
    assert_same_rows(rows(distance.assigned_distance_hinted(spark, small_dir, strategy)),
                     base)


@pytest.mark.parametrize("strategy", ["broadcast", "nested_loop"])
def test_nearest_pairing_strategies_same_rows(spark, odd_dir, strategy):
    base = rows(distance.nearest_distance_hinted(spark, odd_dir, "none"))
    assert_same_rows(rows(distance.nearest_distance_hinted(spark, odd_dir, strategy)), base)


def test_victim_join_strategies_same_rows(spark, small_dir):
    base = rows(income.victims_income_hinted(spark, small_dir, year=2015))
    for s in ("broadcast", "merge", "shuffle_hash", "nested_loop"):
        got = income.victims_income_hinted(spark, small_dir, 2015, 3, s, s, s)
        assert_same_rows(rows(got), base)


def nearest_sql(rest: str) -> str:
    """DuckDB: p, every pair of a located row and a station; n, each row's nearest."""
    return f"""
    WITH p AS MATERIALIZED ({distance_sql._nearest_duck('TRUE')}),
    n AS (SELECT * FROM p WHERE d IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY rid ORDER BY d, station_id) = 1) {rest}"""


@pytest.mark.parametrize("report,rest", [
    (distance.nearest_vs_assigned_by_division, """
     SELECT p.division, COUNT(*) AS incident_count, AVG(p.d) AS avg_assigned_km, AVG(n.d) AS avg_nearest_km,
            COUNT(*) FILTER (WHERE n.d < p.d) AS nearer_elsewhere
     FROM p JOIN stations s ON s.station_id = p.station_id AND s.area_id = p.area JOIN n ON n.rid = p.rid
     GROUP BY 1"""),
    (distance.distance_histogram_by_division, """
     SELECT division, floor(d / 0.5) * 0.5 AS bin_start_km, COUNT(*) AS incident_count FROM n GROUP BY ALL"""),
    (distance.assignment_mismatch_by_area, """
     SELECT area, COUNT(*) AS located_count, COUNT(*) FILTER (WHERE s.area_id <> area) AS mismatched_count,
            COUNT(*) FILTER (WHERE s.area_id <> area) / COUNT(*) AS mismatch_share
     FROM n JOIN stations s USING (station_id) GROUP BY area"""),
])
def test_nearest_reports_match_all_pairs(spark, small_dir, report, rest):
    check_against_sql(report(spark, small_dir), nearest_sql(rest), small_dir)


@pytest.mark.parametrize("strategy,node", [
    ("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin"),
    ("nested_loop", "CartesianProduct")])
def test_each_join_uses_the_strategy(spark, small_dir, strategy, node):
    def joins(df):
        return df._jdf.queryExecution().sparkPlan().toString().count(node)

    assert joins(income.victims_income_hinted(spark, small_dir, 2015, 3, strategy, strategy, strategy)) >= 6
    assert joins(distance.assigned_distance_hinted(spark, small_dir, strategy)) == 2


def test_near_stations_against_exact_pairs(spark, small_dir):
    got = {r.station_id: (r.incident_count, r.firearm_count)
           for r in distance.incidents_near_stations(spark, small_dir, 1.0).collect()}
    assert len(got) == 21
    sql = f"""
    WITH p AS ({distance_sql._nearest_duck('TRUE')})
    SELECT station_id, COUNT(*) FILTER (WHERE d <= 1.0),
           COUNT(*) FILTER (WHERE d <= 1.0 AND coalesce(starts_with(CAST(weapon_used_cd AS VARCHAR), '1'), false))
    FROM p JOIN (SELECT row_number() OVER () AS rid, weapon_used_cd FROM incidents
                 WHERE lat IS NOT NULL AND lat <> 0) w USING (rid)
    GROUP BY station_id"""
    for sid, n, f in duck(small_dir).execute(sql).fetchall():
        assert got[sid] == (n, f)


def test_quantiles_within_rank_error(spark, odd_dir):
    per = distance.nearest_station_per_incident(spark, odd_dir).collect()
    by_div = {}
    for r in per:
        by_div.setdefault(r.division, []).append(r.distance_km)
    for r in distance.approx_distance_quantiles(spark, odd_dir).collect():
        values = sorted(by_div[r.division])
        assert r.incident_count == len(values)
        for q, got in ((0.5, r.median_km), (0.9, r.p90_km)):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(values))


def test_distinct_points_estimate(spark, odd_dir):
    est = {(r.area, r.year): (r.incident_count, r.distinct_points)
           for r in activity.approx_distinct_points_by_area(spark, odd_dir).collect()}
    con = duck(odd_dir)
    from blotter.plans.common import DUCKDB_OCCURRED
    exact = con.execute(f"""
        SELECT area, CAST(year({DUCKDB_OCCURRED}) AS INTEGER), COUNT(*), COUNT(DISTINCT (lat, lon))
        FROM incidents WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
          AND {DUCKDB_OCCURRED} IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(est)
    for area, year, n, d in exact:
        got_n, got_d = est[(area, year)]
        assert got_n == n and got_d <= n and abs(got_d - d) <= 0.05 * d


def test_kmeans_centres_are_means_of_their_points(spark, small_dir):
    out = models.station_relocation_kmeans(spark, small_dir).orderBy("station_id").collect()
    assert len(out) == 21 and len({r.rounds for r in out}) == 1
    assert 1 <= out[0].rounds < 100
    points = np.array(duck(small_dir).execute("""
        SELECT lat, lon FROM incidents WHERE lat <> 0 AND lon <> 0
        AND starts_with(CAST(weapon_used_cd AS VARCHAR), '1')""").fetchall())
    centres = np.array([(r.centre_lat, r.centre_lon) for r in out])
    scale = np.array([1, models.LON_WEIGHT])
    own = (((points[:, None] - centres) * scale) ** 2).sum(axis=2).argmin(axis=1)
    assert np.bincount(own, minlength=21).tolist() == [r.point_count for r in out]
    for i in set(own.tolist()):
        assert np.allclose(points[own == i].mean(axis=0), centres[i], atol=1e-9)


def test_firearm_model_tells_offences_apart(spark, data_root):
    test = {r.split: r for r in models.weapon_involvement_model(
        spark, os.path.join(data_root, "sf0.01")).collect()}["test"]
    # Better than chance by more than three standard errors of the AUC at 0.5.
    positive = test.positive_rate * test.rows
    error = math.sqrt((test.rows + 1) / (12 * positive * (test.rows - positive)))
    assert test.auc > 0.5 + 3 * error


def test_firearm_model_learns_time_and_place(spark, tmp_path):
    # Made-up incidents: firearms only at night in areas 1 and 2, for any offence.
    rows = []
    for i in range(3000):
        hour, area = i * 7 % 24, i * 5 % 4
        rows.append(dict.fromkeys(INCIDENT_COLUMNS) | {
            "dr_no": i, "time_occ": hour * 100, "area": area, "crm_cd": i % 3, "lat": 34.0, "lon": -118.0,
            "date_occ": "03/01/2015 12:00:00 AM", "weapon_used_cd": 102 if hour < 6 and area in (1, 2) else 400})
    spark.createDataFrame([tuple(r[c] for c in INCIDENT_COLUMNS) for r in rows],
                          schema_of(INCIDENT_FIELDS)).write.parquet(f"{tmp_path}/incidents.parquet")
    full, alone = ({r.split: r for r in models.weapon_involvement_model(spark, str(tmp_path), features=f).collect()}["test"]
                   for f in (models.FEATURES, ("offence_key",)))
    assert full.auc > 0.95 > alone.auc


def test_forecast_follows_the_data_and_beats_the_flat_mean(spark, data_root):
    hist = models.monthly_counts(incidents(spark, os.path.join(data_root, "sf0.01"))).cache()
    last = hist.agg(F.max("mi")).first()[0]
    ahead = models.forecast_from(hist, 6).collect()
    assert {r.year * 12 + r.month - 1 for r in ahead} == set(range(last + 1, last + 7))
    assert len(ahead) == 6 * hist.select("area").distinct().count()
    error = flat = 0
    for back in (6, 12, 18, 24):
        train = hist.where(F.col("mi") <= last - back)
        held = {(r.area, r.mi): r.n for r in hist.where(F.col("mi") > last - back).collect()}
        means = {r.area: r.m for r in train.groupBy("area").agg(F.avg("n").alias("m")).collect()}
        for r in models.forecast_from(train, 6).collect():
            n = held[r.area, r.year * 12 + r.month - 1]
            error += abs(r.forecast_count - n)
            flat += abs(means[r.area] - n)
    assert error < flat


def test_busy_point_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(geocoding, "BUSY_ROWS", 1000)
    # Made-up incidents: half of them at one point, which has two ZIPs.
    rows = spark.range(8000).selectExpr("id AS dr_no", "if(id % 2 = 0, 34.0D, 34 + id / 10000) AS lat", "-118.0D AS lon")
    zips = rows.select("lat", "lon").distinct().selectExpr("*", "explode(if(lat = 34, array(1, 2), array(3))) AS zip_code")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = geocoding.join_on_point(rows, zips.hint("merge"), "dr_no", geocoding.busy_points(rows))
        tasks = joined.where("lat = 34").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == 8000 and len(tasks) > 4
        assert max(r["count"] for r in tasks) < 4000
        assert joined.where("lat != 34").count() == 4000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)

"""Hotspots, code sets, links, coverage and alerts against plain computations."""

import datetime
import glob
import math
import os
import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.plans import clustering, coverage, hotspots, linkage, methods
from blotter.session import new_work_dir
from blotter.sources.tables import INCIDENT_FIELDS, incidents
from blotter.streaming import alerts
from conftest import assert_same_rows, python_geodesic_km


def km(a, b):
    return round(python_geodesic_km(*a, *b), 6)


def dated(day):
    return day.strftime("%m/%d/%Y 12:00:00 AM")


@pytest.fixture(scope="module")
def places():
    """Made-up incident points: a busy one, its surroundings and scattered ones."""
    rng = random.Random(8)
    spots = [(34.005, -118.005)] * 200 + [(34 + rng.gauss(0, 0.01), -118 + rng.gauss(0, 0.01)) for _ in range(150)]
    return [(round(a, 4), round(b, 4)) for a, b in spots + [(34 + rng.random() / 3, -118 + rng.random() / 3) for _ in range(150)]]


def test_hotspots_match_a_plain_computation(spark, places):
    rows = [(dated(datetime.date(2015 + i % 3, 2, 3)), *p) for i, p in enumerate(places)]
    rows += [("02/30/2015 12:00:00 AM", 34.0, -118.0), (rows[0][0], 0.0, -118.0), (None, 34.0, -118.0), (dated(datetime.date(2020, 1, 1)), 1.0, 1.0)]
    years = {}
    for text, lat, lon in rows[:-4]:
        years.setdefault(int(text[6:10]), Counter())[math.floor(lat * 100), math.floor(lon * 100)] += 1
    expected = []
    for year, cells in years.items():
        n, judged = len(cells), []
        mean = sum(cells.values()) / n
        s = math.sqrt(sum((c - mean) ** 2 for c in cells.values()) / n)
        for (a, b), own in cells.items():
            near = [cells[a + i, b + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (a + i, b + j) in cells]
            z = (sum(near) - len(near) * mean) / (s * math.sqrt(len(near) * (n - len(near)) / (n - 1)))
            judged.append((0.5 * math.erfc(z / math.sqrt(2)), (year, a, b, own, sum(near), z)))
        judged.sort()
        last = max((i for i, (p, _) in enumerate(judged, 1) if p <= 0.05 * i / n), default=0)
        expected += [row for _, row in judged[:last]]
    got = hotspots.hotspots_of(spark.createDataFrame(rows, "date_occ string, lat double, lon double")).collect()
    assert expected
    assert_same_rows([tuple(r) for r in got], expected)


@pytest.mark.parametrize("share", [0.005, 0.1, 0.34])
def test_code_sets_match_all_sets(spark, share):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["0100", "0200", "0300", "1", "0400", "A b"], k=rng.randrange(6))) for _ in range(199)]
    texts += [" 0100\t0200  0100 ", "0900 0901 0902", None, "", "   "]
    carried = [set(t.split()) for t in texts if t and t.split()]
    counts = Counter(s for c in carried for n in range(1, len(c) + 1) for s in combinations(sorted(c), n))
    n = len(carried)
    expected = [(" ".join(s), len(s), c, c / n / math.prod(counts[x,] / n for x in s))
                for s, c in counts.items() if len(s) > 1 and c >= share * n - 1e-9]
    got = methods.frequent_sets(spark.createDataFrame([(t,) for t in texts], "mocodes string"), share)
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    assert methods.frequent_sets(spark.createDataFrame([], "mocodes string")).collect() == []


def test_links_find_reports_filed_again(spark, small_dir):
    rows = incidents(spark, small_dir).dropDuplicates(["dr_no"])
    again = rows.where("dr_no % 3 = 0").withColumns({  # made up: filed again with gaps and a wrong age
        "vict_age": F.col("vict_age") + 1, "mocodes": F.lit(None).cast("string"), "premis_cd": F.lit(None).cast("int"),
        "time_occ": F.when(F.col("dr_no") % 2 == 0, F.col("time_occ"))})
    both = rows.withColumn("report_id", F.col("dr_no").cast("string")).union(
        again.withColumn("report_id", F.concat(F.lit("again "), F.col("dr_no"))))
    got = {(r.first_id, r.second_id) for r in linkage.link_duplicate_reports(both.drop("dr_no")).collect()}
    true = {(str(r.dr_no), f"again {r.dr_no}") for r in again.select("dr_no").collect()}
    assert len(got & true) >= 0.95 * max(len(got), len(true))


def test_reports_are_dealt_out_once_to_be_compared(spark, small_dir):
    twice = F.explode(F.array(F.col("dr_no").cast("string"), F.concat(F.lit("again "), "dr_no")))
    pairs = linkage.compared_pairs(incidents(spark, small_dir).withColumn("report_id", twice))
    assert pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("- Exchange hashpartitioning") == 1


def test_sites_reach_whole_cells_without_measuring_their_points(spark):
    """A cell's points travel as one count to the sites that reach all of it."""
    points = [(34.001 + i / 1e4, -118.001 - i / 1e4, i + 1) for i in range(80)] + [(34.055, -118.005, 5), (90.0, 180.0, 7)]
    rows = spark.createDataFrame(points, "lat double, lon double, n long").select(
        "*", *(F.floor(F.col(c) * 100).alias(f"cell_{c}") for c in ("lat", "lon")))
    near = coverage.sites_near_cells(rows.select(*coverage.CELL).distinct(), 6.0)
    flags = {tuple(r) for r in near.collect()}
    assert (3400, -11801, 3400, -11801, True) in flags and (3400, -11801, 3405, -11801, False) in flags
    cells = {(r.cell_lat, r.cell_lon) for r in rows.collect() if r.lat < 90}
    expected = {c: sum(n for a, b, n in points if km((a, b), ((c[0] + 0.5) / 100, (c[1] + 0.5) / 100)) <= 6) for c in cells}
    assert {tuple(r)[:2]: r.gain for r in coverage.reached_by_site(rows, near, 6.0).collect()} == expected


def test_cover_plan_matches_plain_greedy_choice(spark, places):
    posts = [(1, 34.0, -118.03), (2, None, 1.0)]
    rows = [*places, (0.0, 1.0), (None, 2.0)]
    left = [p for p in places if km(p, posts[0][1:]) > 2.5]
    cells = {(math.floor(a * 100), math.floor(b * 100)) for a, b in places}
    expected = []
    while len(expected) < 5 and left:
        reach = {c: [p for p in left if km(p, ((c[0] + 0.5) / 100, (c[1] + 0.5) / 100)) <= 2.5] for c in cells}
        best = min(cells, key=lambda c: (-len(reach[c]), c))
        left = [p for p in left if p not in set(reach[best])]
        expected.append((len(expected) + 1, (best[0] + 0.5) / 100, (best[1] + 0.5) / 100, len(reach[best]), 1 - len(left) / len(places)))
    got = coverage.cover_plan(spark.createDataFrame(rows, "lat double, lon double"),
                              spark.createDataFrame(posts, "station_id int, station_lat double, station_lon double"), 5, 2.5)
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_alerts_are_raised_once_across_restarts(spark, places):
    """Made-up firearm incidents that arrive out of order, in three runs."""
    rng = random.Random(3)
    rows = [(rng.randrange(90), datetime.date(2020, 12, 1) + datetime.timedelta(rng.randrange(60)), *rng.choice(places[150:260]),
             rng.choice([101, 102, 511, None])) for _ in range(180)]
    names = [n for n, _ in INCIDENT_FIELDS]
    df = spark.createDataFrame([(a, dated(b), c, d, e) for a, b, c, d, e in rows], "dr_no long, date_occ string, lat double, lon double, weapon_used_cd int")
    df = df.select(*(n if n in df.columns else F.lit(None).cast(t).alias(n) for n, t in INCIDENT_FIELDS)).select(names)
    source, out, state = (new_work_dir(spark, x) for x in ("arriving", "alerts", "progress"))
    for part in (0, 1, 0, 2):  # one part arrives twice
        df.where(F.pmod(F.xxhash64("dr_no", "lat"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(source)
        got = alerts.streaming_repeat_alerts(spark, source, out, state, files_per_batch=1)
    armed = {r[:4] for r in rows if str(r[4]).startswith("1")}
    expected = [q for q in armed if any(p[0] != q[0] and 1 <= (q[1] - p[1]).days <= 14 and km(p[2:], q[2:]) <= 0.4 for p in armed)]
    assert expected
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_clustered_files_cover_small_parts_of_the_map(spark, small_dir):
    table = new_work_dir(spark, "clustered")
    rows = incidents(spark, small_dir)
    for _ in range(2):  # a second run replaces the first
        clustering.publish_clustered_incidents(rows, table, files=100)
    got = clustering.clustered_incident_table(spark, table)
    assert got.count() == rows.count() and got.exceptAll(rows).isEmpty()
    files = glob.glob(os.path.join(sorted(glob.glob(f"{table}/snapshot-*"))[-1], "*", "*.parquet"))
    ranges = []
    for file in files:
        points = pq.read_table(file, columns=["lat", "lon"]).to_pandas()
        ranges.append((points.lat.min(), points.lat.max(), points.lon.min(), points.lon.max()))
    known = [tuple(r) for r in rows.where("lat != 0 AND lon != 0").select("lat", "lon").distinct().collect()]
    met = sum(a <= lat <= b and c <= lon <= d for lat, lon in known for a, b, c, d in ranges)
    assert len(files) >= 100 and met / len(known) / len(files) <= 0.05

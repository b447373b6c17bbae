"""Joins by distance and the reports on them, against comparisons of all pairs."""

import datetime
import random

import pytest

from blotter.operators import geocoding
from blotter.plans import completion
from conftest import assert_same_rows, python_geodesic_km

RANDOM = random.Random(4)


def km(a, b):
    return round(python_geodesic_km(*a, *b), 6)


def made_up_points(n):
    """Points in and around one town, some of them equal or at the map's edges."""
    town = [(34 + RANDOM.gauss(0, 0.01), -118 + RANDOM.gauss(0, 0.01)) for _ in range(n)]
    return town + town[:5] + [(0.5, 180.0), (0.5, -180.0), (0.501, 179.999), (89.999, 10.0), (89.999, -170.0), (90.0, 0.0)]


FIELDS = "dr_no long, crm_cd int, date_occ string, lat double, lon double, area int, location string"


def made_up_incidents():
    """Incidents of a busy point and its surroundings; repeats, two dates for one
    report, unknown points and dates that are none."""
    corner = (34.05, -118.25)
    around = [corner, (34.0501, -118.25), (34.053, -118.252), (34.06, -118.2), (0.0, 0.0), (34.05, 0.0), (None, -118.25), (95.0, 1.0)]
    rows = []
    for i in range(400):
        day = datetime.date(2019, 12, 1) + datetime.timedelta(RANDOM.randrange(90))
        text = RANDOM.choice([day.strftime("%m/%d/%Y 12:00:00 AM")] * 9 + ["2019-12-01", None])
        place = RANDOM.choice(around[:3] * 3 + around)
        rows.append((RANDOM.randrange(250), RANDOM.choice([110, 230]), text, *place, RANDOM.choice([1, 2]),
                     RANDOM.choice(["5  MAIN   ST", " 5 MAIN ST ", "6 MAIN ST", "5 Main St", "  ", None])))
    return rows + rows[:30]


@pytest.mark.parametrize("busy_rows", [10, 1_000_000])
def test_completed_points_and_zips_match_a_plain_search(spark, monkeypatch, busy_rows):
    monkeypatch.setattr(geocoding, "BUSY_ROWS", busy_rows)
    monkeypatch.setattr(geocoding, "SAMPLED", 1)
    rows = made_up_incidents()
    codes = [(34.05, -118.25, 7), (34.05, -118.25, 5), (34.0501, -118.25, None), (34.0531, -118.252, 9),
             (34.0529, -118.252, 8), (34.3, -118.2, 1), (None, 1.0, 3)]
    tidy = [" ".join(r[6].split()) if r[6] else None for r in rows]
    known = [bool(r[3] and r[4] and abs(r[3]) <= 90) for r in rows]
    expected = []
    for r, address, has_point in zip(rows, tidy, known):
        point, source = (r[3], r[4]), "reported"
        if not has_point:
            there = [(s[3], s[4]) for s, a, k in zip(rows, tidy, known) if k and address and a == address and s[5] == r[5]]
            point, source = (min(set(there), key=lambda p: (-there.count(p), p)), "address") if there else (None, None)
        if point is None:
            expected.append((r[0], None, None, None, None, None))
            continue
        own = [z for a, b, z in codes if (a, b) == point and z]
        near = min((km(point, (a, b)), z) for a, b, z in codes if z and a)
        code = (min(own), "exact") if own else (near[1], "nearest") if near[0] <= 1 else (None, None)
        expected.append((r[0], *point, source, *code))
    got = completion.completed(spark.createDataFrame(rows, FIELDS),
                               spark.createDataFrame(codes, "lat double, lon double, zip_code int")).collect()
    assert_same_rows([tuple(r) for r in got], expected)
